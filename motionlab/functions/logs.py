"""Expressions that turn raw log pieces into typed values.

A log file is named ``<prefix>_<subject>_<sensor>_<device>.txt`` and holds
records ``subject,code,timestamp,x,y,z`` ended by ``;`` and a newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator that ends each record inside a log file.
RECORD_SEPARATOR = ";\n"
# Number of comma-separated fields in a well-formed record.
RECORD_ARITY = 6


def base_name(path: Column) -> Column:
    """The file name after the last '/'."""
    return F.substring_index(path, "/", -1)


def name_tokens(path: Column) -> Column:
    """The base name split on '_'."""
    return F.split(base_name(path), "_", -1)


def short_name_guard(path: Column) -> Column:
    """True for a usable name; stops the job on a base name with fewer than four tokens."""
    return F.when(F.size(name_tokens(path)) < 4,
                  F.raise_error(F.concat(F.lit("log file name has fewer than four '_' tokens: "), path))
                  ).otherwise(F.lit(True))


def file_subject(path: Column) -> Column:
    """Token 1 of the base name as an integer, null when it is not one."""
    return F.get(name_tokens(path), 1).try_cast("int")


def file_sensor(path: Column) -> Column:
    """Token 2 of the base name."""
    return F.get(name_tokens(path), 2)


def file_device(path: Column) -> Column:
    """Token 3 of the base name, cut at its first '.'."""
    return F.substring_index(F.get(name_tokens(path), 3), ".", 1)


def record_fields(record: Column) -> Column:
    """The record split on every ',' with empty pieces kept."""
    return F.split(record, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split record, null when absent."""
    return F.get(fields, i)


def parse_int(text: Column) -> Column:
    """Text to a 32-bit integer: white space trimmed, leading zeros allowed, '1.0' rejected."""
    return text.try_cast("int")


def parse_long(text: Column) -> Column:
    """Text to a 64-bit integer with the rules of ``parse_int``."""
    return text.try_cast("bigint")


def parse_float(text: Column) -> Column:
    """Text to a 32-bit float; nan, inf and Infinity are values, malformed text is null.

    A cast alone would also take type suffixes and hexadecimal numbers (``1.5f``, ``0x1p3``).
    """
    return F.when(~text.rlike(r"(?i)^\s*[+-]?(0x.*|[0-9.].*[df])\s*$"), text.try_cast("float"))
