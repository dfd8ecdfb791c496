"""Raw log files on storage.

A batch is a folder tree ``<root>/<device>/<sensor>/<prefix>_<subject>_<sensor>_<device>.txt``
(log files sit two folder levels under the root).  Files are read record by
record with Spark's text source using ``;`` plus newline as the line separator,
so a file is split across tasks and no file is ever held whole in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.functions.logs import RECORD_SEPARATOR

# Folder depth of log files below the batch root.
LOG_DEPTH = 2


def log_glob(root: str, depth: int = LOG_DEPTH) -> str:
    """Glob that matches every file ``depth`` folder levels under ``root``."""
    return root.rstrip("/") + "/*" * depth + "/*"


def _relative(path_col: str, depth: int = LOG_DEPTH) -> F.Column:
    parts = F.split(F.col(path_col), "/")
    return F.array_join(F.slice(parts, -(depth + 1), depth + 1), "/")


def read_log_records(spark: SparkSession, root: str, depth: int = LOG_DEPTH) -> DataFrame:
    """``(file_path, record)`` for every record of every log file under ``root``.

    ``file_path`` is relative to the root.  The empty piece after a file's final
    separator is not produced (it never holds a reading); an empty file yields
    no records but is still listed by ``list_log_files``.
    """
    text = spark.read.option("lineSep", RECORD_SEPARATOR).text(log_glob(root, depth))
    return text.select(_relative("_metadata.file_path", depth).alias("file_path"), F.col("value").alias("record"))


def list_log_files(spark: SparkSession, root: str, depth: int = LOG_DEPTH) -> DataFrame:
    """Every log file under ``root``, empty ones included.

    Scans skip zero-length files, so the list comes from the file index that
    Spark builds when it plans the read (the same listing every scan of the
    batch uses); only paths travel, never contents.
    """
    paths = spark.read.option("lineSep", RECORD_SEPARATOR).text(log_glob(root, depth)).inputFiles()
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.select(_relative("path", depth).alias("file_path"))
