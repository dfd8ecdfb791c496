"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and pack.

Every stage takes (spark, docs, tables folder) and returns a DataFrame, which is written
and read again as the next stage's ``docs``.  All stages but the last return the columns
of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.decontaminate import find_leaks
from motionlab.llm.jaccard import similar_texts
from motionlab.llm.line_dedup import drop_repeated_lines
from motionlab.llm.packing import packed_pieces
from motionlab.llm.toxicity import score_toxicity
from motionlab.session import read_table, save


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below a half."""
    return _without(docs, score_toxicity(docs, read_table(spark, tables_dir, "labels")).where("predicted = 1"))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that occur elsewhere; those of which nothing is left go."""
    kept = drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) <> ''").select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs, the one with the smallest id."""
    return _without(docs, similar_texts(docs, Fraction(4, 5), 5).where("component_id <> doc_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
