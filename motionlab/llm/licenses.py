"""License scans: find license names and notices in texts by diagonal voting.

All rolling word pairs of every text are hashed and joined to the positions of
the same pairs in a small table of templates.  A pair at text word ``p`` and
template word ``q`` votes for the diagonal ``p - q``.  A name stands where its
diagonal has every vote.  A notice may be edited: neighbouring diagonals are
merged, and the span is verified: it counts if enough of the template's word pairs
follow each other in the template's order, with few words between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.session import read_table

# Names whose words must stand consecutively, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices that may be edited, with their labels.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under cc by nc 4 0": "cc-notice",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHARE = 0.6
SHIFT = 3
# The longest chain of a span's votes (p, q) in which both grow and at most SHIFT words are inserted between two.
# ``ends`` holds, for each template position, the last chain that ends there: its length n and text position p.
CHAIN = f"""
aggregate(
  array_sort(flatten(transform(diagonals, d -> transform(
    filter(sequence(0, size - 2), q -> shiftright(d.seen, q) & 1 = 1),
    q -> named_struct('p', d.diagonal + q, 'back', -q))))),
  named_struct('best', 0, 'ends', array_repeat(named_struct('n', 0, 'p', -1), size)),
  (found, vote) -> element_at(transform(
    array(1 + array_max(transform(found.ends, (e, j) ->
      if(j < -vote.back AND e.p < vote.p AND vote.p - e.p <= {SHIFT} - vote.back - j, e.n, 0)))),
    n -> named_struct('best', greatest(found.best, n), 'ends', transform(found.ends, (e, j) ->
      if(j = -vote.back AND (n >= e.n OR vote.p - e.p > {SHIFT} + 1), named_struct('n', n, 'p', vote.p), e)))), 1),
  found -> found.best)
"""


def _templates(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template, whatever the input."""
    rows = []
    for exact, texts in ((True, names), (False, notices)):
        for text, label in texts.items():
            words = text.split()
            if not 2 <= len(words) <= 64:
                raise ValueError(f"a license template has 2 to 64 words: {text!r}")
            rows += [(label, exact, len(words), q, a, b) for q, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "label string, exact boolean, size int, q int, a string, b string")
    return table.select("label", "exact", "size", "q", F.xxhash64("a", "b").alias("pair"))


def license_spans(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License spans of every text, with a row for texts without any.

    ``row_key`` names the text (a hash of doc_id and text), ``n_words`` its length.
    For a span: ``label``, ``exact`` (a name, word for word), ``first_word`` and
    ``share``, the part of the template's word pairs that it covers, in order if it is ``found``.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text).alias("row_key"), F.array_remove(F.split(lower, SEPARATORS), "").alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    rows = rows.select("doc_id", "row_key", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(pairs).alias("p", "pair"))
    votes = rows.join(F.broadcast(_templates(docs.sparkSession, names, notices)), "pair", "left").where("label is not null or coalesce(p, 0) = 0")
    key = ["doc_id", "row_key", "n_words", "label", "exact", "size"]
    diagonals = votes.groupBy(*key, (F.col("p") - F.col("q")).alias("diagonal")).agg(F.bit_or(F.expr("shiftleft(1L, q)")).alias("seen"))
    # Diagonals of one edited notice lie close together; names need a diagonal of their own.
    order = Window.partitionBy("doc_id", "row_key", "label").orderBy("diagonal")
    starts = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT) | F.lag("diagonal").over(order).isNull()
    merged = diagonals.withColumn("span", F.sum(F.when(starts, 1).otherwise(0)).over(order))
    merged = merged.groupBy(*key, "span").agg(F.bit_or("seen").alias("seen"), F.min("diagonal").alias("first_word"), F.collect_list(F.when(~F.col("exact"), F.struct("diagonal", "seen"))).alias("diagonals"))
    covered = F.bit_count("seen") / (F.col("size") - 1)
    share = F.when(F.col("exact") | (covered < SHARE), covered).otherwise(F.expr(CHAIN) / (F.col("size") - 1))
    return merged.select("doc_id", "row_key", "n_words", "label", "exact", F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"), share.alias("share")).withColumn("found", F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= SHARE))


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License names and notices of each text of ``docs`` (doc_id, text); one row per distinct row.

    ``names`` and ``notices`` map lower-case words, separated by spaces, to labels.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the names
    found word for word; ``labels`` with those of edited notices too; ``score``, 1 with
    a name and otherwise the best notice's covered share.

    A null or empty text has no words and no labels.  Repeated rows give one row;
    rows that share a doc_id but not the text stay apart.  Extra columns are ignored,
    an empty table gives an empty result, and null doc_ids are kept.
    """
    base = F.col("found") & F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return license_spans(docs, names, notices).groupBy("doc_id", "row_key", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"), F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"), F.coalesce(F.max(F.when(base, 1.0).when(~F.col("exact"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row_key")


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
