"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Vectors lie in shards, and blocks of anchors visit every shard.  A first visit finds each
anchor's positives.  A second one takes from each shard the few negatives that could fall
into a positive's window, which is all that is shuffled.  Those scores are then sorted by
(anchor, descending score, id) within partitions, so one pass over the sorted rows opens a
window at each positive and hands out the negatives after it, and no anchor's rows are ever
gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlab.session import save

SHARD_ROWS = 20_000
ANCHOR_BLOCK = 256
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in percent of the positive's.
LEAST_PERCENT = 80
# Components are rounded down to this many steps per unit, so that scores are whole numbers.
STEPS = 256


def _pack(table: pa.Table) -> pa.Table:
    """One shard in flat arrays, by ascending id."""
    table = table.sort_by("vec_id")
    units = table["units"].combine_chunks().flatten().to_numpy()
    row = {"shard": table["shard"][0].as_py(), "ids": table["vec_id"].to_numpy().tobytes(), "labels": table["label"].to_numpy().tobytes(), "units": units.tobytes()}
    return pa.Table.from_pylist([row], schema=pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("units", pa.binary())]))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are exact, and faster, up to 2^53."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


def _first(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the ascending positions ``among`` with the highest scores, ties to the earlier."""
    if len(among) > k:
        among = among[scores[among] >= np.partition(scores[among], len(among) - k)[len(among) - k]]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


def _visit(pick):
    """Score each block of anchors against its shard and return the rows that ``pick`` chooses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                units = np.frombuffer(row["units"], np.int64).reshape(len(ids), -1)
                found = [(np.zeros(0, np.int64),) * 3]
                for anchor, scores in zip(row["anchors"], _products(np.array([a["units"] for a in row["anchors"]]), units)):
                    chosen = pick(anchor, ids, labels, scores)
                    found.append((np.full(len(chosen), anchor["vec_id"]), ids[chosen], scores[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor_id", "vec_id", "score"])

    return run, "anchor_id long, vec_id long, score long"


def _windows(negatives: int, percent: int):
    """One pass over rows sorted by anchor, descending score, positives first, and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and percent * window[1] <= 100 * score:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], vec_id, window[1], score))
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            columns = [*zip(*out)] or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names=names)

    return run, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives of each row whose vec_id is divisible by ``every`` (vec_id, label, embedding).

    A score is the inner product of vectors whose components are rounded down to 1/256,
    counted in those steps.  An anchor's positives are the ``positives`` highest-scoring other rows of its label.
    For each, the ``negatives`` highest-scoring rows of other labels are returned whose
    score is at most the positive's and at least ``percent`` percent of it.  Ties go to the
    smaller vec_id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part; of rows that repeat an id the one with the smallest label and vector counts.  An
    anchor without positives or without such negatives does not appear, nor does any for an
    empty table.  All vectors must have one length, and a hundred times
    any score must fit in 64 bits.
    """
    usable = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long"))
    rows = embeddings.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), units.alias("units"))).alias("row"))
    rows = save(rows.select("vec_id", "row.*"), "vectors")
    shards = -(-rows.count() // SHARD_ROWS) or 1
    packed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard").applyInArrow(_pack, "shard long, ids binary, labels binary, units binary")
    packed = save(packed, "shards")

    def visit(anchors: DataFrame, pick) -> DataFrame:
        blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
        blocks = anchors.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
        return packed.join(blocks.select("anchors", every_shard.alias("shard")), "shard").mapInArrow(*_visit(pick))

    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    anchors = rows.where(F.col("vec_id") % every == 0)
    alike = visit(anchors, lambda anchor, ids, labels, scores: _first(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives))
    alike = save(alike.withColumn("order", order).where(F.col("order") <= positives).drop("order"), "positives")

    def in_windows(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        other = labels != anchor["label"]
        return np.unique(np.concatenate([_first(scores, np.flatnonzero(other & (scores <= top) & (100 * scores >= percent * top)), negatives) for top in anchor["tops"]]))

    tops = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    near = visit(anchors.join(tops, "vec_id"), in_windows)
    scores = alike.withColumn("negative", F.lit(0)).union(near.withColumn("negative", F.lit(1))).select("anchor_id", "score", "negative", "vec_id")
    ordered = scores.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return ordered.mapInArrow(*_windows(negatives, percent))
