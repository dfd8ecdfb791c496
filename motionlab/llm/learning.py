"""Fitting on labelled documents: a bounded sample and a sparse logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def held_out(parts: int, part: int):
    """Whether a document belongs to the part that no fit may use: by crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(labels: DataFrame, column: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids for fitting (doc_id, label), picked by a hash of the id.

    Held-out ids and null labels take no part; an id with several labels gets the largest.
    """
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(5, 0))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col(column)).cast("int").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit_logistic(x: np.ndarray, y: np.ndarray, lasso: float, rounds: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with an L1 penalty, by accelerated proximal steps."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return np.zeros(x.shape[1]), float(np.log(share / (1 - share)))
    center, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    z = np.column_stack([(x - center) / scale, np.ones(len(y))])
    step = 4 * len(y) / max(np.linalg.norm(z, 2) ** 2, 1e-9)
    w = v = np.zeros(z.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = v - step * (z.T @ (1 / (1 + np.exp(-np.clip(z @ v, -30, 30))) - y)) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - step * lasso)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        w, v = new, new + (last - 1) / t * (new - w)
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ center)
