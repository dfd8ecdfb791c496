"""Connected groups of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlab.session import clean_work, save


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its connected group.

    ``links`` holds pairs of non-null keys of one type, in any direction and
    with repeats.  Returns ``node`` and ``component``; a node without links to
    another does not appear.  Each round points every node at its smallest
    neighbour, follows the pointers, and keeps only links between different
    groups, so the table shrinks until none is left.  A node with very many
    links only ever takes part in a grouped minimum and in a join that adaptive
    execution can split; no group is gathered anywhere.
    """
    edges = save(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    labels = None
    while edges.take(1):
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up"))
        parents = save(parents, "parents")
        for _ in range(2):
            above = parents.select(F.col("a").alias("up"), F.col("up").alias("top"))
            jumped = save(parents.join(above, "up").select("a", F.col("top").alias("up")), "parents")
            clean_work(edges.sparkSession, parents)
            parents = jumped
        left, right = parents.select("a", F.col("up").alias("x")), parents.select(F.col("a").alias("b"), F.col("up").alias("y"))
        fewer = edges.join(left, "a").join(right, "b").where("x <> y")
        fewer = save(fewer.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        clean_work(edges.sparkSession, edges)
        edges = fewer
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("up").alias("component"))
        else:
            moved = labels.join(parents.select(F.col("a").alias("component"), "up"), "component", "left")
            moved = save(moved.select("node", F.coalesce("up", "component").alias("component")), "labels")
            clean_work(edges.sparkSession, labels, parents)
            labels = moved
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if labels is None else labels
