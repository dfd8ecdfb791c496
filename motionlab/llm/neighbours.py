"""Approximate nearest neighbours: one navigable small-world graph per shard.

Vectors are dealt to shards by their id.  Each shard builds a hierarchical graph
held in flat arrays (one row of neighbour numbers per vector and layer), which is
saved with its vectors.  Every query visits every shard, whose graph is loaded once for
all of them, and the nearest of all shards are merged.  Inner products are searched by giving every stored vector one
more component that makes all lengths equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.session import read_table, save

SHARDS = 8
SHARD_ROWS = 50_000
QUERY_BLOCK = 256
LINKS = 32
WIDTH = 96


def beam(links: np.ndarray, points: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once; (ids, products) with the nearest first, -1 where none."""
    rows = np.arange(len(queries))
    ids = np.full((len(queries), width), -1)
    near = np.full(ids.shape, -np.inf, np.float32)
    open_ = np.zeros(ids.shape, bool)
    ids[:, 0], near[:, 0], open_[:, 0] = entry, np.einsum("ij,ij->i", points[entry], queries), True
    seen = np.zeros((len(queries), len(points)), np.int16)
    seen[rows, entry] = -1
    while True:
        active = np.flatnonzero(open_.any(1))
        if not len(active):
            return ids, near
        r = active[:, None]
        pick = np.argsort(np.where(open_[active], -near[active], np.inf), axis=1)[:, :4]
        chosen = np.where(open_[r, pick], ids[r, pick], -1)
        open_[r, pick] = False
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        fresh = (found >= 0) & (seen[r, found] == 0)
        columns = np.broadcast_to(np.arange(1, found.shape[1] + 1, dtype=np.int16), found.shape)
        seen[np.broadcast_to(r, found.shape)[fresh], found[fresh]] = columns[fresh]
        fresh &= seen[r, found] == columns  # one of each vector that came twice
        product = np.where(fresh, np.einsum("ijk,ik->ij", points[found], queries[active]), -np.inf)
        ids_, near_, open__ = np.hstack([ids[active], found]), np.hstack([near[active], product]), np.hstack([open_[active], fresh])
        best = np.argsort(-near_, axis=1, kind="stable")[:, :width]
        own = np.arange(len(active))[:, None]
        near[active] = near_[own, best]
        ids[active] = np.where(near[active] > -np.inf, ids_[own, best], -1)
        open_[active] = open__[own, best] & (near[active] > -np.inf)


def build_graph(points: np.ndarray, links: int = LINKS, width: int = WIDTH, seed: int = 5) -> list[np.ndarray]:
    """Neighbour numbers (vectors x links, -1 for none) of each layer, the bottom layer first.

    Vector 0 is the entry and lies in all layers.  Vectors enter in growing batches.
    """
    n = len(points)
    level = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(links), n).astype(int), 6)
    level[0] = level.max(initial=0)
    layers = []
    for layer in range(level[0] + 1):
        members = np.flatnonzero(level >= layer)
        graph = np.full((n, links), -1, np.int32)
        near = np.full((n, links), -np.inf, np.float32)
        done = 1
        while done < len(members):
            batch = members[done : done + min(QUERY_BLOCK, done)]
            ids, product = beam(graph, points, points[batch], np.zeros(len(batch), int), width)
            among = points[batch] @ points[batch].T
            np.fill_diagonal(among, -np.inf)
            ids, product = np.hstack([ids, np.broadcast_to(batch, among.shape)]), np.hstack([product, among])
            order = np.argsort(-product, axis=1)[:, : links // 2]
            own = np.arange(len(batch))[:, None]
            a, b, p = np.broadcast_to(batch[:, None], order.shape).ravel(), ids[own, order].ravel(), product[own, order].ravel()
            kept = (b >= 0) & (p > -np.inf)
            a, b, p = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]]), np.tile(p[kept], 2)
            for node in np.unique(a):
                new = np.flatnonzero(a == node)
                to, value = np.concatenate([graph[node], b[new]]), np.concatenate([near[node], p[new]])
                _, first = np.unique(to, return_index=True)
                first = first[to[first] >= 0]
                first = first[np.argsort(-value[first], kind="stable")]
                if len(first) > links:  # the nearest, and some far ones that keep the graph connected
                    first = np.concatenate([first[: links - 4], first[-4:]])
                graph[node], near[node] = -1, -np.inf
                graph[node, : len(first)], near[node, : len(first)] = to[first], value[first]
            done += len(batch)
        layers.append(graph)
    return layers


def search_graph(layers: list[np.ndarray], points: np.ndarray, queries: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Numbers of about the ``width`` nearest vectors to each query, -1 where there are fewer."""
    entry = np.zeros(len(queries), int)
    for graph in layers[:0:-1]:
        entry = beam(graph, points, queries, entry, 4)[0][:, 0]
    return beam(layers[0], points, queries, entry, width)[0]


def _index(table: pa.Table) -> pa.Table:
    """The graph of one shard; equal vectors are one point with several ids."""
    order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
    ids = table.column("vec_id").to_numpy()[order]
    vectors = np.stack(table.column("embedding").to_numpy())[order].astype(np.float32)
    points, which = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.argsort(which.ravel(), kind="stable")
    lengths = (points.astype(float) ** 2).sum(1)
    layers = build_graph(np.column_stack([points, np.sqrt(lengths.max() - lengths)]).astype(np.float32))
    row = {"shard": table.column("shard")[0].as_py(), "ids": ids[by_point].astype("<i8").tobytes(), "bounds": np.searchsorted(which.ravel()[by_point], np.arange(len(points) + 1)).astype("<i8").tobytes(), "points": points.tobytes(), "layers": [g.tobytes() for g in layers]}
    return pa.Table.from_pylist([row], schema=pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("bounds", pa.binary()), ("points", pa.binary()), ("layers", pa.list_(pa.binary()))]))


def _search(top: int):
    """Search rows sorted by shard, each shard's graph before its queries, so that a task holds one graph at a time."""

    def nearest(graph: dict, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        ids, bounds = np.frombuffer(graph["ids"], "<i8"), np.frombuffer(graph["bounds"], "<i8")
        points = np.frombuffer(graph["points"], np.float32).reshape(len(bounds) - 1, -1)
        layers = [np.frombuffer(g, np.int32).reshape(len(points), -1) for g in graph["layers"]]
        out = []
        for query, vector, found in zip(query_ids, queries.astype(float), search_graph(layers, points, queries)):
            found = found[found >= 0]
            copies = [ids[bounds[n] : bounds[n + 1]][: top + 1] for n in found]
            near, score = np.concatenate(copies), np.repeat(points[found].astype(float) @ vector, [len(c) for c in copies])
            best = np.lexsort((near, -score))
            best = best[near[best] != query][:top]
            out.append((np.full(len(best), query), near[best], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            graphs = np.flatnonzero(batch.column("graph").is_valid())
            for start, stop in zip([0, *graphs], [*graphs, len(batch)]):
                if start in graphs and start < stop:
                    graph, start = batch.column("graph")[int(start)].as_py(), start + 1
                for at in range(start, stop, QUERY_BLOCK):
                    block = batch.slice(at, min(QUERY_BLOCK, stop - at))
                    queries = block.column("query").flatten().to_numpy().astype(np.float32).reshape(len(block), -1)
                    yield nearest(graph, block.column("query_id").to_numpy(), queries)

    return run, "query_id long, vec_id long, score double"


def nearest_vectors(embeddings: DataFrame, every: int = 20, top: int = 20) -> DataFrame:
    """The ``top`` nearest vectors, by inner product, of each row whose vec_id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact product in
    double precision; ties go to the smaller vec_id and a query is not its own
    neighbour.  Vectors that are null, zero or hold null or non-finite components take
    no part, nor do rows without an id; of rows that repeat an id the smallest vector
    counts.  All vectors must have one length.  An empty table gives an empty result.
    """
    usable = "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    vectors = embeddings.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    vectors = save(vectors, "vectors")
    shards = max(SHARDS, -(-vectors.count() // SHARD_ROWS))
    graphs = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard").applyInArrow(_index, "shard long, ids binary, bounds binary, points binary, layers array<binary>")
    graphs = save(graphs, "graphs")
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    visits = queries.crossJoin(F.broadcast(graphs.select("shard")))
    visits = graphs.select("shard", F.struct("ids", "bounds", "points", "layers").alias("graph")).unionByName(visits, allowMissingColumns=True)
    found = visits.repartition("shard").sortWithinPartitions("shard", F.col("query_id").isNotNull()).mapInArrow(*_search(top))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))
