"""Near-duplicate texts: a Jaccard join over word shingles with count vectors as an R-tree.

Every text becomes the set of its distinct word shingles.  Two texts link when
the Jaccard similarity of their sets reaches a threshold, exactly:

1. *Groups.*  Shingles are hashed into so many groups that two similar sets must
   agree fully in at least one group (fewer shingles can differ than there are
   groups).  The content of a group is therefore a join key which loses no link,
   and which a passage shared by otherwise different texts does not trigger.
2. *Leaves.*  Sets that share a key, directly or through others, are sorted by
   size and cut into R-tree leaves.  A leaf knows the largest count of each of 64
   further shingle groups among its sets: the corner of its bounding box.
3. *Bounds.*  The sum of coordinate minima of two count vectors bounds the
   overlap of two sets from above, and the same sum over corners bounds that of
   two leaves.  Only pairs that can still reach the threshold are verified on the
   real sets.
4. *Classes.*  Verified links are joined to connected groups.

Equal sets are handled once, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.links import connected_groups
from motionlab.llm.words import mix, shingle_sets, word_chunks
from motionlab.session import clean_work, read_table, save

AXES = 64
LEAF_ROWS = 256
LEAF_BYTES = 4_000_000
# Keys are compared in so many parts, one after another, since they take more room than the texts.
KEY_PARTS = 4


@cache
def _classes(size: int, percent: int) -> list[tuple[int, int]]:
    """The size classes in which a set of ``size`` can meet a partner, with the most shingles that can differ.

    Class k holds sizes from 1.5**k; a pair meets in the class of its smaller set.
    """
    found, level = [], 0
    while int(1.5**level) <= size:
        top = int(1.5 ** (level + 1))
        if top * 100 > size * percent:
            # |A u B| <= |A| / t, so at most |A| (1 - t) / t shingles differ.
            found.append((level, top * (100 - percent) // percent))
        level += 1
    return found


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _group_keys(shingles: np.ndarray, spread: np.ndarray, level: int, differ: int) -> Iterator[np.ndarray]:
    """Keys of a set in one size class: the contents of its non-empty shingle groups.

    With more groups than differences, two similar sets agree in one group.  That
    group could be empty in both, which tells nothing.  Spare groups allow for
    this, more than the smallest set of the class leaves empty on average; a set
    with more empty groups than spare ones is grouped once more by another hash,
    as any partner with the same gaps is too.
    """
    spare = (differ > 8) + int(2.5 * differ * np.exp(-(1.5**level) / max(1, differ)))
    groups = differ + 1 + spare
    salt = 0
    while True:
        at = (mix(shingles + np.uint64(salt)) >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(at, kind="stable")
        at = at[order]
        firsts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        yield mix(np.add.reduceat(spread[order], firsts) + mix(at[firsts] * np.uint64(4096) + np.uint64(level * 64 + salt % 64)))
        if groups - len(firsts) <= spare:
            return
        salt += 1


def _sketch(percent: int, words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, bounds = [], [], [np.zeros(0, np.uint64)], [0]
            for chunk in word_chunks(batch.column("text")):
                for shingles in shingle_sets(chunk, words):
                    spread = mix(shingles)
                    own = [k for level, differ in _classes(len(shingles), percent) for k in _group_keys(shingles, spread, level, differ)]
                    sizes.append(len(shingles))
                    ids.append(_set_id(shingles))
                    keys += own
                    bounds.append(bounds[-1] + sum(map(len, own)))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists], schema=schema)

    return run, "doc_id long, n_shingles long, set_id long, keys array<long>"


class _Leaf:
    """Sets of one candidate group with their count vectors and the groups linked so far."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], roots: np.ndarray):
        self.ids, self.sets, self.roots = ids, sets, roots
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s >> np.uint64(7)).astype(np.int64) % AXES, minlength=AXES) for s in sets]).astype(np.int32)


def _links(left: _Leaf, right: _Leaf, percent: int) -> list[tuple[int, int]]:
    """Links between two leaves (or within one) that join groups not joined yet."""
    parent = {r: r for r in np.concatenate([left.roots, right.roots]).tolist()}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for i, point in enumerate(left.points):
        start = i + 1 if left is right else 0
        total = left.sizes[i] + right.sizes[start:]
        most = np.minimum(point, right.points[start:]).sum(1)
        # overlap * 100 >= percent * union, with union = total - overlap
        for j in np.flatnonzero(most * (100 + percent) >= percent * total) + start:
            a, b = root(int(left.roots[i])), root(int(right.roots[j]))
            if a == b:
                continue
            small, large = sorted((left.sets[i], right.sets[j]), key=len)
            at = np.searchsorted(large, small)
            common = np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)
            if common * (100 + percent) >= percent * (len(small) + len(large)):
                parent[max(a, b)] = min(a, b)
                found.append((int(left.ids[i]), int(right.ids[j])))
    if left is right:
        left.roots = np.array([root(int(r)) for r in left.roots])
    return found


def _leaves(percent: int):
    """Cut sorted sets into leaves; link sets within a leaf at once."""

    def leaf(component: int, number: int, ids: list, sets: list) -> dict:
        own = _Leaf(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets], np.array(ids))
        links = _links(own, own, percent)
        return {"component": component, "leaf": f"{ids[0]}-{number}", "low": int(own.sizes.min()), "high": int(own.sizes.max()), "corner": own.points.max(0).tolist(), "ids": ids, "roots": own.roots.tolist(), "sets": sets, "bytes": sum(map(len, sets)), "links": [{"a": a, "b": b} for a, b in links]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, ids, sets, number, size = None, [], [], 0, 0
        for batch in batches:
            for c, i, s in zip(batch.column("component").to_pylist(), batch.column("set_id").to_pylist(), batch.column("shingles").to_pylist()):
                if ids and (c != component or len(ids) == LEAF_ROWS or size + len(s) > LEAF_BYTES):
                    yield pa.RecordBatch.from_pylist([leaf(component, number, ids, sets)], schema=schema)
                    ids, sets, number, size = [], [], number + 1, 0
                component, size = c, size + len(s)
                ids.append(i)
                sets.append(s)
        if ids:
            yield pa.RecordBatch.from_pylist([leaf(component, number, ids, sets)], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("component", pa.int64()), ("leaf", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("corner", pa.list_(pa.int32())), ("ids", longs), ("roots", longs), ("sets", pa.list_(pa.binary())), ("bytes", pa.int64()), ("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))])
    return run, "component long, leaf string, low long, high long, corner array<int>, ids array<long>, roots array<long>, sets array<binary>, bytes long, links array<struct<a: long, b: long>>"


def _between(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = [_Leaf(np.array(row[f"{x}_ids"]), [np.frombuffer(s, np.uint64) for s in row[f"{x}_sets"]], np.array(row[f"{x}_roots"])) for x in "xy"]
                links = _links(*pair, percent)
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run, "a long, b long"


def _sets(words: int):
    """The shingle set of each candidate text; a doc_id can repeat with other texts, which go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for chunk in word_chunks(batch.column("text")) for s in shingle_sets(chunk, words)]
            own = pa.array(np.array([_set_id(s) for s in sets], np.int64)) if sets else pa.array([], pa.int64())
            found = [batch.column("component"), batch.column("set_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(found, names=["component", "set_id", "n", "shingles"]).filter(pc.equal(own, found[1]))

    return run, "component long, set_id long, n long, shingles binary"


def _key_links(sketch: DataFrame, parts: int = KEY_PARTS) -> DataFrame:
    """Links (a, b) from the smallest set of each key to all others that have it."""
    every = sketch.select("set_id", F.explode("keys").alias("key"))
    found = []
    for part in range(parts):
        keys = every.where(F.pmod("key", F.lit(parts)) == part)
        shared = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a <> last").select("key", "a")
        links = keys.join(shared, "key").select("a", F.col("set_id").alias("b")).where("a <> b").distinct()
        found.append(save(links, "key-links"))
    return reduce(DataFrame.union, found)


def _leaf_links(leaves: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each pair of leaves (x_leaf, y_leaf, bytes).

    A leaf travels along with every pair it is in, so the pairs take turns: each
    turn moves about as many bytes as all leaves hold, however many pairs there are.
    """
    pairs = save(pairs, "leaf-pairs")
    moved, held = (df.agg(F.sum("bytes")).first()[0] or 0 for df in (pairs, leaves))
    turns, found = max(1, -(-moved // max(1, held))), []
    for turn in range(turns):
        both = pairs.where(F.pmod(F.xxhash64("x_leaf", "y_leaf"), F.lit(turns)) == turn).select("x_leaf", "y_leaf")
        for side in "xy":
            both = both.join(leaves.select(*[F.col(c).alias(f"{side}_{c}") for c in ("leaf", "ids", "roots", "sets")]), f"{side}_leaf")
        found.append(save(both.mapInArrow(*_between(percent)), "leaf-links"))
    clean_work(leaves.sparkSession, pairs)
    return reduce(DataFrame.union, found)


def similar_texts(docs: DataFrame, threshold: Fraction = Fraction(9, 10), words: int = 3) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) whose shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest doc_id reachable by links, itself included.
    ``threshold`` is a whole percentage of at least a half.

    A null or blank text has an empty set and links with nothing, so its
    component is its own doc_id.  Repeated rows and rows that repeat a doc_id stay,
    each with the component of its own text; a null doc_id never names a component
    that has another id.  Other columns are ignored; an empty table gives an empty
    result.
    """
    percent = Fraction(threshold) * 100
    if percent.denominator != 1 or not 50 <= percent <= 100:
        raise ValueError("threshold must be a whole percentage from 50 to 100")
    percent = int(percent)
    docs = docs.select("doc_id", "text")
    sketch = save(docs.mapInArrow(*_sketch(percent, words)), "sketch")

    key_links = _key_links(sketch)
    groups = connected_groups(key_links)
    with_keys, sketch = sketch, save(sketch.drop("keys"), "sizes")
    clean_work(docs.sparkSession, with_keys, key_links)

    one = sketch.select("doc_id", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id").groupBy("set_id", "component").agg(F.min("doc_id").alias("doc_id"))
    members = docs.join(one, "doc_id").mapInArrow(*_sets(words)).dropDuplicates(["set_id"])
    leaves = members.repartitionByRange("component", "n", "set_id").sortWithinPartitions("component", "n", "set_id")
    leaves = save(leaves.mapInArrow(*_leaves(percent)), "leaves")

    x, y = (leaves.select("component", *[F.col(c).alias(f"{side}_{c}") for c in ("leaf", "low", "high", "corner", "bytes")]) for side in "xy")
    overlap = F.aggregate(F.zip_with("x_corner", "y_corner", lambda p, q: F.least(p, q).cast("long")), F.lit(0).cast("long"), lambda s, v: s + v)
    pairs = x.join(y, "component").where("x_leaf < y_leaf").where((F.col("x_low") * 100 <= F.col("y_high") * 100 * 100 / percent) & (F.col("y_low") * 100 <= F.col("x_high") * 100 * 100 / percent))
    pairs = pairs.where(overlap * (100 + percent) >= (F.col("x_low") + F.col("y_low")) * percent).select("x_leaf", "y_leaf", (F.col("x_bytes") + F.col("y_bytes")).alias("bytes"))
    links = leaves.select(F.explode("links").alias("link")).select("link.a", "link.b").union(_leaf_links(leaves, pairs, percent))
    classes = connected_groups(links).withColumnRenamed("node", "set_id")
    clean_work(docs.sparkSession, leaves, groups)

    rows = sketch.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    rows = rows.join(smallest, "component", "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def run_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
