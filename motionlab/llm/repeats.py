"""Remove long stretches of text that also occur elsewhere in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else.  Naming
every such string would take many times the corpus, so they are judged in blocks: runs of
neighbouring starts, laid out from points that the text itself defines, so that copies are cut
alike wherever they stand.  Of a block two stretches are named by hashes: its core, which all
its strings contain, and its extent, which contains all its strings.

* A core that occurs once rules the whole block out.
* An extent that occurs again settles the whole block: all its strings repeat.
* Otherwise the block is cut into smaller ones, down to single strings.  Of equal extents
  only one is cut on, to be compared with others that share just the core.

Only blocks at the edges of copies are cut, so all but the first round are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.words import CHUNK_BYTES, mix, powers, text_bytes
from motionlab.session import clean_work, read_table, save

LENGTH = 400
# Starts in a block, by round.
SIZES = (128, 16, 1)
# A cut point's hash is the smallest within this many bytes on both sides.
REACH = 48
GRAM = 8

_BYTES = np.random.default_rng(20250107).integers(1, 2**63, 256, dtype=np.uint64)
_BLOCKS = "size int, core long, extent long, row_key long, last int, least int"


class Texts:
    """Some whole texts as one byte array, with hashes of any stretches of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        up, self.down = powers(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up, out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])

    def cut_points(self) -> np.ndarray:
        """Points that depend only on the bytes around them, at least ``REACH`` apart."""
        if len(self.data) < 2 * REACH + GRAM:
            return np.zeros(0, np.int64)
        gram = self.data.astype(np.uint64)
        for width in (1, 2, 4):
            gram = gram[:-width] | gram[width:] << np.uint64(8 * width)
        gram = (mix(gram) >> np.uint64(32)).astype(np.uint32)
        least = gram
        for width in (1, 2, 4, 8, 16, 16):
            least = np.minimum(least[:-width], least[width:])
        inner = gram[REACH : len(gram) - REACH]
        points = np.flatnonzero((inner < least[: len(inner)]) & (inner < least[REACH + 1 : REACH + 1 + len(inner)])) + REACH
        text = np.searchsorted(self.bounds, points, "right") - 1
        return points[(points - REACH >= self.bounds[text]) & (points + REACH + GRAM <= self.bounds[text + 1])]


def _runs(first: np.ndarray, count: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` values down from each ``first`` in steps, and the number of the run each belongs to."""
    count = np.maximum(count, 0)
    run = np.repeat(np.arange(len(first)), count)
    return first[run] - step * (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)), run


def _blocks(texts: Texts, last: np.ndarray, least: np.ndarray, size: int, length: int) -> dict[str, np.ndarray]:
    """Names of the blocks of ``size`` starts that end at the starts ``last``.

    Starts before ``least`` belong to other blocks as well, and are left to those when this one is cut.
    """
    text = np.searchsorted(texts.bounds, last, "right") - 1
    begin, end = texts.bounds[text], texts.bounds[text + 1] - length
    low = last - size + 1
    some = low <= end
    last, least, text, begin, end, low = (x[some] for x in (last, least, text, begin, end, low))
    # Blocks that reach over an end of the text are equal only to those cut off alike.
    from_, to = np.maximum(low, begin), np.minimum(last, end)
    cut = ((last - from_) * length + (last - to)).astype(np.uint64)
    core, extent = texts.hashes(last, low + length), mix(texts.hashes(from_, to + length) + cut)
    return {"size": np.full(len(last), size, np.int32), "core": core.view(np.int64), "extent": extent.view(np.int64), "text": text, "last": (last - begin).astype(np.int32), "least": (least - begin).astype(np.int32)}


def _first_blocks(length: int) -> Callable:
    """Blocks before each cut point; strings without a cut point well inside stand alone."""

    def blocks(texts: Texts, _) -> list[dict]:
        points = texts.cut_points()
        # A string belongs to the first cut point at least ``REACH`` after its start.
        ends = np.sort(np.concatenate([points - REACH, texts.bounds[1:] - 1]))
        real = np.isin(ends, points - REACH)
        low = np.concatenate([[0], ends[:-1] + 1])
        # It must hold all bytes that make the point one.
        own = np.where(real, np.maximum(low, ends + 2 * REACH + GRAM - length), ends + 1)
        large, unit = _runs(ends, -((own - ends - 1) // SIZES[0]), SIZES[0])
        alone, _ = _runs(own - 1, own - low, 1)
        return [_blocks(texts, large, own[unit], SIZES[0], length), _blocks(texts, alone, alone, 1, length)]

    return blocks


def _smaller_blocks(size: int, parent: int, length: int) -> Callable:
    def blocks(texts: Texts, lasts: pa.Array) -> list[dict]:
        begin = np.repeat(texts.bounds[:-1], np.diff(lasts.offsets.to_numpy()))
        last, least = (begin + x.to_numpy() for x in lasts.flatten().flatten())
        last, run = _runs(last, np.full(len(last), parent // size), size)
        own = last >= least[run]
        return [_blocks(texts, last[own], least[run][own], size, length)]

    return blocks


def _name_blocks(find: Callable) -> Callable:
    """Apply ``find`` to the texts of a task, some megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys, first = batch.column("row_key").to_numpy(), 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
                part = slice(first, last)
                texts = Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                lasts = batch.column("lasts").take(pa.array(np.arange(first, last))) if "lasts" in batch.schema.names else None
                for found in find(texts, lasts) if len(texts.data) else []:
                    found["row_key"] = keys[part][found.pop("text")]
                    yield pa.RecordBatch.from_pydict({name: found[name] for name in ("size", "core", "extent", "row_key", "last", "least")})
                first = last

    return run


def _cut_out(length: int) -> Callable:
    """The bytes of each text outside its repeated stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, own, left, at = (text.as_py() or "").encode(), [], [], 0
                for run in sorted(runs.as_py() or [], key=lambda r: r["last"] - r["size"]):
                    start, end = max(0, run["last"] - run["size"] + 1), min(len(data), run["last"] + length)
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], end)
                    else:
                        own.append({"start": start, "end": end})
                for span in own:
                    left.append(data[at : span["start"]])
                    at = span["end"]
                spans.append(own)
                kept.append(b"".join([*left, data[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    return run


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out of each text all bytes covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` holds ``doc_id`` and ``text``.  Returns, for each row, ``doc_id``, the removed
    ``spans`` (start and end byte) and the bytes ``kept``.  Texts count as UTF-8 bytes, and a span
    may end inside a character.  Strings never cross texts, but may overlap each other in one.
    All are judged on the input, so every copy goes, the first one too.

    Null texts count as empty, texts under ``length`` bytes stay whole, and fully repeated rows
    are copies of each other.  Other columns are ignored; an empty table gives an empty result.
    ``length`` must be at least 256.  Stretches are compared by 64-bit hashes.
    """
    if length < 256:
        raise ValueError("length must be at least 256")
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    texts = docs.where(F.octet_length("text") >= length).select("row_key", "text")
    first = save(texts.mapInArrow(_name_blocks(_first_blocks(length)), _BLOCKS), "blocks")
    blocks, repeated = first.where(F.col("size") == SIZES[0]), []
    for size, smaller in zip(SIZES, (*SIZES[1:], None)):
        cores = blocks.groupBy("core").agg(F.count("*").alias("n"), (F.min("extent") < F.max("extent")).alias("mixed")).where("n > 1")
        shared = save(blocks.join(cores.select("core", "mixed"), "core"), "shared")
        repeated.append(shared.where("not mixed"))
        if size != SIZES[0]:
            clean_work(spark, blocks)
        if smaller is None:
            break
        extents = shared.where("mixed").groupBy("core", "extent").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "last", "least")).alias("one"))
        extents = save(extents, "extents")
        repeated.append(shared.where("mixed").join(extents.where("n > 1").select("core", "extent"), ["core", "extent"], "left_semi"))
        open_ = save(extents.groupBy("one.row_key").agg(F.collect_list(F.struct("one.last", "one.least")).alias("lasts")), "open")
        blocks = texts.join(open_, "row_key").mapInArrow(_name_blocks(_smaller_blocks(smaller, size, length)), _BLOCKS)
        if smaller == 1:
            blocks = save(blocks.union(first.where(F.col("size") == 1)), "blocks")
            clean_work(spark, first)
        else:
            blocks = save(blocks, "blocks")
    runs = repeated[0].select("row_key", "size", "last")
    for more in repeated[1:]:
        runs = runs.union(more.select("row_key", "size", "last"))
    runs = save(runs.groupBy("row_key").agg(F.collect_set(F.struct("size", "last")).alias("runs")), "runs")
    result = docs.select("doc_id", F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"), F.lit(None).cast("binary").alias("kept")).schema
    return docs.join(runs, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(_cut_out(length), result)


def run_cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated stretches, as sizes and a digest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
