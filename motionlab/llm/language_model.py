"""Language-model scores from a log-frequency Bloom filter.

Word pairs and words of all training texts are counted exactly.  The filter stores
only the magnitude of a count: an n-gram of level q is entered q times, as (n-gram, 1)
to (n-gram, q), and is read back by probing level after level until one is missing.
It holds every n-gram, so it grows with the corpus; it is broadcast in parts of bounded
size, and each part has its own pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.words import grams, mix, word_chunks
from motionlab.session import read_table, save

FLUSH_TOKENS = 4_000_000
SLICE_BYTES = 4_000_000
FREQUENT_WORDS = 200_000
PART_BYTES = 128_000_000
# The smallest count of each level: two levels for each doubling.
LEVELS = np.array([1, *sorted([2**k for k in range(1, 50)] + [3 * 2**k for k in range(49)])], np.int64)
# The count that a level is read as, 0 for none.
COUNTS = np.concatenate([[0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0)), LEVELS[-1:]])
PROBES = 4
BITS = 8
SMOOTHING = 2000.0


def _streams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes with the end token) of each text; the end token is a hash no word has."""
    for chunk in word_chunks(batch.column("text")):
        for k, (low, high) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
            yield chunk.first + k, np.append(chunk.hashes[low:high], END)


END = np.uint64(0x1F83D9ABFB41BD6B)


def _flushes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    parts, size = [], 0
    for batch in batches:
        for _, words in _streams(batch):
            parts.append(words)
            size += len(words)
            if size >= FLUSH_TOKENS:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in _flushes(batches):
        words, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _count_grams(slices: int):
    """Counts of words and word pairs, sorted and cut into slices of the hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _flushes(batches):
            stream = np.concatenate([[END], *parts])
            found, counts = np.unique(np.concatenate([stream[1:], grams(stream, 2)]), return_counts=True)
            cuts = np.searchsorted(found, np.arange(1, slices, dtype=np.uint64) * np.uint64(2**64 // slices))
            pairs = [*zip(np.split(found, cuts), np.split(counts.astype(np.uint32), cuts))]
            yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int64()), pa.array([a.tobytes() for a, _ in pairs]), pa.array([b.tobytes() for _, b in pairs])], names=["slice", "grams", "counts"])

    return run, "slice long, grams binary, counts binary"


def _place(found: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    return mix(found + np.uint64(level * PROBES + probe)) % bits


def _slice_filter(table: pa.Table) -> pa.Table:
    """The filter of all n-grams of one slice."""
    found = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
    order = np.argsort(found, kind="stable")
    found, firsts = np.unique(found[order], return_index=True)
    total = np.add.reduceat(counts[order].astype(np.int64), firsts) if len(found) else counts
    level = np.searchsorted(LEVELS, total, "right")
    bits = np.zeros(max(64, int(level.sum()) * BITS + 7) // 8 * 8, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[_place(found[level >= k], k, probe, np.uint64(len(bits)))] = True
    return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(bits).tobytes()])})


class LogFrequencyFilter:
    """Levels of the n-grams in the slices from ``first`` on, out of ``slices``, by repeated membership probes."""

    def __init__(self, parts: list[bytes], first: int, slices: int):
        self.bits = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(s) * 8 for s in parts], np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.first, self.slices = first, slices

    def levels(self, found: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 for those unseen or in other slices."""
        found, back = np.unique(found, return_inverse=True)
        part = np.minimum(found // np.uint64(2**64 // self.slices), np.uint64(self.slices - 1)).astype(np.int64) - self.first
        level, alive = np.zeros(len(found), np.uint8), np.flatnonzero((part >= 0) & (part < len(self.sizes)))
        for k in range(1, len(LEVELS) + 1):
            for probe in range(PROBES):
                at = _place(found[alive], k, probe, self.sizes[part[alive]]) + self.starts[part[alive]]
                alive = alive[(self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1]
            if not len(alive):
                break
            level[alive] = k
        return level[back]


def frequency_filters(training: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[LogFrequencyFilter]:
    """Count all n-grams of ``training`` (text) and give their filter in parts of about ``part_bytes`` at most."""
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(8, -(-size // SLICE_BYTES))
    counted = training.select("text").mapInArrow(*_count_grams(slices)).groupBy("slice")
    filters = save(counted.applyInArrow(_slice_filter, "slice long, bits binary"), "filters")
    sizes = {r["slice"]: r.size for r in filters.select("slice", F.octet_length("bits").alias("size")).collect()}
    first = 0
    while first < slices:
        last, total = first + 1, sizes.get(first, 0)
        while last < slices and total + sizes.get(last, 0) <= part_bytes:
            total += sizes.get(last, 0)
            last += 1
        rows = {r["slice"]: bytes(r.bits) for r in filters.where(F.col("slice").between(first, last - 1)).collect()}
        yield LogFrequencyFilter([rows.get(k, bytes(8)) for k in range(first, last)], first, slices)
        first = last


def _looked_up(batch: pa.RecordBatch, part: LogFrequencyFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of bounded size: (first row, tokens, bounds of the texts, levels of each token and of the pair it ends).

    Levels that earlier parts found are in the column ``levels``.
    """
    for chunk in word_chunks(batch.column("text")):
        bounds = chunk.bounds + np.arange(len(chunk.bounds))
        stream = np.insert(chunk.hashes, chunk.bounds[1:], END)
        levels = part.levels(np.concatenate([stream, grams(np.concatenate([[END], stream]), 2)])).reshape(2, -1).T
        earlier = b"".join(x or b"" for x in batch.column("levels").slice(chunk.first, len(bounds) - 1).to_pylist())
        yield chunk.first, stream, bounds, levels | np.frombuffer(earlier, np.uint8).reshape(-1, 2) if earlier else levels


def _probe(model):
    """Add the levels that one part of the filter knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, bounds, levels in _looked_up(batch, model.value):
                rows = batch.slice(first, len(bounds) - 1)
                found = pa.array([levels[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "text", "held_out")), found], names=["doc_id", "text", "held_out", "levels"])

    return run, "doc_id long, text string, held_out boolean, levels binary"


def _score(model, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, smoothing: float):
    """Per text: what the frequent words add to the base score, the words left for the join, and the model's score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stream, bounds, levels in _looked_up(batch, model.value):
                at = np.minimum(np.searchsorted(words, stream), max(0, len(words) - 1))
                frequent = words[at] == stream if len(words) else np.zeros(len(stream), bool)
                logs = np.where(frequent, np.log10(counts[at] + 1), 0) if len(words) else np.zeros(len(stream))
                single, pair = COUNTS[levels].T
                # Every text follows an end token, and ends with one.
                history = np.concatenate([single[-1:], single[:-1]])
                alone = (single + 1) / (total + distinct + 1)
                chance = np.log10((np.minimum(pair, history) + smoothing * alone) / (history + smoothing))
                known, logs, chance = (np.add.reduceat(x, bounds[:-1]) for x in (frequent.astype(np.int64), logs, chance))
                rare = np.concatenate([[0], np.cumsum(~frequent)])[bounds]
                left = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(stream[~frequent].view(np.int64)))
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(bounds)), pa.array(known), pa.array(logs), pa.array(chance), left], names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "left"])

    return run, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, left array<long>"


def score_language(docs: DataFrame, smoothing: float = SMOOTHING, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text) under models of the texts not held out.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end
    token), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single
    words, exact counts, one added to each) and ``score`` (word pairs from the filter,
    smoothed towards single words).

    Exact counts of the ``FREQUENT_WORDS`` commonest words travel to the texts; those of
    all others are joined.  A null or empty text is its end token.  Repeated rows count
    and are scored each; a null doc_id is not held out; extra columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held.alias("held_out"))
    training = docs.where("not held_out").select("text")
    counts = save(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count that at most FREQUENT_WORDS words reach.
    floor, reached = 1_000_001, 0
    for row in counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        reached += row["count"]
        if reached > FREQUENT_WORDS:
            break
        floor = row.n
    table = counts.where(F.col("n") >= floor).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    parts = frequency_filters(training, part_bytes)
    model, texts = spark.sparkContext.broadcast(next(parts)), docs.withColumn("levels", F.lit(None).cast("binary"))
    for part in parts:
        texts = save(texts.mapInArrow(*_probe(model)), "levels")
        model.unpersist()
        model = spark.sparkContext.broadcast(part)
    scored = texts.mapInArrow(*_score(model, words[order], table.column("n").to_numpy()[order], total, distinct, smoothing))
    scored = save(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("left").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    rows = scored.drop("left").join(rare, "row", "left")
    base = F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def run_score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_language(read_table(spark, tables_dir, "documents"))
