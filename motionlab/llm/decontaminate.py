"""Benchmark decontamination: find exact and edited copies of test items in training texts.

All word trigrams of the test items seed the search, however common they are, so an
item that leaked into very many texts is found in each.  Where a text holds at least
two seeds of an item near one diagonal, a Smith-Waterman alignment of words scores
that region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.words import Chunk, grams, word_chunks
from motionlab.session import read_table

SIZE = 3
SIMILARITY = 0.5
# Test words that one pass holds in each task; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
# Places of seeds that are sorted at once.
MOST_VOTES = 2_000_000


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over word hashes: match 1, mismatch and gap -0.5.

    Returns the best score divided by the item's length, and the aligned text
    span as (start, end).
    """
    steps = np.arange(len(text) + 1) * 0.5
    row, origin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, 1.0, -0.5)
        above = row[1:] - 0.5
        new, start = np.zeros(len(row)), np.arange(len(row))
        new[1:] = np.maximum(0, np.maximum(diagonal, above))
        start[1:] = np.where(new[1:] == 0, start[1:], np.where(diagonal >= above, origin[:-1], origin[1:]))
        # Gaps in the item: the best cell to the left, less half a point a step.
        lifted = new + steps
        top = np.maximum.accumulate(lifted)
        at = np.maximum.accumulate(np.where(lifted == top, np.arange(len(row)), 0))
        gapped = top - steps
        start = np.where(gapped > new, start[at], start)
        row, origin = np.maximum(new, gapped), start
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(origin[end]), end)
    return best[0] / len(item), best[1], best[2]


class _Seeds:
    """Every trigram of the items, with all its places in them."""

    def __init__(self, items: list[np.ndarray]):
        runs = [grams(words, SIZE) for words in items]
        self.sizes = np.array([len(words) for words in items])
        self.hashes, at = np.unique(np.concatenate(runs), return_inverse=True)
        order = np.argsort(at, kind="stable")
        self.firsts = np.searchsorted(at[order], np.arange(len(self.hashes) + 1))
        self.items = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.offsets = np.concatenate([np.arange(len(r)) for r in runs])[order]

    def regions(self, chunk: Chunk) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, end word) where at least two seeds of an item, or all it has, lie near a diagonal."""
        runs = grams(chunk.hashes, SIZE)
        at = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
        hits = np.flatnonzero(self.hashes[at] == runs)
        texts = np.searchsorted(chunk.bounds, hits, "right") - 1
        whole = hits + SIZE <= chunk.bounds[texts + 1]
        hits, texts, at = hits[whole], texts[whole], at[hits[whole]]
        votes = np.concatenate([[0], np.cumsum(self.firsts[at + 1] - self.firsts[at])])
        low = 0
        while low < len(hits):
            # As many whole texts as fit, so the votes of each meet; one at least.
            high = int(np.searchsorted(votes, votes[low] + MOST_VOTES, "right")) - 1
            if high < len(hits):
                high = int(np.searchsorted(texts, texts[high]))
            if high <= low:
                high = int(np.searchsorted(texts, texts[low], "right"))
            yield from self._lines(hits[low:high], texts[low:high], at[low:high], chunk.bounds)
            low = high

    def _lines(self, hits: np.ndarray, texts: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        many = self.firsts[at + 1] - self.firsts[at]
        own = np.repeat(self.firsts[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
        text, item = np.repeat(texts, many), self.items[own]
        diagonal = np.repeat(hits - bounds[texts], many) - self.offsets[own]
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal = text[order], item[order], diagonal[order]
        slack = np.maximum(5, self.sizes // 4)
        new = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(diagonal) > slack[item[1:]])
        first = np.flatnonzero(np.concatenate([[True], new]))
        last = np.append(first[1:], len(text)) - 1
        enough = last - first + 1 >= np.clip(self.sizes[item[first]] - SIZE, 1, 2)
        first, last = first[enough], last[enough]
        text, item = text[first], item[first]
        starts = np.maximum(0, diagonal[first] - slack[item])
        ends = np.minimum(bounds[text + 1] - bounds[text], diagonal[last] + self.sizes[item] + slack[item])
        yield from zip(text.tolist(), item.tolist(), starts.tolist(), ends.tolist())


def _matches(items: list[tuple[int, np.ndarray]], seeds: _Seeds, similarity: float):
    def best(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
        # No alignment scores more than the share of the item's words that occur at all.
        return align(item, words) if np.isin(item, words).mean() >= similarity else (-1.0, 0, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, bytes], tuple[float, int, int]] = {}
        for batch in batches:
            ids, found = batch.column("doc_id").to_pylist(), []
            for chunk in word_chunks(batch.column("text")):
                for k, item, start, end in seeds.regions(chunk):
                    words = chunk.hashes[chunk.bounds[k] + start : chunk.bounds[k] + end]
                    key = (item, words.tobytes())
                    if key not in known:
                        if len(known) > 20_000:
                            known.clear()
                        known[key] = best(items[item][1], words)
                    score, a, b = known[key]
                    if score >= similarity:
                        found.append((ids[chunk.first + k], items[item][0], score, start + a, start + b))
            columns = [*zip(*found)] or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return run, "doc_id long, item_id long, score double, first_word long, end_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places in ``docs`` (doc_id, text) that copy an item of ``benchmark`` (item_id, text).

    One row per place: ``doc_id``, ``item_id``, ``score`` (alignment score over the
    item's length, 1 for an exact copy, at least ``similarity``), ``first_word`` and
    ``end_word`` of the copy.  Items of fewer than three words are too short to tell
    a copy and match nothing, as do null and empty texts.  Repeated rows are each
    reported; extra columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", F.octet_length("text").alias("bytes")).where("bytes > 4")
    blocks = max(1, -(-(sized.agg(F.sum("bytes")).first()[0] or 0) // (BLOCK_WORDS * 6)))
    found = []
    for block in range(blocks):
        part = sized.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        items = []
        for chunk in word_chunks(part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())):
            for k, (low, high) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
                if high - low >= SIZE:
                    items.append((part.column("item_id")[chunk.first + k].as_py(), chunk.hashes[low:high].copy()))
        if not items:
            continue
        found.append(docs.mapInArrow(*_matches(items, _Seeds([words for _, words in items]), similarity)))
    if not found:
        return docs.limit(0).selectExpr("doc_id", "doc_id item_id", "0D score", "0L first_word", "0L end_word")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of benchmark items in all documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
