"""Pack token streams into training sequences.

Both packers work on blocks: consecutive documents of one partition, up to a
number of tokens that fits one task's memory.  A block is packed on its own, so
nothing is gathered from all documents and a lost task redoes only its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.tokens import encoder, largest_id, vocabulary
from motionlab.session import read_table

WINDOW = 4096
BLOCK_TOKENS = 8_000_000
# Classes of lengths within a window.
CLASSES = 64
# (document in the block, start in the document, length, sequence, offset in the sequence)
Piece = tuple[int, int, int, int, int]


def nonnegative_weights(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Least squares a x = b with x >= 0, by accelerated projected gradient steps."""
    gram, aim = a.T @ a, a.T @ b
    step = 1 / max(np.abs(gram).sum(1).max(), 1e-12)
    x = y = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (gram @ y - aim))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (last - 1) / t * (new - x)
    return x


def _combinations(classes: np.ndarray, full: int) -> list[dict[int, int]]:
    """How often to take one or two of the length ``classes`` so that they fill ``full`` exactly."""
    found = [{int(a): full // int(a)} for a in classes if full % a == 0]
    for k, a in enumerate(classes):
        for times in range(1, full // a + 1):
            rest = full - times * a
            others = classes[k + 1 :]
            found += [{int(a): times, int(b): int(rest // b)} for b in others[(others <= rest) & (rest % others == 0)] if rest]
    return found


def _repeats(counts: np.ndarray, combinations: list[dict[int, int]]) -> np.ndarray:
    """How often to use each combination, by least squares on the histogram of length classes, rounded down."""
    matrix = np.zeros((len(counts), len(combinations)))
    for k, combination in enumerate(combinations):
        matrix[list(combination), k] = list(combination.values())
    # Classes count by the room they take, so that the many short ones do not decide alone.
    scale = np.arange(len(counts))
    weights = nonnegative_weights(matrix * scale[:, None], counts * scale)
    return np.floor(weights + 1e-6).astype(int)


def pack_by_combinations(lengths: list[int], window: int = WINDOW) -> list[Piece]:
    """Place all tokens of documents of the given lengths; each token lies in exactly one piece.

    Whole windows of long documents come first.  The remainders fall into classes of
    similar length.  Shallow combinations of classes that fill a window are enumerated,
    non-negative least squares on the histogram of classes says how often to repeat
    each, and the rounded-down counts are laid out without a cut.  What is left is
    packed greedily, longest first: it fills the gaps that lengths below their class's
    bound leave, then windows of its own, cut where a window is full.  The last tokens
    form sequences of power-of-two lengths, so that no sequence needs padding.
    """
    pieces: list[Piece] = []
    step = max(1, window // CLASSES)
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in range(window // step + 2)]
    sequence = 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if length % window:
            waiting[-(-(length % window) // step)].append((length % window, doc, length - length % window))
    for group in waiting:
        group.sort()
    counts = np.array([len(group) for group in waiting])
    left = sum(length for group in waiting for length, *_ in group)
    gaps: list[tuple[int, int, int]] = []
    missing = 0
    combinations = _combinations(np.flatnonzero(counts), window // step)
    repeats = _repeats(counts, combinations) if combinations else []
    for k in np.argsort(-np.asarray(repeats), kind="stable"):
        for _ in range(repeats[k]):
            if any(len(waiting[c]) < n for c, n in combinations[k].items()):
                break
            chosen = [waiting[c][-1 - i] for c, n in combinations[k].items() for i in range(n)]
            used = sum(length for length, *_ in chosen)
            if missing + window - used > left - used:
                break  # nothing would be left to fill the gap
            offset = 0
            for length, doc, start in chosen:
                pieces.append((doc, start, length, sequence, offset))
                offset += length
            for c, n in combinations[k].items():
                del waiting[c][-n:]
            if used < window:
                gaps.append((window - used, used, sequence))
            missing, left, sequence = missing + window - used, left - used, sequence + 1
    gaps.reverse()
    room, offset, at = 0, 0, sequence
    for length, doc, start in (x for group in reversed(waiting) for x in reversed(group)):
        while length:
            if not room and gaps:
                room, offset, at = gaps.pop()
            elif not room:
                room, offset, at = window if left >= window else 1 << (left.bit_length() - 1), 0, sequence
                sequence += 1
            take = min(room, length)
            pieces.append((doc, start, take, at, offset))
            start, length, offset, room, left = start + take, length - take, offset + take, room - take, left - take
    return pieces


class _Rooms:
    """Open sequences by free room, in a segment tree that finds the smallest room >= a length."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.used = np.zeros(2 * self.size, bool).tolist()
        self.open: dict[int, list[int]] = {}

    def _set(self, room: int, value: bool) -> None:
        at = room + self.size
        self.used[at] = value
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def add(self, room: int, sequence: int) -> None:
        group = self.open.setdefault(room, [])
        group.append(sequence)
        if len(group) == 1:
            self._set(room, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the fullest sequence with room for ``length``."""
        at = length + self.size
        while not self.used[at]:
            while at & 1:  # a right child: nothing larger below its parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._set(room, False)
        return room, sequence


def pack_best_fit(lengths: list[int], window: int = WINDOW) -> list[Piece]:
    """Best-fit-decreasing: each piece, longest first, goes to the sequence with the least room that holds it.

    Documents longer than a window are split into whole windows and a remainder.
    """
    items = [(min(window, length - start), doc, start) for doc, length in enumerate(lengths) for start in range(0, length, window)]
    rooms, pieces, sequences = _Rooms(window), [], 0
    for length, doc, start in sorted(items, key=lambda x: (-x[0], x[1], x[2])):
        room, sequence = rooms.take(length) or (window, sequences)
        sequences += sequence == sequences
        pieces.append((doc, start, length, sequence, window - room))
        if room > length:
            rooms.add(room - length, sequence)
    return pieces


def _blocks(vocabulary_json: str, emit: Callable) -> Callable:
    """Tokenize the texts of a partition and hand blocks of (doc_ids, token arrays, first sequence id) to ``emit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary_json)
        ids, tokens, size, first = [], [], 0, None
        for batch in batches:
            if first is None and batch.num_rows:
                first = batch.column("part")[0].as_py() << 40
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()])):
                ids.append(doc_id)
                tokens.append(own)
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    first = yield from emit(ids, tokens, first)
                    ids, tokens, size = [], [], 0
        if ids:
            yield from emit(ids, tokens, first)

    return run


def _sources(docs: DataFrame) -> DataFrame:
    return docs.select(F.spark_partition_id().cast("long").alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all texts by length combinations; one row per piece.

    ``doc_id``; ``start``, ``length`` and ``ids_crc32`` (little-endian unsigned 32-bit ids) of the piece;
    ``doc_tokens`` of its document; ``sequence_id`` and ``offset``; and the piece's
    ``token_ids``.  Every document ends with one end token, so a null or empty text
    is one token.  Repeated rows are packed as often as they occur.  Extra columns
    are ignored; an empty table gives an empty result.
    """

    def emit(ids: list, tokens: list, first: int) -> Iterator[pa.RecordBatch]:
        pieces = pack_by_combinations([len(t) for t in tokens])
        for low in range(0, len(pieces), 10_000):
            part = pieces[low : low + 10_000]
            data = [tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in part]
            columns = {"doc_id": [ids[p[0]] for p in part], "start": [p[1] for p in part], "length": [p[2] for p in part], "ids_crc32": [crc32(x) for x in data], "doc_tokens": [len(tokens[p[0]]) for p in part], "sequence_id": [first + p[3] for p in part], "offset": [p[4] for p in part]}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()} | {"token_ids": pa.array(data, pa.binary())})
        return first + max(p[3] for p in pieces) + 1

    return _sources(docs).mapInArrow(_blocks(vocabulary(tokenizer), emit), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def packed_matrices(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all texts by best fit; one row per sequence, ready to be written as binary training input.

    ``sequence_id``; ``token_ids`` (``window`` little-endian 16-bit ids, 0 after the last
    token); ``n_tokens``; ``segments``, the cumulative segment lengths from 0;
    ``position_ids`` (16-bit, from 0 again at every segment); and for each segment
    ``doc_ids`` and ``doc_starts``, its first token's place in the document, by which
    split documents are put together again.  Nulls, repeats and empty tables behave
    as in ``packed_pieces``.  A vocabulary whose ids do not fit 16 bits is refused.
    """
    vocabulary_json = vocabulary(tokenizer)
    if largest_id(vocabulary_json) >= 1 << 16:
        raise ValueError("token ids of this vocabulary do not fit 16 bits")

    def emit(ids: list, tokens: list, first: int) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list[Piece]] = {}
        for piece in pack_best_fit([len(t) for t in tokens], window):
            rows.setdefault(piece[3], []).append(piece)
        numbers = list(rows)
        for low in range(0, len(numbers), 1000):
            out = {k: [] for k in ("sequence_id", "token_ids", "n_tokens", "segments", "position_ids", "doc_ids", "doc_starts")}
            for number in numbers[low : low + 1000]:
                matrix, positions = np.zeros(window, "<u2"), np.zeros(window, "<u2")
                for doc, start, length, _, offset in rows[number]:
                    matrix[offset : offset + length] = tokens[doc][start : start + length]
                    positions[offset : offset + length] = np.arange(length)
                cuts = [0, *(p[4] + p[2] for p in rows[number])]
                for k, v in zip(out, (first + number, matrix.tobytes(), cuts[-1], cuts, positions.tobytes(), [ids[p[0]] for p in rows[number]], [p[1] for p in rows[number]])):
                    out[k].append(v)
            kinds = (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(out.values(), kinds)], names=list(out))
        return first + len(rows)

    return _sources(docs).mapInArrow(_blocks(vocabulary_json, emit), "sequence_id long, token_ids binary, n_tokens int, segments array<int>, position_ids binary, doc_ids array<long>, doc_starts array<long>")


def write_matrices(docs: DataFrame, path: str, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Write the rows of ``packed_matrices`` as Parquet files to the new folder ``path``, each task its own, and return them."""
    packed_matrices(docs, tokenizer, window).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def run_packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the documents lies in the packed sequences."""
    return packed_pieces(read_table(spark, tables_dir, "documents")).drop("token_ids")


def run_packed_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed token-id matrices."""
    return packed_matrices(read_table(spark, tables_dir, "documents"))
