"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes that are no ASCII white space (``[^\\x20\\x09-\\x0D]+``);
ASCII capitals count as small letters.  Every word becomes a 64-bit hash that is
the same in every task and run, so words, shingles and n-grams of different
partitions can be joined and counted without shipping strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_TABLE[0x41:0x5B] = _TABLE[0x61:0x7B]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Chunk(NamedTuple):
    """Words of consecutive texts: text ``first + i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_chunks(column: pa.Array) -> Iterator[Chunk]:
    """Hash all words of a string column, about ``CHUNK_BYTES`` of text at a time (whole texts only)."""
    data, offsets = text_bytes(column)
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part, cuts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield Chunk(first, *_words(part, cuts), part)
        first = last


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(cuts), np.int64), none, none
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = cuts[(cuts > 0) & (cuts < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return run_hashes(data, starts, ends), np.searchsorted(starts, cuts), starts, ends


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``data[start:end]`` of bytes."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLE[data] * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of single words, as ``word_chunks`` gives them."""
    return np.concatenate([c.hashes for c in word_chunks(pa.array(words, pa.string()))] or [np.zeros(0, np.uint64)])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the caller drops runs that cross texts."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + count]
    return mix(out)


def shingle_sets(chunk: Chunk, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    runs = grams(chunk.hashes, size)
    for low, high in zip(chunk.bounds[:-1], chunk.bounds[1:]):
        if high - low >= size:
            yield np.unique(runs[low : high - size + 1])
        else:
            yield grams(chunk.hashes[low:high], int(high - low)) if high > low else runs[:0]
