"""Token ids of whole texts with a fixed public vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

from motionlab.llm.words import run_hashes

END_ID = 2
TEXT_END = b"\0"
CHUNK_CHARS = 1_000_000
CACHED_WORDS = 1_000_000

# Texts of these characters only need no Unicode composition and have plain lower-case forms.
PLAIN = "".join(re.findall(r"[\t\n\r -~¡-¬®-±´-¸º»¿-ÿ]", "".join(map(chr, range(256))))).encode("latin-1")
LOWER = bytes(ord(chr(c).lower()) for c in range(256))
# A word is a run of letters, a run of punctuation, or one digit; the end of a text counts as a word, too.
SPACE, LETTER, PUNCTUATION, DIGIT, END = range(5)
KINDS = np.array([END if not c else LETTER if re.match(r"[^\W\d_]", chr(c)) else DIGIT if re.match(r"\d", chr(c)) else SPACE if re.match(r"\s", chr(c)) else PUNCTUATION for c in range(256)], np.uint8)


def vocabulary(path: str | None = None) -> str:
    """The tokenizer's JSON; ``path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def largest_id(vocabulary_json: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(vocabulary_json).get_vocab().values())


def _plain(text: str) -> bytes | None:
    """The lower-case text in Latin-1, or None if it takes the whole tokenizer: for other characters or a special token's spelling."""
    try:
        data = text.encode("latin-1")
    except UnicodeEncodeError:
        return None
    return None if data.translate(None, PLAIN) or b"<|" in data else data.translate(LOWER)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of lower-case texts start and end; every text ends with ``TEXT_END``."""
    kind = KINDS[data]
    opens = kind != SPACE
    opens[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] >= DIGIT)
    # An apostrophe that opens a word takes one of these endings with it: s t m d re ve ll.
    marks = np.flatnonzero((data == ord("'")) & opens)
    first, second = data[marks + 1], data[np.minimum(marks + 2, len(data) - 1)]
    two = np.isin(first.astype(np.uint16) * 256 + second, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")])
    ending = two | np.isin(first, list(b"stmd"))
    marks, after = marks[ending], (marks + 2 + two)[ending]
    opens[marks + 1] = False
    opens[after] |= kind[after] == LETTER
    closes = kind != SPACE
    closes[:-1] &= opens[1:] | (kind[1:] == SPACE)
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


class _KnownWords:
    """Ids of the words met so far, which are told apart by 64-bit hashes."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        # The model takes characters that stand for UTF-8 bytes.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in PLAIN}
        self.model = tokenizer.model
        self.clear()

    def clear(self) -> None:
        # Words are numbered as they come; ``hashes`` are sorted, and ``numbers`` are their words.
        self.hashes = run_hashes(np.zeros(1, np.uint8), np.array([0]), np.array([1]))
        self.numbers, self.starts, self.counts, self.ids = np.array([0]), np.array([0]), np.array([1]), np.array([END_ID], "<u4")

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers, and which of them are not known."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.numbers[at], np.flatnonzero(self.hashes[at] != hashes)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = [[token.id for token in self.model.tokenize(w.translate(self.spelling))] for w in words]
        counts = np.array([len(x) for x in new])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.numbers = np.concatenate([self.numbers, len(self.counts) + np.arange(len(new))])[order]
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), "<u4")])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each lower-case text, followed by ``END_ID``."""
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        raw = TEXT_END.join([*texts, b""])
        data = np.frombuffer(raw, np.uint8)
        starts, ends = _words(data)
        hashes = run_hashes(data, starts, ends)
        words, missing = self._find(hashes)
        if len(missing):
            fresh, first = np.unique(hashes[missing], return_index=True)
            self._learn(fresh, [raw[starts[k] : ends[k]].decode("latin-1") for k in missing[first]])
            words[missing] = self._find(hashes[missing])[0]
        counts = self.counts[words]
        until = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[words] - until + counts, counts) + np.arange(until[-1])]
        return np.split(ids, until[data[starts] == 0][:-1])


def encoder(vocabulary_json: str) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """A function that gives each text's ids followed by ``END_ID``.

    The vocabulary encodes each word on its own, so every word is encoded once and
    remembered, and texts are looked up in arrays of about ``CHUNK_CHARS`` characters.
    Texts with other than Latin-1 characters or with a special token's spelling go
    through the tokenizer as a whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary_json)
    known = _KnownWords(tokenizer)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        low = 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and size < CHUNK_CHARS:
                size += len(texts[high])
                high += 1
            part = [_plain(t) for t in texts[low:high]]
            plain = [p for p in part if p is not None]
            found = iter(known.encode(plain) if plain else ())
            for text, own in zip(texts[low:high], part):
                yield np.array([*tokenizer.encode(text, add_special_tokens=False).ids, END_ID], "<u4") if own is None else next(found)
            low = high

    return encode
