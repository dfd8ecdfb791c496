"""Language-model scores against plain counting on small made-up texts."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from motionlab.llm.language_model import COUNTS, LEVELS, SMOOTHING, score_language


def test_scores_equal_plain_counting(spark):
    own = random.Random(2)
    words = [f"w{int(own.paretovariate(0.6))}" for _ in range(3000)]
    texts = [None, "", " \n", "One one", "one\tONE", *(" ".join(own.choices(words, k=own.randint(1, 80))) for _ in range(150))]
    rows = [*enumerate(texts), (3, "One one"), (None, "no id")]
    tokens = lambda t: [*(t or "").lower().split(), "</end>"]
    held = lambda i: i is not None and crc32(str(i).encode()) % 7 == 2
    training = [tokens(t) for i, t in rows if not held(i)]
    single = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["</end>", *t], t))
    total, distinct = sum(single.values()), len(single)
    read = lambda n: COUNTS[np.searchsorted(LEVELS, n, "right")]

    def expected(text):
        base = score = 0.0
        for before, word in zip(["</end>", *tokens(text)], tokens(text)):
            base += math.log10((single[word] + 1) / (total + distinct + 1))
            alone = (read(single[word]) + 1) / (total + distinct + 1)
            score += math.log10((min(read(pairs[before, word]), read(single[before])) + SMOOTHING * alone) / (read(single[before]) + SMOOTHING))
        return base, score

    table = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda r: (r.doc_id is None, r.doc_id, r.n_tokens)
    whole, parts = (sorted(score_language(table, part_bytes=size).collect(), key=key) for size in (10**8, 500))
    assert len(whole) == len(rows)
    by_id = {}
    for i, t in rows:
        by_id[i] = t
    off = 0
    for row, same in zip(whole, parts):
        base, score = expected(by_id[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held(row.doc_id), len(tokens(by_id[row.doc_id])), total)
        assert row.n_known == sum(single[w] > 0 for w in tokens(by_id[row.doc_id]))
        assert row.base_score == pytest.approx(base) and same.score == pytest.approx(row.score)
        # A filter may take an unseen pair for a seen one, which can only raise a count.
        off += abs(row.score - score) > 0.01 * abs(score)
    assert off <= len(rows) / 10
