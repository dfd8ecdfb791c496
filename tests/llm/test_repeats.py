"""Repeated stretches against naming every string of the corpus."""

import hashlib
import random
from collections import Counter

import pytest

from motionlab.llm.repeats import cut_repeats


def plainly(texts, length):
    """Kept bytes and number of removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), len([r for r in bytes(gone).split(b"\0") if r])))
    return out


@pytest.mark.parametrize("length", [256, 400])
def test_equals_naming_every_string(spark, length):
    """Made-up texts: copies, shared passages around the least length, edits, runs of one letter, odd rows."""
    draw = random.Random(length)
    letters = "abcdefghij  klmäé"

    def fresh(n):
        return "".join(draw.choices(letters, k=n))

    passages = [fresh(n) for n in (150, length - 1, length, length + 3, 450, 700, 1500)]
    texts = []
    for k in range(60):
        texts.append(fresh(draw.randrange(600)) + draw.choice(passages) + fresh(draw.randrange(600)) + draw.choice(passages)[draw.randrange(100) :])
    for text in texts[:12]:
        at = draw.randrange(len(text))
        texts += [text, text[:at] + "#" + text[at + 1 :], text[at:]]
    texts += [None, "", "short", "=" * (length + 1), "=" * 1500, "-" * length, "ab" * 500, "xyz" * 90 + fresh(300) + "xyz" * 200, fresh(length), texts[5]]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    got = sorted((r.doc_id, hashlib.sha256(r.kept).hexdigest(), len(r.spans)) for r in cut_repeats(docs, length).collect())
    wanted = plainly([t for _, t, _ in rows], length)
    assert got == sorted((i, hashlib.sha256(kept).hexdigest(), runs) for (i, _, _), (kept, runs) in zip(rows, wanted))
    assert cut_repeats(docs.limit(0), length).count() == 0
