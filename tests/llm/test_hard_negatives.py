"""Hard negatives against a plain search over all rows."""

import math

import numpy as np
import pytest

from motionlab.llm import hard_negatives as module
from motionlab.llm.hard_negatives import hard_negatives


def plainly(rows, every):
    units = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for anchor, (label, vector) in units.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in units.items() if i != anchor)
        for top, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [(s, i) for s, i, other in ranked if other != label and 80 * -top <= 100 * -s <= 100 * -top]
            out |= {(anchor, positive, k, i, -top, -s) for k, (s, i) in enumerate(fitting[:5], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 2e5])
def test_equals_plain_search(spark, monkeypatch, size):
    """Made-up vectors: close ones of several labels, equal ones, a lone label, unusable rows and a repeated row."""
    monkeypatch.setattr(module, "SHARD_ROWS", 70)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 8)
    draw = np.random.default_rng(5)
    rows = []
    for k in range(300):
        vector = draw.choice([0, 0.25, 0.5], 6) if k % 2 else draw.normal(0, 0.4, 6) + 0.3
        rows.append((k, int(draw.integers(0, 3)) if k != 70 else 9, [float(x) * size for x in vector]))
    unusable = [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (430, 1, [math.nan] * 6), (440, 1, [math.inf] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows + unusable + rows[10:11]], "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives(table, every=10).collect()
    assert len(got) == len(set(got)) > 0
    assert {tuple(r) for r in got} == plainly(rows, 10)
    assert hard_negatives(table.limit(0)).count() == 0
