"""Property tests: record text round trip, pairing invariance and complete-window counts.

All generated rows are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionlab.operators import activities, records, series
from tests.compare import norm

READINGS = "subject_id int, sensor string, device string, activity_code string, timestamp bigint, x float, y float, z float"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32)
odd_float = st.one_of(finite, st.just(float("nan")), st.just(float("inf")), st.just(float("-inf")), st.just(-0.0))
reading = st.tuples(st.sampled_from([1600, 1601, 17]), st.sampled_from(["accel", "gyro"]),
                    st.sampled_from(["phone", "watch"]), st.sampled_from(["A", "B", "", " C"]),
                    st.integers(min_value=0, max_value=40), odd_float, odd_float, odd_float)


def as_text(v: float) -> str:
    if math.isnan(v):
        return "nan"
    if math.isinf(v):
        return "inf" if v > 0 else "-inf"
    return repr(v)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=30))
def test_records_written_as_text_load_back_unchanged(spark, rows):
    recs = [(f"{device}/{sensor}/data_{subject}_{sensor}_{device}.txt",
             f"{subject},{code},{ts},{as_text(x)},{as_text(y)},{as_text(z)}")
            for subject, sensor, device, code, ts, x, y, z in rows]
    df = spark.createDataFrame(recs, "file_path string, record string")
    got = Counter(tuple(norm(v) for v in r) for r in records.validate_records(df).collect())
    exp = Counter(tuple(norm(float(v)) if isinstance(v, float) else v for v in row) for row in rows)
    assert got == exp


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_pairing_ignores_row_order_and_partitioning(spark, rows, parts):
    dim = spark.createDataFrame([("A", "Walking"), ("B", "eating"), ("", "Empty"), (" C", None)],
                                "code string, activity string")
    df = spark.createDataFrame(rows, READINGS)
    a = Counter(tuple(norm(v) for v in r) for r in series.pair_sensors(activities.join_activities(df, dim)).collect())
    shuffled = df.orderBy(F.rand(parts)).repartition(parts)
    b = Counter(tuple(norm(v) for v in r)
                for r in series.pair_sensors(activities.join_activities(shuffled, dim)).collect())
    assert a == b


score = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])


@SETTINGS
@given(st.lists(st.tuples(score, st.integers(min_value=0, max_value=1)), min_size=2, max_size=40))
def test_auc_and_best_threshold_match_brute_force(spark, pairs):
    from motionlab.operators import metrics
    rows = [(i, "m", p, y) for i, (p, y) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "example_id long, model string, probability double, label int")
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    auc = metrics.roc_auc(df).collect()[0].auc
    if pos and neg:
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert auc == pytest.approx(wins / (len(pos) * len(neg)))
    else:
        assert auc is None
    best = None
    for t in sorted({p for p, _ in pairs}):
        tp = sum(1 for p, y in pairs if p >= t and y == 1)
        fp = sum(1 for p, y in pairs if p >= t and y == 0)
        fn = sum(1 for p, y in pairs if p < t and y == 1)
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else -1.0
        if best is None or (f1, t) >= best:
            best = (f1, t)
    got = metrics.confusion_matrix(df).collect()[0]
    assert got.threshold == best[1]
