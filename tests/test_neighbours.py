"""Look-ahead and look-back samples when series span many slices of time, against a brute-force list walk.

Rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from motionlab.operators import series

PAIRED = ("subject_id int, timestamp bigint, device string, eating int, activity_code string, "
          "accel_x float, accel_y float, accel_z float, gyro_x float, gyro_y float, gyro_z float")


def brute(rows, offsets):
    by_series = {}
    for r in rows:
        by_series.setdefault((r[0], r[4], r[2]), []).append(r)
    out = {}
    for key, rs in by_series.items():
        rs.sort(key=lambda r: (r[1], r[3], *r[5:]))
        for i, r in enumerate(rs):
            vals = []
            for k in offsets:
                j = i + k
                vals.append(tuple(rs[j][5:]) if 0 <= j < len(rs) else (None,) * 6)
            out[(key, r[1])] = vals
    return out


@pytest.mark.parametrize("partitions", [3, 16, 64])
def test_neighbours_across_partitions(spark, partitions):
    rnd = random.Random(partitions)
    rows = []
    # One long series (a hot subject), a few short ones, and gaps in the ticks.
    for t in range(400):
        rows.append((1600, 2_000_000_000 * t + rnd.randint(0, 5), "phone", 1, "A",
                     *[float(rnd.randint(-50, 50)) for _ in range(6)]))
    for s in range(1601, 1611):
        for t in range(rnd.randint(1, 9)):
            rows.append((s, 7 * t, "watch", 0, "B", *[float(rnd.randint(-50, 50)) for _ in range(6)]))
    df = spark.createDataFrame(rows, PAIRED)
    offsets = [-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # The long series spans many time slices of 32 samples; each short one lies in one slice.
        got = series.neighbour_channels(df, offsets).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    expected = brute(rows, offsets)
    assert len(got) == len(rows)
    for r in got:
        key = ((r.subject_id, r.activity_code, r.device), r.timestamp)
        vals = []
        for k in offsets:
            prefix = f"lead_{k}" if k > 0 else f"lag_{-k}"
            vals.append(tuple(r[f"{prefix}_{c}"] for c in series.CHANNELS))
        assert vals == expected[key], key
