"""Approximate percentiles against brute-force ranks, and the two example splits."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from motionlab.operators import activities, profile
from motionlab.operators.series import paired_from_tables
from motionlab.session import read_table


def test_approx_percentiles_within_rank_bound(spark, tables):
    joined = activities.join_activities(read_table(spark, tables, "sensor_readings"),
                                        read_table(spark, tables, "activity_codes"))
    approx = {(r.activity, r.device, r.sensor): r for r in profile.approx_axis_percentiles(joined).collect()}
    values = defaultdict(lambda: {"x": [], "y": [], "z": []})
    for r in joined.select("activity", "device", "sensor", "x", "y", "z").collect():
        for a in "xyz":
            values[(r.activity, r.device, r.sensor)][a].append(r[a])
    assert set(approx) == set(values)
    for key, axes in values.items():
        for a, vals in axes.items():
            arr = np.array(vals, dtype=np.float64)
            n = len(arr)
            for p, suffix in profile.PERCENTILES:
                v = approx[key][f"{a}_{suffix}"]
                if math.isnan(v):
                    lt, le = int(np.sum(~np.isnan(arr))), n
                else:
                    lt, le = int(np.sum(arr < v)), int(np.sum(arr <= v))
                target = math.ceil(p * n)
                nearest = min(max(target, lt + 1), le)
                assert le > lt and abs(nearest - target) <= 0.001 * n + 1e-9, (key, a, p, v, lt, le, target)
