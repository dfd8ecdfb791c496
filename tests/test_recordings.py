"""Recordings across slices of time, tolerant pairing, and trained models on unseen recordings.

All readings here are made up for the test.
"""

from __future__ import annotations

import math
import random

from motionlab.operators import comparison, grid, quality

SECOND = 1_000_000_000
READINGS = "subject_id int, sensor string, device string, activity_code string, timestamp long, x float, y float, z float"


def most_pairs(a: list[int], b: list[int], k: int) -> int:
    """Size of a largest one-to-one matching, by augmenting paths."""
    taken: dict[int, int] = {}

    def place(t: int, seen: set[int]) -> bool:
        for u in b:
            if abs(t - u) <= k and u not in seen:
                seen.add(u)
                if u not in taken or place(taken[u], seen):
                    taken[u] = t
                    return True
        return False

    return sum(place(t, set()) for t in a)


def test_tolerant_pairing_finds_the_most_pairs(spark):
    draw = random.Random(6)
    series = {("A", "phone"): ([20, 26], [24, 31]), ("B", "phone"): ([1], []), ("C", "watch"): ([5, 9], [5, 9])}
    for n in range(40):
        series[f"r{n}", "phone"] = tuple(draw.sample(range(60), draw.randint(0, 12)) for _ in range(2))
    # A stretch over several slices of time whose ticks all lie within the largest tolerance of the next.
    far = quality.TOLERANCES[-1]
    series["long", "phone"] = ([2 * k * far for k in range(4000)], [(2 * k + 1) * far for k in range(4000)])
    rows = [(1, s, device, code, t, 0.0, 0.0, 0.0) for (code, device), ticks in series.items() for s, own in zip(("accel", "gyro"), ticks) for t in own]
    tolerances = [1, 5, far]
    got = {(r.activity_code, r.device, r.tolerance): (r.paired, r.extra_paired)
           for r in quality.pairing_tolerance(spark.createDataFrame(rows + rows[:3], READINGS), tolerances).collect()}
    assert got["A", "phone", 5] == (0, 2)
    assert got["long", "phone", far] == (0, 4000) and got["long", "phone", 5] == (0, 0)
    for (code, device), (a, b) in series.items():
        if (a or b) and code != "long":
            both = set(a) & set(b)
            for k in tolerances:
                assert got[code, device, k] == (len(both), most_pairs(sorted(set(a) - both), sorted(set(b) - both), k)), (code, k)


def test_sessions_reach_over_slices(spark):
    """One session of five minutes, a break of just over a second, one of exactly a second, and a null name."""
    ticks = [k * SECOND for k in range(300)]
    ticks += [ticks[-1] + SECOND + 1 + k * SECOND // 2 for k in range(5)]
    ticks += [ticks[-1] + 500 * SECOND]
    rows = [(name, t) for name in ("a", None) for t in ticks + ticks[:1]]
    df = spark.createDataFrame(rows, "name string, timestamp long")
    got = sorted(((r.name or "", r.timestamp, r.first_tick) for r in quality.with_session_start(df, ["name"]).collect()))
    starts = [0, ticks[300], ticks[305]]
    assert got == sorted((name or "", t, max(s for s in starts if s <= t)) for name, t in rows)


def test_grid_does_not_depend_on_blocks(spark):
    """A series over many blocks, with gaps around the largest bridged one."""
    draw = random.Random(8)
    values = {}
    for sensor in ("accel", "gyro"):
        t, own = draw.randint(0, 10**7), {}
        while t < 400 * SECOND:
            own[t] = draw.uniform(-9, 9)
            t += draw.choice([50_000_000, 49_999_999, SECOND, SECOND, SECOND + 1, 7, 3 * SECOND])
        values[sensor] = own
    rows = [(1, s, "phone", "H", t, v, -v, 0.5) for s, own in values.items() for t, v in own.items()]
    codes = spark.createDataFrame([("H", "Eating soup"), ("H", None), ("I", "Walking")], "code string, activity string")
    got = {r.timestamp: (r.accel_x, r.gyro_x) for r in grid.align_to_grid(spark.createDataFrame(rows, READINGS).repartition(7), codes).collect()}

    def at(own: dict[int, float], t: int) -> float | None:
        p, q = max((k for k in own if k <= t), default=None), min((k for k in own if k >= t), default=None)
        if p is None or q is None or q - p > SECOND:
            return None
        return own[p] if p == q else own[p] + (t - p) / (q - p) * (own[q] - own[p])

    wanted = {t: (at(values["accel"], t), at(values["gyro"], t)) for t in range(0, 400 * SECOND, grid.GRID_STEP)}
    wanted = {t: v for t, v in wanted.items() if None not in v}
    assert got.keys() == wanted.keys() and len(got) > 500
    assert all(math.isclose(a, b, abs_tol=1e-5) for t in got for a, b in zip(got[t], wanted[t]))


def made_up_windows(spark, subjects=6):
    """Windows of three activities that differ in level and range."""
    draw = random.Random(9)
    rows = []
    for s in range(subjects):
        for code, level, spread in (("eat", 3.0, 0.1), ("run", -1.0, 4.0), ("sit", 0.0, 0.05)):
            for t in range(40):
                rows.append((s, code, "phone", t, int(code == "eat"), [level + draw.uniform(-spread, spread) for _ in range(36)]))
    rows[0][5][3] = math.inf
    return spark.createDataFrame(rows, "subject_id int, activity_code string, device string, timestamp long, eating int, features array<double>")


def test_drift_of_equal_and_separate_readings(spark):
    def readings(values):
        return spark.createDataFrame([(1, "accel", "phone", "A", k, v, 0.0, v) for k, v in enumerate(values)], READINGS)

    old = readings([1.0, 2.0, math.nan, -0.0])
    assert {r.distance for r in comparison.drift_report(old, old.union(old)).collect()} == {0.0}
    apart = {r.axis: r.distance for r in comparison.drift_report(old.where("x <= 2"), readings([3.0, math.inf])).collect()}
    assert apart == {"x": 1.0, "y": 0.0, "z": 1.0}
    assert {r.distance for r in comparison.drift_report(readings([0.0]), readings([-0.0])).collect()} == {0.0}
    assert {r.distance for r in comparison.drift_report(old, old.limit(0)).collect()} == {None}
