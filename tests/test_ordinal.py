"""Distributed running sums and positions against a brute-force walk, with a hot group.

Rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from motionlab.operators import ordinal


@pytest.fixture()
def many_partitions(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


def make_rows(seed: int):
    rnd = random.Random(seed)
    rows = [("hot", None if i % 50 == 0 else "a", rnd.randint(0, 10_000), rnd.randint(1, 4)) for i in range(3000)]
    rows += [(f"g{g}", "b", rnd.randint(0, 100), rnd.randint(1, 4)) for g in range(200) for _ in range(rnd.randint(1, 6))]
    return rows


@pytest.mark.parametrize("many_partitions", [3, 16, 64], indirect=True)
def test_prefix_sums_match_brute_force(spark, many_partitions):
    rows = make_rows(many_partitions)
    df = spark.createDataFrame(rows, "g string, h string, v int, w long")
    # Make (g, h, v) unique so "before" is well defined without tie numbering.
    df = df.groupBy("g", "h", "v").agg(F.sum("w").alias("w"))
    data = [(r.g, r.h, r.v, r.w) for r in df.collect()]
    got = {(r.g, r.h, r.v): (r.w_before, r.w_total)
           for r in ordinal.prefix_sums(df, ["g", "h"], ["v"], {"w": "w"}, ordinal.value_slice("v")).collect()}
    for g, h, v, _ in data:
        same = [(v2, w2) for g2, h2, v2, w2 in data if g2 == g and h2 == h]
        assert got[(g, h, v)] == (sum(w2 for v2, w2 in same if v2 < v), sum(w2 for _, w2 in same))


@pytest.mark.parametrize("many_partitions", [3, 64], indirect=True)
def test_positions_are_a_permutation_in_order(spark, many_partitions):
    rows = make_rows(many_partitions + 1)
    df = spark.createDataFrame(rows, "g string, h string, v int, w long")
    out = ordinal.with_positions(df, [F.col("v").desc(), F.col("g"), F.col("w")], -ordinal.value_slice("v")).collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r.position)
    keys = [(-r.v, r.g, r.w) for r in ordered]
    assert keys == sorted(keys)


@pytest.mark.parametrize("many_partitions", [16], indirect=True)
def test_group_ranks_restart_per_group(spark, many_partitions):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, "g string, h string, v int, w long").dropDuplicates(["g", "h", "v"])
    out = ordinal.with_group_ranks(df, ["g", "h"], ["v"], ordinal.value_slice("v")).collect()
    by_group = {}
    for r in out:
        by_group.setdefault((r.g, r.h), []).append(r)
    for rs in by_group.values():
        rs.sort(key=lambda r: r.v)
        assert [r["rank"] for r in rs] == list(range(len(rs)))
        assert all(r.rank_count == len(rs) for r in rs)


def test_value_slices_never_fall(spark):
    values = sorted([0.0, -0.0, 1e-9, -1e-9, 1e-300, 1e300, -1e300, float("inf"), float("-inf"), 2.0**53]
                    + [random.Random(k).uniform(-1, 1) * 10 ** (k % 12 - 4) for k in range(2000)])
    df = spark.createDataFrame([(None,)] + [(v,) for v in values] + [(float("nan"),)], "v double")
    slices = [r[0] for r in df.coalesce(1).select(ordinal.value_slice("v")).collect()]
    assert slices == sorted(slices) and len(set(slices)) > 1000
