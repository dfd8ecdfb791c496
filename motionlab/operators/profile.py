"""Per-axis distribution profile of readings.

``axis_profile`` is the flagship report: per subject, activity name, device and
sensor, the minimum, mean, maximum, five exact percentiles and the sample
deviation of each of the x, y and z axes.

Moments are algebraic aggregates and merge map-side.  For exact percentiles no group is
held in one task, and no full sort is needed: the readings are first counted in coarse
slices of values, and only values in the slices that hold a wanted rank are then looked at.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.operators.activities import join_activities
from motionlab.operators.ordinal import value_slice
from motionlab.session import join_null_safe, read_table, spread

PROFILE_KEYS = ["subject_id", "activity", "device", "sensor"]
AXES = ("x", "y", "z")
# Percentile levels of the profile and their column suffixes.
PERCENTILES = ((0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"))
# Relative rank accuracy of the approximate percentiles (1 / 10000 of a group).
APPROX_ACCURACY = 10_000


def axis_moments(joined: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """Min, mean, max and sample deviation of every axis per group."""
    aggs = []
    for stat, fn in (("min", F.min), ("avg", F.avg), ("max", F.max)):
        aggs += [fn(a).alias(f"{a}_{stat}") for a in AXES]
    aggs += [F.stddev_samp(F.col(a).cast("double")).alias(f"{a}_std") for a in AXES]
    return joined.groupBy(*keys).agg(*aggs)


def axis_percentiles(joined: DataFrame, keys: Sequence[str] = PROFILE_KEYS,
                     levels: Sequence[tuple[float, str]] = PERCENTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of every axis per group.

    For n values sorted ascending (NaN above +infinity) and level p, h = p(n-1)
    and the result is v[floor h] + (h - floor h)(v[ceil h] - v[floor h]),
    evaluated as (1 - f) v[floor h] + f v[ceil h] so that an infinite end point
    yields that infinity; an end point that is NaN yields NaN.
    """
    return percentiles_from_counts(axis_values(joined, keys).withColumn("c", F.lit(1)), keys, levels)


def axis_values(df: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """Long form (keys, axis, v): every axis value as a row of its own."""
    return df.select(*keys, F.expr("stack(3, 'x', double(x), 'y', double(y), 'z', double(z)) AS (axis, v)"))


def value_counts(df: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """How often each axis value occurs in each group (keys, axis, v, c)."""
    return axis_values(df, keys).groupBy(*keys, "axis", "v").agg(F.count(F.lit(1)).alias("c"))


def _target_positions(levels: Sequence[tuple[float, str]], total: Column) -> list[Column]:
    return [end(F.lit(p) * (total - 1)) for p, _ in levels for end in (F.floor, F.ceil)]


def percentiles_from_counts(counts: DataFrame, keys: Sequence[str] = PROFILE_KEYS,
                            levels: Sequence[tuple[float, str]] = PERCENTILES) -> DataFrame:
    """Exact percentiles from counted values (keys, axis, v, c); a value may come in several rows.

    A first pass counts coarse slices of values, which shows the slices that hold the
    wanted ranks.  A second pass looks only at the values in those.
    """
    keys = list(keys)
    rows = counts.withColumns({"_group": F.struct(*keys, "axis"), "_slice": value_slice("v")})
    # Counting slices before the shuffle would hold nearly all slices of all groups in every task.
    size = counts.count()
    rows = spread(rows, size, "_group", "_slice")
    whole = Window.partitionBy("_group")
    slices = spread(rows.groupBy("_group", "_slice").agg(F.sum("c").alias("_c")), size, "_group").withColumns({
        "_before": F.sum("_c").over(whole.orderBy("_slice")) - F.col("_c"), "c_total": F.sum("_c").over(whole)})
    hit = [(F.col("_before") <= at) & (at < F.col("_before") + F.col("_c")) for at in _target_positions(levels, F.col("c_total"))]
    near = rows.join(slices.where(reduce(Column.__or__, hit)).drop("_c"), ["_group", "_slice"])
    near = near.groupBy("_group", "_slice", "_before", "c_total", "v").agg(F.sum("c").alias("c"))
    up_to = F.sum("c").over(Window.partitionBy("_group", "_slice").orderBy("v"))
    ranked = near.select("_group.*", "v", "c", "c_total", (F.col("_before") + up_to - F.col("c")).alias("c_before"))
    start = F.col("c_before")
    stop = F.col("c_before") + F.col("c")
    n = F.col("c_total")

    aggs = []
    for p, suffix in levels:
        h = F.lit(p) * (n - 1)
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (start <= pos) & (pos < stop)
            for a in AXES:
                aggs.append(F.max(F.when(hit & (F.col("axis") == a), F.col("v"))).alias(f"_{a}_{suffix}_{side}"))
    aggs.append(F.max(n).alias("_n"))
    picked = ranked.groupBy(*keys).agg(*aggs)

    outs = []
    for p, suffix in levels:
        h = F.lit(p) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        for a in AXES:
            lo, hi = F.col(f"_{a}_{suffix}_lo"), F.col(f"_{a}_{suffix}_hi")
            # Weighted form of v[lo] + f (v[hi] - v[lo]): equal for finite values, and an
            # infinite end point gives that infinity instead of inf - inf = NaN.
            value = F.when((frac == 0) | (lo == hi), lo).otherwise((F.lit(1.0) - frac) * lo + frac * hi)
            outs.append(value.alias(f"{a}_{suffix}"))
    return picked.select(*keys, *outs)


def profile_columns() -> list[str]:
    """The 27 statistic columns in report order."""
    cols = [f"{a}_{s}" for s in ("min", "avg", "max") for a in AXES]
    cols += [f"{a}_{suffix}" for _, suffix in PERCENTILES for a in AXES]
    return cols + [f"{a}_std" for a in AXES]


def approx_axis_percentiles(joined: DataFrame, keys: Sequence[str] = ("activity", "device", "sensor"),
                            levels: Sequence[tuple[float, str]] = PERCENTILES,
                            accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch-based percentiles for coarse groups; each is a value of the group within 1/accuracy of rank."""
    probs = F.array(*[F.lit(p) for p, _ in levels])
    sketches = joined.groupBy(*keys).agg(
        *[F.percentile_approx(a, probs, accuracy).alias(f"_{a}") for a in AXES])
    outs = [F.get(F.col(f"_{a}"), i).alias(f"{a}_{suffix}")
            for i, (_, suffix) in enumerate(levels) for a in AXES]
    return sketches.select(*keys, *outs)


def axis_profile(joined: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """The 27-statistic profile: moments and exact percentiles joined per group."""
    keys = list(keys)
    both = join_null_safe(axis_moments(joined, keys), axis_percentiles(joined, keys), keys)
    return both.select(*keys, *profile_columns())


def profile_readings(readings: DataFrame, activities: DataFrame) -> DataFrame:
    """Join readings to the dimension and profile them."""
    joined = join_activities(readings, activities)
    return axis_profile(joined)


def run_axis_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The axis profile of the readings table."""
    return profile_readings(read_table(spark, tables_dir, "sensor_readings"),
                            read_table(spark, tables_dir, "activity_codes"))


def run_axis_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis moments of the readings table."""
    return axis_moments(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                        read_table(spark, tables_dir, "activity_codes")))


def run_axis_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact axis percentiles of the readings table."""
    return axis_percentiles(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                            read_table(spark, tables_dir, "activity_codes")))


def run_approx_axis_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate axis percentiles per activity, device and sensor."""
    return approx_axis_percentiles(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                                   read_table(spark, tables_dir, "activity_codes")))


MOMENT_SQL = """min(x) AS x_min, min(y) AS y_min, min(z) AS z_min,
       avg(CAST(x AS DOUBLE)) AS x_avg, avg(CAST(y AS DOUBLE)) AS y_avg, avg(CAST(z AS DOUBLE)) AS z_avg,
       max(x) AS x_max, max(y) AS y_max, max(z) AS z_max"""

STD_SQL = """stddev_samp(CAST(x AS DOUBLE)) AS x_std, stddev_samp(CAST(y AS DOUBLE)) AS y_std,
       stddev_samp(CAST(z AS DOUBLE)) AS z_std"""

PERCENTILE_SQL = ",\n       ".join(
    f"quantile_cont(CAST({a} AS DOUBLE), {p}) AS {a}_{s}" for p, s in PERCENTILES for a in AXES)


def axis_profile_sql(readings: str = "sensor_readings") -> str:
    """DuckDB statement of the axis profile over a readings relation."""
    return f"""
SELECT subject_id, activity, device, sensor,
       {MOMENT_SQL},
       {PERCENTILE_SQL},
       {STD_SQL}
FROM (SELECT r.*, a.activity FROM {readings} r JOIN activity_codes a ON r.activity_code = a.code)
GROUP BY subject_id, activity, device, sensor
"""


_JOINED_SQL = "(SELECT r.*, a.activity FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code)"

AXIS_MOMENTS_SQL = f"""
SELECT subject_id, activity, device, sensor, {MOMENT_SQL}, {STD_SQL}
FROM {_JOINED_SQL} GROUP BY subject_id, activity, device, sensor
"""

AXIS_PERCENTILES_SQL = f"""
SELECT subject_id, activity, device, sensor,
       {PERCENTILE_SQL}
FROM {_JOINED_SQL} GROUP BY subject_id, activity, device, sensor
"""

AXIS_PROFILE_SQL = axis_profile_sql()
