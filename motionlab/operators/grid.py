"""Both sensors on one clock: an even time grid, and ten-second summaries.

Exact tick matching drops every sample whose partner is a few ticks off.  Two ways keep them:
``align_to_grid`` reads both sensors at evenly spaced ticks, between their readings where
necessary, and ``summarize_windows`` describes stretches of time, for which ticks do not
have to match at all.

A recording is cut into blocks of time, so that one long recording fills many tasks.  A value
between two readings needs both, and these lie at most the largest gap apart; each block
therefore also gets the readings within that gap of its ends, and no step looks beyond a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.functions.activity import EATING_KEYWORDS, name_matches
from motionlab.operators.series import ACCEL, CHANNELS, GYRO, SERIES_KEYS
from motionlab.session import bounded_broadcast, read_table, spread

# Ticks are nanoseconds: twenty samples a second, and gaps of up to a second bridged.
GRID_STEP = 50_000_000
LARGEST_GAP = 1_000_000_000
WINDOW_TICKS = 10_000_000_000
# Length of a block, in largest gaps: few readings are needed in two blocks.
BLOCK_GAPS = 64


def with_eating(readings: DataFrame, activities: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Readings of known activity codes, once each, with ``eating`` 1 if any name of the code is eating."""
    codes = activities.groupBy(F.col("code").alias("activity_code")).agg(
        F.max(name_matches("activity", keywords).cast("int")).alias("eating"))
    return readings.join(bounded_broadcast(codes), "activity_code")


def align_to_grid(readings: DataFrame, activities: DataFrame, step: int = GRID_STEP, largest_gap: int = LARGEST_GAP,
                  keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """One six-channel row per series and multiple of ``step`` at which both sensors have a value.

    A sensor's value is its reading at that tick, or lies on the line between its last
    reading before and its first after, if these are at most ``largest_gap`` apart.  Of
    several readings at one tick the smallest (x, y, z) counts.
    """
    block_ticks = BLOCK_GAPS * largest_gap
    tick = F.col("timestamp")
    start = tick - F.pmod(tick, F.lit(block_ticks))
    blocks = F.array_compact(F.array(
        start, F.when(tick - start <= largest_gap, start - block_ticks),
        F.when(start + block_ticks - tick <= largest_gap, start + block_ticks)))
    known = with_eating(readings, activities, keywords).where(F.col("sensor").isin(ACCEL, GYRO))
    # All later steps group by more than these columns, so this is the only shuffle.
    blocked = spread(known.withColumn("block", F.explode(blocks)), readings.count(), *SERIES_KEYS, "block")
    own = [*SERIES_KEYS, "eating", "block"]
    samples = blocked.groupBy(*own, "sensor", "timestamp").agg(F.min(F.struct("x", "y", "z")).alias("p"))
    following = Window.partitionBy(*own, "sensor").orderBy("timestamp")
    samples = samples.withColumns({"next": F.lead("timestamp").over(following), "q": F.lead("p").over(following)})

    first = tick + F.pmod(-tick, F.lit(step))
    last = F.when(F.col("next") - tick <= largest_gap, F.col("next") - 1).otherwise(tick)
    points = samples.withColumn("t", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))))
    points = points.where((F.col("t") >= F.col("block")) & (F.col("t") < F.col("block") + block_ticks))
    share = (F.col("t") - tick).cast("double") / (F.col("next") - tick).cast("double")
    value = F.struct(*[F.when(F.col("t") == tick, F.col(f"p.{a}").cast("double"))
                       .otherwise((1 - share) * F.col(f"p.{a}") + share * F.col(f"q.{a}")).alias(a) for a in "xyz"])
    both = points.groupBy(*own, "t").agg(*[F.max(F.when(F.col("sensor") == s, value)).alias(s) for s in (ACCEL, GYRO)])
    both = both.where(F.col(ACCEL).isNotNull() & F.col(GYRO).isNotNull())
    return both.select("subject_id", F.col("t").alias("timestamp"), "device", "eating", "activity_code",
                       *[F.col(c.replace("_", ".")).alias(c) for c in CHANNELS])


def summarize_windows(readings: DataFrame, activities: DataFrame, ticks: int = WINDOW_TICKS,
                      keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """One labelled example per series and stretch of ``ticks`` in which both sensors have readings.

    Gives each sensor's rows, mean and sample deviation of every axis and mean magnitude.
    """
    known = with_eating(readings, activities, keywords).withColumn(
        "window_start", F.col("timestamp") - F.pmod("timestamp", F.lit(ticks)))
    magnitude = F.sqrt(sum(F.col(a).cast("double") * F.col(a).cast("double") for a in "xyz"))
    stats = [F.count_if(F.col("sensor") == s).alias(f"{s}_rows") for s in (ACCEL, GYRO)]
    for s in (ACCEL, GYRO):
        for a in "xyz":
            axis = F.when(F.col("sensor") == s, F.col(a).cast("double"))
            stats += [F.avg(axis).alias(f"{s}_{a}_avg"), F.stddev_samp(axis).alias(f"{s}_{a}_std")]
    stats += [F.avg(F.when(F.col("sensor") == s, magnitude)).alias(f"{s}_magnitude_avg") for s in (ACCEL, GYRO)]
    return known.groupBy(*SERIES_KEYS, "window_start", "eating").agg(*stats).where("accel_rows > 0 and gyro_rows > 0")


def run_align_sensors_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sensors of the readings table, twenty times a second."""
    return align_to_grid(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "activity_codes"))


def run_time_window_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second examples of the readings table."""
    return summarize_windows(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "activity_codes"))


_KNOWN_SQL = """(SELECT r.*, c.eating FROM sensor_readings r JOIN (
    SELECT code, max(CAST(coalesce(contains(lower(activity), 'eating'), false) AS INTEGER)) AS eating
    FROM activity_codes GROUP BY code) c ON r.activity_code = c.code)"""

ALIGN_SENSORS_TO_GRID_SQL = f"""
WITH s AS (SELECT subject_id, activity_code, device, eating, sensor, timestamp, min(struct_pack(x := x, y := y, z := z)) AS p
           FROM {_KNOWN_SQL} WHERE sensor IN ('accel', 'gyro') GROUP BY ALL),
n AS (SELECT *, lead(timestamp) OVER w AS nt, lead(p) OVER w AS q FROM s
      WINDOW w AS (PARTITION BY subject_id, activity_code, device, sensor ORDER BY timestamp)),
t AS (SELECT *, unnest(range((timestamp + {GRID_STEP} - 1) // {GRID_STEP} * {GRID_STEP},
                             CASE WHEN nt - timestamp <= {LARGEST_GAP} THEN nt ELSE timestamp + 1 END, {GRID_STEP})) AS t FROM n),
v AS (SELECT *, CASE WHEN t = timestamp THEN 0 ELSE (t - timestamp) / (nt - timestamp) END AS f FROM t),
u AS (SELECT subject_id, activity_code, device, eating, sensor, t,
             {", ".join(f"CASE WHEN t = timestamp THEN p.{a} ELSE (1 - f) * p.{a} + f * q.{a} END AS {a}" for a in "xyz")} FROM v)
SELECT a.subject_id, a.t AS timestamp, a.device, a.eating, a.activity_code,
       CAST(a.x AS DOUBLE) AS accel_x, CAST(a.y AS DOUBLE) AS accel_y, CAST(a.z AS DOUBLE) AS accel_z,
       CAST(g.x AS DOUBLE) AS gyro_x, CAST(g.y AS DOUBLE) AS gyro_y, CAST(g.z AS DOUBLE) AS gyro_z
FROM u a JOIN u g ON a.subject_id = g.subject_id AND a.activity_code = g.activity_code AND a.device = g.device AND a.t = g.t
WHERE a.sensor = 'accel' AND g.sensor = 'gyro'
"""

TIME_WINDOW_EXAMPLES_SQL = f"""
SELECT subject_id, activity_code, device, timestamp // {WINDOW_TICKS} * {WINDOW_TICKS} AS window_start, eating,
       count(*) FILTER (WHERE sensor = 'accel') AS accel_rows, count(*) FILTER (WHERE sensor = 'gyro') AS gyro_rows,
       {", ".join(f"avg(CAST({a} AS DOUBLE)) FILTER (WHERE sensor = '{s}') AS {s}_{a}_avg, "
                  f"stddev_samp(CAST({a} AS DOUBLE)) FILTER (WHERE sensor = '{s}') AS {s}_{a}_std"
                  for s in ("accel", "gyro") for a in "xyz")},
       {", ".join(f"avg(sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z)) "
                  f"FILTER (WHERE sensor = '{s}') AS {s}_magnitude_avg" for s in ("accel", "gyro"))}
FROM {_KNOWN_SQL} GROUP BY subject_id, activity_code, device, window_start, eating
HAVING accel_rows > 0 AND gyro_rows > 0
"""
