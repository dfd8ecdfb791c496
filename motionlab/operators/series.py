"""Pairing the two sensors by tick, and neighbouring samples within a series.

A *paired sample* joins the accelerometer and gyroscope readings that one
device took at the same tick into six channels.  A *series* is all paired
samples of one (subject, activity code, device) in tick order.  Look-ahead and
look-back channels are read from the samples a fixed number of rows later or
earlier in the series.

Neighbours are found without a window over the whole series (which would put
one hot subject's recording in a single task): see ``neighbour_channels``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from motionlab.functions.activity import EATING_KEYWORDS, name_matches
from motionlab.operators.activities import join_activities
from motionlab.operators.explore import DEFAULT_SEARCH_TEXT, DEFAULT_SUBJECT, slice_by_name
from motionlab.operators.ordinal import tick_slice
from motionlab.session import read_table

ACCEL, GYRO = "accel", "gyro"
CHANNELS = ["accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z"]
SERIES_KEYS = ["subject_id", "activity_code", "device"]

# Look-ahead and look-back depth used unless another is given.
DEFAULT_WINDOW = 5


def pair_sensors(joined: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS,
                 first_sensor: str = ACCEL, second_sensor: str = GYRO) -> DataFrame:
    """One six-channel row per (subject, code, activity, device, tick) holding both sensors.

    Sensors are picked by name.  When a sensor has several rows at one tick its
    smallest (x, y, z) triple is taken whole (NaN above every number), so axes of
    different rows never mix.  Groups are single ticks, so the aggregate is
    bounded per key and merges map-side.
    """
    xyz = F.struct("x", "y", "z")
    grouped = joined.groupBy("subject_id", "activity_code", "activity", "device", "timestamp").agg(
        F.min(F.when(F.col("sensor") == first_sensor, xyz)).alias(ACCEL),
        F.min(F.when(F.col("sensor") == second_sensor, xyz)).alias(GYRO))
    return paired_ticks(grouped, keywords)


def paired_ticks(ticks: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Ticks with a reading (x, y, z) of both sensors, as labelled six-channel rows."""
    return ticks.where(F.col(ACCEL).isNotNull() & F.col(GYRO).isNotNull()).select(
        "subject_id", "timestamp", "device",
        name_matches("activity", keywords).cast("int").alias("eating"), "activity_code",
        *[F.col(f"{ACCEL}.{a}").alias(f"accel_{a}") for a in ("x", "y", "z")],
        *[F.col(f"{GYRO}.{a}").alias(f"gyro_{a}") for a in ("x", "y", "z")])


def pair_sensors_exact(joined: DataFrame, subject_id: int = DEFAULT_SUBJECT,
                       text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Within the named slice, ticks with exactly one accelerometer and one gyroscope row.

    Groups are (activity name, tick, device).  Each of the two rows reports its
    own activity code with both sensors' axes; identical outputs are merged.
    """
    rows = slice_by_name(joined, subject_id, text)
    xyz = F.struct("x", "y", "z")
    grouped = rows.groupBy("activity", "timestamp", "device").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("sensor") == ACCEL).alias("_na"),
        F.count_if(F.col("sensor") == GYRO).alias("_ng"),
        F.max(F.when(F.col("sensor") == ACCEL, xyz)).alias("_a"),
        F.max(F.when(F.col("sensor") == GYRO, xyz)).alias("_g"),
        F.min("activity_code").alias("_c1"), F.max("activity_code").alias("_c2"))
    kept = grouped.where((F.col("_n") == 2) & (F.col("_na") == 1) & (F.col("_ng") == 1))
    out = kept.select(F.explode(F.array("_c1", "_c2")).alias("activity_code"), "device", "timestamp",
                      *[F.col(f"_a.{a}").alias(f"accel_{a}") for a in ("x", "y", "z")],
                      *[F.col(f"_g.{a}").alias(f"gyro_{a}") for a in ("x", "y", "z")])
    return out.distinct()


def neighbour_channels(paired: DataFrame, offsets: Sequence[int], series_keys: Sequence[str] = SERIES_KEYS,
                       order_col: str = "timestamp", channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add ``lead_{k}_{c}`` (offset +k) and ``lag_{k}_{c}`` (offset -k) columns.

    Offsets count rows, not time, so they cross gaps; a missing neighbour is null.
    Samples that share a tick (a code listed under two names) are ordered by
    their label and channels, so the order is total and repeatable.

    A series is cut into slices of time, and most samples find their neighbours within
    their slice.  Those near its ends look for them among such samples alone: the few first
    and last ones of all slices, in order, hold every neighbour that lies across a cut.
    """
    orders = [F.col(c) for c in (order_col, "eating", *channels) if c in paired.columns]
    names = {(k, c): (f"lead_{k}_{c}" if k > 0 else f"lag_{-k}_{c}") for k in offsets for c in channels}
    behind, ahead = max([-k for k in offsets if k < 0], default=0), max([k for k in offsets if k > 0], default=0)

    def shifted(window: WindowSpec) -> dict[str, Column]:
        return {n: (F.lead(c, k) if k > 0 else F.lag(c, -k)).over(window) for (k, c), n in names.items()}

    rows = paired.withColumn("_slice", tick_slice(order_col)).repartition(*series_keys, "_slice")
    whole = Window.partitionBy(*series_keys, "_slice")
    rows = rows.withColumns({"_first": F.row_number().over(whole.orderBy(*orders)), "_rows": F.count(F.lit(1)).over(whole)})
    inside = (F.col("_first") > behind) & (F.col("_first") + ahead <= F.col("_rows"))
    # A sample near a cut looks both ways, so its neighbours within the slice belong here too.
    reach = behind + ahead
    edges = rows.where((F.col("_first") <= reach) | (F.col("_first") + reach > F.col("_rows")))
    found = (rows.withColumns(shifted(whole.orderBy(*orders))).where(inside)
             .union(edges.withColumns(shifted(Window.partitionBy(*series_keys).orderBy(*orders))).where(~inside)))
    return found.select(*paired.columns, *names.values())


def lead_features(paired: DataFrame, size: int = DEFAULT_WINDOW) -> DataFrame:
    """Paired samples with the channels of the next ``size`` samples of their series."""
    return neighbour_channels(paired, list(range(1, size + 1)))


def lag_features(paired: DataFrame, size: int = DEFAULT_WINDOW) -> DataFrame:
    """Paired samples with the channels of the previous ``size`` samples of their series."""
    return neighbour_channels(paired, [-k for k in range(1, size + 1)])


def pairing_loss(readings: DataFrame) -> DataFrame:
    """Per (subject, code, device): rows and ticks of each sensor and how many ticks pair."""
    ticks = readings.groupBy("subject_id", "activity_code", "device", "timestamp").agg(
        F.count_if(F.col("sensor") == ACCEL).alias("_a"),
        F.count_if(F.col("sensor") == GYRO).alias("_g"))
    out = ticks.groupBy("subject_id", "activity_code", "device").agg(
        F.sum("_a").alias("accel_rows"), F.sum("_g").alias("gyro_rows"),
        F.count_if(F.col("_a") > 0).alias("accel_ticks"), F.count_if(F.col("_g") > 0).alias("gyro_ticks"),
        F.count_if((F.col("_a") > 0) & (F.col("_g") > 0)).alias("paired"))
    return out.select("subject_id", "activity_code", "device",
                      *[F.col(c).cast("bigint") for c in ("accel_rows", "gyro_rows", "accel_ticks",
                                                          "gyro_ticks", "paired")],
                      (F.col("accel_ticks") - F.col("paired")).cast("bigint").alias("unmatched_accel"),
                      (F.col("gyro_ticks") - F.col("paired")).cast("bigint").alias("unmatched_gyro"))


def paired_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired samples of the readings table."""
    return pair_sensors(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                        read_table(spark, tables_dir, "activity_codes")))


def run_pair_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired samples of the readings table."""
    return paired_from_tables(spark, tables_dir)


def run_pair_sensors_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact two-sensor pairs of subject 1600's walking readings."""
    return pair_sensors_exact(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                              read_table(spark, tables_dir, "activity_codes")))


def run_lead_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired samples with five look-ahead samples."""
    return lead_features(paired_from_tables(spark, tables_dir))


def run_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired samples with five look-back samples."""
    return lag_features(paired_from_tables(spark, tables_dir))


def run_pairing_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks each sensor recorded and how many could be paired."""
    return pairing_loss(read_table(spark, tables_dir, "sensor_readings"))


_XYZ_A = "CASE WHEN sensor = 'accel' THEN struct_pack(x := x, y := y, z := z) END"
_XYZ_G = "CASE WHEN sensor = 'gyro' THEN struct_pack(x := x, y := y, z := z) END"

PAIR_SENSORS_SQL = f"""
SELECT subject_id, timestamp, device,
       CAST(coalesce(contains(lower(activity), 'eating'), false) AS INTEGER) AS eating, activity_code,
       a.x AS accel_x, a.y AS accel_y, a.z AS accel_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
FROM (SELECT r.subject_id, r.activity_code, c.activity, r.device, r.timestamp,
             min({_XYZ_A}) AS a, min({_XYZ_G}) AS g
      FROM sensor_readings r JOIN activity_codes c ON r.activity_code = c.code
      GROUP BY r.subject_id, r.activity_code, c.activity, r.device, r.timestamp)
WHERE a IS NOT NULL AND g IS NOT NULL
"""

SERIES_WINDOW_SQL = ("OVER (PARTITION BY subject_id, activity_code, device ORDER BY timestamp, eating, "
                     + ", ".join(CHANNELS) + ")")
_LEAD_COLS = ",\n       ".join(
    f"lead({c}, {k}) {SERIES_WINDOW_SQL} AS lead_{k}_{c}" for k in range(1, 6) for c in CHANNELS)
_LAG_COLS = ",\n       ".join(
    f"lag({c}, {k}) {SERIES_WINDOW_SQL} AS lag_{k}_{c}" for k in range(1, 6) for c in CHANNELS)

LEAD_FEATURES_SQL = f"SELECT *,\n       {_LEAD_COLS}\nFROM ({PAIR_SENSORS_SQL})"
LAG_FEATURES_SQL = f"SELECT *,\n       {_LAG_COLS}\nFROM ({PAIR_SENSORS_SQL})"

PAIRING_LOSS_REPORT_SQL = """
SELECT subject_id, activity_code, device,
       CAST(sum(a) AS BIGINT) AS accel_rows, CAST(sum(g) AS BIGINT) AS gyro_rows,
       CAST(count(*) FILTER (WHERE a > 0) AS BIGINT) AS accel_ticks,
       CAST(count(*) FILTER (WHERE g > 0) AS BIGINT) AS gyro_ticks,
       CAST(count(*) FILTER (WHERE a > 0 AND g > 0) AS BIGINT) AS paired,
       CAST(count(*) FILTER (WHERE a > 0) - count(*) FILTER (WHERE a > 0 AND g > 0) AS BIGINT) AS unmatched_accel,
       CAST(count(*) FILTER (WHERE g > 0) - count(*) FILTER (WHERE a > 0 AND g > 0) AS BIGINT) AS unmatched_gyro
FROM (SELECT subject_id, activity_code, device, timestamp,
             count(*) FILTER (WHERE sensor = 'accel') AS a, count(*) FILTER (WHERE sensor = 'gyro') AS g
      FROM sensor_readings GROUP BY ALL)
GROUP BY subject_id, activity_code, device
"""

PAIR_SENSORS_EXACT_SQL = f"""
SELECT DISTINCT code AS activity_code, device, timestamp,
       a.x AS accel_x, a.y AS accel_y, a.z AS accel_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
FROM (SELECT activity, timestamp, device, count(*) AS n,
             count(*) FILTER (WHERE sensor = 'accel') AS na, count(*) FILTER (WHERE sensor = 'gyro') AS ng,
             max({_XYZ_A}) AS a, max({_XYZ_G}) AS g, list(activity_code) AS codes
      FROM (SELECT r.*, c.activity FROM sensor_readings r JOIN activity_codes c ON r.activity_code = c.code
            WHERE r.subject_id = 1600 AND contains(lower(c.activity), 'walking'))
      GROUP BY activity, timestamp, device) t, unnest(codes) AS u(code)
WHERE n = 2 AND na = 1 AND ng = 1
"""
