"""Exploratory reports over readings: distinct lists, coverage, slices and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.functions.activity import EATING_KEYWORDS, name_contains
from motionlab.operators.activities import READING_COLUMNS, join_activities, label_readings
from motionlab.operators.ordinal import number_values, tick_slice, with_positions
from motionlab.session import read_table

# Subject used by the single-subject previews unless another is given.
DEFAULT_SUBJECT = 1600
# Rows shown by the previews unless another count is given.
DEFAULT_PREVIEW_ROWS = 10
# Activity name text searched by the named slice unless another is given.
DEFAULT_SEARCH_TEXT = "walking"


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, numbered ascending."""
    return number_values(df, column)


def activity_coverage(readings: DataFrame) -> DataFrame:
    """Distinct activity codes per subject, sensor and device, unknown codes included."""
    return (readings.groupBy("subject_id", "sensor", "device")
            .agg(F.count_distinct("activity_code").alias("count")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication."""
    return df.distinct()


def top_rows(df: DataFrame, order_cols: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n.

    Spark plans ``orderBy().limit()`` as a top-k that keeps at most ``n`` rows per
    task, so numbering the survivors with one window is bounded by ``n``.
    """
    head = df.orderBy(*order_cols).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def slice_by_code(readings: DataFrame, activity_code: str, subject_id: int = DEFAULT_SUBJECT,
                  n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """First ``n`` readings of one subject and code, by timestamp then sensor descending."""
    rows = readings.where((F.col("subject_id") == F.lit(subject_id).cast("int"))
                          & (F.col("activity_code") == F.lit(activity_code)))
    order = [F.col("timestamp").asc(), F.col("sensor").desc(), F.col("device").asc(),
             F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]
    return top_rows(rows.select(*READING_COLUMNS), order, n)


def axis_signs(rows: DataFrame) -> DataFrame:
    """Replace x, y, z by ``x_positive`` .. ``z_positive`` (value >= 0; NaN counts as positive)."""
    signs = {f"{a}_positive": (F.col(a) >= 0) for a in ("x", "y", "z")}
    keep = [c for c in rows.columns if c not in ("x", "y", "z", "position")]
    tail = ["position"] if "position" in rows.columns else []
    return rows.withColumns(signs).select(*keep, *signs.keys(), *tail)


def slice_by_name(joined: DataFrame, subject_id: int = DEFAULT_SUBJECT,
                  text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """One subject's joined readings whose activity name contains ``text``."""
    return joined.where((F.col("subject_id") == F.lit(subject_id).cast("int"))
                        & name_contains("activity", text))


def named_activity_slice(readings: DataFrame, activities: DataFrame, subject_id: int = DEFAULT_SUBJECT,
                         text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """The whole named slice, numbered by timestamp, device, sensor, then axes."""
    rows = slice_by_name(join_activities(readings, activities), subject_id, text).select(
        "activity", "timestamp", "device", "sensor", "x", "y", "z")
    return with_positions(rows, ["timestamp", "device", "sensor", "x", "y", "z"], tick_slice("timestamp"))


def preview_labelled(readings: DataFrame, activities: DataFrame, n: int = DEFAULT_PREVIEW_ROWS,
                     keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """First ``n`` labelled readings by subject, timestamp, device and sensor."""
    labelled = label_readings(readings, activities, keywords).select(*READING_COLUMNS, "eating")
    order = [F.col(c).asc() for c in ("subject_id", "timestamp", "device", "sensor",
                                      "activity_code", "x", "y", "z")]
    return top_rows(labelled, order, n)


def run_distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects in the readings."""
    return distinct_values(read_table(spark, tables_dir, "sensor_readings"), "subject_id")


def run_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sensor names in the readings."""
    return distinct_values(read_table(spark, tables_dir, "sensor_readings"), "sensor")


def run_distinct_activity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct activity codes in the readings."""
    return distinct_values(read_table(spark, tables_dir, "sensor_readings"), "activity_code")


def run_activity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes per subject, sensor and device."""
    return activity_coverage(read_table(spark, tables_dir, "sensor_readings"))


def run_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without exact repeats."""
    return distinct_rows(read_table(spark, tables_dir, "sensor_readings"))


def busiest_code(readings: DataFrame, subject_id: int = DEFAULT_SUBJECT) -> str | None:
    """The subject's most frequent activity code (ties by code); the preview's default code."""
    row = (readings.where(F.col("subject_id") == F.lit(subject_id).cast("int"))
           .groupBy("activity_code").count()
           .orderBy(F.col("count").desc(), F.col("activity_code").asc()).first())
    return None if row is None else row["activity_code"]


def run_code_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten readings of subject 1600 for its most frequent code."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    return slice_by_code(readings, busiest_code(readings) or "")


def run_code_slice_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign flags of the first ten readings of subject 1600 for its most frequent code."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    return axis_signs(slice_by_code(readings, busiest_code(readings) or ""))


def run_named_activity_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject 1600's walking readings."""
    return named_activity_slice(read_table(spark, tables_dir, "sensor_readings"),
                                read_table(spark, tables_dir, "activity_codes"))


def run_preview_labelled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten labelled readings."""
    return preview_labelled(read_table(spark, tables_dir, "sensor_readings"),
                            read_table(spark, tables_dir, "activity_codes"))


DISTINCT_SUBJECTS_SQL = """
SELECT subject_id, CAST(row_number() OVER (ORDER BY subject_id) AS INTEGER) AS position
FROM (SELECT DISTINCT subject_id FROM sensor_readings)
"""

DISTINCT_SENSORS_SQL = """
SELECT sensor, CAST(row_number() OVER (ORDER BY sensor) AS INTEGER) AS position
FROM (SELECT DISTINCT sensor FROM sensor_readings)
"""

DISTINCT_ACTIVITY_CODES_SQL = """
SELECT activity_code, CAST(row_number() OVER (ORDER BY activity_code) AS INTEGER) AS position
FROM (SELECT DISTINCT activity_code FROM sensor_readings)
"""

ACTIVITY_COVERAGE_SQL = """
SELECT subject_id, sensor, device, CAST(count(DISTINCT activity_code) AS BIGINT) AS count
FROM sensor_readings GROUP BY subject_id, sensor, device
"""

DISTINCT_READINGS_SQL = """
SELECT DISTINCT subject_id, sensor, device, activity_code, timestamp, x, y, z FROM sensor_readings
"""

NAMED_ACTIVITY_SLICE_SQL = """
SELECT a.activity, r.timestamp, r.device, r.sensor, r.x, r.y, r.z,
       CAST(row_number() OVER (ORDER BY r.timestamp, r.device, r.sensor, r.x, r.y, r.z) AS INTEGER) AS position
FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code
WHERE r.subject_id = 1600 AND contains(lower(a.activity), 'walking')
"""

PREVIEW_LABELLED_READINGS_SQL = """
SELECT subject_id, sensor, device, activity_code, timestamp, x, y, z, eating,
       CAST(row_number() OVER (ORDER BY subject_id, timestamp, device, sensor, activity_code, x, y, z)
            AS INTEGER) AS position
FROM (SELECT r.*, CAST(coalesce(contains(lower(a.activity), 'eating'), false) AS INTEGER) AS eating
      FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code)
ORDER BY position LIMIT 10
"""

_SLICE_CODE_SQL = """(SELECT activity_code FROM sensor_readings WHERE subject_id = 1600
  GROUP BY activity_code ORDER BY count(*) DESC, activity_code LIMIT 1)"""

CODE_SLICE_SQL = f"""
SELECT subject_id, sensor, device, activity_code, timestamp, x, y, z,
       CAST(row_number() OVER (ORDER BY timestamp, sensor DESC, device, x, y, z) AS INTEGER) AS position
FROM sensor_readings
WHERE subject_id = 1600 AND activity_code = {_SLICE_CODE_SQL}
ORDER BY position LIMIT 10
"""

CODE_SLICE_SIGNS_SQL = f"""
SELECT subject_id, sensor, device, activity_code, timestamp,
       x >= 0 AS x_positive, y >= 0 AS y_positive, z >= 0 AS z_positive, position
FROM ({CODE_SLICE_SQL})
"""
