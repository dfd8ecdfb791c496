"""The activity dimension: keyword flags, code lists and the join to readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.functions.activity import EATING_KEYWORDS, name_matches
from motionlab.operators.ordinal import number_rows
from motionlab.session import bounded_broadcast, read_table

READING_COLUMNS = ["subject_id", "sensor", "device", "activity_code", "timestamp", "x", "y", "z"]


def flag_keywords(activities: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Add boolean ``eating``; rows numbered with eating ones first, then by code and name."""
    flagged = activities.select("code", "activity", name_matches("activity", keywords).alias("eating"))
    return number_rows(flagged, [F.col("eating").desc(), F.col("code").asc(),
                                 F.col("activity").asc_nulls_last()])


def keyword_codes(activities: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Codes of the activities whose names match the keywords, sorted and numbered."""
    codes = activities.where(name_matches("activity", keywords)).select("code")
    return number_rows(codes, ["code"])


def count_distinct_names(activities: DataFrame) -> DataFrame:
    """One row ``n``: distinct activity names, a null name counting as one value."""
    return activities.select("activity").distinct().agg(F.count(F.lit(1)).alias("n"))


def sort_by_name_desc(activities: DataFrame) -> DataFrame:
    """The dimension numbered by name descending (nulls last), ties by code."""
    return number_rows(activities.select("code", "activity"),
                       [F.col("activity").desc_nulls_last(), F.col("code").asc()])


def join_activities(readings: DataFrame, activities: DataFrame) -> DataFrame:
    """Inner join on ``activity_code = code`` keeping both keys and the name.

    The dimension side is broadcast once its size is proven small; unknown codes
    vanish and a repeated dimension code repeats its readings.
    """
    dim = bounded_broadcast(activities.select("code", "activity"))
    joined = readings.join(dim, readings["activity_code"] == dim["code"], "inner")
    return joined.select(*READING_COLUMNS, "code", "activity")


def label_readings(readings: DataFrame, activities: DataFrame,
                   keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Readings with a known activity, its name and an integer ``eating`` label."""
    joined = join_activities(readings, activities)
    return joined.select(*READING_COLUMNS, "activity",
                         name_matches("activity", keywords).cast("int").alias("eating"))


def run_flag_eating_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dimension row flagged as eating or not, eating first."""
    return flag_keywords(read_table(spark, tables_dir, "activity_codes"))


def run_eating_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted codes of the eating activities."""
    return keyword_codes(read_table(spark, tables_dir, "activity_codes"))


def run_count_activity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct activity names."""
    return count_distinct_names(read_table(spark, tables_dir, "activity_codes"))


def run_sorted_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension by name descending."""
    return sort_by_name_desc(read_table(spark, tables_dir, "activity_codes"))


def run_join_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings joined to the activity dimension."""
    return join_activities(read_table(spark, tables_dir, "sensor_readings"),
                           read_table(spark, tables_dir, "activity_codes"))


def run_label_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with activity name and eating label."""
    return label_readings(read_table(spark, tables_dir, "sensor_readings"),
                          read_table(spark, tables_dir, "activity_codes"))


FLAG_EATING_ACTIVITIES_SQL = """
SELECT code, activity, eating,
       CAST(row_number() OVER (ORDER BY eating DESC, code, activity NULLS LAST) AS INTEGER) AS position
FROM (SELECT code, activity, coalesce(contains(lower(activity), 'eating'), false) AS eating
      FROM activity_codes)
"""

EATING_CODES_SQL = """
SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position
FROM activity_codes WHERE contains(lower(activity), 'eating')
"""

COUNT_ACTIVITY_NAMES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT activity FROM activity_codes)
"""

SORTED_ACTIVITIES_SQL = """
SELECT code, activity,
       CAST(row_number() OVER (ORDER BY activity DESC NULLS LAST, code) AS INTEGER) AS position
FROM activity_codes
"""

JOIN_ACTIVITIES_SQL = """
SELECT r.subject_id, r.sensor, r.device, r.activity_code, r.timestamp, r.x, r.y, r.z, a.code, a.activity
FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code
"""

LABEL_READINGS_SQL = """
SELECT r.subject_id, r.sensor, r.device, r.activity_code, r.timestamp, r.x, r.y, r.z, a.activity,
       CAST(coalesce(contains(lower(a.activity), 'eating'), false) AS INTEGER) AS eating
FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code
"""
