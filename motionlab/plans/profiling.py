"""From raw logs and the activity table to the axis profile and its side reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from motionlab.functions.activity import EATING_KEYWORDS
from motionlab.operators.activities import count_distinct_names, flag_keywords, join_activities, sort_by_name_desc
from motionlab.operators.explore import DEFAULT_SEARCH_TEXT, DEFAULT_SUBJECT, activity_coverage, named_activity_slice
from motionlab.operators.profile import axis_profile, axis_profile_sql
from motionlab.operators.records import VALIDATED_READINGS_SQL, validate_records
from motionlab.operators.series import pair_sensors_exact
from motionlab.session import read_table


def profile_sensor_logs(records: DataFrame, activities: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS,
                        text: str = DEFAULT_SEARCH_TEXT, subject_id: int = DEFAULT_SUBJECT) -> dict[str, DataFrame]:
    """All reports of the profiling job, keyed by name; ``profile`` is the main one."""
    readings = validate_records(records)
    joined = join_activities(readings, activities)
    return {
        "activity_names": count_distinct_names(activities),
        "activities_by_name": sort_by_name_desc(activities),
        "eating_flags": flag_keywords(activities, keywords),
        "coverage": activity_coverage(readings),
        "named_slice": named_activity_slice(readings, activities, subject_id, text),
        "exact_pairs": pair_sensors_exact(joined, subject_id, text),
        "profile": axis_profile(joined),
    }


def run_profile_sensor_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis profile of the validated log records."""
    reports = profile_sensor_logs(read_table(spark, tables_dir, "log_records"),
                                  read_table(spark, tables_dir, "activity_codes"))
    return reports["profile"]


PROFILE_SENSOR_LOGS_SQL = axis_profile_sql(f"({VALIDATED_READINGS_SQL})")
