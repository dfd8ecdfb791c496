"""Physical plans: no Python in the data path, a broadcast dimension, no single-task series windows."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from motionlab import session
from motionlab.operators import activities, explore, grid, profile, series
from motionlab.operators.records import validate_records
from motionlab.session import read_table, save


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark, tables):
    df = activities.run_join_activities(spark, tables)
    text = plan(df)
    assert "BroadcastHashJoin" in text
    assert "PythonEval" not in text and "ArrowEval" not in text


def test_log_validation_is_one_narrow_stage(spark, tables):
    text = plan(validate_records(read_table(spark, tables, "log_records")))
    assert "Exchange" not in text and "PythonEval" not in text


def test_scan_prunes_columns(spark, tables):
    df = explore.run_distinct_subjects(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<subject_id:int>" in text


def test_profile_holds_no_group_in_one_task(spark, tables):
    text = plan(profile.run_axis_profile(spark, tables))
    assert "PythonEval" not in text and "ArrowEval" not in text
    assert "percentile(" not in text and "_slice" in text


def test_neighbours_window_whole_series_only_near_slice_ends(spark, tables):
    df = series.neighbour_channels(series.paired_from_tables(spark, tables), [1, 2])
    text = df._jdf.queryExecution().optimizedPlan().toString()
    whole = [line for line in text.splitlines() if "Window [lead" in line and "_slice" not in line.split("], [")[-2]]
    assert len(whole) == 1
    assert "_first" in text[text.index(whole[0]):].splitlines()[1]


def test_saving_leaves_no_shuffle_files(spark):
    def shuffle_files() -> int:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return disk.getAllFiles().mkString(" ").count("/shuffle_")

    before = shuffle_files()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    saved = save(counts, "counts")
    deadline = time.time() + 20
    while shuffle_files() > before and time.time() < deadline:  # Spark removes them in the background
        time.sleep(0.2)
    assert shuffle_files() <= before
    assert saved.count() == 7


def test_grid_gives_no_task_too_many_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    rows = read_table(spark, tables, "sensor_readings").count()
    assert grid.run_align_sensors_to_grid(spark, tables).rdd.getNumPartitions() >= rows / 1000


def test_percentiles_give_no_task_too_many_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    values = 3 * activities.run_join_activities(spark, tables).count()
    shuffles = re.findall(r"hashpartitioning\(_group#\d+, _slice#\d+, (\d+)\)", plan(profile.run_axis_percentiles(spark, tables)))
    assert shuffles and min(map(int, shuffles)) >= values / 1000


def test_profile_numbers_slices_in_bounded_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    values = 3 * activities.run_join_activities(spark, tables).count()
    tasks = re.findall(r"hashpartitioning\(_group#\d+, (\d+)\)", plan(profile.run_axis_profile(spark, tables)))
    assert tasks and min(map(int, tasks)) >= values / 1000
