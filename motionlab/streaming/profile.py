"""Axis profile maintained over readings that arrive as a stream.

Each micro-batch reduces its readings to value counts per group, from which every
statistic of the profile follows exactly.  Counts are added up as batches are merged
(see ``partials``), so the state grows with the distinct values, not with the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlab.operators.activities import join_activities
from motionlab.operators.profile import AXES, AXIS_PROFILE_SQL, PROFILE_KEYS, percentiles_from_counts, profile_columns, value_counts
from motionlab.session import join_null_safe, read_table, stream_path, work_path
from motionlab.streaming.pairing import reading_stream
from motionlab.streaming.partials import MERGE_EVERY, Partials


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PROFILE_KEYS, "axis", "v").agg(F.sum("c").alias("c"))


def start_profile(readings: DataFrame, activities: DataFrame, state_path: str, checkpoint_path: str,
                  available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the value counts of all readings so far under ``state_path``."""
    joined = join_activities(readings, activities)
    state = Partials(readings.sparkSession, state_path, _add_counts, merge_every)
    writer = (joined.writeStream.foreachBatch(lambda batch, number: state.add(value_counts(batch), number))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_profile(spark: SparkSession, state_path: str) -> DataFrame:
    """The 27-statistic profile of all readings so far."""
    keys = list(PROFILE_KEYS)
    counts = Partials(spark, state_path, _add_counts).current()
    sums = counts.groupBy(*keys, "axis").agg(
        F.sum("c").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("avg"))
    squares = join_null_safe(counts, sums.select(*keys, "axis", "avg"), [*keys, "axis"]).groupBy(*keys, "axis").agg(
        F.sum(F.col("c") * F.pow(F.col("v") - F.col("avg"), 2)).alias("m2"))
    stats = join_null_safe(sums, squares, [*keys, "axis"]).withColumn("std", F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))))
    moments = stats.groupBy(*keys).agg(*[F.max(F.when(F.col("axis") == a, F.col(s).cast("float" if s in ("min", "max") else "double"))).alias(f"{a}_{s}")
                                         for s in ("min", "avg", "max", "std") for a in AXES])
    return join_null_safe(moments, percentiles_from_counts(counts, keys), keys).select(*keys, *profile_columns())


def run_stream_axis_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings table through the profile job and return the merged profile."""
    base = work_path(spark, "stream-profile")
    query = start_profile(reading_stream(spark, stream_path(tables_dir, "sensor_readings")),
                          read_table(spark, tables_dir, "activity_codes"), f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return current_profile(spark, f"{base}/state")


STREAM_AXIS_PROFILE_SQL = AXIS_PROFILE_SQL
