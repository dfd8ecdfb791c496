"""Continuous sensor pairing that accepts late rows.

Each micro-batch reduces its readings to the smallest one of each sensor and tick.  These are
merged with earlier ones (see ``partials``), so a reading that arrives late, or after its
partner, still joins its tick, and no streaming state grows with the recording.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlab.functions.activity import EATING_KEYWORDS
from motionlab.operators.activities import join_activities
from motionlab.operators.series import ACCEL, GYRO, PAIR_SENSORS_SQL, paired_ticks
from motionlab.session import read_table, stream_path, work_path
from motionlab.streaming.partials import MERGE_EVERY, Partials

READING_SCHEMA = ("subject_id int, sensor string, device string, activity_code string, "
                  "timestamp bigint, x float, y float, z float")
TICK_KEY = ["subject_id", "activity_code", "activity", "device", "timestamp"]


def reading_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet readings arriving in ``folder``."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _merge_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(*TICK_KEY).agg(*[F.min(s).alias(s) for s in (ACCEL, GYRO)])


def start_pairing(readings: DataFrame, activities: DataFrame, out_path: str, checkpoint_path: str,
                  available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep each sensor's reading of every tick so far under ``out_path``."""
    joined = join_activities(readings, activities)
    state = Partials(readings.sparkSession, out_path, _merge_ticks, merge_every)
    sensors = [F.when(F.col("sensor") == s, F.struct("x", "y", "z")).alias(s) for s in (ACCEL, GYRO)]
    writer = (joined.writeStream.foreachBatch(lambda batch, number: state.add(_merge_ticks(batch.select(*TICK_KEY, *sensors)), number))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_pairs(spark: SparkSession, out_path: str, keywords: Sequence[str] = EATING_KEYWORDS) -> DataFrame:
    """Every tick that both sensors have reached so far, as ``pair_sensors`` gives it."""
    return paired_ticks(Partials(spark, out_path, _merge_ticks).current(), keywords)


def run_stream_pair_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings table through the pairing job and return the final pairs."""
    base = work_path(spark, "stream-pairs")
    query = start_pairing(reading_stream(spark, stream_path(tables_dir, "sensor_readings")),
                          read_table(spark, tables_dir, "activity_codes"), f"{base}/pairs", f"{base}/checkpoint")
    query.awaitTermination()
    return current_pairs(spark, f"{base}/pairs")


STREAM_PAIR_SENSORS_SQL = PAIR_SENSORS_SQL
