"""Continuous, exactly-once ingest of log records into the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motionlab.operators.records import VALIDATED_READINGS_SQL, validate_records
from motionlab.plans.ingest import READINGS_SCHEMA
from motionlab.session import stream_path, work_path

LOG_RECORD_SCHEMA = "file_path string, record string"


def log_record_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``(file_path, record)`` arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(LOG_RECORD_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_ingest(records: DataFrame, table_path: str, checkpoint_path: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate streamed records and append them to the readings table.

    The Parquet file sink commits each micro-batch in its own log next to the
    data, and the checkpoint records the source offsets, so a stopped query
    resumes where it left off and no record is lost or written twice.
    """
    writer = (validate_records(records).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The readings table written by the stream (only committed batches are visible)."""
    return spark.read.schema(READINGS_SCHEMA).parquet(table_path)


def run_stream_ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log records table through validation into a fresh readings table."""
    base = work_path(spark, "stream-ingest")
    query = start_ingest(log_record_stream(spark, stream_path(tables_dir, "log_records")),
                         f"{base}/readings", f"{base}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{base}/readings")


STREAM_INGEST_LOGS_SQL = VALIDATED_READINGS_SQL
