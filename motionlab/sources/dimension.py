"""The activity dimension as stored in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_activity_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the whole activity table over JDBC with the caller's URL, table name and credentials.

    Rows come back as stored: repeated rows, null names and untrimmed text are kept.
    """
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))
