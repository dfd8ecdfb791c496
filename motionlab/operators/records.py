"""Raw log records to typed readings.

Input is a DataFrame of ``(file_path, record)``: one row per piece of a log file
split on ``;`` plus newline (see ``motionlab.sources.logs``).  Every step is a
narrow projection or filter, so a whole load runs in one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.functions import logs as L
from motionlab.operators.activities import READING_COLUMNS
from motionlab.operators.explore import DEFAULT_PREVIEW_ROWS, DEFAULT_SUBJECT, axis_signs, slice_by_code
from motionlab.operators.ordinal import number_values
from motionlab.session import read_table

TYPED_COLUMNS = ["subject_id", "sensor", "device", "record_subject", "activity_code",
                 "timestamp", "x", "y", "z"]


def split_records(records: DataFrame) -> DataFrame:
    """Each record with its comma-separated fields, nothing trimmed, empty pieces kept."""
    return records.select("file_path", "record", L.record_fields(F.col("record")).alias("fields"))


def filter_arity(records: DataFrame, n: int = L.RECORD_ARITY) -> DataFrame:
    """Records that split into exactly ``n`` fields (this also drops empty records)."""
    fields = L.record_fields(F.col("record"))
    return records.where(F.size(fields) == n).select("file_path", fields.alias("fields"))


def file_keys(files: DataFrame) -> DataFrame:
    """Subject, sensor and device of each distinct file path, from its name."""
    paths = files.select("file_path").distinct()
    path = F.col("file_path")
    return (paths.where(L.short_name_guard(path))
            .select("file_path", L.file_subject(path).alias("subject_id"),
                    L.file_sensor(path).alias("sensor"), L.file_device(path).alias("device")))


def cast_fields(six_field: DataFrame) -> DataFrame:
    """Type six-field records; a value that does not parse becomes null and the row stays."""
    path, fields = F.col("file_path"), F.col("fields")
    return (six_field.where(L.short_name_guard(path)).select(
        L.file_subject(path).alias("subject_id"),
        L.file_sensor(path).alias("sensor"),
        L.file_device(path).alias("device"),
        L.parse_int(L.field(fields, 0)).alias("record_subject"),
        L.field(fields, 1).alias("activity_code"),
        L.parse_long(L.field(fields, 2)).alias("timestamp"),
        L.parse_float(L.field(fields, 3)).alias("x"),
        L.parse_float(L.field(fields, 4)).alias("y"),
        L.parse_float(L.field(fields, 5)).alias("z"),
    ))


def filter_same_subject(typed: DataFrame) -> DataFrame:
    """Rows whose record subject equals the file's subject; the record's copy is dropped."""
    same = F.col("record_subject").isNotNull() & F.col("subject_id").isNotNull() \
        & (F.col("record_subject") == F.col("subject_id"))
    return typed.where(same).drop("record_subject")


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Rows with no null in any column; NaN, zero and empty text are values and stay."""
    cond = F.lit(True)
    for c in typed.columns:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def validate_records(records: DataFrame) -> DataFrame:
    """The validating load: keep six-field records whose numbers parse and whose subject matches.

    No null is left, and the schema says so: written tables have required columns.
    """
    typed = cast_fields(filter_arity(records))
    kept = filter_same_subject(drop_incomplete(typed))
    # The default is never used; it tells Spark that the column cannot be null.
    default = lambda c: F.lit("" if kept.schema[c].dataType.typeName() == "string" else 0).cast(kept.schema[c].dataType)
    return kept.select(*[F.coalesce(c, default(c)).alias(c) for c in READING_COLUMNS])


def failfast_records(records: DataFrame) -> DataFrame:
    """The trusting load: subject from the file name, wrong arity dropped, a bad number stops the job.

    The guard sits in the filter that also checks the arity, so column pruning
    cannot remove it and it only looks at six-field records.
    """
    fields = L.record_fields(F.col("record"))
    six = F.size(fields) == L.RECORD_ARITY
    bad = (L.parse_long(L.field(fields, 2)).isNull() | L.parse_float(L.field(fields, 3)).isNull()
           | L.parse_float(L.field(fields, 4)).isNull() | L.parse_float(L.field(fields, 5)).isNull())
    guard = F.when(six & bad, F.raise_error(F.concat(
        F.lit("unparsable number in log record of "), F.col("file_path"), F.lit(": "), F.col("record"))
    )).otherwise(six)
    path = F.col("file_path")
    kept = records.where(guard).where(L.short_name_guard(path))
    return kept.select(
        L.file_subject(path).alias("subject_id"), L.file_sensor(path).alias("sensor"),
        L.file_device(path).alias("device"), L.field(fields, 1).alias("activity_code"),
        L.parse_long(L.field(fields, 2)).alias("timestamp"), L.parse_float(L.field(fields, 3)).alias("x"),
        L.parse_float(L.field(fields, 4)).alias("y"), L.parse_float(L.field(fields, 5)).alias("z"))


def reject_report(records: DataFrame) -> DataFrame:
    """Per file: records kept by the validating load and records dropped, by first failing reason."""
    path = F.col("file_path")
    fields = L.record_fields(F.col("record"))
    rec_subject = L.parse_int(L.field(fields, 0))
    bad_number = (rec_subject.isNull() | L.parse_long(L.field(fields, 2)).isNull()
                  | L.parse_float(L.field(fields, 3)).isNull() | L.parse_float(L.field(fields, 4)).isNull()
                  | L.parse_float(L.field(fields, 5)).isNull())
    file_subject = L.file_subject(path)
    mismatch = file_subject.isNull() | (rec_subject != file_subject)
    outcome = (F.when(F.col("record") == "", "empty")
               .when(F.size(fields) != L.RECORD_ARITY, "wrong_arity")
               .when(bad_number, "bad_number")
               .when(mismatch, "subject_mismatch")
               .otherwise("kept"))
    tagged = records.where(L.short_name_guard(path)).select("file_path", outcome.alias("outcome"))
    counts = [F.count_if(F.col("outcome") == o).alias(o)
              for o in ("kept", "empty", "wrong_arity", "bad_number", "subject_mismatch")]
    return tagged.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"), *counts)


def count_files(records: DataFrame) -> DataFrame:
    """One row per file with its number of records (empty and repeated ones included)."""
    return records.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))


def summarize_log_batch(records: DataFrame) -> DataFrame:
    """Facts about a log batch as (section, value, amount, position).

    ``files`` and ``records`` give counts; ``subject``, ``sensor`` and
    ``activity_code`` list the distinct values among six-field records.  No
    number is parsed, so bad numbers cannot stop the summary.
    """
    six = filter_arity(records)
    path = F.col("file_path")
    facts = (six.where(L.short_name_guard(path))
             .select(L.file_subject(path).alias("subject"), L.file_sensor(path).alias("sensor"),
                     L.field(F.col("fields"), 1).alias("activity_code")))
    n_files = records.select("file_path").distinct().agg(F.count(F.lit(1)).alias("amount")) \
        .select(F.lit("files").alias("section"), F.lit(None).cast("string").alias("value"), "amount",
                F.lit(1).alias("position"))
    n_records = six.agg(F.count(F.lit(1)).alias("amount")) \
        .select(F.lit("records").alias("section"), F.lit(None).cast("string").alias("value"), "amount",
                F.lit(1).alias("position"))
    parts = [n_files, n_records]
    for section, col in (("subject", "subject"), ("sensor", "sensor"), ("activity_code", "activity_code")):
        numbered = number_values(facts.select(F.col(col).alias("key")), "key")
        parts.append(numbered.select(F.lit(section).alias("section"), F.col("key").cast("string").alias("value"),
                                     F.lit(None).cast("bigint").alias("amount"), "position"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "value", F.col("amount").cast("bigint"), F.col("position").cast("int"))


def explore_log_batch(records: DataFrame, activity_code: str, subject_id: int = DEFAULT_SUBJECT,
                      n: int = DEFAULT_PREVIEW_ROWS) -> dict[str, DataFrame]:
    """The exploration job: the batch summary plus the sign flags of one subject's first readings."""
    readings = validate_records(records)
    return {"summary": summarize_log_batch(records),
            "signs": axis_signs(slice_by_code(readings, activity_code, subject_id, n))}


def run_split_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records with their fields."""
    return split_records(read_table(spark, tables_dir, "log_records"))


def run_six_field_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records with exactly six fields."""
    return filter_arity(read_table(spark, tables_dir, "log_records"))


def run_file_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of every log file."""
    return file_keys(read_table(spark, tables_dir, "log_records"))


def run_count_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the batch with their record counts."""
    return count_files(read_table(spark, tables_dir, "log_records"))


def run_cast_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed six-field records."""
    return cast_fields(filter_arity(read_table(spark, tables_dir, "log_records")))


def run_same_subject_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records whose subject matches the file's."""
    return filter_same_subject(cast_fields(filter_arity(read_table(spark, tables_dir, "log_records"))))


def run_drop_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records without nulls."""
    return drop_incomplete(cast_fields(filter_arity(read_table(spark, tables_dir, "log_records"))))


def run_ingest_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file kept and dropped record counts."""
    return reject_report(read_table(spark, tables_dir, "log_records"))


def run_explore_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the log batch."""
    return summarize_log_batch(read_table(spark, tables_dir, "log_records"))


_SIX_SQL = """(SELECT file_path, record, string_split(record, ',') AS fields FROM log_records
  WHERE len(string_split(record, ',')) = 6)"""

_NAME_TOKENS_SQL = "string_split(regexp_extract(file_path, '[^/]*$'), '_')"

_KEYS_SQL = f"""CASE WHEN regexp_matches(trim({_NAME_TOKENS_SQL}[2]), '^[+-]?[0-9]+$')
            THEN TRY_CAST({_NAME_TOKENS_SQL}[2] AS INTEGER) END AS subject_id,
       {_NAME_TOKENS_SQL}[3] AS sensor,
       split_part({_NAME_TOKENS_SQL}[4], '.', 1) AS device"""

SIX_FIELD_RECORDS_SQL = "SELECT file_path, fields FROM " + _SIX_SQL

SPLIT_LOG_RECORDS_SQL = "SELECT file_path, record, string_split(record, ',') AS fields FROM log_records"

COUNT_LOG_FILES_SQL = """
SELECT file_path, CAST(count(*) AS BIGINT) AS n_records FROM log_records GROUP BY file_path
"""

FILE_NAME_KEYS_SQL = f"""
SELECT file_path, {_KEYS_SQL} FROM (SELECT DISTINCT file_path FROM log_records)
"""

CAST_RECORD_FIELDS_SQL = f"""
SELECT {_KEYS_SQL},
       CASE WHEN regexp_matches(trim(fields[1]), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(fields[1]) AS INTEGER) END AS record_subject,
       fields[2] AS activity_code,
       CASE WHEN regexp_matches(trim(fields[3]), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(fields[3]) AS BIGINT) END AS timestamp,
       TRY_CAST(trim(fields[4]) AS FLOAT) AS x,
       TRY_CAST(trim(fields[5]) AS FLOAT) AS y,
       TRY_CAST(trim(fields[6]) AS FLOAT) AS z
FROM {_SIX_SQL}
"""

SAME_SUBJECT_RECORDS_SQL = f"""
SELECT subject_id, sensor, device, activity_code, timestamp, x, y, z FROM ({CAST_RECORD_FIELDS_SQL})
WHERE record_subject IS NOT NULL AND subject_id IS NOT NULL AND record_subject = subject_id
"""

DROP_INCOMPLETE_RECORDS_SQL = f"""
SELECT * FROM ({CAST_RECORD_FIELDS_SQL})
WHERE subject_id IS NOT NULL AND sensor IS NOT NULL AND device IS NOT NULL AND record_subject IS NOT NULL
  AND activity_code IS NOT NULL AND timestamp IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
"""

VALIDATED_READINGS_SQL = f"""
SELECT subject_id, sensor, device, activity_code, timestamp, x, y, z FROM ({DROP_INCOMPLETE_RECORDS_SQL})
WHERE record_subject = subject_id
"""

_INT_SQL = "CASE WHEN regexp_matches(trim({f}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({f}) AS {t}) END"

INGEST_REJECT_REPORT_SQL = f"""
SELECT file_path, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE o = 'kept') AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE o = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE o = 'wrong_arity') AS BIGINT) AS wrong_arity,
       CAST(count(*) FILTER (WHERE o = 'bad_number') AS BIGINT) AS bad_number,
       CAST(count(*) FILTER (WHERE o = 'subject_mismatch') AS BIGINT) AS subject_mismatch
FROM (
  SELECT file_path,
         CASE WHEN record = '' THEN 'empty'
              WHEN len(f) <> 6 THEN 'wrong_arity'
              WHEN rs IS NULL OR ts IS NULL OR TRY_CAST(trim(f[4]) AS FLOAT) IS NULL
                   OR TRY_CAST(trim(f[5]) AS FLOAT) IS NULL OR TRY_CAST(trim(f[6]) AS FLOAT) IS NULL
                THEN 'bad_number'
              WHEN fs IS NULL OR rs <> fs THEN 'subject_mismatch'
              ELSE 'kept' END AS o
  FROM (SELECT file_path, record, f,
               {_INT_SQL.format(f="f[1]", t="INTEGER")} AS rs,
               {_INT_SQL.format(f="f[3]", t="BIGINT")} AS ts,
               {_INT_SQL.format(f=_NAME_TOKENS_SQL + "[2]", t="INTEGER")} AS fs
        FROM (SELECT file_path, record, string_split(record, ',') AS f FROM log_records)))
GROUP BY file_path
"""

EXPLORE_LOGS_SQL = f"""
WITH six AS (SELECT {_KEYS_SQL}, fields[2] AS activity_code FROM {_SIX_SQL})
SELECT 'files' AS section, CAST(NULL AS VARCHAR) AS value, CAST(count(DISTINCT file_path) AS BIGINT) AS amount,
       1 AS position FROM log_records
UNION ALL
SELECT 'records', NULL, CAST(count(*) AS BIGINT), 1 FROM six
UNION ALL
SELECT 'subject', CAST(subject_id AS VARCHAR), NULL, CAST(row_number() OVER (ORDER BY subject_id NULLS FIRST) AS INTEGER)
FROM (SELECT DISTINCT subject_id FROM six)
UNION ALL
SELECT 'sensor', sensor, NULL, CAST(row_number() OVER (ORDER BY sensor NULLS FIRST) AS INTEGER)
FROM (SELECT DISTINCT sensor FROM six)
UNION ALL
SELECT 'activity_code', activity_code, NULL, CAST(row_number() OVER (ORDER BY activity_code NULLS FIRST) AS INTEGER)
FROM (SELECT DISTINCT activity_code FROM six)
"""
