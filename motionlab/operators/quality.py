"""Data-quality reports that explain what the pairing and look-ahead steps do to a recording.

Look-ahead features count rows, not time, so a gap in a recording silently
joins samples that are seconds apart.  ``tick_gap_profile`` measures the gaps;
``class_balance`` shows how the eating label is spread over subjects and
devices before any split.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.operators.activities import join_activities
from motionlab.operators.ordinal import prefix_sums, tick_slice, value_slice, with_group_ranks
from motionlab.operators.profile import AXES, MOMENT_SQL, PERCENTILE_SQL, STD_SQL, axis_profile, profile_columns
from motionlab.operators.series import ACCEL, GYRO, SERIES_KEYS, paired_from_tables
from motionlab.session import join_null_safe, read_table, save

GAP_KEYS = ["subject_id", "activity_code", "device", "sensor"]
# A gap longer than this many ticks (one second of nanosecond ticks) counts as a break in the recording.
DEFAULT_BREAK_TICKS = 1_000_000_000
# The last is half a usual sampling step.
TOLERANCES = (1_000, 10_000, 25_000_000)


def tick_gaps(readings: DataFrame, keys: list[str] = GAP_KEYS) -> DataFrame:
    """Gap between each distinct tick and the next one of the same recording (keys), as ``gap``."""
    ticks = readings.select(*keys, "timestamp").distinct()
    ranked = with_group_ranks(ticks, keys, ["timestamp"], tick_slice("timestamp"), "_r").drop("_r_count")
    nxt = ranked.select(*[F.col(k).alias(f"_n_{k}") for k in keys], (F.col("_r") - 1).alias("_prev"),
                        F.col("timestamp").alias("_next_ts"))
    cond = [F.col(k) == F.col(f"_n_{k}") for k in keys] + [F.col("_r") == F.col("_prev")]
    joined = ranked.join(nxt, cond, "inner")
    return joined.select(*keys, (F.col("_next_ts") - F.col("timestamp")).alias("gap"))


def tick_gap_profile(readings: DataFrame, break_ticks: int = DEFAULT_BREAK_TICKS,
                     keys: list[str] = GAP_KEYS) -> DataFrame:
    """Per recording: rows, distinct ticks, exact median gap, largest gap and gaps above ``break_ticks``."""
    sizes = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("timestamp").alias("ticks"))
    gaps = tick_gaps(readings, keys)
    counts = gaps.groupBy(*keys, "gap").agg(F.count(F.lit(1)).alias("c"))
    ranked = prefix_sums(counts, keys, ["gap"], {"c": "c"}, value_slice("gap"))
    n = F.col("c_total")
    h = F.lit(0.5) * (n - 1)
    lo = F.max(F.when((F.col("c_before") <= F.floor(h)) & (F.floor(h) < F.col("c_before") + F.col("c")),
                      F.col("gap"))).alias("_lo")
    hi = F.max(F.when((F.col("c_before") <= F.ceil(h)) & (F.ceil(h) < F.col("c_before") + F.col("c")),
                      F.col("gap"))).alias("_hi")
    stats = ranked.groupBy(*keys).agg(
        lo, hi, F.max("c_total").alias("_n"), F.max("gap").alias("max_gap"),
        F.sum(F.when(F.col("gap") > F.lit(break_ticks), F.col("c")).otherwise(0)).alias("breaks"))
    frac = F.lit(0.5) * (F.col("_n") - 1) - F.floor(F.lit(0.5) * (F.col("_n") - 1))
    median = F.col("_lo").cast("double") + frac * (F.col("_hi") - F.col("_lo")).cast("double")
    out = sizes.join(stats, keys, "left")
    return out.select(*keys, F.col("rows").cast("bigint"), F.col("ticks").cast("bigint"),
                      median.alias("median_gap"), F.col("max_gap").cast("bigint"),
                      F.coalesce(F.col("breaks"), F.lit(0)).cast("bigint").alias("breaks"))


def recording_sessions(readings: DataFrame, break_ticks: int = DEFAULT_BREAK_TICKS,
                       keys: list[str] = GAP_KEYS) -> DataFrame:
    """Split each recording at gaps longer than ``break_ticks`` and describe every session.

    A session number is the count of breaks up to a tick, a running sum
    computed by ``prefix_sums`` so a long recording is never held in one task.
    Each session reports its first and last tick, rows, distinct ticks and the
    mean ticks per sample step.
    """
    ticks = readings.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = with_group_ranks(ticks, keys, ["timestamp"], tick_slice("timestamp"), "_r").drop("_r_count")
    prev = ranked.select(*[F.col(k).alias(f"_p_{k}") for k in keys], (F.col("_r") + 1).alias("_next"),
                         F.col("timestamp").alias("_prev_ts"))
    cond = [F.col(k) == F.col(f"_p_{k}") for k in keys] + [F.col("_r") == F.col("_next")]
    flagged = ranked.join(prev, cond, "left").select(
        *keys, "timestamp", "_rows",
        (F.col("timestamp") - F.col("_prev_ts") > F.lit(break_ticks)).cast("long").alias("_break"))
    flagged = flagged.fillna(0, subset=["_break"])
    numbered = prefix_sums(flagged, keys, ["timestamp"], {"_break": "_break"}, tick_slice("timestamp"))
    # A tick after a break opens the next session, so its own break counts.
    numbered = numbered.withColumn("session", F.col("_break_before") + F.col("_break"))
    out = numbered.groupBy(*keys, "session").agg(
        F.min("timestamp").alias("start_tick"), F.max("timestamp").alias("end_tick"),
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("ticks"))
    step = F.when(F.col("ticks") > 1, (F.col("end_tick") - F.col("start_tick")) / (F.col("ticks") - 1))
    return out.select(*keys, F.col("session").cast("int"), "start_tick", "end_tick",
                      F.col("rows").cast("bigint"), F.col("ticks").cast("bigint"), step.alias("mean_step"))


def with_session_start(rows: DataFrame, keys: list[str], break_ticks: int | Column = DEFAULT_BREAK_TICKS) -> DataFrame:
    """Add ``first_tick``, where the session of each row began: after a gap of more than ``break_ticks``.

    Rows are compared with the one before within slices of time.  What a slice cannot
    know, the last start before it, comes from a table with one row a slice.
    """
    tick = F.col("timestamp")
    # One struct compares nulls as equal and keeps the join on the partitioning of the windows.
    sliced = rows.withColumns({"_series": F.struct(*keys), "_slice": tick_slice("timestamp"), "_break": F.lit(break_ticks)})
    within = Window.partitionBy("_series", "_slice").orderBy("timestamp")
    starts = sliced.repartition("_series", "_slice").withColumn("_start", F.when(tick - F.lag("timestamp").over(within) > F.col("_break"), tick))
    slices = starts.groupBy("_series", "_slice").agg(*[f(c).alias(n) for n, f, c in (
        ("_min", F.min, "timestamp"), ("_max", F.max, "timestamp"), ("_last", F.max, "_start"), ("_gap", F.max, "_break"))])
    across = Window.partitionBy("_series").orderBy("_slice")
    gap = F.col("_min") - F.lag("_max").over(across)
    slices = slices.withColumn("_opens", F.when(gap.isNull() | (gap > F.col("_gap")), F.col("_min")))
    before = F.last(F.coalesce("_last", "_opens"), ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("_series", "_slice", F.coalesce("_opens", before).alias("_carried"))
    seen = starts.withColumn("_seen", F.max("_start").over(within)).join(slices, ["_series", "_slice"])
    return seen.select(*rows.columns, F.coalesce("_seen", "_carried").alias("first_tick"))


def session_axis_profile(joined: DataFrame, break_ticks: int = DEFAULT_BREAK_TICKS) -> DataFrame:
    """The axis profile of every recording session, so that long and short sessions each speak for themselves."""
    series = ["subject_id", "activity_code", "activity", "device", "sensor"]
    keys = [*series, "first_tick"]
    sessions = save(with_session_start(joined.select(*series, "timestamp", *AXES), series, break_ticks), "sessions")
    sizes = sessions.groupBy(*keys).agg(F.max("timestamp").alias("last_tick"), F.count(F.lit(1)).alias("rows"))
    return join_null_safe(sizes, axis_profile(sessions, keys), keys).select(*keys, "last_tick", "rows", *profile_columns())


def _match_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the two sensors' ticks, in one pass over ticks sorted by series, tolerance and time.

    Each tick takes the earliest waiting tick of the other sensor; since all may wait
    equally long, no other choice gives more pairs.
    """
    current, waiting, kind = None, deque(), None
    for batch in batches:
        pairs: Counter = Counter()
        for *series, tolerance, _, tick, sensor in zip(*(c.to_pylist() for c in batch.columns)):
            own = (*series, tolerance)
            if own != current:
                current, waiting = own, deque()
            while waiting and tick - waiting[0] > tolerance:
                waiting.popleft()
            if waiting and sensor != kind:
                waiting.popleft()
                pairs[own] += 1
            else:
                waiting.append(tick)
                kind = sensor
        columns = [*zip(*((*own, n) for own, n in pairs.items()))] or [()] * 5
        types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*SERIES_KEYS, "tolerance", "pairs"])


def pairing_tolerance(readings: DataFrame, tolerances: Sequence[int] = TOLERANCES) -> DataFrame:
    """How many more ticks pair when the two sensors may lie up to each of ``tolerances`` ticks apart.

    Ticks that both sensors have stay pairs.  Of the others the largest possible number is
    matched, each tick once.  Ticks further apart than the tolerance never meet, so a
    recording is cut there and its stretches are matched apart.
    """
    ticks = readings.groupBy(*SERIES_KEYS, "timestamp").agg(*[F.max(F.col("sensor") == s).alias(s) for s in (ACCEL, GYRO)])
    every = F.explode(F.array(*[F.lit(k).cast("long") for k in tolerances])).alias("tolerance")
    alone = ticks.where(F.col(ACCEL) != F.col(GYRO)).select(*SERIES_KEYS, every, "timestamp", ACCEL)
    keys = [*SERIES_KEYS, "tolerance", "first_tick"]
    stretches = with_session_start(alone, keys[:-1], F.col("tolerance")).select(*keys, "timestamp", ACCEL)
    ordered = stretches.repartition(*keys).sortWithinPartitions(*keys, "timestamp")
    extra = ordered.mapInArrow(_match_ticks, "subject_id int, activity_code string, device string, tolerance long, pairs long")
    extra = extra.groupBy(*keys[:-1]).agg(F.sum("pairs").alias("extra_paired"))
    paired = ticks.groupBy(*SERIES_KEYS).agg(F.count_if(F.col(ACCEL) & F.col(GYRO)).alias("paired")).select(*SERIES_KEYS, every, "paired")
    return join_null_safe(paired, extra, keys[:-1], "left").fillna(0, subset=["extra_paired"])


def class_balance(paired: DataFrame) -> DataFrame:
    """Paired samples per subject and device with the number and share labelled eating."""
    out = paired.groupBy("subject_id", "device").agg(F.count(F.lit(1)).alias("samples"),
                                                     F.sum("eating").alias("eating"))
    return out.select("subject_id", "device", F.col("samples").cast("bigint"), F.col("eating").cast("bigint"),
                      (F.col("eating") / F.col("samples")).alias("eating_share"))


def run_tick_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording gaps of every subject, code, device and sensor in the readings table."""
    return tick_gap_profile(read_table(spark, tables_dir, "sensor_readings"))


def run_recording_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording sessions of the readings table, split at gaps over one second."""
    return recording_sessions(read_table(spark, tables_dir, "sensor_readings"))


def run_session_axis_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis profile of every recording session in the readings table."""
    return session_axis_profile(join_activities(read_table(spark, tables_dir, "sensor_readings"),
                                                read_table(spark, tables_dir, "activity_codes")))


def run_pairing_tolerance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further pairs of ticks in the readings table for each tolerance."""
    return pairing_tolerance(read_table(spark, tables_dir, "sensor_readings"))


def run_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eating share of the paired samples per subject and device."""
    return class_balance(paired_from_tables(spark, tables_dir))


TICK_GAP_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT subject_id, activity_code, device, sensor, timestamp FROM sensor_readings),
g AS (SELECT subject_id, activity_code, device, sensor,
             lead(timestamp) OVER (PARTITION BY subject_id, activity_code, device, sensor ORDER BY timestamp)
               - timestamp AS gap FROM t),
s AS (SELECT subject_id, activity_code, device, sensor, count(*) AS rows, count(DISTINCT timestamp) AS ticks
      FROM sensor_readings GROUP BY ALL),
q AS (SELECT subject_id, activity_code, device, sensor, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap,
             max(gap) AS max_gap, count(*) FILTER (WHERE gap > 1000000000) AS breaks
      FROM g WHERE gap IS NOT NULL GROUP BY ALL)
SELECT s.subject_id, s.activity_code, s.device, s.sensor, CAST(s.rows AS BIGINT) AS rows,
       CAST(s.ticks AS BIGINT) AS ticks, q.median_gap, CAST(q.max_gap AS BIGINT) AS max_gap,
       CAST(coalesce(q.breaks, 0) AS BIGINT) AS breaks
FROM s LEFT JOIN q USING (subject_id, activity_code, device, sensor)
"""

CLASS_BALANCE_SQL = """
SELECT subject_id, device, CAST(count(*) AS BIGINT) AS samples, CAST(sum(eating) AS BIGINT) AS eating,
       sum(eating) / count(*) AS eating_share
FROM (SELECT r.subject_id, r.device,
             CAST(coalesce(contains(lower(c.activity), 'eating'), false) AS INTEGER) AS eating
      FROM sensor_readings r JOIN activity_codes c ON r.activity_code = c.code
      GROUP BY r.subject_id, r.activity_code, c.activity, r.device, r.timestamp
      HAVING count(*) FILTER (WHERE sensor = 'accel') > 0 AND count(*) FILTER (WHERE sensor = 'gyro') > 0)
GROUP BY subject_id, device
"""

RECORDING_SESSIONS_SQL = """
WITH t AS (SELECT subject_id, activity_code, device, sensor, timestamp, count(*) AS n
           FROM sensor_readings GROUP BY ALL),
b AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w > 1000000000 THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY subject_id, activity_code, device, sensor ORDER BY timestamp)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY subject_id, activity_code, device, sensor ORDER BY timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM b)
SELECT subject_id, activity_code, device, sensor, CAST(session AS INTEGER) AS session,
       min(timestamp) AS start_tick, max(timestamp) AS end_tick, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS ticks,
       CASE WHEN count(*) > 1 THEN (max(timestamp) - min(timestamp)) / (count(*) - 1) END AS mean_step
FROM s GROUP BY subject_id, activity_code, device, sensor, session
"""

SESSION_AXIS_PROFILE_SQL = f"""
WITH j AS (SELECT r.*, a.activity FROM sensor_readings r JOIN activity_codes a ON r.activity_code = a.code),
b AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= {DEFAULT_BREAK_TICKS} THEN 0 ELSE 1 END AS opens
      FROM j WINDOW w AS (PARTITION BY subject_id, activity_code, activity, device, sensor ORDER BY timestamp)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY subject_id, activity_code, activity, device, sensor ORDER BY timestamp) AS k FROM b)
SELECT subject_id, activity_code, activity, device, sensor, min(timestamp) AS first_tick, max(timestamp) AS last_tick, count(*) AS rows,
       {MOMENT_SQL}, {PERCENTILE_SQL}, {STD_SQL}
FROM s GROUP BY subject_id, activity_code, activity, device, sensor, k
"""
