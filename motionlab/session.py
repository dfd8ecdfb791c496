"""Session-level helpers: table access, shared work folders and guarded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast by ``bounded_broadcast``.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that ``spread`` gives one task: sorting them takes a few hundred MB.
TASK_ROWS = 500_000
# Spark's setting that removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Path by which a stream reads the table ``name``, be it one Parquet file or a folder of them.

    A stream takes a single file only through a pattern; this one matches just the table's name.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, under the shared ``spark.checkpoint.dir``.

    A session that names no checkpoint folder gets one under its warehouse
    directory, which a cluster shares between the driver and the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        root = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


# Work folders made by this process that still exist.
_made: set[str] = set()


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/motionlab/{label}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared work folder and read it back.

    Later steps then see the same rows even if executors are lost, and read
    only the columns they need.  Nothing needs the shuffle files of the write any
    more, so they go at once and do not fill the disks of a job with many steps.
    """
    path, conf = work_path(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Work tables fill much of a large job's disk; this makes texts a third smaller than Spark's usual codec.
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_work(spark: SparkSession, *frames: DataFrame) -> None:
    """Delete work folders that this process made: those that ``frames`` read, or all without frames."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    read = {f.rsplit("/", 1)[0] for df in frames for f in df.inputFiles()}
    for path in sorted(_made):
        if not frames or any(r.endswith(path.split(":", 1)[-1]) for r in read):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            _made.discard(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used wherever a later step must see exactly the same rows and partitions
    as an earlier one, even if executors are lost and tasks are re-run.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    Larger inputs are returned unchanged so that Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, count: int, *cols: str) -> DataFrame:
    """Shuffle ``df`` of about ``count`` rows by ``cols``, with so many tasks that none gets much more than ``TASK_ROWS``.

    Left to itself, Spark sizes tasks by compressed bytes, and rows that compress well then fill the memory.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS)), *cols)


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Equi-join condition on ``cols`` where null keys match each other."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating null keys as equal; keeps one copy of each key."""
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])
