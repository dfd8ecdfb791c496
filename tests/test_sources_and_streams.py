"""Log files on disk, example folders and restartable streams."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from motionlab.operators import profile, records, series
from motionlab.plans import training
from motionlab.session import read_table
from motionlab.sources import logs
from motionlab.streaming import ingest as stream_ingest
from motionlab.streaming import pairing as stream_pairing
from motionlab.streaming import profile as stream_profile
from motionlab.streaming.partials import Partials
from tests.compare import norm, same_rows


def write_log_tree(root: str, files: dict[str, list[str]]) -> None:
    """Write each file's records joined by the record separator, ending with one."""
    for rel, recs in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(r + ";\n" for r in recs))


def test_log_files_round_trip(spark, tables, scratch):
    table = read_table(spark, tables, "log_records").where(F.col("record") != "")
    files: dict[str, list[str]] = {}
    for r in table.collect():
        files.setdefault(r.file_path, []).append(r.record)
    files["phone/accel/rec999_1999_accel_phone_partial.txt"] = []
    write_log_tree(scratch, files)
    back = logs.read_log_records(spark, scratch)
    assert Counter((r.file_path, r.record) for r in back.collect()) == \
        Counter((p, rec) for p, recs in files.items() for rec in recs)
    assert logs.list_log_files(spark, scratch).count() == len(files)


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders so a stream can take them one at a time."""
    pieces = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    names = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        pieces.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def test_stream_ingest_resumes_without_loss_or_repeats(spark, tables, scratch):
    source = read_table(spark, tables, "log_records")
    staged = split_into_files(source, f"{scratch}/staged", 4)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    out, ckpt = f"{scratch}/readings", f"{scratch}/ckpt"
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(incoming, f"batch{i}-{name}"))
        q = stream_ingest.start_ingest(stream_ingest.log_record_stream(spark, incoming, max_files_per_trigger=1),
                                       out, ckpt)
        q.awaitTermination()
    got = Counter(tuple(norm(v) for v in r) for r in stream_ingest.read_ingested(spark, out).collect())
    exp = Counter(tuple(norm(v) for v in r) for r in records.validate_records(source).collect())
    assert got == exp


def test_stream_pairs_and_profile_match_batch(spark, tables, scratch):
    readings = read_table(spark, tables, "sensor_readings")
    acts = read_table(spark, tables, "activity_codes")
    staged = split_into_files(readings, f"{scratch}/staged", 3)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(incoming, f"b{i}-{name}"))
        qp = stream_pairing.start_pairing(stream_pairing.reading_stream(spark, incoming, max_files_per_trigger=1),
                                          acts, f"{scratch}/pairs", f"{scratch}/ckpt-pairs", merge_every=2)
        qp.awaitTermination()
        qs = stream_profile.start_profile(stream_pairing.reading_stream(spark, incoming, max_files_per_trigger=1),
                                          acts, f"{scratch}/state", f"{scratch}/ckpt-profile", merge_every=2)
        qs.awaitTermination()
    assert any(name.startswith("merged-") for name in os.listdir(f"{scratch}/pairs"))
    batch_pairs = series.pair_sensors(profile.join_activities(readings, acts))
    ok, why = same_rows([tuple(norm(v) for v in r) for r in stream_pairing.current_pairs(spark, f"{scratch}/pairs").collect()],
                        [tuple(norm(v) for v in r) for r in batch_pairs.collect()])
    assert ok, why
    batch_profile = profile.axis_profile(profile.join_activities(readings, acts))
    ok, why = same_rows([tuple(norm(v) for v in r) for r in stream_profile.current_profile(spark, f"{scratch}/state").collect()],
                        [tuple(norm(v) for v in r) for r in batch_profile.collect()], tol=1e-9)
    assert ok, why


def test_prepared_examples_split_is_complete_and_repeatable(spark, tables, scratch):
    readings = read_table(spark, tables, "sensor_readings")
    acts = read_table(spark, tables, "activity_codes")
    a = training.prepare_training_examples(readings, acts, f"{scratch}/t", f"{scratch}/v")
    rows_a = Counter((r.split, tuple(r.features), r.label) for r in a.collect())
    b = training.prepare_training_examples(readings, acts, f"{scratch}/t", f"{scratch}/v")
    rows_b = Counter((r.split, tuple(r.features), r.label) for r in b.collect())
    assert rows_a == rows_b
    n = sum(rows_a.values())
    valid = sum(c for (s, _, _), c in rows_a.items() if s == "valid")
    assert abs(valid / n - 0.2) <= 4 * (0.16 / n) ** 0.5


def test_partials_survive_a_repeated_batch(spark, scratch):
    """Made-up counts: merged every third batch, with one batch written twice after its merge, as after a stop."""
    def add(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    state = Partials(spark, f"{scratch}/state", add, every=3)
    for batch in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        state.add(spark.createDataFrame([("a", 1), (f"b{batch}", 10)], "k string, n long"), batch)
    assert {r.k: r.n for r in state.current().collect()} == {"a": 7, **{f"b{k}": 10 for k in range(7)}}
    assert not os.path.exists(f"{scratch}/state/batch-0") and os.path.exists(f"{scratch}/state/merged-5")


def folder_tables(spark, folder: str) -> str:
    """Made-up tables, each a folder of several Parquet files."""
    rows = [(1600, sensor, "phone", "A", tick, float(tick), 0.5, -1.0) for tick in range(6) for sensor in ("accel", "gyro")]
    tables = {"sensor_readings": spark.createDataFrame(rows, stream_pairing.READING_SCHEMA),
              "activity_codes": spark.createDataFrame([("walking", "A")], "activity string, code string"),
              "log_records": spark.createDataFrame([(f"phone/data_1600_{r[1]}_phone.txt", f"1600,A,{r[4]},{r[5]},{r[6]},{r[7]}") for r in rows],
                                                   stream_ingest.LOG_RECORD_SCHEMA)}
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_profile_reads_a_table_of_several_files(spark, scratch):
    folder = folder_tables(spark, f"{scratch}/tables")
    found = stream_profile.run_stream_axis_profile(spark, folder).collect()
    assert sorted((r.sensor, r.activity, r.x_min, r.x_p50, r.x_max) for r in found) == [(s, "walking", 0, 2.5, 5) for s in ("accel", "gyro")]


def test_stream_pairs_and_ingest_read_tables_of_several_files(spark, scratch):
    folder = folder_tables(spark, f"{scratch}/tables")
    assert sorted(r.timestamp for r in stream_pairing.run_stream_pair_sensors(spark, folder).collect()) == list(range(6))
    assert stream_ingest.run_stream_ingest_logs(spark, folder).count() == 12
