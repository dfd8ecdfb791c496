"""Hand-worked cases for loading, pairing, statistics, windows, labels and metrics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from motionlab.operators import activities, explore, metrics, profile, records, series

READINGS = "subject_id int, sensor string, device string, activity_code string, timestamp bigint, x float, y float, z float"
PATH = "phone/accel/data_1600_accel_phone.txt"

# Each record with the outcome of the validating load and of the trusting load.
BAD_RECORDS = [
    ("1600,A,100,1.5,-2.25,0.0", "keep", "keep"),
    ("1601,A,101,1,2,3", "drop", "keep"),
    ("1600,A,102,1,2", "drop", "drop"),
    ("1600,A,103,1,2,3,4", "drop", "drop"),
    ("1600,A,104,abc,2,3", "drop", "error"),
    ("1600,A,105.0,1,2,3", "drop", "error"),
    ("1600,,106,1,2,3", "keep", "keep"),
    ("1600,A,107,nan,inf,3", "keep", "keep"),
    ("abc,A,108,1,2,3", "drop", "keep"),
    ("01600, A, 109 ,1,2,3", "keep", "keep"),
    ("1600,A,110,1,2,", "drop", "error"),
    ("1600,A,111,1,2,3;", "drop", "error"),
    ("", "drop", "drop"),
]


def records_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, record string")


def validated_count(df):
    return records.validate_records(df).count()


def test_validated_values_and_padding(spark):
    rows = records.validate_records(records_df(spark, [(PATH, "01600, A, 109 ,1,2,3"),
                                                       (PATH, "1600,A,107,nan,inf,3")])).collect()
    by_ts = {r.timestamp: r for r in rows}
    assert by_ts[109].activity_code == " A" and by_ts[109].subject_id == 1600
    assert math.isnan(by_ts[107].x) and math.isinf(by_ts[107].y)


def test_failfast_ignores_record_subject(spark):
    rows = records.failfast_records(records_df(spark, [(PATH, "abc,A,108,1,2,3")])).collect()
    assert rows[0].subject_id == 1600


def test_carriage_return_file_is_one_record(spark):
    glued = "1600,A,1,1,2,3\r\n1600,A,2,1,2,3\r\n"
    df = records_df(spark, [(PATH, glued)])
    assert validated_count(df) == 0
    assert records.failfast_records(df).count() == 0


def test_file_name_keys(spark):
    df = records_df(spark, [("watch/gyro/x_1601_gyro_watch.v2.txt", ""),
                            ("phone/accel/x_1601_accel_phone_partial.txt", ""),
                            ("phone/accel/x_abc_accel_phone.txt", "")])
    got = {r.file_path: (r.subject_id, r.sensor, r.device) for r in records.file_keys(df).collect()}
    assert got["watch/gyro/x_1601_gyro_watch.v2.txt"] == (1601, "gyro", "watch")
    assert got["phone/accel/x_1601_accel_phone_partial.txt"] == (1601, "accel", "phone")
    assert got["phone/accel/x_abc_accel_phone.txt"] == (None, "accel", "phone")


def test_short_file_name_stops_the_job(spark):
    df = records_df(spark, [("phone/accel/data_1600.txt", "1600,A,1,1,2,3")])
    with pytest.raises(Exception, match="fewer than four"):
        records.validate_records(df).collect()


def test_reject_report_reasons(spark):
    rows = [(PATH, r) for r, _, _ in BAD_RECORDS]
    rep = records.reject_report(records_df(spark, rows)).collect()[0]
    assert rep.records == len(BAD_RECORDS)
    assert rep.kept == 4 and rep.empty == 1 and rep.wrong_arity == 2
    assert rep.kept + rep.empty + rep.wrong_arity + rep.bad_number + rep.subject_mismatch == rep.records
    assert rep.subject_mismatch == 1 and rep.bad_number == 5


def pairing_rows(spark):
    r = [(1600, "accel", "phone", "A", 1, 1.0, 2.0, 3.0), (1600, "gyro", "phone", "A", 1, 4.0, 5.0, 6.0),
         (1600, "gyro", "phone", "A", 2, 4.0, 5.0, 6.0), (1600, "accel", "phone", "A", 2, 1.0, 2.0, 3.0),
         (1600, "accel", "phone", "A", 3, 1.0, 2.0, 3.0),
         (1600, "accel", "phone", "A", 4, 1.0, 2.0, 3.0), (1600, "accel", "phone", "A", 4, 7.0, 8.0, 9.0),
         (1600, "accel", "phone", "A", 5, 2.0, 0.0, 0.0), (1600, "accel", "phone", "A", 5, 1.0, 9.0, 9.0),
         (1600, "gyro", "phone", "A", 5, 4.0, 5.0, 6.0)]
    return spark.createDataFrame(r, READINGS)


def dim(spark, rows=(("A", "Walking"),)):
    return spark.createDataFrame(list(rows), "code string, activity string")


def test_pairing_by_sensor_name(spark):
    joined = activities.join_activities(pairing_rows(spark), dim(spark))
    got = {r.timestamp: tuple(r[c] for c in series.CHANNELS) for r in series.pair_sensors(joined).collect()}
    assert got == {1: (1, 2, 3, 4, 5, 6), 2: (1, 2, 3, 4, 5, 6), 5: (1, 9, 9, 4, 5, 6)}


def test_exact_pairing_needs_one_of_each(spark):
    joined = activities.join_activities(pairing_rows(spark), dim(spark))
    got = {r.timestamp for r in series.pair_sensors_exact(joined, 1600, "walk").collect()}
    assert got == {1, 2}


def test_pairing_ignores_row_order(spark):
    df = pairing_rows(spark)
    joined = activities.join_activities(df, dim(spark))
    a = sorted(series.pair_sensors(joined).collect())
    b = sorted(series.pair_sensors(activities.join_activities(df.orderBy(F.rand(3)).repartition(3), dim(spark))).collect())
    assert a == b


def test_percentiles_and_moments(spark):
    rows = [(1600, "accel", "phone", "A", t, float(v), 0.0, 0.0) for t, v in enumerate([1, 2, 3, 4])]
    rows += [(1601, "accel", "phone", "A", 9, 7.0, 0.0, 0.0)]
    joined = activities.join_activities(spark.createDataFrame(rows, READINGS), dim(spark))
    got = {r.subject_id: r for r in profile.axis_profile(joined).collect()}
    four, one = got[1600], got[1601]
    assert [four[f"x_{s}"] for _, s in profile.PERCENTILES] == pytest.approx([1.15, 1.75, 2.5, 3.25, 3.85])
    assert four.x_avg == 2.5 and four.x_std == pytest.approx(1.290994, abs=1e-6)
    assert all(one[f"x_{s}"] == 7.0 for _, s in profile.PERCENTILES) and one.x_std is None


def test_nan_ranks_above_infinity(spark):
    vals = [1.0, float("inf"), float("nan")]
    rows = [(1600, "accel", "phone", "A", t, v, 0.0, 0.0) for t, v in enumerate(vals)]
    joined = activities.join_activities(spark.createDataFrame(rows, READINGS), dim(spark))
    r = profile.axis_profile(joined).collect()[0]
    assert r.x_min == 1.0 and math.isnan(r.x_max) and math.isnan(r.x_avg) and math.isnan(r.x_std)
    assert r.x_p05 == pytest.approx(1.0 + 0.1 * (math.inf - 1.0)) or math.isinf(r.x_p05)
    assert math.isnan(r.x_p95)


def test_null_activity_is_its_own_group(spark):
    rows = [(1600, "accel", "phone", "X", 1, 1.0, 1.0, 1.0), (1600, "accel", "phone", "Y", 2, 3.0, 3.0, 3.0)]
    joined = activities.join_activities(spark.createDataFrame(rows, READINGS),
                                        dim(spark, [("X", None), ("Y", None)]))
    got = profile.axis_profile(joined).collect()
    assert len(got) == 1 and got[0].activity is None and got[0].x_p50 == 2.0


def test_leads_cross_gaps_and_lags_mirror(spark):
    rows = [(1600, s, "phone", "A", t, float(t), 0.0, 0.0) for t in (1, 5, 100, 101) for s in ("accel", "gyro")]
    paired = series.pair_sensors(activities.join_activities(spark.createDataFrame(rows, READINGS), dim(spark)))
    leads = {r.timestamp: (r.lead_1_accel_x, r.lead_2_accel_x) for r in series.lead_features(paired, 2).collect()}
    lags = {r.timestamp: (r.lag_1_accel_x, r.lag_2_accel_x) for r in series.lag_features(paired, 2).collect()}
    assert leads == {1: (5.0, 100.0), 5: (100.0, 101.0), 100: (101.0, None), 101: (None, None)}
    assert lags == {1: (None, None), 5: (1.0, None), 100: (5.0, 1.0), 101: (100.0, 5.0)}


def test_labels(spark):
    acts = dim(spark, [("H", "Eating Soup"), ("L", "Heating"), ("K", "Drinking"), ("X", None),
                       ("T", "  Eating a sandwich ")])
    got = {r.code: r.eating for r in activities.flag_keywords(acts).collect()}
    assert got == {"H": True, "L": True, "K": False, "X": False, "T": True}
    none = {r.code: r.eating for r in activities.flag_keywords(acts, []).collect()}
    assert not any(none.values())
    order = [r.code for r in activities.flag_keywords(acts).orderBy("position").collect()]
    assert order == ["H", "L", "T", "K", "X"]


def test_sorted_activities_code_point_order(spark):
    acts = dim(spark, [("1", "eating"), ("2", "Eating"), ("3", " Zebra"), ("4", None), ("5", "Eating")])
    got = [r.code for r in activities.sort_by_name_desc(acts).orderBy("position").collect()]
    assert got == ["1", "2", "5", "3", "4"]


def test_signs_treat_zero_and_nan_as_positive(spark):
    rows = [(1600, "accel", "phone", "A", 1, 0.0, -0.0, float("nan")),
            (1600, "gyro", "phone", "A", 1, float("-inf"), 1.0, -1.0)]
    df = explore.axis_signs(explore.slice_by_code(spark.createDataFrame(rows, READINGS), "A"))
    got = [(r.sensor, r.x_positive, r.y_positive, r.z_positive) for r in df.orderBy("position").collect()]
    assert got == [("gyro", False, True, False), ("accel", True, True, True)]


def scores(spark):
    rows = [(1, "m", 0.9, 1), (2, "m", 0.8, 1), (3, "m", 0.8, 0), (4, "m", 0.4, 1), (5, "m", 0.3, 0), (6, "m", 0.1, 0)]
    return spark.createDataFrame(rows, "example_id long, model string, probability double, label int")


def test_auc_with_ties(spark):
    r = metrics.roc_auc(scores(spark)).collect()[0]
    assert r.auc == pytest.approx(0.833333, abs=1e-6) and r.n == 6 and r.auc_4 == 0.8333


def test_best_f1_threshold(spark):
    r = metrics.confusion_matrix(scores(spark)).collect()[0]
    assert (r.threshold, r.tp, r.fp, r.fn, r.tn) == (0.4, 3, 1, 0, 2)
    assert r.f1 == pytest.approx(6 / 7) and r.error_0 == pytest.approx(1 / 3) and r.error_1 == 0.0


def test_fixed_threshold_metrics(spark):
    r = metrics.classification_metrics(scores(spark), 0.5).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2)
    assert r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(2 / 3)
    assert r.accuracy == pytest.approx(4 / 6)


def test_auc_null_without_both_classes(spark):
    rows = [(1, "m", 0.9, 1), (2, "m", 0.1, 1)]
    df = spark.createDataFrame(rows, "example_id long, model string, probability double, label int")
    assert metrics.roc_auc(df).collect()[0].auc is None


def test_stored_scores_dedup_and_nulls(spark):
    sc = spark.createDataFrame([(1, "m", 0.9, 1.0), (1, "m", 0.9, 1.0), (1, "m", 0.2, 0.0), (2, "m", None, None),
                                (9, "m", 0.5, 1.0)],
                               "example_id long, model string, probability double, prediction double")
    ex = spark.createDataFrame([(1, "valid", [0.0], 1), (2, "valid", [0.0], 0)],
                               "example_id long, split string, features array<double>, label int")
    assert metrics.scored_examples(sc, ex).count() == 2


def test_percentiles_next_to_infinite_values(spark):
    vals = [float("-inf"), 1.0, 2.0, 3.0, float("inf")]
    rows = [(1600, "accel", "phone", "A", t, v, 0.0, 0.0) for t, v in enumerate(vals)]
    joined = activities.join_activities(spark.createDataFrame(rows, READINGS), dim(spark))
    r = profile.axis_percentiles(joined).collect()[0]
    assert (r.x_p05, r.x_p25, r.x_p50, r.x_p75, r.x_p95) == (float("-inf"), 1.0, 2.0, 3.0, float("inf"))


def test_recording_sessions_split_at_long_gaps(spark):
    from motionlab.operators import quality
    ticks = [0, 50_000_000, 100_000_000, 2_100_000_000, 2_150_000_000, 9_000_000_000]
    rows = [(1600, "accel", "phone", "A", t, 0.0, 0.0, 0.0) for t in ticks]
    rows.append(rows[0])
    out = sorted((r.session, r.start_tick, r.end_tick, r.rows, r.ticks)
                 for r in quality.recording_sessions(spark.createDataFrame(rows, READINGS)).collect())
    assert out == [(0, 0, 100_000_000, 4, 3), (1, 2_100_000_000, 2_150_000_000, 2, 2),
                   (2, 9_000_000_000, 9_000_000_000, 1, 1)]


def test_reject_report_agrees_with_the_validated_load(spark, odd_tables):
    from motionlab.session import read_table
    logs = read_table(spark, odd_tables, "log_records")
    report = records.reject_report(logs).collect()
    assert all(r.records == r.kept + r.empty + r.wrong_arity + r.bad_number + r.subject_mismatch for r in report)
    assert sum(r.records for r in report) == logs.count()
    assert sum(r.kept for r in report) == records.validate_records(logs).count()


def test_log_exploration_reports(spark):
    rows = [(PATH, "1600,A,3,1.0,-1.0,0.0"), (PATH, "1600,A,1,-2.0,2.0,nan"), (PATH, "1600,B,2,1,2,3"),
            (PATH, "1600,A,4,abc,1,1"), (PATH, "")]
    reports = records.explore_log_batch(records_df(spark, rows), "A")
    summary = {(r.section, r.value): r.amount for r in reports["summary"].collect()}
    assert summary[("files", None)] == 1 and summary[("records", None)] == 4
    assert ("activity_code", "A") in summary and ("activity_code", "B") in summary
    signs = [(r.timestamp, r.x_positive, r.y_positive, r.z_positive)
             for r in reports["signs"].orderBy("position").collect()]
    assert signs == [(1, False, True, True), (3, True, False, True)]
