"""Statistical comparisons: readings of two batches, and models on the same examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.operators.metrics import scored_examples
from motionlab.operators.ordinal import prefix_sums, value_slice
from motionlab.operators.profile import value_counts
from motionlab.operators.records import VALIDATED_READINGS_SQL, validate_records
from motionlab.session import read_table, save

DRIFT_KEYS = ["device", "sensor"]
DIGITS = 12


def drift_report(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distance between the distributions of stored and new readings, per device, sensor and axis.

    The two-sample Kolmogorov-Smirnov distance: the largest difference, over all values,
    between the shares of readings at or below it; null where one side has none.  NaN counts
    as one value above infinity.  Values are counted first, so repeats cost nothing.
    """
    sides = {"stored": stored, "new": new}
    counts = [value_counts(df, DRIFT_KEYS).select(*DRIFT_KEYS, "axis", "v", *[(F.col("c") if s == side else F.lit(0).cast("long")).alias(s) for s in sides])
              for side, df in sides.items()]
    both = counts[0].union(counts[1]).groupBy(*DRIFT_KEYS, "axis", "v").agg(*[F.sum(s).alias(s) for s in sides])
    ranked = prefix_sums(both, [*DRIFT_KEYS, "axis"], ["v"], {s: s for s in sides}, value_slice("v"))
    share = {s: (F.col(f"{s}_before") + F.col(s)) / F.nullif(F.col(f"{s}_total"), F.lit(0)) for s in sides}
    return ranked.groupBy(*DRIFT_KEYS, "axis").agg(
        F.max("stored_total").alias("stored_rows"), F.max("new_total").alias("new_rows"),
        F.round(F.max(F.abs(share["stored"] - share["new"])), DIGITS).alias("distance"))


def _credits(scores: DataFrame) -> DataFrame:
    """Each example's credit under each model: the share of the other class that its score is on the right side of."""
    counts = scores.groupBy("pair", "side", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    ranked = prefix_sums(counts, ["pair", "side"], ["score"], {"pos": "pos", "neg": "neg"}, value_slice("score"))
    lower = (F.col("neg_before") + F.col("neg") / 2) / F.nullif(F.col("neg_total"), F.lit(0))
    higher = (F.col("pos_total") - F.col("pos_before") - F.col("pos") / 2) / F.nullif(F.col("pos_total"), F.lit(0))
    ranked = ranked.select("pair", "side", "score", lower.alias("lower"), higher.alias("higher"))
    return scores.join(ranked, ["pair", "side", "score"]).select(
        "pair", "side", "example_id", "label", F.when(F.col("label") == 1, F.col("lower")).otherwise(F.col("higher")).alias("credit"))


def compare_model_pairs(scored: DataFrame) -> DataFrame:
    """Whether two models' areas under the ROC curve differ by more than chance (DeLong), for every two models.

    ``scored`` holds model, example_id, probability and label; several probabilities of one
    example count as their mean.  Models are compared on the examples that both scored.
    """
    means = save(scored.groupBy("model", "example_id", "label").agg(F.avg("probability").alias("score")), "scores")
    models = [r[0] for r in means.select("model").distinct().orderBy("model").collect()]
    # An example goes to each pair of its own models, so it is compared where both scored it.
    scores = F.array_sort(F.collect_list(F.struct("model", "score")))
    own = means.groupBy("example_id", "label").agg(scores.alias("own"))
    pairs = F.flatten(F.transform("own", lambda a: F.transform(
        F.filter("own", lambda b: b["model"] > a["model"]),
        lambda b: F.struct(F.struct(a["model"].alias("model_a"), b["model"].alias("model_b")).alias("pair"), a["score"].alias("a"), b["score"].alias("b")))))
    own = own.where(F.size("own") > 1).select("example_id", "label", F.inline(pairs))
    sides = own.select("pair", "example_id", "label", F.expr("stack(2, 'a', a, 'b', b) AS (side, score)"))
    credit = _credits(save(sides, "sides"))

    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("credit"))).alias(side)

    examples = credit.groupBy("pair", "example_id", "label").agg(of("a"), of("b"))
    positive, negative = F.col("label") == 1, F.col("label") == 0
    d = F.col("a") - F.col("b")
    stats = examples.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("n1"), F.count_if(negative).alias("n0"),
        F.avg(F.when(positive, F.col("a"))).alias("auc_a"), F.avg(F.when(positive, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(positive, d)).alias("v1"), F.var_samp(F.when(negative, d)).alias("v0"))
    error = F.when((F.col("n1") > 1) & (F.col("n0") > 1), F.round(F.sqrt(F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")), DIGITS))
    out = stats.select("pair.*", "n", "auc_a", "auc_b", F.round(F.col("auc_a") - F.col("auc_b"), DIGITS).alias("difference"), error.alias("standard_error"))
    out = out.withColumn("z", F.col("difference") / F.nullif(F.col("standard_error"), F.lit(0.0)))
    # Models that share no example still make a row.
    every = [(a, b) for a in models for b in models if a < b]
    every = scored.sparkSession.createDataFrame(every, "model_a string, model_b string")
    return every.join(out, ["model_a", "model_b"], "left").fillna(0, subset=["n"])


def run_log_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of the log records' readings from the readings table."""
    return drift_report(read_table(spark, tables_dir, "sensor_readings"), validate_records(read_table(spark, tables_dir, "log_records")))


def run_compare_model_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two models' stored scores compared."""
    return compare_model_pairs(scored_examples(read_table(spark, tables_dir, "example_scores"), read_table(spark, tables_dir, "examples")))


LOG_DRIFT_REPORT_SQL = f"""
WITH r AS (SELECT device, sensor, x, y, z, 1 AS s, 0 AS n FROM sensor_readings
           UNION ALL SELECT device, sensor, x, y, z, 0, 1 FROM ({VALIDATED_READINGS_SQL})),
v AS (SELECT device, sensor, u.axis, u.v, sum(s) AS s, sum(n) AS n
      FROM r, unnest([{{axis: 'x', v: x + 0}}, {{axis: 'y', v: y + 0}}, {{axis: 'z', v: z + 0}}]) AS t(u) GROUP BY ALL),
c AS (SELECT *, sum(s) OVER w AS cs, sum(n) OVER w AS cn, sum(s) OVER g AS ts, sum(n) OVER g AS tn
      FROM v WINDOW w AS (PARTITION BY device, sensor, axis ORDER BY v), g AS (PARTITION BY device, sensor, axis))
SELECT device, sensor, axis, CAST(max(ts) AS BIGINT) AS stored_rows, CAST(max(tn) AS BIGINT) AS new_rows,
       round(max(abs(cs / nullif(ts, 0) - cn / nullif(tn, 0))), {DIGITS}) AS distance
FROM c GROUP BY device, sensor, axis
"""

COMPARE_MODEL_PAIRS_SQL = f"""
WITH s AS (SELECT s.model, s.example_id, e.label, avg(s.probability) AS p
           FROM (SELECT DISTINCT * FROM example_scores WHERE probability IS NOT NULL) s JOIN examples e USING (example_id) GROUP BY ALL),
b AS (SELECT a.model AS model_a, b.model AS model_b, a.example_id, a.label, a.p AS pa, b.p AS pb
      FROM s a JOIN s b ON a.example_id = b.example_id AND a.model < b.model),
k AS (SELECT x.model_a, x.model_b, x.example_id, x.label,
             avg(CASE WHEN x.pa = y.pa THEN 0.5 WHEN (x.pa > y.pa) = (x.label = 1) THEN 1 ELSE 0 END) AS ca,
             avg(CASE WHEN x.pb = y.pb THEN 0.5 WHEN (x.pb > y.pb) = (x.label = 1) THEN 1 ELSE 0 END) AS cb
      FROM b x JOIN b y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.label <> y.label GROUP BY ALL),
t AS (SELECT model_a, model_b, count(*) AS n, avg(ca) FILTER (WHERE label = 1) AS auc_a, avg(cb) FILTER (WHERE label = 1) AS auc_b,
             sqrt(var_samp(ca - cb) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
                  + var_samp(ca - cb) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) AS e FROM k GROUP BY ALL)
SELECT model_a, model_b, n, auc_a, auc_b, round(auc_a - auc_b, {DIGITS}) AS difference, round(e, {DIGITS}) AS standard_error,
       round(auc_a - auc_b, {DIGITS}) / nullif(round(e, {DIGITS}), 0) AS z FROM t
"""
