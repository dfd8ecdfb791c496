"""Evaluation of scored examples: exact ROC AUC, confusion matrices and class-1 metrics.

All metrics take a table of (group..., score, label) and are computed per group
(usually per model).  Scores are first counted per distinct value, so the work
that needs an order runs over distinct scores, and ``prefix_sums`` supplies the
running class counts slice by slice instead of in a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.operators.ordinal import number_rows, prefix_sums, value_slice
from motionlab.session import read_table

GROUP = ["model"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def scored_examples(scores: DataFrame, examples: DataFrame) -> DataFrame:
    """Stored scores with their example's label.

    Rows with a null probability or no matching example are left out; exact
    repeated rows count once, while two different scores of one pair both count.
    """
    kept = scores.where(F.col("probability").isNotNull()).distinct()
    return kept.join(examples.select("example_id", "label"), "example_id", "inner")


def _class_counts(scored: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    counts = scored.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return prefix_sums(counts, group, [score], {"pos": "pos", "neg": "neg"}, value_slice(score))


def roc_auc(scored: DataFrame, group: Sequence[str] = GROUP, score: str = "probability",
            label: str = "label", digits: int = 4) -> DataFrame:
    """Exact area under the ROC curve per group, ties counted one half.

    It is the share of (label 1, label 0) pairs whose label-1 score is higher;
    null when a group lacks either class.  ``auc_<digits>`` rounds half-even.
    """
    group = list(group)
    ranked = _class_counts(scored, group, score, label)
    wins = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2)
    per = ranked.groupBy(*group).agg(F.sum(wins).alias("_u"), F.max("pos_total").alias("_p"),
                                     F.max("neg_total").alias("_n"), F.sum(F.col("pos") + F.col("neg")).alias("n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_u") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return per.select(*group, F.col("n").cast("bigint").alias("n"), auc.alias("auc"),
                      F.bround(auc, digits).alias(f"auc_{digits}"))


def confusion_matrix(scored: DataFrame, threshold: float | None = None, group: Sequence[str] = GROUP,
                     score: str = "probability", label: str = "label") -> DataFrame:
    """Counts at a threshold (positive when score >= threshold) and per-class error rates.

    With no threshold, every distinct score is tried and the one with the best
    class-1 F1 is kept, the highest such score on a tie.
    """
    group = list(group)
    if threshold is not None:
        pred = F.col(score) >= F.lit(threshold)
        pos = F.col(label) == 1
        counts = scored.groupBy(*group).agg(
            F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
        counts = counts.withColumn("threshold", F.lit(threshold).cast("double"))
    else:
        ranked = _class_counts(scored, group, score, label)
        cand = ranked.select(
            *group, F.col(score).cast("double").alias("threshold"),
            (F.col("pos_total") - F.col("pos_before")).alias("tp"),
            (F.col("neg_total") - F.col("neg_before")).alias("fp"),
            F.col("pos_before").alias("fn"), F.col("neg_before").alias("tn"))
        f1 = _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
        best = cand.groupBy(*group).agg(F.max_by(F.struct("threshold", "tp", "fp", "fn", "tn"),
                                                 F.struct(F.coalesce(f1, F.lit(-1.0)), F.col("threshold"))).alias("b"))
        counts = best.select(*group, "b.*")
    tp, fp, fn, tn = (F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn"))
    return counts.select(*group, F.col("threshold"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
                         tn.alias("tn"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                         _ratio(fp, fp + tn).alias("error_0"), _ratio(fn, fn + tp).alias("error_1"))


def classification_metrics(scored: DataFrame, threshold: float = 0.5, group: Sequence[str] = GROUP,
                           score: str = "probability", label: str = "label") -> DataFrame:
    """Class-1 precision, recall and F1, and accuracy, at a fixed threshold (score >= threshold)."""
    cm = confusion_matrix(scored, threshold, group, score, label)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1 = F.when((precision + recall) != 0, 2 * precision * recall / (precision + recall))
    return cm.select(*group, "tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"),
                     f1.alias("f1"), _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def compare_models(scored: DataFrame, group: Sequence[str] = GROUP, score: str = "probability",
                   label: str = "label", threshold: float = 0.5) -> DataFrame:
    """One row per model: AUC, best F1 and its threshold, fixed-threshold metrics and a rank by AUC."""
    group = list(group)
    auc = roc_auc(scored, group, score, label).select(*group, "auc")
    best = confusion_matrix(scored, None, group, score, label).select(
        *group, F.col("f1").alias("best_f1"), F.col("threshold").alias("best_threshold"))
    fixed = classification_metrics(scored, threshold, group, score, label).select(
        *group, "precision", "recall", "f1", "accuracy")
    table = auc.join(best, group, "full").join(fixed, group, "full")
    ranked = number_rows(table, [F.col("auc").desc_nulls_last(), *[F.col(g).asc() for g in group]], "rank")
    return ranked.select(*group, "auc", "best_f1", "best_threshold", "precision", "recall", "f1",
                         "accuracy", "rank")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_examples(read_table(spark, tables_dir, "example_scores"),
                           read_table(spark, tables_dir, "examples"))


def run_validation_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of every model's stored scores."""
    return roc_auc(_stored(spark, tables_dir))


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-F1 confusion matrix of every model's stored scores."""
    return confusion_matrix(_stored(spark, tables_dir))


def run_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 metrics of every model's stored scores at 0.5."""
    return classification_metrics(_stored(spark, tables_dir))


def run_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by AUC on their stored scores."""
    return compare_models(_stored(spark, tables_dir))


_SCORED_SQL = """(SELECT s.model, s.probability, e.label
  FROM (SELECT DISTINCT * FROM example_scores WHERE probability IS NOT NULL) s
  JOIN examples e ON s.example_id = e.example_id)"""

VALIDATION_AUC_SQL = f"""
WITH s AS {_SCORED_SQL},
pairs AS (
  SELECT p.model,
         sum(CASE WHEN p.probability > q.probability THEN 1.0 WHEN p.probability = q.probability THEN 0.5
                  ELSE 0.0 END) AS u
  FROM (SELECT * FROM s WHERE label = 1) p JOIN (SELECT * FROM s WHERE label = 0) q ON p.model = q.model
  GROUP BY p.model),
tot AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = 1) AS np,
               count(*) FILTER (WHERE label = 0) AS nn FROM s GROUP BY model)
SELECT tot.model, CAST(tot.n AS BIGINT) AS n,
       CASE WHEN np > 0 AND nn > 0 THEN pairs.u / (np * nn) END AS auc,
       CASE WHEN np > 0 AND nn > 0 THEN round_even(pairs.u / (np * nn), 4) END AS auc_4
FROM tot LEFT JOIN pairs ON tot.model = pairs.model
"""

_CM_SQL = f"""
WITH s AS {_SCORED_SQL},
t AS (SELECT DISTINCT model, probability AS threshold FROM s),
c AS (SELECT t.model, t.threshold,
             count(*) FILTER (WHERE s.probability >= t.threshold AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.probability >= t.threshold AND s.label = 0) AS fp,
             count(*) FILTER (WHERE s.probability < t.threshold AND s.label = 1) AS fn,
             count(*) FILTER (WHERE s.probability < t.threshold AND s.label = 0) AS tn
      FROM t JOIN s ON t.model = s.model GROUP BY t.model, t.threshold),
b AS (SELECT *, 2.0 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
             row_number() OVER (PARTITION BY model ORDER BY coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), -1) DESC,
                                threshold DESC) AS rk FROM c)
"""

CONFUSION_MATRIX_SQL = _CM_SQL + """
SELECT model, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, f1, fp / nullif(fp + tn, 0) AS error_0, fn / nullif(fn + tp, 0) AS error_1
FROM b WHERE rk = 1
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS {_SCORED_SQL},
c AS (SELECT model, count(*) FILTER (WHERE probability >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE probability >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE probability < 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE probability < 0.5 AND label = 0) AS tn FROM s GROUP BY model),
m AS (SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT model, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM m
"""

COMPARE_MODELS_SQL = _CM_SQL + f""",
best AS (SELECT model, f1 AS best_f1, threshold AS best_threshold FROM b WHERE rk = 1),
auc AS ({VALIDATION_AUC_SQL}),
fixed AS ({CLASSIFICATION_METRICS_SQL})
SELECT auc.model, auc.auc, best.best_f1, best.best_threshold, fixed.precision, fixed.recall, fixed.f1,
       fixed.accuracy, CAST(row_number() OVER (ORDER BY auc.auc DESC NULLS LAST, auc.model) AS INTEGER) AS rank
FROM auc JOIN best ON auc.model = best.model JOIN fixed ON auc.model = fixed.model
"""
