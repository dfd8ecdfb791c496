"""Preparing examples and training, tuning and comparing the eating classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.functions.activity import EATING_KEYWORDS
from motionlab.operators import models as M
from motionlab.operators.activities import join_activities
from motionlab.operators.features import (DEFAULT_SPLIT_SEED, DEFAULT_WEIGHTS, ROW_KEYS, build_examples,
                                          describe_training_table, split_flag, training_table)
from motionlab.operators.metrics import classification_metrics, confusion_matrix, roc_auc
from motionlab.operators.records import filter_arity, validate_records
from motionlab.operators.series import DEFAULT_WINDOW, pair_sensors
from motionlab.session import read_table, work_path
from motionlab.sources.examples import read_example_folders, write_examples

MODEL_NAMES = ("logistic", "forest", "boosted", "network")


def examples_with_split(readings: DataFrame, activities: DataFrame, keywords: Sequence[str] = EATING_KEYWORDS,
                        size: int = DEFAULT_WINDOW, weights: Sequence[float] = DEFAULT_WEIGHTS,
                        seed: int = DEFAULT_SPLIT_SEED, finite_only: bool = False) -> DataFrame:
    """Examples of the readings with a seeded row-level 'train' / 'valid' assignment."""
    examples = build_examples(pair_sensors(join_activities(readings, activities), keywords), size, finite_only=finite_only)
    return examples.withColumn("split", split_flag(F.struct(*ROW_KEYS), weights, seed))


def prepare_training_examples(readings: DataFrame, activities: DataFrame, train_path: str, valid_path: str,
                              keywords: Sequence[str] = EATING_KEYWORDS, size: int = DEFAULT_WINDOW,
                              weights: Sequence[float] = DEFAULT_WEIGHTS,
                              seed: int = DEFAULT_SPLIT_SEED, finite_only: bool = False) -> DataFrame:
    """Build, split and write examples to the two folders; returns the rows read back, tagged by folder."""
    tagged = examples_with_split(readings, activities, keywords, size, weights, seed, finite_only)
    write_examples(tagged, train_path, valid_path)
    return read_example_folders(readings.sparkSession, train_path, valid_path)


def _scores(model, rows: DataFrame, name: str) -> DataFrame:
    scored = M.score(model, rows, keep=[])
    return scored.select(F.lit(name).alias("model"), "probability", "label")


def train_eating_logistic(records: DataFrame, activities: DataFrame, folds: int = M.DEFAULT_FOLDS,
                          grid: dict[str, list] = M.LOGISTIC_GRID, seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    """Logs to a tuned logistic model: its coefficients, intercept, settings and validation AUC."""
    spark = records.sparkSession
    examples = examples_with_split(validate_records(records), activities, seed=seed, finite_only=True)
    train, valid = M.splits(examples)
    tuned = M.fit_logistic(train, grid, folds)
    lr = tuned.model
    rows = [(f"coefficient_{j}", float(v)) for j, v in enumerate(lr.coefficients.toArray())]
    rows += [("intercept", float(lr.intercept)), ("max_iter", float(lr.getMaxIter())),
             ("reg_param", float(lr.getRegParam())),
             ("validation_auc", M.auc_of(lr, M.model_input(valid)))]
    return spark.createDataFrame(rows, "name string, value double")


def tune_tree_models_on(train: DataFrame, valid: DataFrame, folds: int = M.DEFAULT_FOLDS,
                        forest_grid: dict[str, list] = M.FOREST_GRID,
                        boosted_grid: dict[str, list] = M.BOOSTED_GRID, digits: int = 4) -> DataFrame:
    """Forest tuned on tree count and boosted trees on depth; the chosen setting and validation AUC of each."""
    spark = train.sparkSession
    rows = []
    # The two families are tuned concurrently; each submits its own fold fits as Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest_job = pool.submit(M.fit_forest, train, forest_grid, folds)
        boosted_job = pool.submit(M.fit_gbt, train, boosted_grid, folds)
        fitted = (("forest", "num_trees", forest_job.result()), ("boosted", "max_depth", boosted_job.result()))
    for name, param, tuned in fitted:
        chosen = list(tuned.best.values())[0]
        auc = M.auc_of(tuned.model, M.model_input(valid))
        rows.append((name, param, int(chosen), None if auc is None else auc))
    table = spark.createDataFrame(rows, "model string, param string, chosen bigint, validation_auc double")
    return table.withColumn("validation_auc", F.bround("validation_auc", digits))


def tune_tree_models(spark: SparkSession, train_path: str, valid_path: str, folds: int = M.DEFAULT_FOLDS,
                     forest_grid: dict[str, list] = M.FOREST_GRID,
                     boosted_grid: dict[str, list] = M.BOOSTED_GRID) -> tuple[DataFrame, dict[str, int]]:
    """The tree-tuning job over written example folders, with the train and validation row counts."""
    both = read_example_folders(spark, train_path, valid_path)
    train, valid = M.splits(both)
    counts = {"train": train.count(), "valid": valid.count()}
    return tune_tree_models_on(train, valid, folds, forest_grid, boosted_grid), counts


def train_boosted_and_network_on(train: DataFrame, valid: DataFrame, folds: int = M.DEFAULT_FOLDS,
                                 seed: int = M.ASSESS_SEED, hidden: Sequence[int] = M.DEFAULT_HIDDEN,
                                 digits: int = 4) -> tuple[DataFrame, dict]:
    """One seeded boosted model and one network: validation AUC and best-F1 confusion matrix of each.

    The side report lists the predictor columns with their types and roles and
    each model's fold AUCs.
    """
    width = M.feature_width(train)
    (boost, boost_rows), (net, net_rows) = M.at_once(
        lambda: M.assess(lambda: M.boosted(seed=seed), train, valid, folds, seed),
        lambda: M.assess(lambda: M.network(width, hidden, seed), train, valid, folds, seed))
    scored = _scores(boost, valid, "boosted").unionByName(_scores(net, valid, "network"))
    auc = roc_auc(scored).select("model", F.bround("auc", digits).alias("validation_auc"))
    cm = confusion_matrix(scored).select("model", "threshold", "tp", "fp", "fn", "tn")
    table = auc.join(cm, "model")
    report = {"columns": describe_training_table(training_table(train, "train", width)),
              "cross_validation": {"boosted": boost_rows, "network": net_rows}}
    return table.select("model", "validation_auc", "threshold", "tp", "fp", "fn", "tn"), report


def rank_four_models(train: DataFrame, valid: DataFrame, folds: int = M.DEFAULT_FOLDS,
                     hidden: Sequence[int] = M.DEFAULT_HIDDEN) -> tuple[DataFrame, dict[str, str]]:
    """Train the logistic, forest, boosted and network models and rank them on validation metrics."""
    width = M.feature_width(train)
    gb, rf, lr, net = M.at_once(lambda: M.fit_gbt(train, folds=folds), lambda: M.fit_forest(train, folds=folds),
                                lambda: M.fit_logistic(train, folds=folds),
                                lambda: M.network(width, hidden).fit(M.model_input(train)))
    scored = (_scores(lr.model, valid, "logistic").unionByName(_scores(rf.model, valid, "forest"))
              .unionByName(_scores(gb.model, valid, "boosted")).unionByName(_scores(net, valid, "network")))
    auc = roc_auc(scored).select("model", "auc")
    fixed = classification_metrics(scored, 0.5).select("model", "precision", "recall", "f1", "accuracy")
    ranked = M.rank_models(auc.join(fixed, "model", "full"))
    chosen = {"logistic": M.candidate_name(lr.best), "forest": M.candidate_name(rf.best),
              "boosted": M.candidate_name(gb.best), "network": f"layers={[width, *hidden, 2]}"}
    return ranked.select("model", "auc", "precision", "recall", "f1", "accuracy",
                         F.col("rank").cast("int")), chosen


def logs_to_model_ranking(records: DataFrame, activities: DataFrame, train_path: str, valid_path: str,
                          folds: int = M.DEFAULT_FOLDS) -> tuple[DataFrame, dict[str, str]]:
    """Raw logs to prepared example folders to four trained models ranked by validation AUC."""
    spark = records.sparkSession
    prepare_training_examples(validate_records(records), activities, train_path, valid_path, finite_only=True)
    train, valid = M.splits(read_example_folders(spark, train_path, valid_path))
    return rank_four_models(train, valid, folds)


def stage_row_counts(records: DataFrame, readings: DataFrame, activities: DataFrame,
                     examples: DataFrame) -> DataFrame:
    """Rows at each stage: six-field records, paired samples, training and validation examples."""
    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("stage"), "n")

    paired = pair_sensors(join_activities(readings, activities))
    parts = [stage("six_field_records", filter_arity(records)), stage("paired_samples", paired),
             stage("train_examples", examples.where(F.col("split") == "train")),
             stage("valid_examples", examples.where(F.col("split") == "valid"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the tables."""
    return stage_row_counts(read_table(spark, tables_dir, "log_records"),
                            read_table(spark, tables_dir, "sensor_readings"),
                            read_table(spark, tables_dir, "activity_codes"),
                            read_table(spark, tables_dir, "examples"))


def run_write_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The examples table written to fresh training and validation folders and read back."""
    base = work_path(spark, "examples")
    examples = read_table(spark, tables_dir, "examples")
    write_examples(examples, f"{base}/train", f"{base}/valid")
    return read_example_folders(spark, f"{base}/train", f"{base}/valid")


def run_prepare_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of the readings table written to fresh folders and read back."""
    base = work_path(spark, "prepared")
    return prepare_training_examples(read_table(spark, tables_dir, "sensor_readings"),
                                     read_table(spark, tables_dir, "activity_codes"),
                                     f"{base}/train", f"{base}/valid")


def run_train_eating_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic eating classifier trained from the raw log records."""
    return train_eating_logistic(read_table(spark, tables_dir, "log_records"),
                                 read_table(spark, tables_dir, "activity_codes"))


def run_tune_tree_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest and boosted trees tuned on the examples table."""
    train, valid = M.splits(read_table(spark, tables_dir, "examples"))
    return tune_tree_models_on(train, valid)


def run_train_boosted_and_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees and a network assessed on the examples table."""
    train, valid = M.splits(read_table(spark, tables_dir, "examples"))
    return train_boosted_and_network_on(train, valid)[0]


def run_logs_to_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four classifiers trained from the raw log records and ranked."""
    base = work_path(spark, "ranking")
    return logs_to_model_ranking(read_table(spark, tables_dir, "log_records"),
                                 read_table(spark, tables_dir, "activity_codes"),
                                 f"{base}/train", f"{base}/valid")[0]


STAGE_ROW_COUNTS_SQL = """
SELECT 'six_field_records' AS stage, CAST(count(*) AS BIGINT) AS n FROM log_records
  WHERE len(string_split(record, ',')) = 6
UNION ALL
SELECT 'paired_samples', CAST(count(*) AS BIGINT) FROM (
  SELECT r.subject_id, r.activity_code, c.activity, r.device, r.timestamp
  FROM sensor_readings r JOIN activity_codes c ON r.activity_code = c.code
  GROUP BY ALL HAVING count(*) FILTER (WHERE sensor = 'accel') > 0 AND count(*) FILTER (WHERE sensor = 'gyro') > 0)
UNION ALL
SELECT 'train_examples', CAST(count(*) AS BIGINT) FROM examples WHERE split = 'train'
UNION ALL
SELECT 'valid_examples', CAST(count(*) AS BIGINT) FROM examples WHERE split = 'valid'
"""

WRITE_EXAMPLES_SQL = "SELECT split, features, label FROM examples WHERE split IN ('train', 'valid')"
