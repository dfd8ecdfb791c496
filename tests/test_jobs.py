"""Model queries and end-to-end jobs: output shape and the laws their results must obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motionlab.operators import metrics
from motionlab.plans import training
from motionlab.session import read_table


def auc_against_labels(spark, tables, scores):
    examples = read_table(spark, tables, "examples")
    scored = scores.join(examples.select("example_id", "label"), "example_id").withColumn("model", F.lit("m"))
    return metrics.roc_auc(scored).collect()[0].auc


def test_train_eating_logistic_from_logs(spark, tables):
    rows = {r.name: r.value for r in training.run_train_eating_logistic(spark, tables).collect()}
    assert len(rows) == 42 and rows["max_iter"] == 100 and rows["reg_param"] == pytest.approx(0.001)
    assert rows["validation_auc"] > 0.8


def test_tune_tree_models(spark, tables):
    rows = {r.model: r for r in training.run_tune_tree_models(spark, tables).collect()}
    assert rows["forest"].param == "num_trees" and rows["forest"].chosen in (10, 100)
    assert rows["boosted"].param == "max_depth" and rows["boosted"].chosen in (5, 10)
    assert all(r.validation_auc > 0.8 for r in rows.values())


def test_train_boosted_and_network_counts(spark, tables):
    valid = read_table(spark, tables, "examples").where("split = 'valid'").count()
    rows = training.run_train_boosted_and_network(spark, tables).collect()
    assert {r.model for r in rows} == {"boosted", "network"}
    for r in rows:
        assert r.tp + r.fp + r.fn + r.tn == valid and r.validation_auc > 0.8


def test_logs_to_model_ranking(spark, tables):
    rows = training.run_logs_to_model_ranking(spark, tables).collect()
    assert sorted(r.model for r in rows) == ["boosted", "forest", "logistic", "network"]
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert all(a.auc >= b.auc for a, b in zip(ordered, ordered[1:]))
    for r in rows:
        assert r.auc > 0.5
        for v in (r.precision, r.recall, r.f1, r.accuracy):
            assert v is None or 0.0 <= v <= 1.0


class AllStarted(Exception):
    """Raised in place of training once every model's training has begun."""
