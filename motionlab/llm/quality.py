"""A quality classifier that ends as one Spark column expression.

Shallow trees over text statistics give conjunctive rules (their paths), a lasso
logistic fit keeps the few that matter, and the kept rules are compiled to column
expressions, so scoring runs inside Spark's generated code over any number of texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.learning import fit_logistic, held_out, labelled_sample
from motionlab.session import read_table

# A rule is a list of (statistic, whether it must be above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics of ``text`` to (doc_id, text) rows and drop the text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, r"[\x09-\x0D ]+"), "").alias("words"))
    chars, words = F.greatest(F.length("text"), F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    statistics = {
        "chars": F.length("text"), "words": F.size("words"), "word_length": F.length("text") / words,
        "distinct": F.size(F.array_distinct("words")) / words, "symbols": count(r"[#$%&*|<>{}=_~^]") / chars,
        "marks": count(r"[!?]") / chars, "capitals": count(r"[A-Z]") / chars, "digits": count(r"[0-9]") / chars,
        "stops": count(r"[.]") / words, "lines": count(r"\n") / words, "spaces": count(r"[^\x21-\x7E\x80-\x{10FFFF}]") / chars,
    }
    return rows.select("doc_id", *[c.cast("double").alias(name) for name, c in statistics.items()])


def tree_rules(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """All paths of a fitted tree, inner ones too."""
    found = {path} if path else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found |= tree_rules(node.leftChild(), names, (*path, (name, False, threshold)))
        found |= tree_rules(node.rightChild(), names, (*path, (name, True, threshold)))
    return found


def rule_column(rule: Rule) -> Column:
    """A rule as a boolean column over the statistics."""
    holds = F.lit(True)
    for name, above, threshold in rule:
        holds = holds & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
    return holds


def fit_rules(docs: DataFrame, labels: DataFrame, lasso: float = 0.002) -> tuple[dict[Rule, float], float]:
    """Weights of the kept rules and the intercept, from a bounded labelled sample.

    ``labels`` has doc_id and quality (0 or 1).  Without labels of both classes no rule is kept.
    """
    sample = labelled_sample(labels, "quality").toPandas()
    if sample.empty:
        return {}, 0.0
    chosen = docs.sparkSession.createDataFrame(sample)
    rows = text_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id")).join(F.broadcast(chosen), "doc_id").toPandas()
    names = [c for c in rows.columns if c not in ("doc_id", "label")]
    y = rows["label"].to_numpy(float)
    if rows.empty or y.min() == y.max():
        return {}, fit_logistic(np.zeros((len(y), 0)), y, lasso)[1]
    table = docs.sparkSession.createDataFrame(rows).select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=3, maxBins=64, seed=7).fit(table)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"), names)})
    x = np.stack([np.all([(rows[n] > t) == above for n, above, t in rule], axis=0) for rule in rules], 1).astype(float)
    weights, intercept = fit_logistic(x, y, lasso)
    return {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6}, intercept


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for quality as ``labels`` (doc_id, quality) marks it.

    One row per input row: ``doc_id``, ``held_out`` (its label was not used), ``score``
    from 0 to 1 and ``predicted`` (score >= 0.3).  Null and empty texts are scored as
    empty; repeated rows are each scored; extra columns are ignored; an empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rules, intercept = fit_rules(docs, labels)
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total = total + F.when(rule_column(rule), weight).otherwise(0.0)
    scored = text_statistics(docs).select("doc_id", held_out(5, 0).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
