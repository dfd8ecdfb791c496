"""Toxicity scores from a learned lexicon, misspellings and the words around each hit.

The lexicon holds word stems that labelled toxic texts use far more often than
clean ones.  It is kept as a trie, which is walked together with a Levenshtein
automaton: one walk over a word finds stems at its start and whole terms with one
edit.  Hits inside quotation marks count less than direct ones, and hits close
together count as one heated passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlab.llm.learning import fit_logistic, held_out, labelled_sample
from motionlab.session import read_table

TERMS = 300
STEM = range(3, 13)
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”«»„]")
NEAR = 20
QUOTED = 0.3
FEATURES = ("hits", "rate", "window", "edited", "words")


class Lexicon:
    """Weighted stems in a trie, matched by a lazily built automaton of at most one edit."""

    def __init__(self, terms: dict[str, float], clean: frozenset[str] = frozenset()):
        self.terms, self.clean = terms, clean
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.term)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """The (trie node, edits) pairs after one more letter; the first letter must be right."""
        out = set()
        for node, edits in state:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if not edits and node:
                out.add((node, 1))
                for child in self.children[node].values():
                    out.add((child, 1))
                    if letter in self.children[child]:
                        out.add((self.children[child][letter], 1))
        return frozenset(out)

    def match(self, word: str) -> tuple[str | None, bool]:
        """(term, exact): a stem at the start of the word, or a term of five letters or more one edit from it."""
        state = frozenset({(0, 0)})
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                return None, False
            for node, edits in state:
                if not edits and self.term[node]:
                    return self.term[node], True
        ends = [self.term[n] for n, e in state if e] + [self.term[c] for n, e in state if not e for c in self.children[n].values()]
        near = sorted(t for t in ends if t and len(t) >= 5)
        return (near[0], False) if near and word not in self.clean else (None, False)

    def features(self, text: str) -> tuple[list[float], list[str]]:
        """Features of one text and the misspelled forms in it."""
        lower = text.lower()
        words = WORD.findall(lower)
        hits = {w: m for w in set(words) if (m := self.match(w))[0]}
        if not hits:
            return [0.0, 0.0, 0.0, 0.0, float(np.log1p(len(words)))], []
        exact = edited = 0.0
        places, quotes, end = [], 0, 0
        for k, found in enumerate(WORD.finditer(lower)):
            if found[0] in hits:
                quotes += len(QUOTES.findall(lower, end, found.start()))
                end = found.start()
                term, right = hits[found[0]]
                weight = self.terms[term] * (QUOTED if quotes % 2 else 1)
                exact, edited = exact + weight * right, edited + weight * (not right)
                places.append((k, weight))
        at, total = np.array([p[0] for p in places]), np.concatenate([[0], np.cumsum([p[1] for p in places])])
        window = (total[np.searchsorted(at, at + NEAR)] - total[:-1]).max()
        return [float(np.log1p(x)) for x in (exact, 1000 * (exact + edited) / len(words), window, edited, len(words))], [w for w, (_, right) in hits.items() if not right]


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts use each stem."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            (toxic if label else clean).update({w[:n] for w in set(WORD.findall((text or "").lower())) for n in STEM if n <= len(w)})
    stems = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([clean[s] for s in stems], pa.int64())], names=["stem", "toxic", "clean"])


def learn_terms(sample: DataFrame, most: int = TERMS) -> dict[str, float]:
    """Stems that set toxic texts apart (text, label), with weights from 0 to 1.

    Of stems that contain each other the one with the strongest evidence stays, the longer at a tie.
    """
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return {}
    t, c = (F.col("toxic") + 0.5) / (sizes[1] + 1), (F.col("clean") + 0.5) / (sizes[0] + 1)
    counts = sample.mapInArrow(_stems, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ranked = counts.select("stem", F.log(t / c).alias("odds"), (F.col("toxic") * F.log(t / c)).alias("evidence")).where("odds > 1 and evidence > 12")
    terms: dict[str, float] = {}
    for row in ranked.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(50 * most).collect():
        if len(terms) < most and not any(row.stem.startswith(x) or x.startswith(row.stem) for x in terms):
            terms[row.stem] = min(1.0, row.odds / 4)
    return terms


def _scores(lexicon: Lexicon, weights: np.ndarray, intercept: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([lexicon.features(t or "")[0] for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(1 / (1 + np.exp(-(x @ weights + intercept))))], names=["doc_id", "held_out", "score"])

    return run, "doc_id long, held_out boolean, score double"


def _sample_features(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [lexicon.features(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.list_(pa.string())), batch.column("label")], names=["x", "forms", "label"])

    return run, "x array<double>, forms array<string>, label int"


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) for toxicity as ``labels`` (doc_id, toxic) marks it.

    One row per input row: ``doc_id``, ``held_out`` (its label was not used), ``score``
    from 0 to 1 and ``predicted`` (score >= 0.5).  The fit uses at most
    ``learning.SAMPLE_ROWS`` labelled rows.  Null and empty texts are scored as empty;
    repeated rows are each scored; extra columns are ignored; an empty table gives an
    empty result, and without labels of both classes every text gets the same score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = docs.sparkSession.createDataFrame(labelled_sample(labels, "toxic").toPandas(), "doc_id long, label int")
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
    terms = learn_terms(sample)
    first = sample.mapInArrow(*_sample_features(Lexicon(terms))).where("size(forms) > 0 and label = 0")
    lexicon = Lexicon(terms, frozenset(r[0] for r in first.select(F.explode("forms")).distinct().collect()))
    rows = sample.mapInArrow(*_sample_features(lexicon)).select("x", "label").collect()
    x = np.array([r.x for r in rows]).reshape(-1, len(FEATURES))
    weights, intercept = fit_logistic(x, np.array([r.label for r in rows], float), 1e-4)
    weights[3] = max(weights[3], weights[0])  # the sample may hold no misspelled term
    scored = docs.withColumn("held_out", held_out(5, 0)).mapInArrow(*_scores(lexicon, weights, intercept))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
