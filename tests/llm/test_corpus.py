"""Corpus operators against brute force on small made-up rows, odd ones included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_copies
from motionlab.llm import jaccard
from motionlab.llm.decontaminate import find_leaks
from motionlab.llm.jaccard import similar_texts
from motionlab.llm.language_model import score_language
from motionlab.llm.licenses import scan_licenses
from motionlab.llm.neighbours import _index, _search, nearest_vectors
from motionlab.llm.quality import score_quality
from motionlab.llm.toxicity import Lexicon, score_toxicity

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return RANDOM.choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random ones, edited copies, null, empty, short and repeated rows."""
    rows = []
    for _ in range(12):
        base = prose(RANDOM.randint(8, 200))
        for _ in range(4):
            copy = list(base)
            for _ in range(RANDOM.randint(0, 4)):
                copy[RANDOM.randrange(len(copy))] = RANDOM.choice(WORDS)
            rows.append(" ".join(copy))
    rows += [None, "", " \n ", "One", "one", "two words", rows[0]]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)] + [(0, rows[0], "x")], "doc_id long, text string, component string")


def test_similar_texts_equal_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_texts(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert similar_texts(docs.limit(0)).count() == 0


def test_pairs_of_leaves_take_turns(spark, monkeypatch):
    # Made-up texts: a chain in which only neighbours are similar, so many small leaves have to be compared.
    words, written = prose(140), []
    texts = [" ".join(f"{w}{k}" for k, w in enumerate(words[:100], 1) if k > step) + "".join(f" new{k}" for k in range(step)) for step in range(0, 40, 4)]
    save = jaccard.save
    monkeypatch.setattr(jaccard, "LEAF_ROWS", 1)
    monkeypatch.setattr(jaccard, "save", lambda df, label: written.append(label) or save(df, label))
    got = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}
    assert written.count("leaf-links") > 1


def test_near_copies_with_a_few_edits_go(spark):
    """Made-up copies with two other words, with 15% more text and of a long text; each has its original."""
    own = random.Random(5)
    short, long = ([f"w{own.randrange(10**6)}" for _ in range(n)] for n in (100, 2500))
    edited = ["other" if k in (30, 60) else w for k, w in enumerate(short)]
    changed = [f"new{k}" if k % 60 == 0 else w for k, w in enumerate(long)]
    more = long[:1000] + [f"more{k}" for k in range(150)]
    texts = [short, edited, long, changed, long[:1000], more, own.sample(long, 500)]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, table, "").collect()) == [0, 2, 4, 6]


def test_leaks_find_exact_and_edited_copies(spark):
    item = prose(40)
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    texts = [" ".join(prose(50) + item + prose(50)), " ".join(prose(20) + edited), " ".join(prose(300)), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(table, benchmark).collect()}
    assert set(found) == {0, 1} and found[0].score == 1 and (found[0].first_word, found[0].end_word) == (50, 90)
    assert find_leaks(table, benchmark.limit(0)).count() == find_leaks(table.limit(0), benchmark).count() == 0


def test_leaks_find_an_edited_passage_in_many_texts(spark):
    """A made-up item of which every fifth word is another, in many texts, next to a few exact copies."""
    own = random.Random(7)
    item = [f"w{k}" for k in range(40)]
    edited = [w if k % 5 else "changed" for k, w in enumerate(item)]
    texts = [own.choices(WORDS, k=20) + (item if k < 2 else edited) + own.choices(WORDS, k=30) for k in range(40)] + [own.choices(WORDS, k=90)]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = find_leaks(table, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))


def test_license_names(spark):
    texts = ["see the MIT License or the\nApache-License", "GNU General Public", None, "", "MIT License"]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(got[k].n_words, got[k].n_base, got[k].first_word, got[k].last_word, got[k].base_labels) for k in range(5)] == [(8, 2, 2, 6, "apache,mit"), (3, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""), (2, 1, 0, 0, "mit")]


def test_nearest_vectors_reach_most_true_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    true = {(q, int(i)) for q in range(0, 600, 20) for i in np.argsort(-products[q])[:20]}
    assert len(got) == 600 and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_one_copy_of_a_graph_serves_queries_of_several_batches():
    """Made-up vectors: two shards whose queries arrive in batches of their own after the graph."""
    vectors = np.random.default_rng(3).normal(size=(40, 4)).astype(np.float32)
    kinds = {"graph": pa.struct([("ids", pa.binary()), ("bounds", pa.binary()), ("points", pa.binary()), ("layers", pa.list_(pa.binary()))]), "query_id": pa.int64(), "query": pa.list_(pa.float32())}
    rows = []
    for shard in (0, 1):
        own = range(shard, 40, 2)
        graph = _index(pa.table({"vec_id": pa.array(own, pa.int64()), "embedding": vectors[own].tolist(), "shard": [shard] * 20})).to_pylist()[0]
        rows += [{"graph": graph}] + [{"query_id": q, "query": vectors[q].tolist()} for q in range(5)]
    batches = [pa.RecordBatch.from_pylist([{**dict.fromkeys(kinds), **r} for r in rows[at : at + 4]], schema=pa.schema(kinds)) for at in range(0, len(rows), 4)]
    found = [(r["query_id"], r["vec_id"]) for batch in _search(3)[0](iter(batches)) for r in batch.to_pylist()]
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    assert sorted(found) == sorted((q, i) for shard in (0, 1) for q in range(5) for i in sorted(range(shard, 40, 2), key=lambda i: -products[q, i])[:3])


def test_lexicon_finds_stems_and_one_edit():
    lexicon = Lexicon({"rotten": 1.0, "vile": 1.0}, frozenset({"gotten"}))
    assert lexicon.match("rottenness") == ("rotten", True) and lexicon.match("vile") == ("vile", True)
    assert {lexicon.match(w) for w in ("roten", "rottten", "r0tten", "rotte")} == {("rotten", False)}
    assert {lexicon.match(w) for w in ("gotten", "vilf", "cat", "")} == {(None, False)}


def test_scores_without_labels_and_on_empty_tables(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_toxicity, score_quality):
        assert score(docs, labels).count() == docs.count() and score(docs.limit(0), labels).count() == 0
    assert score_language(docs).where("n_tokens > 0 and base_score < 0 and score < 0").count() == docs.count()
    assert score_language(docs.limit(0)).count() == 0
