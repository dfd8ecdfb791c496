"""Audit how the sources of each language differ in their words.

Every source's smoothed word shares are compared with those of each other source of its
language, and with the language as a whole to name the words it overuses.  Shares are
whole billionths and all arithmetic is exact, so results do not depend on partitioning.

The words a source overuses most are found without ranking its whole vocabulary: a word
that at least k others beat in source count, language count and alphabet at once cannot
be among the first k.  Each task keeps only its words beaten by fewer than k others (its
skyband), and the words that remain of all tasks are ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlab.session import read_table, save

LEAST_DOCS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Letters: ASCII ones, and all characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Entries that a task holds before it passes them on.
HELD_ROWS = 200_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(lang, source, term.decode(), n, docs[term]) for (lang, source), (all_, docs) in counts.items() for term, n in all_.items()]
        counts.clear()
        columns = [*zip(*rows)] or [()] * 5
        types = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            terms = TERM.findall(text.as_py().encode().lower())
            if terms:
                all_, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                all_.update(terms)
                docs.update(set(terms))
        if sum(len(all_) for all_, _ in counts.values()) > HELD_ROWS:
            yield flush()
    yield flush()


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 1) / totals)``, in two steps that stay within 64 bits."""
    high, rest = np.divmod((counts + 1) * 100_000, totals)
    return 1 + high * 10_000 + rest * 10_000 // totals


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the task's terms of the distance between every two sources of a language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, number))
            totals = np.array(rows.column("totals")[0].as_py(), np.int64)
            step = max(1, 1_000_000 // len(totals))
            for low in range(0, len(rows), step):
                part = rows.slice(low, step)
                counts = np.zeros((len(part), len(totals)), np.int64)
                uses = part.column("uses")
                term = np.repeat(np.arange(len(part)), pc.list_value_length(uses).to_numpy())
                place, n = uses.flatten().flatten()
                counts[term, place.to_numpy() - 1] = n.to_numpy()
                shares = _shares(counts, totals)
                own = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                for k in range(len(totals)):
                    gap = shares[:, k : k + 1] - shares
                    own[k] += (gap * gap // shares).sum(0)
    for lang, own in sums.items():
        a, b = np.indices(own.shape).reshape(2, -1) + 1
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * own.size, pa.string()), "a": a, "b": b, "value": own.ravel()})


def skyband(group: np.ndarray, count: np.ndarray, overall: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` rows of their group beat.

    A row beats another with a count at least as high, an overall count at most as high
    and an earlier place in ``order``.
    """
    keep = []
    at = np.lexsort((order, overall, -count, group))
    for rows in np.split(at, np.flatnonzero(np.diff(group[at])) + 1):
        # Rows with equal counts beat each other in order, so only the first k of them can stay.
        new = np.r_[True, (np.diff(count[rows]) != 0) | (np.diff(overall[rows]) != 0)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        rows = rows[np.arange(len(rows)) - first < k]
        kept = rows[:0]
        for low in range(0, len(rows), 1024):
            part = rows[low : low + 1024]
            rivals = np.concatenate([kept, part])
            beaten = (count[rivals] >= count[part, None]) & (overall[rivals] <= overall[part, None]) & (order[rivals] < order[part, None])
            kept = np.concatenate([kept, part[beaten.sum(1) < k]])
        keep.append(kept)
    return np.concatenate(keep) if keep else at


def _keep_skyband(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def thin(table: pa.Table) -> pa.Table:
            group = pc.binary_join_element_wise(table["lang"], table["source"], "\0").combine_chunks().dictionary_encode().indices.to_numpy()
            order = np.empty(len(table), np.int64)
            order[pc.sort_indices(table["term"]).to_numpy()] = np.arange(len(table))
            return table.take(pa.array(skyband(group, table["n"].to_numpy(), table["lang_n"].to_numpy(), order, k)))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD_ROWS:
                held = thin(pa.Table.from_batches(held)).to_batches()
                if sum(map(len, held)) > HELD_ROWS // 2:  # very many sources: pass on what is left
                    yield from held
                    held = []
        if held:
            yield from thin(pa.Table.from_batches(held)).to_batches()

    return run


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + {UNIT} * cast({count} + 1 as decimal(20)) div ({total})")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source's words differ from other sources and from its language (docs: lang, source, text).

    A term is a run of letters; case counts beyond ASCII only.  A language's vocabulary holds
    the terms of at least ``least_docs`` of its documents.  A term's share p is one more than the
    whole billionths of (count + 1) / (all counts + vocabulary size).  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item):

    * part ``pair``: every other source of the language; ``value`` sums floor((p - q)^2 / q)
      over the vocabulary, q being that source's share.
    * part ``term``: the ``top`` terms that the source uses more than its language does, with
      the same measure against the language's share.

    Null texts, languages and sources count as empty ones.  Every row is a document, repeated
    ones too.  A source without terms is compared like any other; without vocabulary all values
    of ``pair`` are 0.  An empty table gives an empty result; further columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    terms = save(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    uses = terms.select("lang", "term", "lang_n", F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("size"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    sources = docs.select("lang", "source").distinct().join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    # Saved, so that Spark sees how small this table is when it plans the joins.
    sources = save(sources.fillna(0).withColumn("place", place), "sources")

    totals = save(sources.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", (F.col("total") + F.col("size")).alias("n")))), lambda s: s["n"]).alias("totals")), "totals")
    places = uses.join(sources.select("lang", "source", "place"), ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("uses"))
    sums = places.join(totals, "lang").select("lang", "totals", "uses").mapInArrow(_compare_sources, "lang string, a long, b long, value long")
    sums = sums.groupBy("lang", F.col("a").alias("place"), "b").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = sources.select("lang", "source", "place").join(others, "lang").where("place <> b").join(sums, ["lang", "place", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    best = uses.mapInArrow(_keep_skyband(top), uses.schema).join(sources, ["lang", "source"])
    best = best.withColumns({"p": _share("n", "total + size"), "q": _share("lang_n", "lang_total + size")}).where("p > q")
    best = best.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.union(best).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
