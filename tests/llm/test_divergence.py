"""The source audit against a plain calculation, and its skyband against counting all rivals."""

import re
from collections import Counter, defaultdict

import numpy as np

from motionlab.llm.divergence import skyband, source_divergence


def plainly(rows, least, top):
    """The same report from dictionaries, one source at a time."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in seen[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        own = shares(groups[source])
        parts = {"pair": [], "term": []}
        for other in groups:
            if other != source:
                q = shares(groups[other])
                parts["pair"].append((-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other))
        q = shares(sum(groups.values(), Counter()))
        parts["term"] = [(-((own[t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[source][t] and own[t] > q[t]]
        for part, found in parts.items():
            found.sort(key=lambda x: (x[0], x[1].encode()))
            out |= {(lang, source, part, item, -v, k) for k, (v, item) in enumerate(found, 1) if part == "pair" or k <= top}
    return out


def test_equals_plain_calculation(spark):
    """Made-up texts: words of uneven frequency, umlauts, a hot source, null, empty and repeated rows."""
    draw = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "Ä", "ä", "yz")]
    rows = []
    for k in range(300):
        source = "hot" if k % 3 == 0 else f"s{k % 5}"
        picked = (draw.zipf(1.4, draw.integers(0, 40)) + k % 7) % len(words)
        rows.append(("de" if k % 2 else "en", source, " ".join(words[i] for i in picked)))
    rows += [(None, None, "ax 12 ax"), ("fr", "lone", None), ("fr", "other", ""), ("en", "hot", "ax ax"), ("en", "hot", "ax ax"), ("en", "silent", None)]
    docs = spark.createDataFrame([(k, *r, "x") for k, r in enumerate(rows)], "doc_id long, lang string, source string, text string, term string")
    for top in (200, 4):
        got = source_divergence(docs, top=top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plainly(rows, 3, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_rows_with_few_rivals():
    draw = np.random.default_rng(4)
    n, k = 3000, 5
    group, count, overall = draw.integers(0, 3, n), draw.zipf(1.5, n) % 50, draw.integers(1, 40, n)
    order = draw.permutation(n)
    rivals = (group == group[:, None]) & (count >= count[:, None]) & (overall <= overall[:, None]) & (order < order[:, None])
    assert set(skyband(group, count, overall, order, k)) == set(np.flatnonzero(rivals.sum(1) < k))
