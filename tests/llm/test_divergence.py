"""Divergence of sources against whole vocabularies counted in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from rows import docs, no_docs, odd_docs, sentence

from farelens.llm.divergence import SCALE, common_terms, share, shares, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, min_docs: int) -> list[tuple]:
    held, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        words = TERM.findall((r.text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        held[lang].update(set(words))
    out = []
    for lang, names in sources.items():
        terms = [t for t, n in held[lang].items() if n >= min_docs]

        def shares_of(source):
            own = counts[lang, source]
            bottom = sum(own[t] for t in terms) + 2 * len(terms)
            return {t: 1 + SCALE * (own[t] + 2) // bottom for t in terms}

        p = {s: shares_of(s) for s in (*names, None)}
        for s in names:
            pairs = [("pair", o, sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in terms)) for o in names - {s}]
            own = [("term", t, (p[s][t] - p[None][t]) ** 2 // (p[s][t] + p[None][t])) for t in terms if counts[lang, s][t] and p[s][t] > p[None][t]]
            for part in (pairs, own):
                ranked = sorted(part, key=lambda x: (-x[2], x[1].encode()))
                out += [(lang, s, *x, i + 1) for i, x in enumerate(ranked) if x[0] == "pair" or i < 10]
    return sorted(out)


def test_divergence_equals_whole_counts(spark):
    rng = random.Random(3)
    long = "unendlich" * 9  # made up, to need several levels of prefixes
    texts = [f"{sentence(rng.randrange(9), 30)} Étude ÉTUDE x1y {long}{'s' * (i % 2)} {'rare' + sentence(i, 1)}" for i in range(60)]
    frame = docs(spark, texts, ("a", "b", "c", "a", "é"))
    found = sorted(tuple(r) for r in source_divergence(frame).collect())
    assert found == _expected(frame.collect(), 10)
    terms = {r.term for r in common_terms(frame).collect()}
    assert {long, long + "s", "x", "y", "Étude".lower().replace("é", "É")} <= terms


def test_divergence_of_odd_rows(spark):
    frame = odd_docs(spark, "word " * 200_000).union(docs(spark, ["word"] * 12))
    assert sorted(tuple(r) for r in source_divergence(frame).collect()) == _expected(frame.collect(), 10)
    assert source_divergence(no_docs(spark)).isEmpty()


def test_shares_are_exact_for_counts_beyond_64_bits(spark):
    cases = [(0, 1, 1), (7, 90, 4), (9_999_999_999_999, 10_000_000_000_001, 3), (123_456_789_012, 9_876_543_210_987, 50_000_000)]
    want = [1 + SCALE * (n + 2) // (total + 2 * terms) for n, total, terms in cases]
    frame = spark.createDataFrame(cases, "n long, total long, terms long")
    assert [r.p for r in frame.select(share(frame.n, frame.total, frame.terms).alias("p")).collect()] == want
    bottom = np.array([total + 2 * terms for _, total, terms in cases])
    assert shares(np.array([n for n, _, _ in cases]), bottom).tolist() == want
