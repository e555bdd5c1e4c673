"""Differences between sources, held against a plain count of every term in every source."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from linemill.llm import divergence, queries
from tests.llm.test_near import LOWER

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, min_docs: int = 10, top: int = 10) -> set:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(groups.values(), Counter())

        def shares(c: Counter) -> dict:
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)

        def f(a: int, b: int) -> int:
            return (a - b) ** 2 // (a + b)

        for s in groups:
            pairs = {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in groups if o != s}
            terms = {t: f(p[s][t], q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:last]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_all_documents(spark, tables):
    rows = [(r.lang, r.source, r.text) for r in queries.documents(spark, tables).collect()]
    found = queries.source_differences(spark, tables).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows)


def test_ties_missing_values_and_sources_without_terms(spark, no_docs):
    letters = "abcdefghijklmnopqrstuvwxyzéß日😀"
    rows = [("x", f"s{i % 3}", " ".join(letters[: 5 + i])) for i in range(20)] + [("x", "s3", "1 2 3"), ("x", None, None)]
    rows += [(None, "s1", "Word-word WORD_word"), (None, None, ""), ("y", "alone", "It's one")] * 2
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS n", "text AS term")
    for min_docs, top in ((1, 10), (2, 3), (50, 10)):
        assert set(map(tuple, divergence.source_divergence(docs, min_docs, top).collect())) == expected(rows, min_docs, top)
    assert divergence.source_divergence(no_docs.selectExpr("text", "text AS lang", "text AS source")).count() == 0


def test_counts_handed_on_early_and_long_texts_add_up(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    monkeypatch.setattr(divergence, "PIECE", 7)
    texts = [("x", f"s{i % 2}", "one two, three-two one " * (i + 1) + "longerthanapiece") for i in range(6)]
    batches = spark.createDataFrame(texts, "lang string, source string, text string").toArrow().to_batches(max_chunksize=2)
    totals, docs = Counter(), Counter()
    for rows in divergence._counted(iter(batches)):
        for row in rows.to_pylist():
            totals[row["source"], row["term"]] += row["n"]
            docs[row["term"]] += row["docs"]
    assert totals["s1", "two"] == 2 * (2 + 4 + 6) and totals["s0", "longerthanapiece"] == 3
    assert docs["two"] == docs["longerthanapiece"] == 6
