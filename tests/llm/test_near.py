"""Near-duplicate groups, held against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from linemill.llm import near, queries
from linemill.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None, words: int) -> set:
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def smallest_linked(pairs, nodes) -> dict:
    """The smallest node that each node reaches over ``pairs``."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def expected(texts: dict, words: int) -> dict:
    sets = {i: shingles(t, words) for i, t in texts.items()}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    smallest = smallest_linked(pairs, sets)
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


def grouped(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark, tables):
    texts = {r.doc_id: r.text for r in queries.documents(spark, tables).collect()}
    assert grouped(queries.near_copies(spark, tables)) == expected(texts, 2)


def test_a_group_dealt_over_many_tasks_keeps_all_links(spark):
    base = [f"w{i}" for i in range(60)]
    # each text differs from the one before it by one word, so the ends of the chain share little
    texts = {n: " ".join([f"x{i}" if i < n else w for i, w in enumerate(base)]) for n in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert grouped(near.near_duplicates(docs, words=2, block_bytes=1500)) == expected(texts, 2)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    found = near.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    assert grouped(found.filter("doc_id IS NOT NULL")) == expected(texts, 5)
    assert [tuple(r)[2:] for r in found.filter("doc_id IS NULL").collect()] == [(None, True)]
    assert near.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("pairs", [[], [(5, 4), (4, 3), (3, 2), (9, 8), (8, 8), (7, 9)], [(i, i + 1) for i in range(70)]])
def test_components(spark, pairs):
    edges = spark.createDataFrame(pairs, "a bigint, b bigint")
    nodes = {n for a, b in pairs for n in (a, b) if a != b}
    assert {r.node: r.component for r in components(edges).collect()} == smallest_linked(pairs, nodes)
