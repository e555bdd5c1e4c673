"""SimHash groups, held against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linemill.llm import queries, simhash
from tests.llm.test_near import LOWER, WORD, smallest_linked


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected(texts: dict) -> dict:
    marks = {i: fingerprint(t) for i, t in texts.items()}
    pairs = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    smallest = smallest_linked(pairs, marks)
    return {i: (f"{marks[i]:016x}", smallest[i]) for i in marks}


def test_groups_equal_those_of_all_pairs(spark, tables):
    texts = {r.doc_id: r.text for r in queries.documents(spark, tables).collect()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.fingerprint_groups(spark, tables).collect()}
    assert found == expected(texts)


def test_all_links_of_scattered_and_crowded_fingerprints_are_found(spark):
    draws = np.random.default_rng(5)
    base = draws.integers(0, 1 << 63, 40, np.int64).tolist() + [0, -1]
    marks = set(base)
    for mark in base:
        for changed in draws.integers(1, 8, 12):
            bits = draws.choice(64, changed, replace=False)
            flipped = mark & (1 << 64) - 1
            for bit in bits.tolist():
                flipped ^= 1 << bit
            marks.add(int(np.uint64(flipped).astype(np.int64)))
    crowd = {1 << a | 1 << b for a in range(20) for b in range(20)}
    marks |= crowd
    links = simhash.linked_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint")).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    pairs = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert smallest_linked([(r.a, r.b) for r in links], marks) == smallest_linked(pairs, marks)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    found = simhash.near_duplicates(odd_docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), "component_id").collect()
    assert len(found) == odd_docs.count()
    assert {i: (mark, component) for i, mark, component in found if i is not None} == expected(texts)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_a_long_text_is_hashed_whole():
    long = " ".join(f"word{i % 9973}" for i in range(400_000))
    assert simhash.fingerprints([long, None, "a b"]).tolist() == [fingerprint(long), 0, fingerprint("a b")]
