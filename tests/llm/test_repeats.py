"""Removal of repeated strings, held against a set of all strings seen before."""

from __future__ import annotations

import hashlib

import numpy as np

from linemill.llm import queries, repeats


def expected(texts: dict, length: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            string = hash(raw[i : i + length])
            if string in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[doc_id] = (len(raw), sum(gone), sum(g and not p for g, p in zip(gone, b"\x00" + gone, strict=False)), hashlib.sha256(kept).hexdigest())
    return out


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in queries.documents(spark, tables).collect()}
    assert {r[0]: tuple(r)[1:] for r in queries.without_repeats(spark, tables).collect()} == expected(texts, 100)


def test_overlaps_edges_and_many_buckets(spark):
    base = "".join([f"{i * 7919 % 1000:03d}" for i in range(200)])
    # made-up texts: runs, copies with a changed byte, pieces at either edge, just too short ones
    texts = ["z" * 300, base, base[:150] + "#" + base[151:], base[50:150], base[50:149], "é" * 80, "ab" * 90 + base[-120:], "", None, base, "z" * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    named = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(docs).collect()}
    assert named == expected(dict(enumerate(texts)), 100)
    few, many = (sum(r.end - r.start for r in repeats.repeated_spans(docs.filter("text IS NOT NULL"), bucket=b).filter("doc_id = 3").collect()) for b in (10**6, 5))
    assert few == many > 0


def test_a_passage_in_many_texts_is_not_gathered_in_one_array(spark):
    passage = "".join([f"{i * 7919 % 1000:03d}" for i in range(100)])
    # made-up texts: the passage stands between words that differ in each
    texts = {i: "".join([f"<{i * k}>" for k in range(31, 61)]) + passage + "".join([f"[{i * k}]" for k in range(31, 61)]) for i in range(1, 61)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for r in repeats.repeated_spans(docs, bucket=20).collect():
        gone[r.doc_id][r.start : r.end] = b"\x01" * (r.end - r.start)
    assert {i: sum(g) for i, g in gone.items()} == {i: row[1] for i, row in expected(texts, 100).items()}

    rows = [(1, i, (i, 0)) for i in range(60)] + [(2, i, (i, 50)) for i in range(20)] + [(3, 0, (0, 90))]
    contexts = spark.createDataFrame(rows, "anchor bigint, context bigint, first struct<doc_id: bigint, place: bigint>")
    arrays, crowded = repeats.dealt_contexts(contexts, 20)
    assert {r.place for r in arrays.collect()} == {50} and arrays.count() == 20
    assert {r.anchor for r in crowded.collect()} == {1} and crowded.count() == 60


def test_prefix_ranks_group_equal_prefixes():
    for length in (3, 8, 20, 100):
        data = (b"abcab" * 30 + bytes(range(200)) + b"abcab" * 25 + bytes(range(60, 200)))[: 500 - length]
        prefixes = [data[i : i + length] for i in range(len(data) - length + 1)]
        ranks = repeats.prefix_ranks(np.frombuffer(data, np.uint8), length).tolist()
        assert [r >= 0 for r in ranks] == [prefixes.count(p) > 1 for p in prefixes]
        assert len({(r, p) for r, p in zip(ranks, prefixes, strict=True) if r >= 0}) == len({r for r in ranks if r >= 0})
        shared = sorted(zip(prefixes, ranks, strict=True))
        assert [r for _, r in shared if r >= 0] == sorted(r for r in ranks if r >= 0)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0
