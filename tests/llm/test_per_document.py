"""Operators that look at one text at a time, held against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linemill.llm import bpe, exact, packing, quality, queries, secrets, token_files
from tests.llm.conftest import spec

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in queries.documents(spark, tables).collect()}


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_copies(spark, tables, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACE.sub(" ", t)].append(i)
    want = {i: (min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in queries.copies(spark, tables).collect()} == want


def test_merging_runs_in_several_rounds_gives_the_same_groups(spark, tables):
    runs = exact.digest_runs(queries.documents(spark, tables).repartition(20), "doc_id", "text")
    one, many = (sorted(map(tuple, exact.tree_merge(runs, f).collect())) for f in (100, 2))
    assert one == many


def test_drop_copies_keeps_one_row_of_each_text(spark, odd_docs):
    kept = exact.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    left = Counter(SPACE.sub(" ", r.text or "") for r in kept.collect())
    assert left == Counter({SPACE.sub(" ", r.text or "") for r in odd_docs.collect()})


def test_encoding_equals_the_library(spark, tables, texts):
    library = Tokenizer.from_str(spec(queries.WORD_LEVEL))
    got = rows(queries.encoded(spark, tables))
    assert set(got) == set(texts)
    for i, t in texts.items():
        ids = library.encode(t, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[i])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))


def test_encoding_odd_texts_and_decoding_them(odd_docs):
    library = Tokenizer.from_str(spec(queries.WORD_LEVEL))
    coded = bpe.encode(odd_docs, spec(queries.WORD_LEVEL))
    want = Counter((r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in coded.collect()) == want
    decoded = bpe.decode(coded, spec(queries.WORD_LEVEL))
    assert Counter(map(tuple, decoded.collect())) == Counter(
        {(i, library.decode(list(ids), skip_special_tokens=False)): n for (i, ids), n in want.items()}
    )


def test_stored_tokens(spark, tables, texts):
    library = Tokenizer.from_str(spec(queries.WORD_LEVEL))
    got, start = rows(queries.stored_tokens(spark, tables)), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 1]
        assert tuple(got[i])[1:] == (start, len(ids), crc(ids))
        start += len(ids)


def test_stored_sequences_have_equal_length(spark, odd_docs, no_docs, scratch):
    parts = token_files.write_tokens(odd_docs, spec(queries.WORD_LEVEL), scratch, length=8)
    total = 0
    for listed in parts:
        part = token_files.TokenPart(listed["path"])
        count = sum(b.num_rows for b in part.batches)
        ids, masks = zip(*(part.sequence(n) for n in range(count)), strict=True)
        assert {len(x) for x in ids} == {8}
        assert np.array_equal(np.concatenate(ids)[np.concatenate(masks)], part.ids(0, listed["n_tokens"]))
        total += listed["n_tokens"]
    assert token_files.read_tokens(spark, parts).agg({"n_tokens": "sum"}).first()[0] == total
    assert token_files.read_tokens(spark, token_files.write_tokens(no_docs, spec(queries.WORD_LEVEL), scratch)).count() == 0


def check_packing(pieces, texts: dict, capacity: int) -> float:
    """Every id in one piece, no gap in a sequence; returns the share of padding."""
    library = Tokenizer.from_str(spec(queries.BYTE_LEVEL))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(texts)
    for i, t in texts.items():
        ids, at = [*library.encode(t or "", add_special_tokens=False).ids, 0], 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    return 1 - sum(p.length for p in pieces) / (capacity * len(by_sequence))


def test_packing(spark, tables, texts):
    assert check_packing(queries.packed(spark, tables).collect(), texts, 1024) < 0.02


def test_packing_odd_texts(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, spec(queries.BYTE_LEVEL), capacity=16).selectExpr("*", "crc32(ids) AS ids_crc32")
    check_packing(pieces.collect(), {r.doc_id: r.text for r in docs.collect()}, 16)
    assert packing.pack(no_docs, spec(queries.BYTE_LEVEL)).count() == 0


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 100, 400)
    sums = np.bincount(packing.balance(sizes, 40), sizes, 40)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 2


def measured(text: str | None) -> tuple:
    words = [w for w in SPACE.split(text or "") if w]
    lines = [x for x in (text or "").split("\n") if SPACE.sub("", x)]
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>") if text else 0
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements(spark, tables, texts):
    got = rows(queries.judged(spark, tables))
    for i, t in texts.items():
        want = measured(t)
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert tuple(got[i])[1:7] == (*want, failed)
        assert not (failed and got[i].kept)


def test_quality_of_odd_texts(odd_docs, no_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.ledger(odd_docs).select("doc_id", *columns).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *measured(r.text)) for r in odd_docs.collect())
    assert quality.ledger(no_docs).count() == 0


def test_ablation_counts_what_each_rule_rejects(odd_docs):
    entries = quality.ledger(odd_docs)
    bits = [r.failed & quality.POLICIES["1"] for r in entries.collect()]
    for r in quality.ablation(entries, "1").collect():
        bit = quality.BIT[r.rule]
        assert (r.n_failed, r.n_only) == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))


def known_spans(text: str) -> list[tuple]:
    """The three known forms, straight from their definitions."""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secret_spans(spark, tables, texts):
    got = rows(queries.secret_spans(spark, tables))
    for i, t in texts.items():
        spans = known_spans(t)
        named = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        counts = Counter(s[2] for s in spans)
        assert tuple(got[i])[1:5] == (counts["assign"], counts["access"], counts["hex"], sha(",".join(named)))
        assert set(named) <= set(got[i].spans.split(","))


def test_random_strings_are_masked_and_digests_are_not(spark):
    # made-up keys for this test
    random = "q7RzL0vXk2Tn9WbPj4Yc8HdM"
    digest, uuid = "D41D8CD98F00B204E9800998ECF8427E", "123e4567-e89b-12d3-a456-426614174000"
    rows = [(1, f"the key {random} was here, password = hunter22xyz"), (2, f"file {digest} of {uuid}"), (3, None), (4, "internationalization-of-everything")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = dict(map(tuple, secrets.mask(docs, spec(queries.BYTE_LEVEL)).collect()))
    assert masked == {**dict(rows), 1: "the key <secret> was here, <secret>"}


def test_keys_in_paths_and_keys_of_small_letters_are_masked(spark):
    # made-up keys for this test
    key, small = "q7RzL0vXk2Tn9WbPj4Yc8HdM", "xqzvkjwpfgqhxzbvnmkqjwtz"
    path = "/documents/information/international/development/government/university/"
    rows = [(1, f"see {path}{key} there"), (2, f"the key {small} was here"), (3, f"see {path}internationalization there")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = dict(map(tuple, secrets.mask(docs, spec(queries.BYTE_LEVEL)).collect()))
    assert masked == {1: f"see {path}<secret> there", 2: "the key <secret> was here", 3: rows[2][1]}


def test_secrets_in_odd_texts(odd_docs, no_docs):
    assert secrets.scan(odd_docs, spec(queries.BYTE_LEVEL)).count() == odd_docs.count()
    assert secrets.scan(no_docs, spec(queries.BYTE_LEVEL)).count() == 0
