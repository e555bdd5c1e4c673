"""Document and card queries: golden cases and agreement with the DuckDB statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linemill.functions.fields import split_fields
from linemill.operators import cards as C
from linemill.operators import search as S
from linemill.operators import text as X
from linemill.plans import text as P
from tests.conftest import data_root

QUERIES = {
    "document_search_job": P.document_search,
    "word_count_job": P.word_count,
    "term_file_count_job": P.term_file_count,
    "inverted_index_job": P.inverted_index,
    "top_words": P.top_words,
    "word_document_frequency": P.word_document_frequency,
    "tf_idf_scores": P.tf_idf_scores,
    "card_suit_count_job": P.card_suit_count,
    "card_all_suits_count": P.card_all_suits_count,
    "card_rank_counts": P.card_rank_counts,
    "card_suit_count_per_file": P.card_suit_count_per_file,
}


def _docs(spark, files):
    rows = [(i, name, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def test_split_matches_java_rules(spark):
    cases = {
        "": [""],
        "   ": [],
        "a b": ["a", "b"],
        " a": ["", "a"],
        "a  b ": ["a", "", "b"],
        "a\tb": ["a\tb"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields("line", " ").alias("f")).collect()}
    assert got == cases


def test_word_count_and_index_golden(spark):
    docs = _docs(spark, {"a.txt": ["red fox red ", "Red  fox"], "b.txt": ["fox x--y", "", "  "]})
    counts = {r.word: r.n for r in X.word_count(docs).collect()}
    assert counts == {"red": 2, "fox": 3, "Red": 1, "x--y": 1, "": 2}
    index = {r.word: [(p.file_name, p.n) for p in r.postings] for r in X.inverted_index(X.term_file_counts(docs)).collect()}
    assert index["fox"] == [("a.txt", 2), ("b.txt", 1)]
    assert index["x--y"] == [("b.txt", 1)]


def test_cards_golden(spark):
    deals = _docs(spark, {"d.txt": ["黑桃A 黑桃10 红桃joker ", "", "方块K 黑桃joker 桃花2 "]})
    assert {r.prefix: r.n for r in C.suit_counts(deals, 3).collect()} == {"黑桃": 2, "红桃": 1}
    assert {r.prefix: r.n for r in C.suit_counts(deals, 2).collect()} == {"黑桃": 3, "红桃": 1, "方块": 1, "桃花": 1}
    assert {r.rank: r.n for r in C.rank_counts(deals).collect()} == {"A": 1, "10": 1, "joker": 2, "K": 1, "2": 1}


def test_frequent_words_bounds(spark):
    lines = spark.read.parquet(data_root() + "/doc_lines.parquet")
    exact = {r.word: r.n for r in X.word_count(lines).collect() if r.word != ""}
    total = sum(exact.values())
    got = {r.word: r.n for r in X.frequent_words(lines).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + 0.0005 * total


def test_distinct_words_per_file_within_bounds(spark):
    lines = spark.read.parquet(data_root() + "/doc_lines.parquet")
    exact = {
        r.file_name: r.words
        for r in X.nonempty_tokens(lines, ("file_name",)).distinct().groupBy("file_name").agg(F.count("*").alias("words")).collect()
    }
    got = {r.file_name: r.words for r in X.approx_distinct_words_per_file(lines).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n
        else:
            assert math.isclose(got[name], n, rel_tol=0.05)


def test_frequent_words_bounds_with_few_counters(spark):
    # a coarse summary (few counters, so many decrements) must still keep the guarantees
    lines = spark.read.parquet(data_root() + "/doc_lines.parquet")
    exact = {r.word: r.n for r in X.word_count(lines).collect() if r.word != ""}
    total = sum(exact.values())
    got = {r.word: r.n for r in X.frequent_words(lines, support=0.02, error=0.01).collect()}
    for w, n in exact.items():
        if n >= 0.02 * total:
            assert w in got
        if n < 0.01 * total:
            assert w not in got
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + 0.01 * total


def test_search_reads_only_the_buckets_of_its_words(spark, scratch):
    texts = [("a.txt", "red fox  red"), ("a.txt", "red fox  red"), ("b.txt", "fox blue"), ("c.txt", ""), ("d.txt", "Red den")]
    lines = spark.createDataFrame(texts, "file_name string, line string")
    S.write_index(lines, f"{scratch}/index")
    found = S.search(spark, f"{scratch}/index", ["fox red", "red fox fox", "fox", "den blue", "none", " "])
    scores = {(r.search, r.file_name): r.score for r in found.collect()}
    one = 4 / 6 * math.log(4) + 2 / 6 * math.log(2)
    wanted = {("fox red", "a.txt"): one, ("red fox fox", "a.txt"): one, ("fox", "a.txt"): 2 / 6 * math.log(2), ("fox", "b.txt"): math.log(2) / 2}
    assert scores.keys() == wanted.keys()
    assert all(math.isclose(scores[k], wanted[k]) for k in wanted)
    plan = S.search(spark, f"{scratch}/index", ["fox"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(bucket") == plan.count("postings") > 0
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,fox)]" in plan
    assert S.search(spark, f"{scratch}/index", []).count() == 0
    P.run_document_search_job(spark, f"{scratch}/index", f"{scratch}/found", ["fox"])
    assert [r.value.split("\t")[1] for r in spark.read.text(f"{scratch}/found").collect()] == ["b.txt", "a.txt"]
