"""Traffic queries: golden cases on hand-made lines and agreement with the DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linemill.operators import traffic as T
from linemill.plans import traffic as P
from tests.conftest import data_root

QUERIES = {
    "flow_totals_job": P.flow_totals,
    "flow_totals_by_prefix_job": P.flow_totals_by_prefix,
    "flow_sorted_by_prefix_job": P.flow_sorted_by_prefix,
    "flow_top10_job": P.flow_top10,
    "flow_top10_with_ties": P.flow_top10_with_ties,
    "flow_top_phones_per_prefix": P.flow_top_phones_per_prefix,
    "flow_bad_record_quarantine": P.flow_bad_records,
    "flow_files_read_typed": P.flow_typed,
    "flow_hourly_totals": P.flow_hourly,
    "flow_duplicate_lines": P.flow_duplicates,
    "flow_totals_distinct_lines": P.flow_distinct_line_totals,
    "flow_bucket_summary": P.flow_bucket_summary,
    "flow_retention_job": P.flow_retention,
    "flow_allowance_job": P.flow_allowance,
}


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.log", t) for i, t in enumerate(texts)], "line_id bigint, file_name string, line string")


RAW = [
    "1\t13600000001\t10.0.0.1\ta.example\t100\t200\t200",
    "2\t13600000001\t10.0.0.1\t10\t20\t200",
    "3\t13600000002\t10.0.0.2\t\t400\t100\t200",
    "4\t13700000003\t10.0.0.3\t30\t300\t404\t",
    "5\t15000000004\t10.0.0.4\t1\t2\t200",
    # unusable: non-numeric up, cut short, signed, spaced, exponent, empty
    "6\t13600000009\tx\t-\t5\t200",
    "7\t1360",
    "8\t13600000009\tx\t+5\t5\t200",
    "9\t13600000009\tx\t 5\t5\t200",
    "10\t13600000009\tx\t5\t1e3\t200",
    "",
    "\t\t\t",
]


def test_totals_golden(spark):
    classified = T.classify_traffic(_lines(spark, RAW))
    got = {r.phone: (r.up, r.down, r.total) for r in T.traffic_totals(T.valid_traffic(classified)).collect()}
    assert got == {
        "13600000001": (110, 220, 330),
        "13600000002": (400, 100, 500),
        "13700000003": (30, 300, 330),
        "15000000004": (1, 2, 3),
    }
    reasons = {r.line: r.reason for r in T.rejected_traffic(classified).collect()}
    assert reasons["6\t13600000009\tx\t-\t5\t200"] == "bad_up"
    assert reasons["7\t1360"] == "too_few_fields"
    assert reasons["10\t13600000009\tx\t5\t1e3\t200"] == "bad_down"
    assert reasons[""] == "too_few_fields"
    assert len(reasons) == 7


def test_strict_typed_parse_fails_on_bad_line(spark):
    classified = T.classify_traffic(_lines(spark, RAW[:5]))
    assert T.typed_traffic(classified, strict=True).count() == 5
    with pytest.raises(Exception, match="unusable traffic line 5 of f.log: bad_up"):
        T.typed_traffic(T.classify_traffic(_lines(spark, RAW[:6])), strict=True).collect()


def test_strict_parse_fails_whatever_is_read(spark):
    strict = T.typed_traffic(T.classify_traffic(_lines(spark, ["1\t136\ta\tb\t1\t2\t200", "1\t136\ta\tb\tx\t2\t200"])), strict=True)
    for read in (strict.count, strict.select("phone").collect):
        with pytest.raises(Exception, match="unusable traffic line"):
            read()


def test_a_time_stamp_out_of_range_has_no_time(spark):
    rows = T.typed_traffic(T.classify_traffic(_lines(spark, ["99999999999999999\t136\ta\tb\t1\t2\t200"]))).collect()
    assert [(r.ts, r.up, r.down) for r in rows] == [(None, 1, 2)]


def test_ranking_and_top(spark):
    totals = T.traffic_totals(T.valid_traffic(T.classify_traffic(_lines(spark, RAW))))
    ranked = [(r.bucket, r.pos, r.phone) for r in T.rank_in_buckets(T.with_bucket(totals)).collect()]
    assert sorted(ranked) == [(0, 1, "13600000002"), (0, 2, "13600000001"), (1, 1, "13700000003"), (4, 1, "15000000004")]
    top = [(r.rank, r.phone) for r in T.top_distinct_totals(totals, 3).orderBy("rank").collect()]
    assert top == [(1, "13600000002"), (2, "13600000001"), (3, "15000000004")]
    ties = [(r.rank, r.phone) for r in T.top_totals_with_ties(totals, 3).orderBy("rank").collect()]
    assert ties == [(1, "13600000002"), (2, "13600000001"), (3, "13700000003")]


def test_rank_spread_over_many_partitions(spark):
    # Many phones in few buckets, ranked with more partitions than buckets: positions must be gapless.
    rows = [(f"13{6 + i % 3}{i:08d}", i % 97, i % 89) for i in range(3000)]
    df = spark.createDataFrame(rows, "phone string, up bigint, down bigint").withColumn("total", F.col("up") + F.col("down"))
    ranked = T.rank_in_buckets(T.with_bucket(df), partitions=16).collect()
    by_bucket = {}
    for r in ranked:
        by_bucket.setdefault(r.bucket, []).append(r)
    for rows_ in by_bucket.values():
        rows_.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows_] == list(range(1, len(rows_) + 1))
        keys = [(-r.total, r.phone) for r in rows_]
        assert keys == sorted(keys)


def test_sample_is_repeatable(spark):
    lines = P.flow_sample(spark, data_root())
    a = sorted(r.line_id for r in lines.collect())
    b = sorted(r.line_id for r in P.flow_sample(spark, data_root()).collect())
    n = spark.read.parquet(data_root() + "/flow_lines.parquet").count()
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 5 * (0.01 * n * 0.99) ** 0.5


def test_approx_distinct_phones_within_bounds(spark):
    classified = T.classify_traffic(spark.read.parquet(data_root() + "/flow_lines.parquet"))
    exact = {
        r.bucket: r.n
        for r in T.with_bucket(T.usable_totals(classified)).groupBy("bucket").agg(F.count("*").alias("n")).collect()
    }
    got = {r.bucket: r.phones for r in T.approx_distinct_phones(classified).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    totals = T.with_bucket(T.usable_totals(T.classify_traffic(spark.read.parquet(data_root() + "/flow_lines.parquet"))))
    values = {}
    for r in totals.select("bucket", "total").collect():
        values.setdefault(r.bucket, []).append(r.total)
    got = {r.bucket: r for r in T.approx_total_quantiles(totals).collect()}
    assert set(got) == set(values)
    for bucket, xs in values.items():
        xs.sort()
        k = len(xs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[bucket], name)
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            # some position of v in the sorted totals lies within q*k +- 0.01*k
            assert lo - 0.01 * k - 1 <= q * k <= hi + 0.01 * k + 1, (bucket, name, v)


def test_the_first_line_beyond_the_allowance_is_found(spark):
    day = 86_400_000
    rows = [("a", 5, 60), ("a", 5, 40), ("a", 5, 1), ("a", 4, 0), ("a", 70_000, 500), ("b", 1, 100), ("b", day, 101), ("b", day - 1, 2**62), ("b", day - 1, 2**62)]
    lines = _lines(spark, [f"{ms}\t{phone}\tx\t{used}\t0\t200" for phone, ms, used in rows])
    dated = T.dated_traffic(T.valid_traffic(T.classify_traffic(lines)))
    found = T.allowance_passed(dated, 100).selectExpr("phone", "unix_date(day)", "unix_millis(passed_at)", "line_id", "total")
    assert {tuple(r) for r in found.collect()} == {("a", 0, 5, 2, 601), ("b", 0, day - 1, 7, 2**63 + 100), ("b", 1, day, 6, 101)}
