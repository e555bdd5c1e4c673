"""Web-log, address and video queries: golden cases and agreement with the DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from linemill.operators import urls as U
from linemill.operators import videos as V
from linemill.operators import weblog as W
from linemill.plans import logs as P
from tests.conftest import data_root

QUERIES = {
    "log_token_flags_job": P.log_token_flags,
    "log_non200_compressed_job": P.log_non200,
    "log_200_lines": P.log_200_lines,
    "log_status_counts": P.log_status_counts,
    "log_top_paths": P.log_top_paths,
    "log_hits_per_ip_hour": P.log_hits_per_ip_hour,
    "log_error_share_per_hour": P.log_error_share_per_hour,
    "log_visits_job": P.log_visits,
    "log_peak_visits_job": P.log_peak_visits,
    "log_page_moves_job": P.log_page_moves,
    "web_log_table_load_job": P.web_log_table_load,
    "video_table_load_job": P.video_table_load,
    "url_route_job": P.url_route,
    "url_host_counts": P.url_host_counts,
    "video_records_clean_job": P.video_records_clean,
    "video_category_counts": P.video_category_counts,
    "video_related_indegree": P.video_related_indegree,
    "video_top_views_per_category": P.video_top_views_per_category,
}


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.log", t) for i, t in enumerate(texts)], "line_id bigint, file_name string, line string")


LOG = [
    "h1 GET /index.html 200 512",
    "h2 GET /absent.html 404 0",
    "h3 GET /x 500 200 -",
    "h4 GET /y 200",
]


def test_needle_filter_and_flags_golden(spark):
    lines = _lines(spark, LOG)
    assert sorted(r.line for r in W.without_needle(lines).collect()) == ["h2 GET /absent.html 404 0", "h4 GET /y 200"]
    counts = {r.counter: r.n for r in W.counters(W.needle_flags(lines), "matched", "logValid").collect()}
    assert counts == {"true": 2, "false": 2}
    flags = W.token_flags(lines).collect()
    assert [r.token for r in flags if r.valid] == ["/absent.html"]
    assert sum(1 for r in flags if not r.valid) == 19


def test_request_parsing(spark):
    texts = [
        '1.2.3.4 - - [01/Mar/2026:03:49:09 +0000] "GET /a?q=1 HTTP/1.1" 200 439 "-" "agent"',
        '1.2.3.4 - - [01/Mar/2026:23:10:00 -0230] "GET /b HTTP/1.1" 304 - "-" "agent"',
        '1.2.3.4  - - [01/Mar/2026:03:49:09 +0000] "GET /c HTTP/1.1" 200 1',
        '5.6.7.8 - - [01/Mar/2026:03:49:09 +0000] "GET /d HTTP/1.1" 200',
        "",
    ]
    reqs = W.requests(_lines(spark, texts)).collect()
    assert [(r.path, r.ts) for r in reqs] == [
        ("/a?q=1", dt.datetime(2026, 3, 1, 3, 49, 9)),
        ("/b", dt.datetime(2026, 3, 2, 1, 40, 0)),
    ]
    status = {r.status: r.lines for r in W.status_counts(_lines(spark, texts)).collect()}
    assert status == {"200": 1, "304": 1, None: 3}


def test_hosts_and_routes(spark):
    texts = ["http://shop.example.org", "http://SHOP.example.org", " https://Ex.COM:8080/shop?x ", "http://example.com", "", "no-scheme/shop"]
    lines = _lines(spark, texts)
    routes = {r.line: r.route for r in U.route(lines).collect()}
    assert routes["http://shop.example.org"] == "shop" and routes["http://SHOP.example.org"] == "other"
    assert routes["no-scheme/shop"] == "shop" and routes[""] == "other"
    hosts = {r.host: r.lines for r in U.host_counts(lines).collect()}
    assert hosts == {"shop.example.org": 2, "ex.com": 1, "example.com": 1}


def test_video_cleaning_golden(spark):
    texts = [
        "v1\tu 1\t2\tArts & Crafts\t4\t5\t6\t7\t8\tr1\tr2\tr3",
        "v2\tu2\t2\tHow To\t4\t5\t6\t7\t8",
        "v3\tu3\t2\tNews\t4\t5\t6\t7\t",
        "v4\tu4",
    ]
    lines = _lines(spark, texts)
    got = [r.line for r in V.clean_records(lines).collect()]
    assert got == ["v1\tu 1\t2\tArts&Crafts\t4\t5\t6\t7\t8\tr1&r2&r3", "v2\tu2\t2\tHowTo\t4\t5\t6\t7\t8"]
    counts = {r.counter: r.n for r in W.counters(V.classify_records(lines), "kept", "etl", "success", "fail").collect()}
    assert counts == {"success": 2, "fail": 2}


def test_approx_ips_within_five_percent(spark):
    lines = spark.read.parquet(data_root() + "/web_log_lines.parquet")
    reqs = W.requests(lines).filter(F.col("ts").isNotNull())
    exact = {r.h: r.n for r in reqs.groupBy(F.date_trunc("hour", "ts").alias("h")).agg(F.count_distinct("ip").alias("n")).collect()}
    got = {r.hour_start: r.ips for r in W.approx_ips_per_hour(W.requests(lines)).collect()}
    assert set(got) == set(exact)
    assert all(math.isclose(got[h], exact[h], rel_tol=0.05) for h in exact)


def _request(ip: str, time: str, path: str, rest: str = '5 "-" "agent"') -> str:
    return f'{ip} - - [{time}] "GET {path} HTTP/1.1" 200 {rest}'


def test_visits_end_after_thirty_quiet_minutes(spark):
    lines = _lines(
        spark,
        [
            _request("a", "01/Mar/2026:23:50:00 +0000", "/in"),
            _request("a", "02/Mar/2026:00:20:00 +0000", "/exactly-30-minutes-on"),
            _request("a", "02/Mar/2026:00:50:01 +0000", "/one-second-more"),
            _request("b", "02/Mar/2026:01:20:00 +0100", "/later-line"),
            _request("b", "02/Mar/2026:00:20:00 +0000", "/same-time"),
            _request("b", "02/Mar/2026:00:19:59 +0000", "/first"),
            _request("b", "31/Feb/2026:00:00:00 +0000", "/no-such-day"),
            "b cut short",
        ],
    )
    requests = W.typed_requests(lines).filter("request_time IS NOT NULL")
    found = {(r.ip, r.visit_start.strftime("%d %H:%M:%S"), r.visit_end.strftime("%d %H:%M:%S"), r.requests, r.entry_path) for r in W.visits(requests).collect()}
    assert found == {
        ("a", "01 23:50:00", "02 00:20:00", 2, "/in"),
        ("a", "02 00:50:01", "02 00:50:01", 1, "/one-second-more"),
        ("b", "02 00:19:59", "02 00:20:00", 3, "/first"),
    }


def test_visits_are_counted_while_open(spark):
    times = [("10:50:00", "11:10:00"), ("10:55:00", "10:55:00"), ("10:40:00", "10:50:00"), ("11:10:00", "13:00:00")]
    rows = [tuple(dt.datetime.fromisoformat(f"2026-03-01T{t}+00:00") for t in pair) for pair in times]
    visits = spark.createDataFrame(rows, "visit_start timestamp, visit_end timestamp")
    found = W.peak_visits(visits).selectExpr("unix_seconds(hour_start) DIV 3600 % 24 AS hour", "peak", "unix_seconds(peak_time) DIV 60 % 1440 AS minute")
    # leaving and arriving at 10:50 and 11:10 overlap; nobody new comes at 12 and 13
    assert {tuple(r) for r in found.collect()} == {(10, 2, 650), (11, 2, 670), (12, 1, 720), (13, 1, 780)}


def test_moves_cross_slots_and_end_with_the_visit(spark):
    lines = _lines(
        spark,
        [
            _request("a", "01/Mar/2026:10:29:59 +0000", "/in?x=1"),
            _request("a", "01/Mar/2026:10:59:59 +0000", "/in?x=2"),
            _request("a", "01/Mar/2026:11:30:00 +0000", "/out"),
            _request("b", "01/Mar/2026:10:00:00 +0000", "/in"),
            _request("b", "01/Mar/2026:10:00:00 +0000", "/out"),
        ],
    )
    moves = W.page_moves(W.typed_requests(lines).filter("request_time IS NOT NULL"))
    assert {(r.from_page, r.to_page, r.moves, round(r.share, 3)) for r in moves.collect()} == {
        ("/in", "/in", 1, 0.333),
        ("/in", None, 1, 0.333),
        ("/in", "/out", 1, 0.333),
        ("/out", None, 2, 1.0),
    }


def test_web_log_table_loads_each_line_once(spark, scratch):
    folder = f"{scratch}/table"
    texts = [
        _request("a", "01/Mar/2026:23:50:00 -0100", "/x", '- "ref" "an agent"'),
        _request("a", "01/Mar/2026:10:00:00 +0000", "/y", '99999999999999999999 "ref" "agent" more'),
        _request("b", "02/Mar/2026:10:00:00 +0000", "/z", "7"),
        "not a request",
    ]
    lines = _lines(spark, texts)
    P.load_web_log_table(lines.filter("line_id != 1"), folder)
    for _ in range(2):
        P.load_web_log_table(lines, folder)
    table = P.read_web_log_table(spark, folder)
    found = {r.line_id: (str(r.day), r.method, r.path, r.status, r.bytes, r.referer, r.agent) for r in table.collect()}
    assert table.count() == 3
    assert found == {
        0: ("2026-03-02", "GET", "/x", "200", None, "ref", "an agent"),
        1: ("2026-03-01", "GET", "/y", "200", None, None, None),
        2: ("2026-03-02", "GET", "/z", "200", 7, None, None),
    }
    aside = spark.read.parquet(folder).filter("kind = 'unreadable'").select("line_id", "file_name", "line").collect()
    assert list(map(tuple, aside)) == [(3, "f.log", "not a request")]
    one_day = table.filter("day = DATE'2026-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in one_day and "DataFilters: []" in one_day


def test_video_table_joins_without_a_shuffle(spark):
    head = "v1\tu\t2\tHow To & & Arts\t4\t5"
    lines = _lines(spark, ["v1\told\t2\tNews\t4\t5\t6\t7\t8", f"{head}\t4.5\tx\t99999999999999999999\tr1\t\tr1", "v2\tu\t-1\t\t4\t5\t.5\t7\t8", "v3\tu"])
    name = f"videos_{uuid4().hex}"
    assert P.load_video_table(lines, name) == {("etl", "success"): 3, ("etl", "fail"): 1}
    table = spark.table(name)
    assert {tuple(r) for r in table.select("video_id", "uploader", "age", "rate", "ratings", "comments").collect()} == {
        ("v1", "u", 2, 4.5, None, None),
        ("v2", "u", None, None, 7, 8),
    }
    lists = {r.video_id: (r.categories, r.related) for r in table.collect()}
    assert lists == {"v1": (["HowTo", "Arts"], ["r1", "r1"]), "v2": ([], [])}
    joined = table.alias("a").hint("merge").join(table.alias("b"), "video_id").groupBy("video_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
