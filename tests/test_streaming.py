"""Streams over a folder that receives files, with restarts, and tables merged batch by batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linemill.operators import traffic as T
from linemill.session import session_with
from linemill.streaming import merge as M
from linemill.streaming import streams as S

FLOW = {
    "flow-gw000-20260301-00.log": ["1772323200000\t13600000001\tm:s\t10.0.0.1\t1\t1\t100\t200\t200", "x\tcut"],
    "flow-gw000-20260301-01.log": ["1772326800000\t13600000001\tm:s\t10.0.0.1\t1\t1\t10\t20\t200"],
    "flow-gw001-20260301-01.log": ["1772326800000\t13700000002\tm:s\t10.0.0.2\t1\t1\t5\t5\t404", "1772326800000\t13700000002\tm:s\t10.0.0.2\t1\t1\t5\t5\t404"],
}


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _batch_totals(spark):
    rows = [(name, line) for name, lines in FLOW.items() for line in lines]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    return sorted(tuple(r) for r in T.traffic_totals(T.valid_traffic(T.classify_traffic(lines))).collect())


def test_flow_totals_stream_survives_restarts(spark, scratch):
    incoming, out, ck = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    names = sorted(FLOW)
    _write(incoming, names[0], FLOW[names[0]])
    S.flow_totals_stream(spark, incoming, out, ck).awaitTermination()
    # restart with nothing new: nothing may be counted twice
    S.flow_totals_stream(spark, incoming, out, ck).awaitTermination()
    for name in names[1:]:
        _write(incoming, name, FLOW[name])
    S.flow_totals_stream(spark, incoming, out, ck, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in S.read_flow_totals(spark, out).select("phone", "up", "down", "total").collect())
    assert got == _batch_totals(spark)
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [(r.line, r.reason) for r in rejected] == [("x\tcut", "too_few_fields")]


def test_flow_totals_stream_keeps_the_text_of_rejected_lines_only(spark, scratch, monkeypatch):
    incoming, out, ck = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    for name, lines in FLOW.items():
        _write(incoming, name, lines)
    held, totals = [], T.usable_totals

    def watched(classified):
        held.extend((r.file_name, r.line) for r in classified.collect() if r.file_name or r.line)
        return totals(classified)

    monkeypatch.setattr(T, "usable_totals", watched)
    S.flow_totals_stream(spark, incoming, out, ck).awaitTermination()
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert held == [(r.file_name, r.line) for r in rejected] == [("flow-gw000-20260301-00.log", "x\tcut")]


def test_word_count_and_route_streams(spark, scratch):
    incoming = os.path.join(scratch, "docs")
    _write(incoming, "a.txt", ["red fox red ", "Red  fox"])
    out, ck = os.path.join(scratch, "wc"), os.path.join(scratch, "wc-ck")
    S.word_count_stream(spark, incoming, out, ck).awaitTermination()
    _write(incoming, "b.txt", ["fox x--y", "", "  "])
    S.word_count_stream(spark, incoming, out, ck).awaitTermination()
    assert {r.word: r.n for r in S.read_word_counts(spark, out).collect()} == {"red": 2, "fox": 3, "Red": 1, "x--y": 1, "": 2}
    urls = os.path.join(scratch, "urls")
    _write(urls, "u.txt", ["http://shop.x", "http://SHOP.x", ""])
    out = os.path.join(scratch, "routes")
    S.url_route_stream(spark, urls, out, os.path.join(scratch, "routes-ck")).awaitTermination()
    got = sorted((r.route, r.value) for r in spark.read.text(out).collect())
    assert got == [("other", ""), ("other", "http://SHOP.x"), ("shop", "http://shop.x")]


def test_log_and_video_streams_count(spark, scratch):
    logs_in = os.path.join(scratch, "logs")
    _write(logs_in, "a.log", ["h1 GET / 200 5", "h2 GET /x 404 0", ""])
    out = os.path.join(scratch, "non200")
    S.log_non200_stream(spark, logs_in, out, os.path.join(scratch, "non200-ck")).awaitTermination()
    assert sorted(r.line for r in S.read_lines_output(spark, out).collect()) == ["", "h2 GET /x 404 0"]
    assert {r.counter: r.n for r in S.read_counters(spark, out).collect()} == {"true": 1, "false": 2}
    videos = os.path.join(scratch, "videos")
    _write(videos, "v.txt", ["v1\tu\t2\tHow To\t4\t5\t6\t7\t8\tr1", "v2\tu"])
    out = os.path.join(scratch, "clean")
    S.video_clean_stream(spark, videos, out, os.path.join(scratch, "clean-ck")).awaitTermination()
    assert [r.line for r in S.read_lines_output(spark, out).collect()] == ["v1\tu\t2\tHowTo\t4\t5\t6\t7\t8\tr1"]
    assert {r.counter: r.n for r in S.read_counters(spark, out).collect()} == {"success": 1, "fail": 1}


def test_hourly_window_stream_drops_late_lines(spark, scratch):
    incoming, out, ck = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    h = 3_600_000
    base = 1772323200000
    _write(incoming, "f1.log", [f"{base + i * h}\tp\tm\tip\t1\t1\t10\t1\t200" for i in range(5)])
    S.flow_hourly_window_stream(spark, incoming, out, ck, lateness="1 hour").awaitTermination()
    # a line four hours late arrives after its hour closed: it must not be counted
    _write(incoming, "f2.log", [f"{base}\tp\tm\tip\t1\t1\t99\t1\t200", f"{base + 9 * h}\tp\tm\tip\t1\t1\t10\t1\t200"])
    S.flow_hourly_window_stream(spark, incoming, out, ck, lateness="1 hour").awaitTermination()
    rows = spark.read.parquet(out).orderBy("hour_start").collect()
    assert rows[0].lines == 1 and rows[0].up == 10
    assert len(rows) >= 4


def _largest_stage(spark, query):
    """Most tasks of any stage that ``query`` ran."""
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    return max(stage.numTasks for stage in stages if stage)


def test_many_files_are_looked_up_by_few_tasks(spark, scratch):
    lookups = S.LOOKUPS_PER_CORE * spark.sparkContext.defaultParallelism
    incoming, out, ck = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    for i in range(2 * lookups + 33):
        _write(incoming, f"{i}.txt", ["a b"])
    assert _largest_stage(spark, S.word_count_stream(spark, incoming, out, ck)) <= lookups
    assert {r.word: r.n for r in S.read_word_counts(spark, out).collect()} == {"a": 2 * lookups + 33, "b": 2 * lookups + 33}


def test_hourly_state_does_not_grow_with_shuffle_partitions(spark, scratch):
    incoming, out, ck = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    _write(incoming, "f.log", [f"{1772323200000 + i * 3_600_000}\tp\tm\tip\t1\t1\t10\t1\t200" for i in range(5)])
    wide = session_with(spark, {"spark.sql.shuffle.partitions": "40"})
    assert _largest_stage(spark, S.flow_hourly_window_stream(wide, incoming, out, ck)) <= S.HOUR_PARTITIONS
    assert wide.conf.get("spark.sql.shuffle.partitions") == "40"
    assert [r.lines for r in spark.read.parquet(out).collect()] == [1, 1]


def test_merges_are_idempotent(spark, scratch):
    rows = [(name, line) for name, lines in FLOW.items() for line in lines]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    root = os.path.join(scratch, "totals")
    first = lines.filter(F.col("file_name").endswith("00.log"))
    assert M.merge_flow_totals(spark, root, first)
    assert not M.merge_flow_totals(spark, root, first)
    assert M.merge_flow_totals(spark, root, lines)
    got = sorted(tuple(r) for r in M.read_flow_totals_table(spark, root).collect())
    assert got == _batch_totals(spark)

    docs = spark.createDataFrame([("a.txt", "x y"), ("b.txt", "y z")], "file_name string, line string")
    idx = os.path.join(scratch, "index")
    M.merge_term_counts(spark, idx, docs)
    M.merge_term_counts(spark, idx, spark.createDataFrame([("b.txt", "y")], "file_name string, line string"))
    index = {r.word: [(p.file_name, p.n) for p in r.postings] for r in M.read_inverted_index(spark, idx).collect()}
    assert index == {"x": [("a.txt", 1)], "y": [("a.txt", 1), ("b.txt", 1)]}

    cat = spark.createDataFrame([(1, "c.txt", "01\told"), (2, "c.txt", "01\tnew"), (3, "c.txt", "")], "line_id bigint, file_name string, line string")
    root = os.path.join(scratch, "catalog")
    M.merge_catalog(spark, root, cat.filter("line_id = 2"))
    M.merge_catalog(spark, root, cat)
    M.merge_catalog(spark, root, cat.filter("line_id = 1"))
    assert [tuple(r) for r in M.read_catalog_table(spark, root).collect()] == [("01", "new", 2)]


def test_index_merges_write_only_their_batch_and_compaction_changes_nothing(spark, scratch):
    def docs(*rows):
        return spark.createDataFrame(list(rows), "file_name string, line string")

    def index():
        return {(r.word, p.file_name, p.n) for r in M.read_inverted_index(spark, scratch).collect() for p in r.postings}

    M.merge_term_counts(spark, scratch, docs(("a", "x y"), ("b", "y")))
    M.merge_term_counts(spark, scratch, docs(("b", "z z")))
    M.merge_term_counts(spark, scratch, docs(("b", "z"), ("c", " ")))
    batches = sorted(os.listdir(f"{scratch}/batches"))
    assert [spark.read.parquet(f"{scratch}/batches/{b}/counts").count() for b in batches] == [3, 1, 1]
    wanted = {("x", "a", 1), ("y", "a", 1), ("z", "b", 1)}
    assert index() == wanted
    M.compact_term_counts(spark, scratch)
    assert index() == wanted
    M.merge_term_counts(spark, scratch, docs(("a", "w")))
    assert index() == {("w", "a", 1), ("z", "b", 1)}
    # a merge that stopped before its counts were committed does not count
    os.makedirs(f"{scratch}/batches/000000009-stopped/files")
    assert index() == {("w", "a", 1), ("z", "b", 1)}
