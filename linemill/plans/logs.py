"""Web-log, address-list and video-record plans."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.operators import graph as G
from linemill.operators import urls as U
from linemill.operators import videos as V
from linemill.operators import weblog as W
from linemill.operators.rows import keep_where
from linemill.session import new_folder
from linemill.sources.folders import exists
from linemill.sources.sinks import sink_compressed, sink_delimited, sink_routed
from linemill.sources.tables import line_table
from linemill.sources.text import read_lines

WEB_LOG = "web_log_lines"
URLS = "url_lines"
VIDEOS = "video_lines"
REQUEST_COLUMNS = ("line_id", "ip", "request_time", "method", "path", "status", "bytes", "referer", "agent")
REQUEST_SCHEMA = (
    "line_id bigint, ip string, request_time timestamp, method string, path string, status string, bytes bigint, referer string, agent string"
)
# Buckets of the stored video table; tables joined with it without a shuffle need the same number.
VIDEO_BUCKETS = 32


def _counts(counter_df: DataFrame) -> dict:
    return {(r.counter_group, r.counter): r.n for r in counter_df.collect()}


# ---------------------------------------------------------------- web log


def log_token_flags(spark: SparkSession, root: str) -> DataFrame:
    return W.token_flags(line_table(spark, root, WEB_LOG))


def log_non200(spark: SparkSession, root: str) -> DataFrame:
    return W.without_needle(line_table(spark, root, WEB_LOG))


def log_200_lines(spark: SparkSession, root: str) -> DataFrame:
    return W.with_needle(line_table(spark, root, WEB_LOG))


def log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.status_counts(line_table(spark, root, WEB_LOG))


def log_top_paths(spark: SparkSession, root: str) -> DataFrame:
    return W.top_paths(W.requests(line_table(spark, root, WEB_LOG)), 20)


def log_hits_per_ip_hour(spark: SparkSession, root: str) -> DataFrame:
    return W.hits_per_ip_hour(W.requests(line_table(spark, root, WEB_LOG)))


def approx_distinct_ips_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return W.approx_ips_per_hour(W.requests(line_table(spark, root, WEB_LOG)))


def log_error_share_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return W.error_share_per_hour(line_table(spark, root, WEB_LOG))


def _timed_requests(lines: DataFrame) -> DataFrame:
    requests = W.typed_requests(lines).select("line_id", "ip", "path", "request_time")
    return keep_where(requests, F.col("request_time").isNotNull())


def log_visits(spark: SparkSession, root: str) -> DataFrame:
    return W.visits(_timed_requests(line_table(spark, root, WEB_LOG)))


def log_peak_visits(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, peak, peak_time``: visits open at the same moment, to plan capacity."""
    return W.peak_visits(log_visits(spark, root))


def log_page_moves(spark: SparkSession, root: str) -> DataFrame:
    """``from_page, to_page, moves, share`` over the different lines of the log."""
    lines = line_table(spark, root, WEB_LOG).groupBy("line").agg(F.min("line_id").alias("line_id"), F.min("file_name").alias("file_name"))
    return W.page_moves(_timed_requests(lines))


def load_web_log_table(lines: DataFrame, folder: str) -> None:
    """Add log lines (``line_id, file_name, line``) to the typed table in ``folder``, which may be new.

    Requests go to one folder per UTC day under ``kind=request``; lines that are no well-formed
    request are kept with their file name under ``kind=unreadable``. Lines whose ``line_id`` the
    table holds already are not added again, so a day, or a load that was stopped, can simply be
    loaded once more. Only the days that occur in ``lines`` are looked up.
    """
    spark, readable = lines.sparkSession, F.col("request_time").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("request_time") / 86400).cast("int"))
    rows = W.typed_requests(lines).select(
        *REQUEST_COLUMNS,
        *(F.when(~readable, F.col(c)).alias(c) for c in ("file_name", "line")),
        F.when(readable, "request").otherwise("unreadable").alias("kind"),
        day.alias("day"),
    )
    if exists(spark, folder):
        stored = spark.read.schema(rows.schema).parquet(folder)
        days = [r.day for r in rows.select("day").distinct().collect()]
        stored = stored.filter(F.col("day").isNull() | F.col("day").isin([d for d in days if d]))
        rows = rows.join(stored.select("line_id"), "line_id", "left_anti")
    # evens out file sizes: a busy day gets several files, a quiet one a single file
    rows.hint("rebalance", "kind", "day").write.mode("append").partitionBy("kind", "day").parquet(folder)


def read_web_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed requests of a table written by ``load_web_log_table``, with their ``day``."""
    stored = spark.read.schema(f"{REQUEST_SCHEMA}, kind string, day date").parquet(folder)
    return stored.filter("kind = 'request'").drop("kind")


def web_log_table_load(spark: SparkSession, root: str) -> DataFrame:
    folder = new_folder(spark, "web-log-table")
    load_web_log_table(line_table(spark, root, WEB_LOG), folder)
    return read_web_log_table(spark, folder).drop("day")


def run_web_log_table_load_job(spark: SparkSession, input_path: str, folder: str) -> None:
    """Load a parquet line table into the typed web-log table in ``folder``."""
    load_web_log_table(spark.read.parquet(input_path).select("line_id", "file_name", "line"), folder)


def run_log_token_flags_job(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Write ``token<TAB>flag`` globally sorted by token; return the logValid counters."""
    flags = W.token_flags(read_lines(spark, input_path))
    counts = _counts(W.counters(flags, "valid", "logValid"))
    sink_delimited(flags, output_path, cols=["token", F.lower(F.col("valid").cast("string"))], order_by=["token", "valid"])
    return counts


def run_log_non200_job(spark: SparkSession, input_path: str, output_path: str, codec: str = "bzip2") -> dict:
    """Write lines without `` 200 `` compressed and sorted; return kept/dropped counters.

    The counters are a separate aggregate rather than an observation of the write, because
    the global sort samples its input and an observed count would see rows twice.
    """
    lines = read_lines(spark, input_path)
    counts = _counts(W.counters(W.needle_flags(lines), "matched", "logValid"))
    sink_compressed(W.without_needle(lines), output_path, codec=codec, order_by=["line"])
    return counts


# ---------------------------------------------------------------- addresses


def url_route(spark: SparkSession, root: str) -> DataFrame:
    return U.route(line_table(spark, root, URLS))


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    return U.host_counts(line_table(spark, root, URLS))


def run_url_route_job(spark: SparkSession, input_path: str, output_path: str, needle: str = U.SHOP_NEEDLE) -> None:
    """Write matching lines under ``route=<needle>`` and the rest under ``route=other``."""
    sink_routed(U.route(read_lines(spark, input_path), needle), output_path, "route", ["line"])


# ---------------------------------------------------------------- video records


def video_records_clean(spark: SparkSession, root: str) -> DataFrame:
    return V.clean_records(line_table(spark, root, VIDEOS))


def video_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return V.category_counts(line_table(spark, root, VIDEOS))


def video_related_indegree(spark: SparkSession, root: str) -> DataFrame:
    return V.related_indegree(line_table(spark, root, VIDEOS))


def video_top_views_per_category(spark: SparkSession, root: str) -> DataFrame:
    return V.top_views_per_category(line_table(spark, root, VIDEOS), 10)


def video_related_pagerank(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = V.link_graph(line_table(spark, root, VIDEOS))
    return G.pagerank(nodes, edges, src="src", dst="dst").select(F.col("name").alias("video_id"), "rank")


def load_video_table(lines: DataFrame, name: str, buckets: int = VIDEO_BUCKETS) -> dict:
    """Store the latest record of every video as the new table ``name``; return etl/success and etl/fail.

    The table is bucketed and sorted by ``video_id``, so joins and aggregates by video need no
    shuffle. Records are shuffled once, straight into their buckets.
    """
    seen = Observation("etl")
    counted = V.classify_records(lines).observe(seen, F.count_if("kept").alias("success"), F.count_if(~F.col("kept")).alias("fail"))
    V.latest_videos(keep_where(counted, "kept"), buckets).write.bucketBy(buckets, "video_id").sortBy("video_id").saveAsTable(name)
    return {("etl", name): n for name, n in seen.get.items()}


def video_table_load(spark: SparkSession, root: str) -> DataFrame:
    name = f"videos_{uuid4().hex}"
    load_video_table(line_table(spark, root, VIDEOS), name)
    return spark.table(name)


def run_video_table_load_job(spark: SparkSession, input_path: str, name: str) -> dict:
    """Load a parquet line table of video records into the new table ``name``."""
    return load_video_table(spark.read.parquet(input_path).select("line_id", "file_name", "line"), name)


def run_video_clean_job(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Map-only cleaning: write cleaned records as text; return etl/success and etl/fail.

    The counters are observed on the rows as they stream through the write, so the job reads
    its input once and has no shuffle or sort.
    """
    c = V.classify_records(read_lines(spark, input_path))
    seen = Observation("etl")
    observed = c.observe(seen, F.count_if(F.col("kept")).alias("success"), F.count_if(~F.col("kept")).alias("fail"))
    keep_where(observed, "kept").select(V.clean_line(F.col("_f")).alias("value")).write.mode("errorifexists").text(output_path)
    return {("etl", name): n for name, n in seen.get.items()}
