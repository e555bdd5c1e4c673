"""Structured Streaming jobs over a folder that receives text files.

Each job reads new files as they appear (the file source logs which files each micro-batch
took), and writes every micro-batch under ``batch_id=<n>`` with overwrite semantics. A batch
that is re-run after a crash therefore replaces its own output instead of adding to it, so
every input line counts exactly once across stops and restarts. Progress lives in the
checkpoint folder given to each job.

Every stream runs in a session of its own, which has the settings of the given one but for those
that a stream needs. It is controlled by the query that is returned; ``spark.streams`` of the
given session does not list it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemill.operators import text as X
from linemill.operators import traffic as T
from linemill.operators import urls as U
from linemill.operators import videos as V
from linemill.operators import weblog as W
from linemill.operators.rows import keep_where
from linemill.session import session_with
from linemill.sources.text import decoded_file_name

# Tasks per core that look up the files of a batch. Spark would start one for each file.
LOOKUPS_PER_CORE = 4

# Most partitions of the hourly stream's state, which holds a few open hours. Every task reports on
# the state of all partitions, so reports grow with the square of their number.
HOUR_PARTITIONS = 8


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, most_partitions: int | None = None) -> DataFrame:
    """Streaming ``(file_name, line)`` of the text files arriving in ``folder``.

    Shuffles and state of the stream have at most ``most_partitions`` partitions, if given.
    """
    conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(LOOKUPS_PER_CORE * spark.sparkContext.defaultParallelism)}
    if most_partitions:
        conf["spark.sql.shuffle.partitions"] = str(min(most_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    session = session_with(spark, conf)
    reader = session.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select(decoded_file_name().alias("file_name"), F.col("value").alias("line"))


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, batch_id)`` per micro-batch.

    With ``available_now`` the query processes what is in the folder and stops; otherwise it
    keeps polling for new files.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _counter_rows(flags: DataFrame, flag_col: str, group: str, true_name: str, false_name: str) -> DataFrame:
    return W.counters(flags, flag_col, group, true_name, false_name)


# ---------------------------------------------------------------- jobs


def flow_totals_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Per-batch partial totals (``totals``) and rejected lines (``rejected``) under ``out``.

    The current totals are ``read_flow_totals(out)``: the per-batch partial sums added up.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = T.classify_traffic(batch)
        # both outputs read the parsed batch, but only rejected lines are needed as they came
        text = [F.when(F.col("reason").isNotNull(), F.col(name)).alias(name) for name in ("file_name", "line")]
        classified = classified.select("phone", "up", "down", "reason", *text).persist()
        T.usable_totals(classified).write.mode("overwrite").parquet(_batch_path(out, "totals", batch_id))
        T.rejected_traffic(classified).select("file_name", "line", "reason").write.mode("overwrite").parquet(
            _batch_path(out, "rejected", batch_id)
        )
        classified.unpersist()

    return run_batches(line_stream(spark, folder, files_per_batch), checkpoint, handle)


def read_flow_totals(spark: SparkSession, out: str) -> DataFrame:
    """``phone, up, down, total`` as of the last completed batch."""
    parts = spark.read.parquet(f"{out.rstrip('/')}/totals")
    return T.traffic_totals(parts.select("phone", "up", "down"))


def word_count_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Per-batch token counts under ``out/counts``; ``read_word_counts`` adds them up."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        X.word_count(batch).write.mode("overwrite").parquet(_batch_path(out, "counts", batch_id))

    return run_batches(line_stream(spark, folder, files_per_batch), checkpoint, handle)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """``word, n`` as of the last completed batch."""
    parts = spark.read.parquet(f"{out.rstrip('/')}/counts")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def log_non200_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Lines without `` 200 `` appended per batch under ``out/lines``; kept/dropped counters
    per batch under ``out/counters``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        W.without_needle(batch).write.mode("overwrite").parquet(_batch_path(out, "lines", batch_id))
        _counter_rows(W.needle_flags(batch), "matched", "logValid", "true", "false").write.mode("overwrite").parquet(
            _batch_path(out, "counters", batch_id)
        )
        batch.unpersist()

    return run_batches(line_stream(spark, folder, files_per_batch), checkpoint, handle)


def video_clean_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Cleaned records per batch under ``out/lines``; etl/success and etl/fail under ``out/counters``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        c = V.classify_records(batch).persist()
        keep_where(c, "kept").select(V.clean_line(F.col("_f")).alias("line")).write.mode("overwrite").parquet(
            _batch_path(out, "lines", batch_id)
        )
        _counter_rows(c, "kept", "etl", "success", "fail").write.mode("overwrite").parquet(_batch_path(out, "counters", batch_id))
        c.unpersist()

    return run_batches(line_stream(spark, folder, files_per_batch), checkpoint, handle)


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """``counter_group, counter, n`` summed over all completed batches."""
    parts = spark.read.parquet(f"{out.rstrip('/')}/counters")
    return parts.groupBy("counter_group", "counter").agg(F.sum("n").alias("n"))


def read_lines_output(spark: SparkSession, out: str) -> DataFrame:
    """``line`` rows written by the line-producing streams."""
    return spark.read.parquet(f"{out.rstrip('/')}/lines").select("line")


def url_route_stream(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Lines routed into ``route=shop`` / ``route=other`` folders by Spark's file sink, whose
    commit log makes the output exactly-once across restarts."""
    routed = U.route(line_stream(spark, folder, files_per_batch)).select("route", F.col("line").alias("value"))
    return (
        routed.writeStream.format("text")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def flow_hourly_window_stream(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    lateness: str = "2 hours",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Traffic per event hour; an hour is written once the watermark (latest event time seen
    minus ``lateness``) passes its end, and lines arriving after that are dropped.

    Rows: ``hour_start, hour_end, lines, up, down, total``, appended by the file sink.
    """
    valid = T.valid_traffic(T.classify_traffic(line_stream(spark, folder, files_per_batch, HOUR_PARTITIONS)))
    valid = valid.filter(F.col("ts").isNotNull())
    hourly = (
        valid.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "lines",
            "up",
            "down",
            (F.col("up") + F.col("down")).alias("total"),
        )
    )
    return (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
