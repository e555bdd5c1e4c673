"""Traffic plans: per-phone totals, prefix buckets, rankings, quarantine and hourly sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import traffic as T
from linemill.sources.sinks import sink_bucketed, sink_delimited
from linemill.sources.tables import line_table
from linemill.sources.text import read_lines

TABLE = "flow_lines"


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return T.classify_traffic(line_table(spark, root, TABLE))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return T.usable_totals(_classified(spark, root))


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """``phone, up, down, total`` per phone over usable records."""
    return _totals(spark, root).select("phone", "up", "down", "total")


def flow_totals_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, phone, up, down, total``: per-phone totals with their prefix bucket."""
    return T.with_bucket(_totals(spark, root)).select("bucket", "phone", "up", "down", "total")


def flow_sorted_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, pos, phone, up, down, total``: phones ranked by total inside each bucket."""
    return T.rank_in_buckets(T.with_bucket(_totals(spark, root)))


def flow_top10(spark: SparkSession, root: str) -> DataFrame:
    """``rank, phone, up, down, total`` for the ten largest distinct totals."""
    return T.top_distinct_totals(_totals(spark, root), 10)


def flow_top10_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """``rank, phone, up, down, total``: the ten heaviest phones, equal totals kept apart."""
    return T.top_totals_with_ties(_totals(spark, root), 10)


def flow_top_phones_per_prefix(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, pos, phone, total``: the three heaviest phones of each bucket."""
    return T.top_phones_per_bucket(T.with_bucket(_totals(spark, root)), 3)


def flow_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, phones, lines, up, down, total`` per prefix bucket."""
    return T.bucket_summary(_classified(spark, root))


def flow_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, file_name, line, reason`` for every unusable record."""
    return T.rejected_traffic(_classified(spark, root)).select("line_id", "file_name", "line", "reason")


def flow_typed(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, ts, phone, up, down, total`` for every usable record."""
    return T.typed_traffic(_classified(spark, root))


def flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, lines, up, down, total`` per event hour."""
    return T.hourly_totals(T.valid_traffic(_classified(spark, root)))


def flow_retention(spark: SparkSession, root: str) -> DataFrame:
    """``first_day, days_later, phones, share``: how many new phones of a day come back later."""
    return T.retention(T.dated_traffic(T.valid_traffic(_classified(spark, root))))


def flow_allowance(spark: SparkSession, root: str) -> DataFrame:
    """``phone, day, passed_at, line_id, total``: phones beyond their daily allowance of 1 MB."""
    return T.allowance_passed(T.dated_traffic(T.valid_traffic(_classified(spark, root))))


def flow_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``line, copies, first_line_id`` for lines delivered more than once."""
    return T.duplicate_lines(line_table(spark, root, TABLE))


def flow_distinct_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals over distinct line texts."""
    return T.distinct_line_totals(line_table(spark, root, TABLE)).select("phone", "up", "down", "total")


def flow_approx_distinct_phones(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, phones``: estimated distinct phones per prefix bucket."""
    return T.approx_distinct_phones(_classified(spark, root))


def flow_approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, p50, p90, p99`` of per-phone totals in each bucket."""
    return T.approx_total_quantiles(T.with_bucket(_totals(spark, root)))


def flow_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable sample of traffic lines, each kept with probability ``fraction``."""
    return T.sample_lines(line_table(spark, root, TABLE), fraction, seed)


# ---------------------------------------------------------------- file jobs


def _read_traffic_folder(spark: SparkSession, input_path: str) -> DataFrame:
    return T.classify_traffic(read_lines(spark, input_path))


def _write_rejected(classified: DataFrame, out: str) -> int:
    """Write unusable lines (file name, reason, line) to ``out``; returns how many there were.

    The count is read back from the written folder, so the input is not cached or scanned a
    third time just to count.
    """
    sink_delimited(T.rejected_traffic(classified), out, cols=["file_name", "reason", "line"])
    return classified.sparkSession.read.text(out).count()


def _totals_with_lines(classified: DataFrame) -> DataFrame:
    """Per-phone totals plus ``_lines`` (usable lines of the phone), persisted: one row per
    phone, far smaller than the input, and reused by every output of a job."""
    ok = F.col("reason").isNull()
    totals = (
        classified.groupBy("phone")
        .agg(F.sum(F.when(ok, F.col("up"))).alias("up"), F.sum(F.when(ok, F.col("down"))).alias("down"), F.count_if(ok).alias("_lines"))
        .filter(F.col("_lines") > 0)
        .withColumn("total", F.col("up") + F.col("down"))
    )
    return totals.persist()


def run_flow_totals_job(spark: SparkSession, input_path: str, output_path: str, rejected_path: str | None = None) -> dict:
    """Write ``phone, up, down, total`` per phone as tab-separated text to ``output_path``.

    Unusable lines go, with file name and reason, to ``rejected_path`` (default: a
    ``_rejected`` folder next to the output). Returns accepted and rejected line counts.
    """
    classified = _read_traffic_folder(spark, input_path)
    totals = _totals_with_lines(classified)
    try:
        sink_delimited(totals, output_path, cols=["phone", "up", "down", "total"])
        rejected = _write_rejected(classified, rejected_path or output_path.rstrip("/") + "_rejected")
        return {"accepted": totals.agg(F.sum("_lines")).first()[0] or 0, "rejected": rejected}
    finally:
        totals.unpersist()


def run_flow_totals_by_prefix_job(spark: SparkSession, input_path: str, output_path: str, rejected_path: str | None = None) -> dict:
    """Write per-phone totals into one ``bucket=N`` folder per non-empty prefix bucket, phone order."""
    classified = _read_traffic_folder(spark, input_path)
    totals = _totals_with_lines(classified)
    try:
        sink_bucketed(T.with_bucket(totals), output_path, "bucket", ["phone", "up", "down", "total"], order_by=["phone"])
        rejected = _write_rejected(classified, rejected_path or output_path.rstrip("/") + "_rejected")
        return {"accepted": totals.agg(F.sum("_lines")).first()[0] or 0, "rejected": rejected}
    finally:
        totals.unpersist()


def run_flow_typed_job(
    spark: SparkSession, input_path: str, output_path: str, rejected_path: str | None = None, strict: bool = False
) -> int:
    """Write usable records as typed parquet (``ts, phone, up, down, total`` and, for a line
    table input, ``line_id``); unusable lines go with their reason to ``rejected_path``.

    With ``strict`` the job fails at the first unusable line and writes nothing else.
    Returns the number of rejected lines.
    """
    classified = _read_traffic_folder(spark, input_path)
    if "line_id" not in classified.columns:
        classified = classified.withColumn("line_id", F.lit(None).cast("bigint"))
    T.typed_traffic(classified, strict=strict).write.mode("errorifexists").parquet(output_path)
    if strict:
        return 0
    return _write_rejected(classified, rejected_path or output_path.rstrip("/") + "_rejected")


def run_flow_sorted_by_prefix_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ranked totals into one ``bucket=N`` folder per non-empty bucket, in position order."""
    ranked = T.rank_in_buckets(T.with_bucket(T.usable_totals(_read_traffic_folder(spark, input_path))))
    sink_bucketed(ranked, output_path, "bucket", ["phone", "up", "down", "total"], order_by=["pos"])


def run_flow_top10_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the ten largest distinct totals, tab-separated, in rank order."""
    top = T.top_distinct_totals(T.usable_totals(_read_traffic_folder(spark, input_path)), 10)
    sink_delimited(top, output_path, cols=["phone", "up", "down", "total"], order_by=["rank"])


def run_traffic_report(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Totals, bucketed totals, in-bucket ranking and top ten under four sub-folders of ``output_root``.

    The input is parsed for the per-phone totals once (persisted, one row per phone) and all
    four outputs derive from them; unusable lines are set aside once, under ``rejected``.
    Every sub-folder must be new. Returns the in-bucket ranking.
    """
    root = output_root.rstrip("/")
    parts = ["totals", "by_prefix", "ranked", "top10", "rejected"]
    _refuse_existing(spark, [f"{root}/{p}" for p in parts])
    classified = _read_traffic_folder(spark, input_path)
    cached = _totals_with_lines(classified)
    totals = cached.drop("_lines")
    try:
        _write_rejected(classified, f"{root}/rejected")
        sink_delimited(totals, f"{root}/totals", cols=["phone", "up", "down", "total"])
        bucketed = T.with_bucket(totals)
        sink_bucketed(bucketed, f"{root}/by_prefix", "bucket", ["phone", "up", "down", "total"], order_by=["phone"])
        sink_bucketed(T.rank_in_buckets(bucketed), f"{root}/ranked", "bucket", ["phone", "up", "down", "total"], order_by=["pos"])
        sink_delimited(T.top_distinct_totals(totals, 10), f"{root}/top10", cols=["phone", "up", "down", "total"], order_by=["rank"])
    finally:
        cached.unpersist()
    return T.rank_in_buckets(T.with_bucket(T.usable_totals(_read_traffic_folder(spark, input_path))))


def _refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            raise FileExistsError(f"output already exists: {p}")
