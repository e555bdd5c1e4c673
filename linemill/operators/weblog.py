"""Web access logs: token validity flags, status filters, per-status, per-path and per-address counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions import weblog as W
from linemill.operators.distinct import approx_distinct
from linemill.operators.ordering import top_k
from linemill.operators.text import tokenize

# Substring that marks a successful request line: space, 200, space.
OK_NEEDLE = " 200 "
LONG_TOKEN = 11


def token_flags(lines: DataFrame, longer_than: int = LONG_TOKEN) -> DataFrame:
    """``token, valid``: every space-separated token, valid when longer than ``longer_than``."""
    return tokenize(lines).select(F.col("word").alias("token"), (F.length("word") > longer_than).alias("valid"))


def counters(flags: DataFrame, flag_col: str, group: str, true_name: str = "true", false_name: str = "false") -> DataFrame:
    """``counter_group, counter, n`` from a boolean column: one row per value that occurs."""
    return flags.groupBy(flag_col).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(group).alias("counter_group"),
        F.when(F.col(flag_col), F.lit(true_name)).otherwise(F.lit(false_name)).alias("counter"),
        "n",
    )


def without_needle(lines: DataFrame, needle: str = OK_NEEDLE) -> DataFrame:
    """``line`` of every row that does not contain ``needle`` (literal, case-sensitive)."""
    return lines.filter(~F.col("line").contains(needle)).select("line")


def with_needle(lines: DataFrame, needle: str = OK_NEEDLE) -> DataFrame:
    """``line`` of every row that contains ``needle``."""
    return lines.filter(F.col("line").contains(needle)).select("line")


def needle_flags(lines: DataFrame, needle: str = OK_NEEDLE) -> DataFrame:
    """``matched``: whether each line contains ``needle``, for the kept/dropped counters."""
    return lines.select(F.col("line").contains(needle).alias("matched"))


def status_counts(lines: DataFrame) -> DataFrame:
    """``status, lines``: well-formed lines per status, plus a NULL status for all others."""
    ok = W.well_formed(F.col("line"), W.ACCESS_LINE_STRICT_BYTES)
    status = F.when(ok, W.token_status(W.tokens(F.col("line"))))
    return lines.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("lines"))


def requests(lines: DataFrame) -> DataFrame:
    """``ip, path, ts`` of every well-formed request line (ts NULL if the date is impossible)."""
    line = F.col("line")
    t = W.tokens(line)
    return lines.filter(W.well_formed(line)).select(
        W.token_ip(t).alias("ip"), W.token_path(t).alias("path"), W.token_time(t).alias("ts")
    )


def error_share_per_hour(lines: DataFrame) -> DataFrame:
    """``hour_start, requests, errors, error_share``: well-formed requests per request hour and
    how many of them got a server error (status 5xx)."""
    line = F.col("line")
    t = W.tokens(line)
    reqs = lines.filter(W.well_formed(line)).select(W.token_time(t).alias("ts"), W.token_status(t).alias("status"))
    return (
        reqs.filter(F.col("ts").isNotNull())
        .groupBy(W.hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").startswith("5")).alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("requests"))
    )


def top_paths(reqs: DataFrame, n: int = 20) -> DataFrame:
    """``rank, path, hits``: the ``n`` most requested paths, ties by path."""
    hits = reqs.groupBy("path").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, [F.desc("hits"), F.asc("path")], n).select("rank", "path", "hits")


def hits_per_ip_hour(reqs: DataFrame) -> DataFrame:
    """``ip, hour_start, hits`` per client address and request hour (UTC)."""
    return (
        reqs.filter(F.col("ts").isNotNull())
        .groupBy("ip", W.hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def approx_ips_per_hour(reqs: DataFrame) -> DataFrame:
    """``hour_start, ips``: estimated distinct addresses per request hour (small hours exact)."""
    hours = reqs.filter(F.col("ts").isNotNull()).select(W.hour_start(F.col("ts")).alias("hour_start"), "ip")
    return approx_distinct(hours, ["hour_start"], "ip", "ips")


def typed_requests(lines: DataFrame) -> DataFrame:
    """``line_id, ip, request_time, method, path, status, bytes, referer, agent, file_name, line`` of every line.

    ``request_time`` is NULL for lines that are not well-formed requests. ``bytes`` is NULL for
    ``-`` and numbers beyond BIGINT; ``referer`` and ``agent`` are NULL unless the line ends in both.
    """
    line = F.col("line")
    # the tenth piece is all that follows the status
    parsed = lines.withColumn("_t", F.when(W.well_formed(line, W.ACCESS_LINE_STRICT_BYTES), F.split(line, " ", 10)))
    rest = F.col("_t")[9]
    ending = F.when(rest.rlike(W.REFERER_AND_AGENT), rest)
    return parsed.select(
        "line_id",
        W.token_ip(F.col("_t")).alias("ip"),
        W.token_time(F.col("_t")).alias("request_time"),
        F.substring(F.col("_t")[5], F.lit(2), F.length(F.col("_t")[5])).alias("method"),
        W.token_path(F.col("_t")).alias("path"),
        W.token_status(F.col("_t")).alias("status"),
        F.regexp_extract(rest, "^[0-9]+", 0).try_cast("bigint").alias("bytes"),
        F.regexp_extract(ending, W.REFERER_AND_AGENT, 1).alias("referer"),
        F.regexp_extract(ending, W.REFERER_AND_AGENT, 2).alias("agent"),
        "file_name",
        "line",
    )


def visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``ip, visit_start, visit_end, requests, entry_path``: each address's requests, split where it was quiet.

    ``requests`` holds ``line_id, ip, path, request_time``. A request more than ``gap_seconds``
    after the one before starts a new visit. Requests within one slot of that length always
    belong together, so they are merged into one row first, within tasks where possible. An
    address then has at most one row per slot to be ordered, however busy it is.
    """
    slot = F.floor(F.unix_seconds("request_time") / gap_seconds)
    slots = requests.groupBy("ip", slot.alias("slot")).agg(
        F.min("request_time").alias("start"),
        F.max("request_time").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        F.min_by("path", F.struct("request_time", "line_id")).alias("path"),
    )
    in_time = Window.partitionBy("ip").orderBy("slot")
    quiet = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_time))
    starts = slots.withColumn("first", F.coalesce(quiet > gap_seconds, F.lit(True)).cast("int"))
    visit = F.sum("first").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    whole = starts.withColumn("visit", visit).groupBy("ip", "visit").agg(
        F.min("start").alias("visit_start"),
        F.max("end").alias("visit_end"),
        F.sum("requests").alias("requests"),
        F.min_by("path", "slot").alias("entry_path"),
    )
    return whole.drop("visit")


def peak_visits(visits: DataFrame) -> DataFrame:
    """``hour_start, peak, peak_time``: the most visits open at one instant of each UTC hour, and the first such instant.

    ``visits`` holds ``visit_start`` and ``visit_end``; a visit is open at both. Visits are cut at
    full hours and summed per second before they are put in order, so an hour has at most 3600
    rows to go through, however many visitors it had.
    """
    start, end = F.unix_seconds("visit_start"), F.unix_seconds("visit_end")
    hours = visits.select(start.alias("start"), end.alias("end"), F.explode(F.sequence(F.floor(start / 3600), F.floor(end / 3600))).alias("hour"))
    opened = F.struct(F.greatest("start", F.col("hour") * 3600).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    # a visit that goes on after the hour does not close in it
    events = F.when(F.col("end") < (F.col("hour") + 1) * 3600, F.array(opened, closed)).otherwise(F.array(opened))
    seconds = hours.select("hour", F.inline(events)).groupBy("hour", "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    in_time = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # who leaves at an instant is still there
    there = F.sum("opened").over(in_time) - F.sum("closed").over(in_time) + F.col("closed")
    busiest = F.max_by("at", F.struct("there", -F.col("at")))
    peaks = seconds.withColumn("there", there).groupBy("hour").agg(F.max("there").alias("peak"), busiest.alias("at"))
    return peaks.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "peak", F.timestamp_seconds("at").alias("peak_time"))


def page_moves(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``from_page, to_page, moves, share``: which page follows each page, NULL where the visit ends.

    ``requests`` holds ``line_id, ip, path, request_time``. A page is a path without its query.
    The next request of an address counts if it follows within ``gap_seconds``, so it lies in the
    same slot of that length or in the one after: requests are put in order slot by slot, and the
    last one of a slot looks up the first one of the next. A busy address is thus spread over time.
    """
    second = F.unix_seconds("request_time")
    pages = requests.select(
        "ip", "line_id", F.substring_index("path", "?", 1).alias("page"), second.alias("at"), F.floor(second / gap_seconds).alias("slot")
    )
    in_slot = Window.partitionBy("ip", "slot").orderBy("at", "line_id")
    ordered = pages.withColumn("next", F.lead(F.struct("page", "at")).over(in_slot))
    firsts = pages.groupBy("ip", (F.col("slot") - 1).alias("slot")).agg(F.min_by(F.struct("page", "at"), F.struct("at", "line_id")).alias("later"))
    # only the last request of a slot has no next one there
    last = ordered.filter("next IS NULL").join(firsts, ["ip", "slot"], "left")
    moved = ordered.filter("next IS NOT NULL").select(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
    across = F.when(F.col("later.at") - F.col("at") <= gap_seconds, F.col("later.page"))
    moves = moved.unionByName(last.select(F.col("page").alias("from_page"), across.alias("to_page")))
    counted = moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))
