"""Mobile traffic records: parsing, per-phone totals, prefix buckets, rankings and hourly sums.

A record is a tab-separated line whose width varies: field 0 is the time stamp in
milliseconds, field 1 the phone, and the upstream and downstream byte counts sit third and
second from the end (the trailing status field is last). Middle fields are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.buckets import prefix_bucket
from linemill.functions.fields import field, split_fields
from linemill.functions.numbers import digits_or_null
from linemill.operators.distinct import approx_distinct
from linemill.operators.rows import keep_where
from linemill.operators.ordering import position_in_groups, top_k, top_k_per_group

MIN_FIELDS = 5
TOO_FEW_FIELDS = "too_few_fields"
BAD_UP = "bad_up"
BAD_DOWN = "bad_down"

# The largest time stamp, in milliseconds, that fits a TIMESTAMP; later ones have no time.
LAST_MILLIS = (2**63 - 1) // 1000
# The first time stamp of the year 10000, which a DATE cannot be written for in four digits.
YEAR_10000 = 253_402_300_800_000


def classify_traffic(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row with ``phone, up, down, ts`` parsed and ``reason`` NULL when usable.

    ``reason`` is ``too_few_fields`` (under five fields), ``bad_up`` or ``bad_down`` (the byte
    field is not a digit-only BIGINT). ``ts`` is field 0 as epoch milliseconds when it is
    digit-only, else NULL.
    """
    f = split_fields(F.col(line_col), "\t")
    parsed = lines.withColumn("_f", f).withColumn("_n", F.coalesce(F.size("_f"), F.lit(0)))
    up = digits_or_null(field("_f", -3))
    down = digits_or_null(field("_f", -2))
    parsed = (
        parsed.withColumn("phone", field("_f", 1))
        .withColumn("up", F.when(F.col("_n") >= MIN_FIELDS, up))
        .withColumn("down", F.when(F.col("_n") >= MIN_FIELDS, down))
        .withColumn("_ms", digits_or_null(field("_f", 0)))
    )
    reason = (
        F.when(F.col("_n") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(F.col("up").isNull(), F.lit(BAD_UP))
        .when(F.col("down").isNull(), F.lit(BAD_DOWN))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("ts", F.when(F.col("_ms") <= LAST_MILLIS, F.timestamp_millis(F.col("_ms"))))
        .drop("_f", "_n", "_ms")
    )


def valid_traffic(classified: DataFrame) -> DataFrame:
    """Usable records: ``phone, up, down, ts`` plus the input columns."""
    return keep_where(classified, F.col("reason").isNull()).drop("reason")


def rejected_traffic(classified: DataFrame) -> DataFrame:
    """Unusable records with their reason, for a quarantine output."""
    rejected = keep_where(classified.drop("phone", "up", "down", "ts"), F.col("reason").isNotNull())
    return rejected


def typed_traffic(classified: DataFrame, strict: bool = False) -> DataFrame:
    """``line_id, ts, phone, up, down, total`` for every usable record.

    With ``strict`` the query fails at the first unusable record it meets (the error names
    the line and the reason) instead of leaving it out.
    """
    if strict:
        where = [F.coalesce(F.col("line_id").cast("string"), F.lit("?"))]
        if "file_name" in classified.columns:
            where += [F.lit(" of "), F.coalesce(F.col("file_name"), F.lit("?"))]
        failure = F.raise_error(F.concat(F.lit("unusable traffic line "), *where, F.lit(": "), F.col("reason")))
        # a filter runs whichever columns are read, or none
        checked = classified.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
        return checked.select("line_id", "ts", "phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    return valid_traffic(classified).select(
        "line_id", "ts", "phone", "up", "down", (F.col("up") + F.col("down")).alias("total")
    )


def traffic_totals(valid: DataFrame) -> DataFrame:
    """``phone, up, down, total`` summed per phone (partial sums before the shuffle, so a hot
    phone is combined inside every task)."""
    return (
        valid.groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def usable_totals(classified: DataFrame) -> DataFrame:
    """``traffic_totals`` of the usable records of ``classify_traffic`` output.

    Usability is folded into the aggregate (conditional sums, then phones with at least one
    usable record), so the parse is not repeated by a filter in front of it.
    """
    ok = F.col("reason").isNull()
    return (
        classified.groupBy("phone")
        .agg(
            F.sum(F.when(ok, F.col("up"))).alias("up"),
            F.sum(F.when(ok, F.col("down"))).alias("down"),
            F.count_if(ok).alias("_usable"),
        )
        .filter(F.col("_usable") > 0)
        .select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    )


def with_bucket(totals: DataFrame, mapping: dict[str, int] | None = None) -> DataFrame:
    """Adds the prefix ``bucket`` of each phone."""
    return totals.withColumn("bucket", prefix_bucket(F.col("phone"), mapping)).select(
        "bucket", *[c for c in totals.columns if c != "bucket"]
    )


def rank_in_buckets(bucketed: DataFrame, partitions: int | None = None) -> DataFrame:
    """``bucket, pos, phone, up, down, total``: position by total descending, then phone."""
    ranked = position_in_groups(
        bucketed, ["bucket"], [F.desc("total"), F.asc("phone")], pos_col="pos", partitions=partitions, few_groups=True
    )
    return ranked.select("bucket", "pos", "phone", "up", "down", "total")


def bucket_summary(classified: DataFrame) -> DataFrame:
    """``bucket, phones, lines, up, down, total``: usable traffic summed per prefix bucket.

    Lines are summed per phone first (partial aggregates absorb hot phones), then the
    per-phone rows per bucket.
    """
    ok = F.col("reason").isNull()
    per_phone = (
        classified.groupBy("phone")
        .agg(F.count_if(ok).alias("lines"), F.sum(F.when(ok, F.col("up"))).alias("up"), F.sum(F.when(ok, F.col("down"))).alias("down"))
        .filter(F.col("lines") > 0)
    )
    return (
        per_phone.groupBy(prefix_bucket(F.col("phone")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("phones"), F.sum("lines").alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def top_distinct_totals(totals: DataFrame, n: int = 10) -> DataFrame:
    """``rank, phone, up, down, total`` for the ``n`` largest distinct totals.

    Phones sharing a total collapse to the smallest phone; the collapse is a partial
    aggregate keyed by total, then a bounded top-n.
    """
    best = totals.groupBy("total").agg(F.min(F.struct("phone", "up", "down")).alias("b"))
    flat = best.select(F.col("b.phone").alias("phone"), F.col("b.up").alias("up"), F.col("b.down").alias("down"), "total")
    return top_k(flat, [F.desc("total")], n).select("rank", "phone", "up", "down", "total")


def top_totals_with_ties(totals: DataFrame, n: int = 10) -> DataFrame:
    """``rank, phone, up, down, total``: the first ``n`` phones by total desc, phone asc."""
    return top_k(totals, [F.desc("total"), F.asc("phone")], n).select("rank", "phone", "up", "down", "total")


def top_phones_per_bucket(bucketed: DataFrame, k: int = 3) -> DataFrame:
    """``bucket, pos, phone, total``: the ``k`` heaviest phones of each bucket."""
    top = top_k_per_group(bucketed, ["bucket"], [F.desc("total"), F.asc("phone")], k)
    return top.select("bucket", F.col("pos").cast("int").alias("pos"), "phone", "total")


def hourly_totals(valid: DataFrame) -> DataFrame:
    """``hour_start, lines, up, down, total`` per event hour of records with a time stamp.

    The hour is computed from epoch seconds, so it does not depend on the session time zone.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / 3600) * 3600)
    return (
        keep_where(valid, F.col("ts").isNotNull())
        .groupBy(hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``line, copies, first_line_id`` for every line text delivered more than once."""
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .filter(F.col("copies") >= 2)
    )


def distinct_line_totals(lines: DataFrame) -> DataFrame:
    """Per-phone totals after keeping one row per distinct line text.

    The bare line is de-duplicated first (a key-only aggregate, partial before the shuffle,
    spread by line rather than by a possibly hot phone); only distinct lines are parsed.
    """
    return usable_totals(classify_traffic(lines.select("line").distinct()))


def approx_distinct_phones(classified: DataFrame) -> DataFrame:
    """``bucket, phones``: estimated distinct phones of usable records per bucket (small
    buckets exact)."""
    bucketed = classified.select(prefix_bucket(F.col("phone")).alias("bucket"), "phone", F.col("reason").isNull().alias("_ok"))
    return approx_distinct(bucketed, ["bucket"], "phone", "phones", where=F.col("_ok"))


def approx_total_quantiles(bucketed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``bucket, p50, p90, p99`` of per-phone totals, rank error about 1/accuracy."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        bucketed.groupBy("bucket")
        .agg(q.alias("_q"))
        .select("bucket", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17, id_col: str = "line_id") -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a seeded hash of its id.

    The decision depends only on the row and the seed, not on partitioning or task retries,
    so the same input and seed always give the same rows; it is a narrow filter, no shuffle.
    """
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return lines.filter(u < F.lit(fraction))


def dated_traffic(valid: DataFrame) -> DataFrame:
    """Records with a time stamp before the year 10000, with their ``millis`` and UTC ``day``."""
    millis = F.unix_millis("ts")
    day = F.date_from_unix_date(F.floor(F.col("millis") / 86_400_000).cast("int"))
    return keep_where(valid.withColumn("millis", millis), F.col("millis") < YEAR_10000).withColumn("day", day)


def retention(dated: DataFrame) -> DataFrame:
    """``first_day, days_later, phones, share``: phones first seen on a day that are active so many days later.

    Records are first reduced to one row per phone and day, within tasks where possible, so a
    busy phone weighs no more than its number of days.
    """
    active = dated.groupBy("phone", "day").agg(F.lit(1).alias("one"))
    first_day = F.min("day").over(Window.partitionBy("phone"))
    counted = (
        active.select("day", first_day.alias("first_day"))
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("phones"))
    )
    # every phone is active on its first day
    return counted.withColumn("share", F.col("phones") / F.max("phones").over(Window.partitionBy("first_day")))


def allowance_passed(dated: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """``phone, day, passed_at, line_id, total``: when each phone had used more than ``allowance`` bytes in a day.

    ``total`` is the whole day's use. The moment is searched from coarse to fine: sums per minute
    show the minute in which the allowance is passed, sums per millisecond within it the
    millisecond, and only the lines of that one are put in order. So no phone's day is ever
    sorted as a whole.
    """
    used = (F.col("up").cast("decimal(38,0)") + F.col("down")).cast("decimal(38,0)")
    lines = dated.select("phone", "day", "line_id", "millis", F.floor(F.col("millis") / 60_000).alias("minute"), used.alias("used"))
    phone_day = ["phone", "day"]

    def passed(sums: DataFrame, order: str) -> DataFrame:
        """The first row of each phone and day at which the sum passes the allowance, and the sum ``before`` it."""
        until = F.sum("used").over(Window.partitionBy(*phone_day).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        over = sums.withColumn("until", (until + F.col("before")).cast("decimal(38,0)")).filter(F.col("until") > allowance)
        first = F.min_by(F.struct(order, (F.col("until") - F.col("used")).cast("decimal(38,0)").alias("before")), order)
        return over.groupBy(*phone_day).agg(first.alias("first"), F.max("until").alias("total")).select(*phone_day, "first.*", "total")

    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*phone_day, *keys).agg(F.sum("used").cast("decimal(38,0)").alias("used"))

    minutes = passed(sums(lines, "minute").withColumn("before", F.lit(0)), "minute")
    within = lines.join(minutes, [*phone_day, "minute"])
    moments = passed(sums(within, "before", "millis"), "millis").drop("total")
    at_once = lines.join(moments, [*phone_day, "millis"])
    found = passed(at_once, "line_id").select(*phone_day, "line_id")
    whole = minutes.select(*phone_day, "total").join(moments, phone_day).join(found, phone_day)
    return whole.select(*phone_day, F.timestamp_millis("millis").alias("passed_at"), "line_id", "total")
