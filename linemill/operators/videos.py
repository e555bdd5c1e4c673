"""Video records: nine fixed tab-separated fields (id, uploader, age, category, length, views,
rate, ratings, comments) followed by any number of related video ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import field, split_fields
from linemill.functions.numbers import digits_or_null
from linemill.operators.ordering import top_k_per_group
from linemill.operators.rows import keep_where

FIXED_FIELDS = 9
CATEGORY = 3
VIEWS = 5


def classify_records(lines: DataFrame) -> DataFrame:
    """Input rows plus ``_f`` (fields) and ``kept`` (at least nine fields)."""
    f = split_fields(F.col("line"), "\t")
    return lines.withColumn("_f", f).withColumn("kept", F.size("_f") >= FIXED_FIELDS)


def kept_records(lines: DataFrame) -> DataFrame:
    """Records with at least nine fields, each parsed once (input columns plus ``_f``)."""
    return keep_where(classify_records(lines), "kept")


def clean_line(f) -> F.Column:
    """Cleaned record text: spaces removed from the category, fields 0-8 tab-joined, related
    ids folded into one ``&``-joined field (absent when there are none)."""
    n = F.size(f)
    head = F.concat_ws(
        "\t",
        F.slice(f, 1, CATEGORY),
        F.replace(field(f, CATEGORY), F.lit(" "), F.lit("")),
        F.slice(f, CATEGORY + 2, FIXED_FIELDS - CATEGORY - 1),
    )
    tail = F.array_join(F.slice(f, FIXED_FIELDS + 1, F.greatest(n - FIXED_FIELDS, F.lit(1))), "&")
    return F.when(n > FIXED_FIELDS, F.concat(head, F.lit("\t"), tail)).otherwise(head)


def clean_records(lines: DataFrame) -> DataFrame:
    """``line``: every record with at least nine fields, cleaned; shorter records are dropped."""
    return kept_records(lines).select(clean_line(F.col("_f")).alias("line"))


def categories(f) -> F.Column:
    """Distinct non-empty category names of a record (spaces removed, split on ``&``)."""
    names = F.split(F.replace(field(f, CATEGORY), F.lit(" "), F.lit("")), "&", -1)
    return F.array_distinct(F.filter(names, lambda x: x != F.lit("")))


def category_counts(lines: DataFrame) -> DataFrame:
    """``category, videos``: kept records listing each category, repeats counted."""
    c = kept_records(lines)
    return c.select(F.explode(categories(F.col("_f"))).alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("videos"))


def _related_ids() -> F.Column:
    return F.filter(F.slice(F.col("_f"), FIXED_FIELDS + 1, F.lit(1 << 30)), lambda x: x != F.lit(""))


def related_links(lines: DataFrame) -> DataFrame:
    """``video_id, related``: distinct links from a kept record to its non-empty related ids."""
    return kept_records(lines).select(field(F.col("_f"), 0).alias("video_id"), F.explode(_related_ids()).alias("related")).distinct()


def related_indegree(lines: DataFrame) -> DataFrame:
    """``video_id, referrers``: distinct records listing each id as related."""
    return related_links(lines).groupBy(F.col("related").alias("video_id")).agg(F.count(F.lit(1)).alias("referrers"))


def link_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes(name), edges(src, dst))`` of the related-video graph, self-links dropped."""
    links = related_links(lines)
    edges = links.filter(F.col("video_id") != F.col("related")).select(F.col("video_id").alias("src"), F.col("related").alias("dst"))
    names = F.concat(F.array(field(F.col("_f"), 0)), _related_ids())
    nodes = kept_records(lines).select(F.explode(names).alias("name")).distinct()
    return nodes, edges


def top_views_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """``category, rank, video_id, views``: the ``k`` most viewed videos of every category.

    A video's views is the largest among its records with a numeric view count, and it
    belongs to every category any of those records lists.
    """
    c = kept_records(lines).withColumn("views", digits_or_null(field(F.col("_f"), VIEWS)))
    c = c.filter(F.col("views").isNotNull())
    per_video = c.select(field(F.col("_f"), 0).alias("video_id"), "views", categories(F.col("_f")).alias("cats"))
    views = per_video.groupBy("video_id").agg(F.max("views").alias("views"))
    member = per_video.select("video_id", F.explode("cats").alias("category")).distinct()
    ranked = top_k_per_group(member.join(views, "video_id"), ["category"], [F.desc("views"), F.asc("video_id")], k, pos_col="rank")
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "video_id", "views")


def latest_videos(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One typed row per video: the fields of its record with the largest ``line_id``.

    Columns: ``video_id, uploader, age, categories, length, views, rate, ratings, comments,
    related``. Numbers that do not parse are NULL. ``lines`` are records with at least nine fields
    (``line_id, line, _f``); rows come out hashed by ``video_id`` over ``partitions``.
    """
    records = lines.select(field(F.col("_f"), 0).alias("video_id"), "line_id", "line")
    records = records.repartition(partitions, "video_id") if partitions else records
    latest = records.groupBy("video_id").agg(F.max_by("line", "line_id").alias("line"))
    f = F.col("_f")

    def number(position: int, name: str) -> F.Column:
        return digits_or_null(field(f, position)).alias(name)

    def filled(names: F.Column) -> F.Column:
        return F.filter(names, lambda name: name != F.lit(""))

    rate = field(f, 6)
    return latest.withColumn("_f", split_fields(F.col("line"), "\t")).select(
        "video_id",
        field(f, 1).alias("uploader"),
        number(2, "age"),
        filled(F.split(F.replace(field(f, CATEGORY), F.lit(" "), F.lit("")), "&", -1)).alias("categories"),
        number(4, "length"),
        number(VIEWS, "views"),
        F.when(rate.rlike(r"^[0-9]+(\.[0-9]+)?\z"), rate.cast("double")).alias("rate"),
        number(7, "ratings"),
        number(8, "comments"),
        filled(F.slice(f, FIXED_FIELDS + 1, F.size(f))).alias("related"),
    )
