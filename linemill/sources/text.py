"""Text folders read as lines.

Lines end in LF. Files are decompressed by their extension. Spark's text source skips files whose
names start with ``_`` or ``.``, which job outputs use for their own records; ``every_file`` reads
those as well, in tasks of their own. File names come from the hidden ``_metadata``
column, which percent-encodes some characters; they are decoded back to the name as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.fields import field, split_fields
from linemill.operators.rows import keep_where
from linemill.sources.folders import is_hidden, read_text, tasks_for, walk


def decoded_file_name() -> Column:
    """Base name of the file a row came from, exactly as written on disk."""
    encoded = F.col("_metadata.file_name")
    # url_decode turns '+' into a space, but the encoder leaves '+' alone: protect it first.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, path: str, recursive: bool = False, every_file: bool = False) -> DataFrame:
    """``(line)`` for every line of every file under ``path``; blank lines are rows."""
    return scan_with_file_name(spark, path, recursive, every_file).select("line")


def scan_with_file_name(spark: SparkSession, path: str, recursive: bool = False, every_file: bool = False) -> DataFrame:
    """``(file_name, line, ordinal)``: each line tagged with its file's base name.

    ``ordinal`` orders the lines of one file by position (file block, then row within the
    block); it is only comparable within a file.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(path, lineSep="\n")
    lines = raw.select(
        decoded_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("ordinal"),
    )
    if not every_file:
        return lines
    skipped = walk(spark, path).filter(is_hidden("path"))
    if not recursive:
        skipped = skipped.filter(~F.contains("path", F.lit("/")))
    rest = read_text(spark, path, skipped.repartition(tasks_for(skipped)))
    ordinal = F.struct(F.lit(0).cast("bigint").alias("block"), "row")
    return lines.unionByName(rest.select(F.substring_index("path", "/", -1).alias("file_name"), "line", ordinal.alias("ordinal")))


def scan_delimited(lines: DataFrame, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Adds ``fields`` (ARRAY<STRING>, trailing empty fields dropped) and ``n`` (field count)."""
    return lines.withColumn("fields", split_fields(line_col, sep)).withColumn("n", F.size("fields"))


def parse_positional(
    lines: DataFrame,
    spec: dict[str, tuple[int, str]],
    sep: str = "\t",
    on_error: str = "drop",
    line_col: str = "line",
) -> DataFrame:
    """Typed columns taken from fields by position: ``spec`` maps a column name to its 0-based
    field position (negative counts from the end) and a Spark type name.

    A field is bad when it is missing or does not convert (strictly: no partial numbers).
    ``on_error`` says what a row with a bad field does: ``drop`` leaves it out, ``null``
    keeps it with NULL there, ``fail`` stops the query with an error naming the line.
    Extra fields are ignored.
    """
    if on_error not in ("drop", "null", "fail"):
        raise ValueError("on_error must be drop, null or fail")
    fields = split_fields(F.col(line_col), sep)
    parsed = lines.withColumn("_f", fields)
    checks = []
    for name, (position, type_name) in spec.items():
        raw = field("_f", position)
        value = raw if type_name == "string" else F.trim(raw).try_cast(type_name)
        if type_name != "string":
            value = F.when(F.trim(raw) == raw, value)
        parsed = parsed.withColumn(name, value)
        checks.append(F.col(name).isNull())
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    if on_error == "drop":
        return keep_where(parsed.withColumn("_ok", ~bad), "_ok").drop("_f", "_ok")
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("unparseable line: "), F.col(line_col))).cast("boolean")
        return parsed.filter(F.when(bad, failure).otherwise(F.lit(True))).drop("_f")
    return parsed.drop("_f")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line, ...)`` from a folder of text files or from a parquet line table.

    A path ending in ``.parquet`` is read as a line table (``line_id, file_name, line``);
    anything else is scanned as text with file names attached.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_id", "file_name", "line")
    return scan_with_file_name(spark, path)
