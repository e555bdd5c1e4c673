"""Parquet tables laid out as ``<root>/<name>.parquet``.

A line table holds one row per line of an input text file: ``line_id`` (unique, increasing
with position in its file), ``file_name`` (base name of the file) and ``line`` (the text
without its line break, never NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.session import new_folder

LINE_COLUMNS = ("line_id", "file_name", "line")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def line_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The line table ``name`` under ``root``, as ``(line_id, file_name, line)``."""
    return table(spark, root, name).select(*LINE_COLUMNS)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Unlike a checkpoint, the result carries nothing of the plan that made it, so a long loop does
    not slow down from step to step.
    """
    folder = new_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
