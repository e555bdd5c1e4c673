"""Folders of whole files: inventory, reading unsplit, packing into a SequenceFile, codecs.

Every file below a folder counts, empty ones and those whose names start with ``_`` or ``.``
included. Paths are reported relative to the folder, exactly as written on disk.
"""

from __future__ import annotations

import bz2
import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linemill.sources.folders import exists, file_system, qualified_uri, read_whole, tasks_for, walk
from linemill.sources.text import scan_lines

# File-name extensions of the codecs that ``decompress_files`` restores.
CODEC_EXTENSIONS = {".gz": "gzip", ".bz2": "bzip2"}


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of every file below ``folder``; only metadata is read."""
    return walk(spark, folder)


def scan_whole_files(spark: SparkSession, folder: str, extensions: tuple[str, ...] = ("",)) -> DataFrame:
    """``path, content``: one unsplit record per file below ``folder`` whose name ends in one of ``extensions``."""
    files = walk(spark, folder)
    files = files.filter(F.greatest(*[F.endswith("path", F.lit(e)) for e in extensions], F.lit(False)))
    return read_whole(spark, folder, files.repartition(tasks_for(files)))


def pack_files(spark: SparkSession, folder: str, out: str, parts: int | None = None) -> None:
    """Pack every file below ``folder`` into one container of path -> bytes records.

    The container is a folder of SequenceFiles that each hold a range of paths in order, so
    together they are in path order. There are ``parts`` of them, or as many as keep each task's
    share of bytes bounded. Only paths are shuffled: the task that writes a part reads its files.
    Fails if ``out`` exists.
    """
    files = walk(spark, folder)
    ordered = files.repartitionByRange(parts or tasks_for(files), "path").sortWithinPartitions("path")
    read_whole(spark, folder, ordered).rdd.map(lambda r: (r["path"], bytearray(r["content"]))).saveAsSequenceFile(out)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` records of packed SequenceFiles."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable")
    return spark.createDataFrame(rdd.map(lambda kv: (kv[0], bytes(kv[1]))), "path string, content binary")


@F.pandas_udf(BinaryType())
def _decompress(paths: pd.Series, contents: pd.Series) -> pd.Series:
    def one(path: str, data: bytes) -> bytes:
        return gzip.decompress(data) if path.endswith(".gz") else bz2.decompress(data)

    return pd.Series([one(p, bytes(c)) for p, c in zip(paths, contents)])


def _strip_codec(path: Column) -> Column:
    return F.regexp_replace(path, r"\.(gz|bz2)$", "")


def decompressed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content``: every ``.gz`` / ``.bz2`` file below ``folder`` restored, the codec
    chosen by extension and the extension dropped from the path; other files give no row."""
    packed = scan_whole_files(spark, folder, tuple(CODEC_EXTENSIONS))
    return packed.select(_strip_codec(F.col("path")).alias("path"), _decompress(F.col("path"), F.col("content")).alias("content"))


def write_files(rows: DataFrame, out: str) -> int:
    """Write every ``(path, content)`` row as a plain file at ``out/<path>``; returns the count.

    Tasks write their own rows directly (no funnel through one task); a retried task
    rewrites the same files whole.
    """
    target_root = qualified_uri(rows.sparkSession, out)

    def write(batches):
        fs, base = file_system(target_root)
        for pdf in batches:
            for p, c in zip(pdf["path"], pdf["content"]):
                target = f"{base}/{p}"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(target, compression=None) as stream:
                    stream.write(bytes(c))
            yield pdf[["path"]]

    return rows.mapInPandas(write, "path string").count()


def run_decompress_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Restore every compressed file below ``folder`` into plain files under ``out``.

    ``out`` must not exist. Returns the restored ``path, content`` rows, read back from ``out``.
    """
    if exists(spark, out):
        raise FileExistsError(f"output already exists: {out}")
    write_files(decompressed_files(spark, folder), out)
    return scan_whole_files(spark, out)


def decompress_dataset(spark: SparkSession, src: str, out: str) -> None:
    """Rewrite the text lines under ``src`` as plain text in ``out``.

    Each file's codec is chosen by its extension, so a folder may mix codecs; lines are
    preserved, not bytes.
    """
    scan_lines(spark, src, every_file=True).write.mode("errorifexists").text(out)


def compress_dataset(spark: SparkSession, src: str, out: str, codec: str = "bzip2") -> None:
    """Rewrite the text lines under ``src`` into ``out`` compressed with ``codec``.

    Lines are preserved, not bytes (line breaks become LF). The output carries the codec's
    extension and reads back with ``spark.read.text`` without naming the codec.
    """
    scan_lines(spark, src, every_file=True).write.mode("errorifexists").option("compression", codec).text(out)
