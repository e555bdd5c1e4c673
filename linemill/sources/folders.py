"""Folders on any file system, walked and read by tasks.

Spark's own file sources leave out names that start with ``_`` or ``.`` and keep the list of all
files on the driver. A walk finds every file instead: tasks list the folders of one level, whose
sub-folders make up the next one, and the paths stay in DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import checkpoint_dir

# Bytes of files that one task reads.
TASK_BYTES = 256 << 20
# Text bytes that a task hands on at a time.
CHUNK_BYTES = 4 << 20


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hp).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    hp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a qualified ``uri``, and the path in it."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path).rstrip("/")
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path.rstrip("/")


def _entries(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path, folder, length`` of what lies directly in each folder ``path`` below ``root``."""
    fs, base = file_system(root)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            found = fs.get_file_info(pafs.FileSelector(f"{base}/{path}".rstrip("/")))
            names = {f.base_name for f in found}
            # the local file system keeps the checksum of x in .x.crc
            found = [f for f in found if not (f.base_name.endswith(".crc") and f.base_name[1:-4] in names and f.base_name[0] == ".")]
            paths = pa.array([f.path[len(base) + 1 :] for f in found], pa.string())
            folders = pa.array([f.type == pafs.FileType.Directory for f in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([paths, folders, pa.array([f.size or 0 for f in found], pa.int64())], ["path", "folder", "length"])


def walk(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of every file below ``folder``, whatever its name, with paths relative to it.

    Each level of folders is one small job, and one task lists a folder.
    """
    checkpoint_dir(spark)
    root = qualified_uri(spark, folder)
    level, count, files = spark.createDataFrame([("",)], "path string"), 1, []
    while count:
        tasks = min(count, 4 * spark.sparkContext.defaultParallelism)
        found = level.repartition(tasks).mapInArrow(lambda batches: _entries(root, batches), "path string, folder boolean, length bigint").checkpoint()
        files.append(found.filter("NOT folder").select("path", "length"))
        level = found.filter("folder").select("path")
        count = level.count()
    return reduce(DataFrame.unionAll, files)


def read_whole(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``path, content`` of ``files`` (``path`` below ``folder``), each read whole by the task that holds its row."""
    root = qualified_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = file_system(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([stream.read()], pa.binary())], ["path", "content"])

    return files.select("path").mapInArrow(read, "path string, content binary")


def tasks_for(files: DataFrame) -> int:
    """Number of tasks that read ``files`` (``length``) in shares of about ``TASK_BYTES``."""
    return 1 + (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES


def is_hidden(path: str | Column) -> Column:
    """Whether Spark's file sources would leave out ``path`` because of its name or a folder's."""
    return F.regexp_like(F.col(path) if isinstance(path, str) else path, F.lit("(^|/)[_.]"))


def read_text(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``path, row, line``: the lines of ``files``, numbered within each file.

    Files are decompressed by their extension. A file is read by one task, in chunks.
    """
    root = qualified_uri(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = file_system(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                row, rest = 0, b""
                with fs.open_input_stream(f"{base}/{path}", compression="detect") as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        *lines, rest = (rest + chunk).split(b"\n")
                        yield _numbered(path, row, lines)
                        row += len(lines)
                if rest:
                    yield _numbered(path, row, [rest])

    return files.select("path").mapInArrow(read, "path string, row bigint, line string")


def _numbered(path: str, row: int, lines: list[bytes]) -> pa.RecordBatch:
    text = pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())
    return pa.RecordBatch.from_arrays([pa.repeat(path, len(lines)), pa.array(range(row, row + len(lines)), pa.int64()), text], ["path", "row", "line"])
