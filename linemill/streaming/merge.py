"""Tables merged in place, one batch of input files at a time.

Every table here is published by the output committer's ``_SUCCESS`` marker, written last:
readers ignore a folder without it, so a merge that stops midway leaves the table as it was.
Nothing stored is rewritten: each merge adds its own batch (partial sums, term counts or catalog
lines), and batches are resolved when the table is read. One merge runs at a time. (With a
transactional table format such as Delta Lake each merge would be one ``MERGE INTO``.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import text as X
from linemill.operators import traffic as T
from linemill.operators.orders import catalog


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hp, jvm


def _committed_batches(spark: SparkSession, root: str, part: str = "sums") -> list[str]:
    """Folders of the batches under ``root/batches`` whose ``part``, written last, was committed, oldest first."""
    fs, hp, jvm = _fs(spark, f"{root.rstrip('/')}/batches")
    if not fs.exists(hp):
        return []
    done = []
    for status in fs.listStatus(hp):
        path = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{part}/_SUCCESS")):
            done.append(path.toString())
    return sorted(done)


def merge_flow_totals(spark: SparkSession, root: str, batch: DataFrame) -> bool:
    """Add a batch of traffic files (``file_name, line``) to the per-phone totals at ``root``.

    The stored table is merged into without being rewritten: the batch's per-phone partial
    sums and the names of its files are written under a new batch folder, files first and
    sums last, and only folders whose sums were committed count. Existing phones gain the
    batch's sums and new phones appear when the table is read; files merged before are
    skipped, so re-running a batch changes nothing. Returns whether a batch was added.
    """
    batches = _committed_batches(spark, root)
    names = batch.select("file_name").distinct()
    if batches:
        merged = spark.read.parquet(*[f"{b}/files" for b in batches])
        names = names.join(merged, "file_name", "left_anti")
    names = names.persist()
    try:
        if names.limit(1).count() == 0:
            return False
        fresh = batch.join(names, "file_name", "left_semi")
        target = f"{root.rstrip('/')}/batches/{len(batches):09d}-{uuid.uuid4().hex[:8]}"
        names.write.parquet(f"{target}/files")
        T.usable_totals(T.classify_traffic(fresh)).select("phone", "up", "down").write.parquet(f"{target}/sums")
        return True
    finally:
        names.unpersist()


def read_flow_totals_table(spark: SparkSession, root: str) -> DataFrame:
    """``phone, up, down, total`` over all committed batches."""
    sums = spark.read.parquet(*[f"{b}/sums" for b in _committed_batches(spark, root)])
    return T.traffic_totals(sums)


# A batch folder with this ending holds all that came before it.
COMPACTED = "-all"


def _term_batches(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """The batches that make up the index, and the number of the next one."""
    batches = _committed_batches(spark, root, "counts")
    whole = max((i for i, b in enumerate(batches) if b.endswith(COMPACTED)), default=0)
    return batches[whole:], 1 + int(batches[-1].rsplit("/", 1)[1].split("-")[0]) if batches else 0


def _write_term_batch(spark: SparkSession, root: str, files: DataFrame, counts: DataFrame, ending: str = "") -> None:
    number = _term_batches(spark, root)[1]
    target = f"{root.rstrip('/')}/batches/{number:09d}-{uuid.uuid4().hex[:8]}{ending}"
    files.select("file_name", F.lit(number).alias("batch")).write.parquet(f"{target}/files")
    counts.select("word", "file_name", "n", F.lit(number).alias("batch")).write.parquet(f"{target}/counts")


def merge_term_counts(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Replace the per-file counts of every file in ``batch`` (``file_name, line``).

    Only the batch itself is written: the names of its files and their counts. Of a file that was
    delivered several times, the latest batch counts when the index is read, so words left
    without any file disappear.
    """
    _write_term_batch(spark, root, batch.select("file_name").distinct(), X.term_file_counts(batch))


def read_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """``word, file_name, n`` of every file as last delivered."""
    batches, _ = _term_batches(spark, root)
    latest = spark.read.parquet(*[f"{b}/files" for b in batches]).groupBy("file_name").agg(F.max("batch").alias("batch"))
    counts = spark.read.parquet(*[f"{b}/counts" for b in batches])
    return counts.join(latest, ["file_name", "batch"]).select("word", "file_name", "n")


def compact_term_counts(spark: SparkSession, root: str) -> None:
    """Write the current counts as one batch that stands for all before it.

    Reading then no longer opens the earlier batches, which can be removed once nobody reads them.
    """
    counts = read_term_counts(spark, root)
    files = spark.read.parquet(*[f"{b}/files" for b in _term_batches(spark, root)[0]]).select("file_name").distinct()
    _write_term_batch(spark, root, files, counts, COMPACTED)


def read_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return X.inverted_index(read_term_counts(spark, root))


CATALOG_SCHEMA = "pid string, pname string, line_id bigint"


def merge_catalog(spark: SparkSession, root: str, batch: DataFrame) -> bool:
    """Merge catalog lines (``line_id, file_name, line``) into the product table at ``root``.

    The stored table is merged into, not rewritten: only lines it does not hold yet are
    appended (the committer publishes them at once or not at all), and each pid resolves to
    its line with the largest ``line_id`` when read. Replaying a batch appends nothing.
    Returns whether rows were added.
    """
    incoming = catalog(batch).select("pid", "pname", "line_id")
    rows_path = f"{root.rstrip('/')}/rows"
    fs, hp, _ = _fs(spark, rows_path)
    if fs.exists(hp):
        stored = spark.read.schema(CATALOG_SCHEMA).parquet(rows_path)
        incoming = incoming.join(stored.select("line_id"), "line_id", "left_anti")
    incoming = incoming.persist()
    try:
        if incoming.limit(1).count() == 0:
            return False
        incoming.write.mode("append").parquet(rows_path)
        return True
    finally:
        incoming.unpersist()


def read_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """``pid, pname, line_id``: each pid's stored line with the largest ``line_id``."""
    rows = spark.read.schema(CATALOG_SCHEMA).parquet(f"{root.rstrip('/')}/rows")
    latest = rows.groupBy("pid").agg(F.max_by(F.struct("pname", "line_id"), "line_id").alias("r"))
    return latest.select("pid", "r.pname", "r.line_id")
