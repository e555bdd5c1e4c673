"""Documents handed to Python tasks in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import checkpoint_dir

# Text bytes a task works on at a time. A single longer text makes a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in order, in slices of about ``limit`` bytes of column ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(low, high - low)


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``work`` applied to slices holding ``doc_id`` and ``text`` of every document."""
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return named.mapInArrow(lambda batches: (work(part) for part in text_slices(batches)), schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back; as Parquet its numbers take half the room of a checkpoint."""
    folder = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of a query that ends in here at once, not when the driver next frees memory.

    Only queries that write their result may run in here.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
