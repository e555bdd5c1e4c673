"""Token ids stored as Arrow stream files of equal-length sequences.

A data set is a folder of parts in ascending document order. ``<part>.arrow`` holds the ids of
its documents, one after the other, as record batches of fixed-size lists: ``ids``, and
``mask``, which is false where the last sequence is padded. ``<part>.docs.arrow`` lists the
documents and their lengths. Memory-mapped, any sequence is reached without copying.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linemill.llm.batches import text_slices
from linemill.llm.encoding import word_encoder

# Ids of a stored sequence, and sequences of a record batch.
SEQUENCE = 1024
BATCH = 512


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` (a plain path or a URI), and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """``ids`` as rows of ``length`` ids; the last one is padded with zeros."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    lists = [pa.FixedSizeListArray.from_arrays(values, length) for values in (pa.array(padded), mask)]
    return pa.RecordBatch.from_arrays(lists, ["ids", "mask"])


def _write_part(spec: str, folder: str, length: int, end_id: int, id_type: pa.DataType, batches: Iterator[pa.RecordBatch]):
    """Writes one part under a name of this attempt's own; a lost attempt leaves a file that no one lists."""
    encoder, context = word_encoder(spec), TaskContext.get()
    store, root = file_system(folder)
    name = f"{root}/part-{context.partitionId():06d}-{context.taskAttemptId()}"
    end, waiting, written, documents = np.array([end_id], encoder.dtype), [], 0, 0
    kind = sequences(end, length).schema
    index_kind = pa.schema([("doc_id", id_type), ("n_tokens", pa.int64())])
    with (
        store.open_output_stream(f"{name}.arrow") as out,
        pa.ipc.new_stream(out, kind) as tokens,
        store.open_output_stream(f"{name}.docs.arrow") as listed,
        pa.ipc.new_stream(listed, index_kind) as index,
    ):
        for docs in text_slices(batches):
            coded = encoder.encode(docs.column("text").to_pylist())
            sizes = pa.array([len(c) + 1 for c in coded], pa.int64())
            index.write_batch(pa.RecordBatch.from_arrays([docs.column("doc_id"), sizes], schema=index_kind))
            documents += len(coded)
            ids = np.concatenate([*waiting, *(x for c in coded for x in (c, end))])
            full = len(ids) - len(ids) % (BATCH * length)
            for start in range(0, full, BATCH * length):
                tokens.write_batch(sequences(ids[start : start + BATCH * length], length))
            written, waiting = written + full, [ids[full:]]
        rest = np.concatenate([np.empty(0, encoder.dtype), *waiting])
        if len(rest):
            tokens.write_batch(sequences(rest, length))
    if documents:
        yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "path": [name], "n_tokens": [written + len(rest)]})


def write_tokens(
    docs: DataFrame, spec: str, folder: str, length: int = SEQUENCE, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> list[dict]:
    """Encodes every text, closes it with ``end_id`` and writes the parts into a new folder in ``folder``.

    Returns the parts in ascending order of document id, as ``path``, ``start`` (ids of all
    parts before it) and ``n_tokens``. ``folder`` must be reachable from every executor. A missing or
    empty text is its end id alone; missing ids come first; repeated rows are kept side by
    side; an empty table gives no parts.
    """
    data_set = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    store, root = file_system(data_set)
    store.create_dir(root, recursive=True)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    work = partial(_write_part, spec, data_set, length, end_id, to_arrow_type(docs.schema[id_col].dataType))
    parts = sorted(ordered.mapInArrow(work, "part bigint, path string, n_tokens bigint").collect())
    starts = np.cumsum([0, *(p.n_tokens for p in parts)]).tolist()
    return [{"path": f"{data_set}/{p.path.rsplit('/', 1)[1]}", "start": s, "n_tokens": p.n_tokens} for p, s in zip(parts, starts)]


class TokenPart:
    """One part, memory-mapped where the store is local: sequences and documents without copying."""

    def __init__(self, path: str):
        store, root = file_system(path)
        local = isinstance(store, fs.LocalFileSystem)
        opened = [pa.memory_map(root + end) if local else store.open_input_file(root + end) for end in (".arrow", ".docs.arrow")]
        self.batches = list(pa.ipc.open_stream(opened[0]))
        self.docs = pa.ipc.open_stream(opened[1]).read_all()
        self.flat = [b.column("ids").flatten().to_numpy() for b in self.batches]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch = self.batches[number // BATCH]
        row = number % BATCH
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values.to_numpy(zero_copy_only=False)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the part."""
        size = len(self.flat[0]) if self.flat else 1
        first, last = start // size, max(start, end - 1) // size
        found = [self.flat[b][max(0, start - b * size) : end - b * size] for b in range(first, last + 1)]
        return found[0] if len(found) == 1 else np.concatenate(found)


def _read_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in parts for r in batch.to_pylist()):
        part = TokenPart(row["path"])
        low = 0
        for docs in part.docs.to_batches():
            ends = low + np.cumsum(docs.column("n_tokens").to_numpy())
            starts = np.append(low, ends[:-1])
            ids = [part.ids(a, b).astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            arrays = [docs.column("doc_id"), pa.array(starts + row["start"]), docs.column("n_tokens"), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])
            low = int(ends[-1])


def read_tokens(spark: SparkSession, parts: list[dict], id_type: str = "bigint") -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``ids`` are little-endian unsigned 32-bit."""
    listed = spark.createDataFrame([(p["path"], p["start"]) for p in parts], "path string, start bigint")
    return listed.repartition(max(1, len(parts))).mapInArrow(_read_parts, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
