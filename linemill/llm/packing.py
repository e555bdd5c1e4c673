"""Documents packed into fixed-size training sequences by multiway number partitioning.

A document's token ids, closed by an end id, are cut into full sequences and one rest. The
rests of a task are then spread over as few sequences as hold them, with the Karmarkar-Karp
differencing method: partial partitions with opposing imbalances are merged until one is left,
whose windows are nearly equal. Where a window exceeds the capacity, the partition is made
again with more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linemill.llm.batches import text_slices
from linemill.llm.encoding import encode_ranked, ranked_encoder

# Tokens of a training sequence.
CAPACITY = 1024
# Rests balanced together: enough for nearly full windows, few enough for quick merges.
BATCH = 1024


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, of ``windows``, of each item, so that the windows' sums are nearly equal.

    Every item starts as a partition with one filled window. The two partitions with the
    largest differences between their windows are merged, the fullest window of one with the
    emptiest of the other, until a single partition is left.
    """
    items = len(sizes)
    # a node is an item or the union of two earlier nodes; -1 is an empty window
    left, right = np.full(items * (windows + 1), -1), np.full(items * (windows + 1), -1)
    free = items
    heap: list[tuple[int, int]] = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    parts = {i: (np.array([s]), np.array([i])) for i, s in enumerate(sizes)}
    serial = items
    while len(heap) > 1:
        (sums_a, nodes_a), (sums_b, nodes_b) = (parts.pop(heapq.heappop(heap)[1]) for _ in range(2))
        # sums are in descending order and end where the windows are empty
        overlap = max(0, len(sums_a) + len(sums_b) - windows)
        keep = len(sums_a) - overlap
        joined_sums, joined_nodes = sums_a[keep:], nodes_a[keep:]
        if overlap:
            joined_sums = joined_sums + sums_b[::-1][:overlap]
            made = np.arange(free, free + overlap)
            left[made], right[made] = joined_nodes, nodes_b[::-1][:overlap]
            free, joined_nodes = free + overlap, made
        rest = len(sums_b) - overlap
        sums = np.concatenate([sums_a[:keep], joined_sums, sums_b[:rest]])
        nodes = np.concatenate([nodes_a[:keep], joined_nodes, nodes_b[:rest]])
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        parts[serial] = (sums, nodes)
        heapq.heappush(heap, (-int(spread), serial))
        serial += 1
    window_of = np.full(free, -1)
    for _, nodes in parts.values():
        window_of[nodes] = np.arange(len(nodes))
    for node in range(free - 1, items - 1, -1):
        window_of[left[node]] = window_of[right[node]] = window_of[node]
    return window_of[:items]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, in as few balanced windows as keep every sum within ``capacity``."""
    if not len(sizes):
        return np.empty(0, np.int64)
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = balance(sizes, windows)
        excess = np.bincount(window, sizes, windows).max() - capacity
        if excess <= 0:
            return window
        windows += 1


class _Pieces:
    """Rows of the result, gathered column by column."""

    columns = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")

    def __init__(self, id_type: pa.DataType):
        self.types = [id_type, *[pa.int64()] * 5, pa.binary()]
        self.rows: list[tuple] = []

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(self.types)
        arrays = [pa.array(list(c), t) for c, t in zip(columns, self.types, strict=True)]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, list(self.columns))


def _pack(spec: str, capacity: int, end_id: int, id_type: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, out = ranked_encoder(spec), _Pieces(id_type)
    sequence = TaskContext.get().partitionId() << 33
    half, rests = max(1, capacity // 2), []

    def place_rests(sequence: int) -> int:
        window = fill_windows(np.array([len(r[-1]) for r in rests]), capacity)
        used = np.zeros(window.max(initial=-1) + 1, np.int64)
        for (doc_id, start, total, ids), w in zip(rests, window.tolist(), strict=True):
            out.rows.append((doc_id, start, len(ids), total, sequence + w, int(used[w]), ids.tobytes()))
            used[w] += len(ids)
        rests.clear()
        return sequence + len(used)

    for docs in text_slices(batches):
        for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text").to_pylist(), strict=True):
            ids = np.append(encode_ranked(encoder, text or ""), np.uint32(end_id)).astype("<u4")
            full = len(ids) - len(ids) % capacity
            for start in range(0, full, capacity):
                out.rows.append((doc_id, start, capacity, len(ids), sequence, 0, ids[start : start + capacity].tobytes()))
                sequence += 1
            rests += [(doc_id, start, len(ids), ids[start : start + half]) for start in range(full, len(ids), half)]
            if len(rests) >= BATCH:
                sequence = place_rests(sequence)
        yield out.take()
    place_rests(sequence)
    yield out.take()


def pack(
    docs: DataFrame, spec: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``doc_tokens`` (ids of the document with its end id), ``sequence_id``, ``offset`` (place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit). Every id lies in exactly one
    piece. ``spec`` is the text of a byte-level tokenizer's JSON file.

    Documents are packed with others of their partition, so nothing is shuffled and each task
    leaves at most a few sequences partly filled. A missing or empty text is its end id alone;
    repeated rows are packed like any other; an empty table gives no rows. Sequence ids are
    unique, with gaps between the ranges of tasks.
    """
    id_field = docs.schema[id_col].dataType
    schema = (
        f"doc_id {id_field.simpleString()}, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary"
    )
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return named.mapInArrow(partial(_pack, spec, capacity, end_id, to_arrow_type(id_field)), schema)
