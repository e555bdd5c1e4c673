"""Near-duplicate documents by SimHash fingerprints and ball hashing.

1. Every text gets a fingerprint of 64 bits: each bit is the majority of that bit over the
   hashes of the text's runs of three words.
2. Fingerprints that differ in three bits or fewer meet in the middle. One of the three bits lies
   in one of ``PARTS`` parts of the fingerprint; without that part at most two differ, so changing
   at most one bit on either side gives equal variants. Every distinct fingerprint emits all
   variants within one bit, once without each part.
3. Equal variants meet in a shuffle. Their fingerprints are compared in full, but not with those
   they are already connected with, so a group of similar copies costs one comparison each.
4. Connected components over the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linemill.llm.batches import map_texts, stored
from linemill.llm.components import components
from linemill.llm.shingles import IS_SPACE, word_spans

WORDS = 3
SEED = 42
BITS = 64
RADIUS = 3
PARTS = 3
# Each part's bits, and the variants without them: the fingerprint as it is and with one other bit changed.
PART_BITS = np.array_split(np.arange(BITS, dtype=np.uint64), PARTS)
# Shingles hashed, and sorted variants compared, at a time.
HELD = 1 << 20
# Bytes of variants that one task emits.
TASK_BYTES = 256 << 20


def shingle_hashes(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The XXH64 of every run of ``words`` words, joined by single spaces, and their number in each text.

    Letters A-Z count as small ones. A text with fewer words has its whole sequence as one run.
    """
    data, starts, ends, counts = word_spans([(t or "").encode("utf-8").lower() for t in texts])
    # of each run of white space, the last character stays, as a space
    space = IS_SPACE[data]
    joined = np.where(space, np.uint8(0x20), data)[~(space & np.append(space[1:], True))].tobytes()
    lengths = ends - starts
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths
    place, after = np.arange(len(starts)), np.repeat(np.cumsum(counts), counts)
    first = place == after - np.repeat(counts, counts)
    whole = (place + words <= after) | first
    low, high = starts[whole], ends[np.minimum(place + words, after)[whole] - 1]
    hashes = np.empty(len(low), np.uint64)
    for at in range(0, len(low), HELD):
        part = slice(at, at + HELD)
        spans = zip(low[part].tolist(), high[part].tolist(), strict=True)
        hashes[part] = [xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
    return hashes, np.where(counts, np.maximum(counts - words + 1, 1), 0)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """The fingerprint of each text; zero for one without words."""
    hashes, counts = shingle_hashes(texts)
    found, filled = np.zeros(len(texts), np.uint64), np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for bit in np.arange(BITS, dtype=np.uint64):
            ones = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
            found[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << bit
    return found


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column("fingerprint").to_numpy().view(np.uint64)
        for part in PART_BITS:
            others = np.setdiff1d(np.arange(BITS, dtype=np.uint64), part)
            changes = np.append(np.uint64(0), np.uint64(1) << others)
            keys = (marks[:, None] ^ changes) & np.bitwise_or.reduce(changes)
            columns = [keys.ravel().view(np.int64), np.repeat(marks, len(changes)).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["variant", "fingerprint"])


def confirmed(variants: np.ndarray, marks: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``marks`` that connect all those with equal ``variants`` and at most ``radius`` differing bits.

    All groups of equal variants advance together. In each step one mark of each group, one
    already reached if possible, is compared with those not yet reached.
    """
    group, reached, links = variants, np.zeros(len(marks), bool), [np.empty((2, 0), marks.dtype)]
    while len(group):
        order = np.lexsort((~reached, group))
        group, marks, reached = group[order], marks[order], reached[order]
        first = np.append(True, group[1:] != group[:-1])
        number = np.cumsum(first) - 1
        current = marks[first][number]
        near = ~first & ~reached & (np.bitwise_count(marks ^ current) <= radius)
        links.append(np.stack([current[near], marks[near]]))
        reached |= near
        # a group in which nothing waits is finished
        left = ~first & (np.bincount(number, ~first & ~reached) > 0)[number]
        group, marks, reached = group[left], marks[left], reached[left]
    return tuple(np.unique(np.concatenate(links, axis=1), axis=1))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of equal variants, which stand side by side."""

    def compared(variants: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        again = np.append(False, (variants[1:] == variants[:-1]) & (marks[1:] == marks[:-1]))
        variants, marks = variants[~again], marks[~again]
        same = variants[1:] == variants[:-1]
        shared = np.append(False, same) | np.append(same, False)
        ends = confirmed(variants[shared], marks[shared])
        return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

    held, rows = [], 0
    for batch in batches:
        held.append([batch.column(c).to_numpy().view(np.uint64) for c in ("variant", "fingerprint")])
        rows += batch.num_rows
        if rows >= HELD:
            variants, marks = (np.concatenate(c) for c in zip(*held, strict=True))
            # the last variant may go on in the next batch
            end = np.flatnonzero(variants != variants[-1])[-1:] + 1
            end = int(end[0]) if len(end) else 0
            if end:
                yield compared(variants[:end], marks[:end])
            held, rows = [[variants[end:], marks[end:]]], 0
    if held:
        yield compared(*(np.concatenate(c) for c in zip(*held, strict=True)))


def linked_fingerprints(marked: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints of ``marked`` within the radius."""
    per_mark = 16 * sum(BITS - len(part) + 1 for part in PART_BITS)
    session = marked.sparkSession
    tasks = max(session.sparkContext.defaultParallelism, marked.count() * per_mark // TASK_BYTES)
    # copies of one fingerprint merge within tasks, before any shuffle
    distinct = marked.select("fingerprint").distinct()
    variants = distinct.repartition(tasks).mapInArrow(_variants, "variant bigint, fingerprint bigint")
    return variants.repartition("variant").sortWithinPartitions("variant", "fingerprint").mapInArrow(_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in three bits at most; ``component_id``
    is the smallest id reachable over links. Texts without words have fingerprint zero and are
    linked like any other. Repeated rows share one answer; rows without an id get the component
    of their fingerprint. An empty table gives no rows. Long texts are hashed piece by piece.
    """

    def mark(part: pa.RecordBatch) -> pa.RecordBatch:
        found = fingerprints(part.column("text").to_pylist()).view(np.int64)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    marked = stored(map_texts(named, mark, "doc_id bigint, fingerprint bigint"))
    grouped = components(linked_fingerprints(marked)).withColumnRenamed("node", "fingerprint")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(grouped, "fingerprint", "left")
    smallest = smallest.select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    reachable = smallest.groupBy("component").agg(F.min("low").alias("component_id"))
    return marked.join(smallest.join(reachable, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")
