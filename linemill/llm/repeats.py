"""Removal of byte strings that also start earlier, in the same text or another one.

1. Of every string of the wanted length, one place is chosen by its content alone: the lowest
   hash of 32 bytes in it. Equal strings therefore have equal anchors at equal places.
2. All that can surround an anchor within such a string is its context. Contexts that occurred
   before are removed whole; most copies end here, as one row per anchor.
3. Where an anchor has several contexts, one of each goes into a suffix array. Suffixes with a
   common prefix of the wanted length are neighbours in it; the earliest of them stays.
4. An anchor with more contexts than a suffix array should hold, as at the edge of a passage in
   very many texts, has the strings around it hashed instead. An aggregate finds the earliest
   place of each, so no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import stored, text_slices
from linemill.llm.shingles import MIX, mixed

# Bytes of an anchor; a power of two.
ANCHOR = 32
# Contexts in one suffix array, about.
BUCKET = 40_000


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes in ``raw``."""
    if len(raw) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, size = mixed(np.frombuffer(raw, np.uint8).astype(np.uint64) + MIX), 1
    while size < ANCHOR:
        hashes = mixed(hashes[:-size] * MIX + hashes[size:])
        size *= 2
    # the place in the lower half makes the first of equal hashes the lowest
    lowest = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    window, size = length - ANCHOR + 1, 1
    while 2 * size <= window:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < window:
        lowest = np.minimum(lowest[: len(lowest) - window + size], lowest[window - size :])
    places = np.unique(lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, hashes[places]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = length - ANCHOR
    for docs in text_slices(batches):
        columns: tuple[list, ...] = ([], [], [], [])
        for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text").to_pylist(), strict=True):
            raw = _bytes(text)
            places, keys = anchors(raw, length)
            contexts = [xxhash.xxh64_intdigest(raw[max(0, a - before) : a + length], min(a, before)) for a in places.tolist()]
            for column, values in zip(columns, (np.full(len(places), doc_id), places, keys.view(np.int64), np.array(contexts, np.uint64).view(np.int64)), strict=True):
                column.append(values)
        doc_ids, places, keys, contexts = (np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for c in columns)
        _, first, same, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        again = times[same] > 1
        # of equal anchors here, one goes to meet those of other tasks; the others are spread evenly
        spread = np.arange(1, len(keys) + 1)
        spread[first] = 0
        arrays = [*map(pa.array, (again, spread, doc_ids, places, keys, contexts))]
        yield pa.RecordBatch.from_arrays(arrays, ["again", "spread", "doc_id", "place", "anchor", "context"])


def _cut_contexts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        rows = []
        for doc_id, text, places, buckets in zip(*[docs.column(c).to_pylist() for c in ("doc_id", "text", "places", "buckets")], strict=True):
            raw = _bytes(text)
            starts = [max(0, a - length + ANCHOR) for a in places]
            rows += [(b, doc_id, s, raw[s : a + length]) for b, a, s in zip(buckets, places, starts, strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["bucket", "doc_id", "start", "bytes"])


def _hash_strings(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        rows = []
        for doc_id, text, places, keys in zip(*[docs.column(c).to_pylist() for c in ("doc_id", "text", "places", "anchors")], strict=True):
            raw = _bytes(text)
            for place, anchor in zip(places, keys, strict=True):
                starts = range(max(0, place - length + ANCHOR), min(place, len(raw) - length) + 1)
                rows += [(anchor, doc_id, s, xxhash.xxh64_intdigest(raw[s : s + length]) - (1 << 63)) for s in starts]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["anchor", "doc_id", "start", "string"])


def _shared(keys: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """For ``count`` suffixes, the rank of the key at each of ``places`` that others have too, and -1 elsewhere."""
    _, ranks, times = np.unique(keys, return_inverse=True, return_counts=True)
    out, again = np.full(count, -1), times[ranks] > 1
    out[places[again]] = ranks[again]
    return out


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix of ``data`` among those that share their first ``length`` bytes with another.

    Equal prefixes share a rank; a prefix that occurs once has rank -1. Ranks of short prefixes
    are joined to those of prefixes twice as long, and whatever is alone by then is sorted no
    more. Suffixes shorter than ``length`` are left out.
    """
    size = min(8, length)
    count = max(0, len(data) - size + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(size):
        keys = keys << np.uint64(8) | data[i : i + count]
    ranks = _shared(keys, np.arange(count), count)
    while size < length and len(ranks):
        step = min(size, length - size)
        left, right = ranks[:-step], ranks[step:]
        places = np.flatnonzero((left >= 0) & (right >= 0))
        ranks = _shared(left[places] * (int(ranks.max()) + 1) + right[places], places, len(left))
        size += step
    return ranks


def earlier_repeats(contexts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``doc_id`` and start of every string of ``length`` bytes in the contexts that also starts earlier."""
    sizes = np.array([len(c) for c in contexts])
    ranks = prefix_ranks(np.frombuffer(b"".join(contexts), np.uint8), length)
    owner = np.repeat(np.arange(len(contexts)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero((within[: len(ranks)] + length <= sizes[owner[: len(ranks)]]) & (ranks >= 0))
    ranks, doc, start = ranks[whole], doc_ids[owner[whole]], starts[owner[whole]] + within[whole]
    order = np.lexsort((start, doc, ranks))
    ranks, doc, start = ranks[order], doc[order], start[order]
    # an interval of the suffix array with a common prefix begins with its earliest place
    first = np.flatnonzero(np.diff(ranks, prepend=-1))
    lead = np.repeat(first, np.diff(first, append=len(ranks)))
    again = (doc != doc[lead]) | (start != start[lead])
    return doc[again], start[again]


def _compare(length: int, group: pa.Table) -> pa.Table:
    doc, start = earlier_repeats(group.column("bytes").to_pylist(), group.column("doc_id").to_numpy(), group.column("start").to_numpy(), length)
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    # strings that overlap or touch become one span
    new = np.flatnonzero((np.diff(doc, prepend=doc[:1] - 1) != 0) | (np.diff(start, prepend=start[:1]) > length))
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return pa.table({"doc_id": doc[new], "start": start[new], "end": start[last] + length})


def dealt_contexts(contexts: DataFrame, bucket: int) -> tuple[DataFrame, DataFrame | None]:
    """``doc_id, place, bucket`` of the contexts for suffix arrays, and ``doc_id, place, anchor`` of the others.

    Contexts whose anchor has no other are left out. The others are those of anchors with more
    than ``bucket`` contexts; None if there is no such anchor.
    """
    several = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
    few = F.col("contexts") <= bucket
    total, most = several.agg(F.sum(F.when(few, F.col("contexts"))), F.max("contexts")).first()
    number = F.pmod(F.xxhash64("anchor"), F.lit(max(1, (total or 0) // bucket)))
    apart = contexts.join(several, "anchor")
    arrays = apart.filter(few).select("first.*", number.alias("bucket"))
    return arrays, apart.filter(~few).select("first.*", "anchor") if (most or 0) > bucket else None


def _with_texts(docs: DataFrame, places: DataFrame, column: str) -> DataFrame:
    """``doc_id, text, places`` and a list of ``column``, for the texts that have any."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("place", column)).alias("at"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", F.col("at.place").alias("places"), F.col(f"at.{column}").alias(f"{column}s"))


def _later_strings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end`` of the strings around ``doc_id, place, anchor`` that also start earlier."""
    strings = stored(_with_texts(docs, places, "anchor").mapInArrow(partial(_hash_strings, length), "anchor bigint, doc_id bigint, start bigint, string bigint"))
    # equal strings have equal anchors, so both together identify a string
    first = F.min(F.struct("doc_id", "start")).alias("first")
    earliest = strings.groupBy("anchor", "string").agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = strings.join(earliest, ["anchor", "string"]).filter("first.doc_id != doc_id OR first.start != start")
    return later.select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 100, bucket: int = BUCKET) -> DataFrame:
    """``doc_id, start, end``: spans, which may overlap, that cover every repeated byte of ``doc_id, text``."""
    schema = "again boolean, spread bigint, doc_id bigint, place bigint, anchor bigint, context bigint"
    # most anchors occur once and travel no further than to where others would meet them
    meeting = Window.partitionBy("anchor", "spread")
    anchored = docs.mapInArrow(partial(_anchor_rows, length), schema).withColumn("met", F.count(F.lit(1)).over(meeting))
    rows = stored(anchored.filter("again OR met > 1").select("doc_id", "place", "anchor", "context"))
    first = F.min(F.struct("doc_id", "place")).alias("first")
    contexts = stored(rows.groupBy("anchor", "context").agg(first, F.count(F.lit(1)).alias("n")))
    copies = rows.join(contexts.filter("n > 1"), ["anchor", "context"]).filter("first.doc_id != doc_id OR first.place != place")
    whole = copies.select("doc_id", F.greatest(F.lit(0), F.col("place") - (length - ANCHOR)).alias("start"), (F.col("place") + length).alias("end"))

    arrays, crowded = dealt_contexts(contexts, bucket)
    cut = _with_texts(docs, arrays, "bucket").mapInArrow(partial(_cut_contexts, length), "bucket bigint, doc_id bigint, start bigint, bytes binary")
    partly = cut.groupBy("bucket").applyInArrow(lambda group: _compare(length, group), "doc_id bigint, start bigint, end bigint")
    found = whole.unionByName(partly)
    return found if crowded is None else found.unionByName(_later_strings(docs, crowded, length))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        rows = []
        for doc_id, text, starts, ends in zip(*[docs.column(c).to_pylist() for c in ("doc_id", "text", "starts", "ends")], strict=True):
            raw = _bytes(text)
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, np.minimum(starts or [], len(raw)).astype(np.int64), 1)
            np.add.at(depth, np.minimum(ends or [], len(raw)).astype(np.int64), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(raw), len(raw) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        types = [pa.int64()] * 4 + [pa.binary()]
        arrays = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text without the bytes that repeat earlier ones.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a text
    with a smaller id, or further ahead in the same one. ``kept`` holds the remaining bytes.
    A missing text is empty. Rows without an id stay whole; ids are taken to be unique, and
    rows that share one lose the same places.
    """
    names = {id_col: "doc_id", text_col: "text"}
    named = docs.select(*names).withColumnsRenamed({old: new for old, new in names.items() if old != new})
    # texts are shuffled by id once, for both the comparison and the removal; columns renamed to
    # their own names would hide from Spark that the two shuffles are the same
    known = named.filter("doc_id IS NOT NULL")
    spans = repeated_spans(known, length)
    gathered = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = known.join(gathered, "doc_id", "left").unionByName(named.filter("doc_id IS NULL"), allowMissingColumns=True)
    placed = joined.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return placed.mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
