"""Near-duplicate documents by MinHash.

1. Every text becomes a set of word shingles and a signature of many universal hash minima,
   cut into bands. A task links texts with equal sets or bands to the first of them, so at most
   one row for each set or band leaves it, and a window links these in turn.
2. Of texts with equal sets, one goes on. Texts that agree in a band are candidates; connected
   components over the agreements gather them in groups.
3. Within a group, links are confirmed on the full sets. Texts already connected are not
   compared with each other again, so a group of similar copies costs one comparison each.
4. Connected components over the confirmed links are the result.

A group too large for one task is dealt over several, each of which also gets the group's
first text. Texts that do not end up connected with it are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import stored, text_slices
from linemill.llm.components import components
from linemill.llm.shingles import MIX, band_keys, flat_sets, minima, mixed, shingle_sets
from linemill.session import checkpoint_dir

# Minima in a band, and bands. At a similarity of exactly 0.8, one pair in 70,000 agrees in none
# of the bands; at 0.9, less than one in a billion.
ROWS, BANDS = 5, 28
# Bytes of sets compared in one task.
BLOCK_BYTES = 32 << 20
# Band keys that a task gathers before it links equal ones.
HELD_KEYS = 1 << 20
# What a task returns: ``low`` is the smallest id with the same key; bands have no ``n_shingles``.
# Values that often repeat stand side by side, which makes shuffled rows a tenth smaller.
KEYED = ["key", "doc_id", "low", "check", "n_shingles"]


def first_of_equal(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row is the first of those with its keys, and the smallest id among these."""
    order = np.lexsort((ids, *keys))
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first, low = np.empty(len(ids), bool), np.empty_like(ids)
    first[order] = new
    low[order] = ids[order][new][np.cumsum(new) - 1]
    return first, low


def _link_rows(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first_of_equal``, with a key for each row that only the first ones share with other tasks."""
    first, low = first_of_equal(ids, *keys)
    return first, low, np.where(first, keys[0], mixed(keys[0] * MIX + ids.view(np.uint64)))


def _rows(key: np.ndarray, check: np.ndarray, ids: pa.Array, low: pa.Array, sizes: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids, low, pa.array(check.view(np.int64)), sizes], KEYED)


def _linked_rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
    """A row for each text, by its set, and one for each band of the texts whose sets differ."""
    ids, known, sizes, marks, sums, bands = (np.concatenate(c) for c in zip(*held, strict=True))
    # texts without words or id are linked with nothing
    apart = ~known | (sizes == 0)
    none = np.flatnonzero(apart)
    if len(none):
        key = mixed(none.astype(np.uint64) + MIX)
        yield _rows(key, key, pa.array(ids[none], mask=~known[none]), pa.nulls(len(none), pa.int64()), pa.array(sizes[none]))
    ids, sizes, marks, sums, bands = (c[~apart] for c in (ids, sizes, marks, sums, bands))
    first, low, key = _link_rows(ids, marks, sums)
    yield _rows(key, sums, pa.array(ids), pa.array(low), pa.array(sizes))
    ids, key = np.repeat(ids[first], bands.shape[1]), bands[first].ravel()
    _, low, key = _link_rows(ids, key)
    yield _rows(key, np.zeros_like(key), pa.array(ids), pa.array(low), pa.nulls(len(ids), pa.int64()))


def _keyed(words: int, rows: int, bands: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, keys = [], 0
    for docs in text_slices(batches):
        values, sizes = flat_sets(docs.column("text").to_pylist(), words)
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        marks, sums, found = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), bands), np.uint64)
        if len(filled):
            # two independent sums identify a set
            marks[filled], sums[filled] = np.bitwise_xor.reduceat(values, starts), np.add.reduceat(values * values, starts)
            found[filled] = band_keys(minima(values, starts, rows * bands), rows)
        ids = docs.column("doc_id")
        held.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), sizes, marks, sums, found))
        keys += found.size
        if keys >= HELD_KEYS:
            yield from _linked_rows(held)
            held, keys = [], 0
    if held:
        yield from _linked_rows(held)


def confirmed(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of ``sets``, by place, that connect all those linked directly or through others.

    Two sets are linked when 100 * intersection >= percent * union. Starting from one set, all
    sets not yet reached are compared with each one reached, so every link either appears or
    joins sets that are connected anyway.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, bool)
    waiting, links = np.arange(len(sets)), []
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            # the smaller set bounds the intersection, the larger one the union
            near = 100 * np.minimum(sizes[waiting], sizes[one]) >= percent * np.maximum(sizes[waiting], sizes[one])
            others = waiting[near]
            if not len(others):
                continue
            marked[parts[one]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(marked[np.concatenate([parts[i] for i in others])], starts, dtype=np.int64)
            marked[parts[one]] = False
            linked = others[100 * shared >= percent * (sizes[others] + sizes[one] - shared)]
            links += [(one, int(i)) for i in linked]
            reached += linked.tolist()
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return links


def _sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        sets = [s.tobytes() for s in shingle_sets(docs.column("text").to_pylist(), words)]
        kept = [docs.column(c) for c in ("doc_id", "grp", "blocks")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], ["doc_id", "grp", "blocks", "shingles"])


def _links(percent: int, group: pa.Table) -> pa.Table:
    ids = group.column("doc_id").to_pylist()
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    pairs = confirmed(sets, percent)
    return pa.table({"a": pa.array([ids[x] for x, _ in pairs], pa.int64()), "b": pa.array([ids[y] for _, y in pairs], pa.int64())})


def _candidates(linked: DataFrame) -> DataFrame:
    """``doc_id, grp, n_shingles``: the texts that agree with another in a band, in connected groups."""
    agree = linked.filter("n_shingles IS NULL").select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
    grouped = components(agree).select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    distinct = linked.filter("n_shingles > 0 AND low IS NULL").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return grouped.join(distinct, "doc_id")


def _confirm(texts: DataFrame, groups: DataFrame, words: int, percent: int, block_bytes: int) -> DataFrame:
    """``a, b``: links that connect all linked texts of each group (``doc_id, grp, n_shingles``)."""
    sizes = groups.groupBy("grp").agg(F.ceil(F.sum(8 * F.col("n_shingles")) / block_bytes).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "grp").select("doc_id", "grp", "blocks")
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)

    def compare(members: DataFrame, *keys: str) -> DataFrame:
        return members.groupBy(*keys).applyInArrow(lambda group: _links(percent, group), "a bigint, b bigint")

    def with_sets(members: DataFrame) -> DataFrame:
        schema = "doc_id bigint, grp bigint, blocks int, shingles binary"
        return texts.join(members, "doc_id").mapInArrow(partial(_sets, words), schema)

    first = F.when(F.col("doc_id") == F.col("grp"), everywhere).otherwise(F.array(home))
    links = compare(with_sets(dealt).withColumn("block", F.explode(first)), "grp", "block").checkpoint()
    large = dealt.filter("blocks > 1")
    if large.isEmpty():
        return links
    # what is not connected with a large group's first text meets every block of the group
    reached = components(links).withColumnRenamed("node", "doc_id")
    apart = large.join(reached, "doc_id", "left").filter("NOT component <=> grp").join(groups.select("doc_id", "n_shingles"), "doc_id")
    chunks = apart.groupBy("grp").agg(F.ceil(F.sum(8 * F.col("n_shingles")) / block_bytes).cast("int").alias("chunks"))
    members = with_sets(large).join(chunks, "grp").join(apart.select("doc_id", F.lit(True).alias("apart")), "doc_id", "left")
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")).cast("int")
    columns = ("grp", "doc_id", "shingles")
    base = members.select(*columns, home.alias("block"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    again = members.filter("apart").select(*columns, F.explode(everywhere).alias("block"), chunk.alias("chunk"))
    return links.unionByName(compare(base.unionByName(again), "grp", "block", "chunk"))


def linked_texts(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    rows: int = ROWS,
    bands: int = BANDS,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """``doc_id, n_shingles`` of every row, and ``node, component`` of the texts linked with another."""
    checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = named.mapInArrow(partial(_keyed, words, rows, bands), ", ".join(f"{c} bigint" for c in KEYED))
    lowest = keyed.withColumn("low", F.min("low").over(Window.partitionBy("key", "check")))
    # a text that is the first of its kind has no lower one
    lower = F.when(F.col("low") < F.col("doc_id"), F.col("low")).alias("low")
    linked = stored(lowest.select("doc_id", "n_shingles", lower).filter("n_shingles IS NOT NULL OR low IS NOT NULL"))
    equal = linked.filter("n_shingles > 0 AND low IS NOT NULL").select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
    links = _confirm(named, _candidates(linked), words, percent, block_bytes)
    return linked.filter("n_shingles IS NOT NULL").select("doc_id", "n_shingles"), components(equal.unionByName(links))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", **tuning: int) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` per cent
    of their union; ``component_id`` is the smallest id reachable over links, and the document
    that has it is ``kept``. A text without words is linked with nothing. Repeated rows share
    one answer. Rows without an id get no component and are kept. Ids are integers. ``tuning``
    sets the ``rows`` and ``bands`` of a signature and the ``block_bytes`` compared in one task.
    """
    texts, found = linked_texts(docs, words, percent, id_col=id_col, text_col=text_col, **tuning)
    component = F.coalesce("component", "doc_id")
    return texts.join(found, texts["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
