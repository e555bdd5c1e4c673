"""Passages that repeat across documents, found by MinHash over paragraphs.

A paragraph is a line; longer lines are cut further, at places that depend on the nearby words
of the line alone, so that a passage pasted into the middle of another text is cut there as it
was at home. Short lines are compared together with the words before them and with those behind
them, so that lists and verse are found line by line, whatever stands around them.

1. Every paragraph becomes a set of word shingles, and every band of its minima a row. One
   shuffle brings rows of the same band together. Nearly all are alone there and end here.
2. Equal paragraphs are linked with the first of them, which goes on alone.
3. The sets of paragraphs that share a band are read from the texts again and compared exactly.
4. Connected components gather all versions of one passage. The first stays, the others may be
   removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import shuffles_removed, stored, text_slices
from linemill.llm.components import components
from linemill.llm.near import confirmed, first_of_equal
from linemill.llm.shingles import MIX, band_keys, minima, mixed, sets_of_words, word_hashes, word_spans

# A line is cut before a word whose hash is the lowest among this many words on either side.
REACH = 6
# Shorter lines are common phrases by themselves; they repeat if as many words on one side do too.
MIN_WORDS = 7
WORDS = 5
# Minima in a band, and bands: of pairs with a similarity of exactly 0.8, 99% agree in a band.
ROWS, BANDS = 1, 3
# Paragraphs of one band that are compared in one task; more of them are compared block by block.
BLOCK = 4096
# Paragraphs of different bands that one task takes at a time.
BIN = 1 << 16
# Up to this many paragraphs of a band, all pairs are compared at once.
FEW = 32

PLACE = ["doc_id", "start", "end", "n_words"]
KEYED = ["key", "check", *PLACE, "low_doc_id", "low_start"]


def cut_places(hashes: np.ndarray, new_line: np.ndarray, counts: np.ndarray, reach: int = REACH) -> np.ndarray:
    """The words that begin a paragraph, in texts of ``counts`` words that follow each other.

    ``hashes`` are those of the words; ``new_line`` tells whether a line begins at each. No cut
    within a line leaves a part of ``reach`` words or fewer.
    """
    places, begins = np.arange(len(hashes)), new_line.copy()
    begins[(np.cumsum(counts) - counts)[counts > 0]] = True
    if len(hashes) > 2 * reach:
        firsts = np.flatnonzero(begins)
        sizes = np.diff(firsts, append=len(hashes))
        low, high = np.repeat(firsts, sizes), np.repeat(firsts + sizes, sizes)
        following = np.where(places + 1 < high, np.append(hashes[1:], np.uint64(0)), np.uint64(0))
        pairs = mixed(hashes + following * np.uint64(3))
        lowest = sliding_window_view(pairs, reach).min(axis=1)
        middle = slice(reach, len(hashes) - reach)
        inside = (places - reach > low) & (places + reach < high)
        # of equal hashes the first one counts
        begins[middle] |= inside[middle] & (pairs[middle] < lowest[: -reach - 1]) & (pairs[middle] <= lowest[reach + 1 :])
    return np.flatnonzero(begins)


def _spans(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Paragraphs of ``texts``: text, start, end, number of words, hashes of the words compared, and their number."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    # one blank stands before each text and one behind the last
    data, starts, ends, counts = word_spans(raw)
    hashes = word_hashes([t.lower() for t in raw])[0]
    lines = np.cumsum(data == 10)[starts]
    # a text of few words is one paragraph
    new_line = (np.diff(lines, prepend=lines[:1]) > 0) & (np.repeat(counts, counts) >= MIN_WORDS)
    first = cut_places(hashes, new_line, counts)
    sizes = np.diff(first, append=len(starts))
    owner = np.repeat(np.arange(len(raw)), counts)[first]
    text_end = np.cumsum(counts)[owner]
    short = np.where((sizes < MIN_WORDS) & (counts[owner] >= MIN_WORDS), MIN_WORDS, 0)
    before, behind = np.maximum(first - short, text_end - counts[owner]), np.minimum(first + sizes + short, text_end)
    # a short line stands twice: with the words before it, read backwards so that they are not
    # taken for a line and the words behind it, and with those behind it
    row = np.concatenate([np.arange(len(first)), np.flatnonzero(short)])
    since, until = np.concatenate([before, first[short > 0]]), np.concatenate([first + sizes, behind[short > 0]])
    enough = (until - since >= MIN_WORDS) | (short[row] == 0)
    row, since, until = row[enough], since[enough], until[enough]
    first, sizes, owner = first[row], sizes[row], owner[row]
    length = until - since
    step = np.where(since < first, -1, 1)
    origin = np.where(since < first, until - 1, since)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    compared = hashes[np.repeat(origin, length) + np.repeat(step, length) * within]
    begin = np.cumsum([1, *(len(t) + 1 for t in raw)])[owner]
    return owner, starts[first] - begin, ends[first + sizes - 1] - begin, sizes, compared, length


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of a paragraph; of equal paragraphs in a slice, the others have one row that names the first."""
    for docs in text_slices(batches):
        owner, start, end, n_words, hashes, length = _spans(docs.column("text").to_pylist())
        if not len(owner):
            continue
        values, sizes = sets_of_words(hashes, length, WORDS)
        starts = np.cumsum(sizes) - sizes
        # the minima and this sum identify a set
        check = np.add.reduceat(mixed(values * MIX), starts)
        # the last two bits of a key tell its band
        keys = band_keys(minima(values, starts, ROWS * BANDS), ROWS) & ~np.uint64(3) | np.arange(BANDS, dtype=np.uint64)
        doc_id = docs.column("doc_id").to_numpy()[owner]
        order = np.lexsort((start, doc_id))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        first, low = first_of_equal(rank, check)
        low = order[low]
        copy = np.flatnonzero(~first)
        own = mixed((doc_id[copy].view(np.uint64) * MIX + start[copy].astype(np.uint64)) * MIX) & ~np.uint64(3)
        row = np.concatenate([np.repeat(np.flatnonzero(first), BANDS), copy])
        lower = np.concatenate([np.zeros(first.sum() * BANDS, np.int64), low[copy]])
        none = np.arange(len(row)) < len(row) - len(copy)
        key = np.concatenate([keys[first].ravel(), own]).view(np.int64)
        numbers = [key, check.view(np.int64)[row], doc_id[row], start[row], end[row], n_words[row]]
        lows = [pa.array(doc_id[lower], mask=none), pa.array(start[lower], mask=none)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), *lows], KEYED)


def _wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the paragraphs that begin at the ``starts`` of each text."""
    for docs in text_slices(batches):
        owner, start, _, _, hashes, length = _spans(docs.column("text").to_pylist())
        wanted = docs.column("starts")
        places = np.repeat(np.arange(docs.num_rows), wanted.value_lengths().to_numpy()) << 40 | wanted.flatten().to_numpy()
        kept = np.isin(owner << 40 | start, places)
        values, sizes = sets_of_words(hashes[np.repeat(kept, length)], length[kept], WORDS)
        sets = pa.BinaryArray.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(np.cumsum([0, *(8 * sizes)]).astype(np.int32)), pa.py_buffer(values)]
        )
        yield pa.RecordBatch.from_arrays([docs.column("doc_id").take(pa.array(owner[kept])), pa.array(start[kept]), sets], ["doc_id", "start", "shingles"])


def linked_pairs(values: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets ``a`` and ``b`` of each pair are linked; the sets' ``values`` follow each other."""
    codes = np.unique(values, return_inverse=True)[1]
    width = len(values) + 1
    known = np.sort(np.repeat(np.arange(len(sizes)), sizes) * width + codes)
    starts, length = np.cumsum(sizes) - sizes, sizes[a]
    firsts = np.cumsum(length) - length
    sought = codes[np.repeat(starts[a] - firsts, length) + np.arange(length.sum())] + np.repeat(b, length) * width
    found = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought
    shared = np.add.reduceat(found, firsts, dtype=np.int64)
    return 100 * shared >= percent * (sizes[a] + sizes[b] - shared)


def _links(percent: int, group: pa.Table) -> pa.Table:
    """Links that connect all linked paragraphs of each band in ``group``."""
    group = group.sort_by("key").combine_chunks()
    place, sets = group.column("place").to_numpy(), group.column("shingles").to_pylist()
    values, sizes = np.frombuffer(b"".join(sets), np.uint64), np.array([len(s) // 8 for s in sets])
    first = np.flatnonzero(np.diff(group.column("key").to_numpy(), prepend=0, append=0) != 0)
    first = np.unique([0, *first[first < len(sets)]])
    count = np.diff(first, append=len(sets))
    # every paragraph of a small band meets those behind it
    behind = np.repeat(np.where(count <= FEW, first + count, 0), count) - np.arange(len(sets)) - 1
    behind = np.maximum(behind, 0)
    a = np.repeat(np.arange(len(sets)), behind)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(behind) - behind, behind)
    if len(a):
        linked = linked_pairs(values, sizes, a, b, percent)
        a, b = a[linked], b[linked]
    for low, many in zip(first[count > FEW].tolist(), count[count > FEW].tolist(), strict=True):
        pairs = np.array(confirmed([np.frombuffer(s, np.uint64) for s in sets[low : low + many]], percent), np.int64).reshape(-1, 2) + low
        a, b = np.concatenate([a, pairs[:, 0]]), np.concatenate([b, pairs[:, 1]])
    return pa.table({"a": place[a], "b": place[b]})


def _compared(docs: DataFrame, alike: DataFrame, percent: int, block: int) -> DataFrame:
    """``a, b``: links between the paragraphs ``key, doc_id, start`` that share a key; ``n_sets`` counts these."""
    starts = alike.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    sets = docs.join(starts, "doc_id").mapInArrow(_wanted_sets, "doc_id bigint, start bigint, shingles binary")
    blocks = F.ceil(F.col("n_sets") / block).cast("int")
    home = F.pmod(F.xxhash64("doc_id", "start"), blocks).cast("int")
    # any two blocks of a large band meet once
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(home, other), F.greatest(home, other)))
    bins = F.lit(alike.count() // BIN + 1)
    members = alike.join(sets, ["doc_id", "start"]).select(
        F.xxhash64("doc_id", "start").alias("place"), "key", "shingles", blocks.alias("blocks"), F.explode(meetings).alias("meeting")
    )
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("key"), bins)).otherwise(F.xxhash64("key", "meeting"))
    tasks = members.select("place", "key", "shingles", task.alias("task")).groupBy("task")
    return tasks.applyInArrow(lambda group: _links(percent, group), "a bigint, b bigint")


def repeated_passages(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK
) -> DataFrame:
    """One row per paragraph that repeats an earlier one.

    Returns ``doc_id, start, end, n_words`` of the paragraph and ``keep_doc_id, keep_start`` of
    the one that stays: the first of all that share ``percent`` per cent of their five-word
    shingles with each other, directly or through others. Places count bytes of UTF-8, the end
    exclusive. A line of fewer than seven words repeats another if they do so together with the
    seven words before or behind them; a text of fewer than seven words is compared whole.
    Missing texts, those without words and rows without an id have no part in it; repeated rows
    of one id count as one document. A text is held in memory whole by the task that cuts it.
    ``block`` is the number of different paragraphs of one band that a task compares at a time.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    # equal and similar paragraphs are both found in the order of this one shuffle
    keyed = named.mapInArrow(_keyed, ", ".join(f"{c} bigint" for c in KEYED)).repartition("key")
    equal, same_band = Window.partitionBy("key", "check"), Window.partitionBy("key")
    first = F.first(F.struct("doc_id", "start")).over(equal.orderBy("doc_id", "start"))
    ranked = keyed.withColumn("first", first).withColumn("alone", F.expr("first.doc_id = doc_id AND first.start = start"))
    counted = ranked.withColumn("n_sets", F.count_if(F.expr("alone AND low_doc_id IS NULL")).over(same_band))
    differs = F.expr("alone AND low_doc_id IS NULL")
    # one band is enough to link equal paragraphs
    kept = counted.withColumn("differs", differs).filter("IF(differs, n_sets > 1, key & 3 = 0)")
    lows = [F.coalesce("low_doc_id", "first.doc_id").alias("low_doc_id"), F.coalesce("low_start", "first.start").alias("low_start")]
    with shuffles_removed(docs.sparkSession):
        found = stored(kept.select("key", *PLACE, "n_sets", "differs", *lows))
    place, low = F.xxhash64("doc_id", "start"), F.xxhash64("low_doc_id", "low_start")
    copies = found.filter("NOT differs")
    alike = found.filter("differs").select("key", "doc_id", "start", "n_sets").distinct()
    with shuffles_removed(docs.sparkSession):
        links = stored(_compared(named, alike, percent, block))
    links = links.unionByName(copies.select(low.alias("a"), place.alias("b")))
    groups = components(links).select(F.col("node").alias("place"), F.col("component").alias("component_id"))
    # the first of equal paragraphs may have no row of its own
    lower = copies.select(F.col("low_doc_id").alias("doc_id"), F.col("low_start").alias("start"))
    known = found.select(*PLACE).unionByName(lower, allowMissingColumns=True)
    members = known.groupBy("doc_id", "start").agg(F.max("end").alias("end"), F.max("n_words").alias("n_words"))
    with shuffles_removed(docs.sparkSession):
        linked = stored(members.withColumn("place", place).join(groups, "place"))
    firsts = linked.groupBy("component_id").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return (
        linked.join(firsts, "component_id")
        .filter("first.doc_id != doc_id OR first.start != start")
        .select(*PLACE, F.col("first.doc_id").alias("keep_doc_id"), F.col("first.start").alias("keep_start"))
    )
