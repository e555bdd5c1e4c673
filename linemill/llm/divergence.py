"""How the sources of each language differ in their words.

Tasks count the terms of each source in the texts they read, and Spark adds the counts up. What
follows works on cells: terms of a source with the same count there and in the whole language
have the same share and the same score, so a score is computed once per cell. To rank a source's
terms, cells are ordered by score and their sizes added up; only the cells that reach into the
first ranks are expanded to terms.

A share is ``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``. Two shares p and q differ by
``floor((p - q)^2 / (p + q))``. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import stored, text_slices

# A term is a run of letters A-Z, in either case, and characters beyond ASCII. All other bytes
# become spaces.
TERM_BYTES = bytes(b if b >= 0x80 or bytes([b]).isalpha() else 0x20 for b in range(256)).lower()
MIN_DOCS = 10
TOP = 10
# Distinct terms that a task holds before it hands on their counts, and bytes of a text split at a time.
HELD_TERMS = 1 << 19
PIECE = 4 << 20


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, of any length, in lists of bounded size."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` for the terms of each group; a row without term for the group itself."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for group, found in counts.items():
            terms, size = pa.array([None, *found], pa.binary()).cast(pa.string()), len(found) + 1
            numbers = [pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(docs[group].get, found)], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(pa.repeat(g, size) for g in group), terms, *numbers], ["lang", "source", "term", "n", "docs"])

    for part in text_slices(batches):
        columns = [part.column(c).to_pylist() for c in ("lang", "source")]
        for lang, source, text in zip(*columns, part.column("text").cast(pa.binary()).to_pylist(), strict=True):
            group, seen = (lang, source), set()
            for terms in _pieces(text):
                counts[group].update(terms)
                seen.update(terms)
            counts[group].update(())
            docs[group].update(seen)
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from rows()
            counts.clear()
            docs.clear()
    yield from rows()


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, source, term, n, lang_n, leads`` for terms in ``min_docs`` documents of a language or more.

    ``leads`` marks one row of each term of a language. Each group also has a row without term.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = named.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    # one shuffle serves the counts by source and those of the whole language
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    whole = by_source.select(
        *("lang", "source", "term", "n"),
        F.sum("n").over(term).alias("lang_n"),
        F.sum("docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).alias("leads"),
    )
    return stored(whole.filter(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)).drop("lang_docs"))


def share(count: str, group: str = "") -> Column:
    """The share of the column ``count`` in the total of ``group``; null where its language has no terms."""
    return F.expr(f"1 + (1000000000 * CAST({count} + 2 AS DECIMAL(20, 0))) div nullif({group}total + 2 * {group}terms, 0)")


def difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _typical_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value, rank``: the terms with a larger share in a source than in its language."""
    cells = counts.filter("n > 0").groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("size"))
    shares = cells.join(groups, ["lang", "source"]).withColumn("p", share("n"))
    shares = shares.withColumn("total", F.col("lang_total")).withColumn("q", share("lang_n"))
    scored = shares.filter("p > q").select("lang", "source", "n", "lang_n", "size", difference("p", "q").alias("value"))
    # equal values share their ranks; each value has one term at least
    levels = scored.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    levels = levels.withColumn("level", F.row_number().over(falling)).filter(F.col("level") <= top)
    above = F.coalesce(F.sum("size").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = levels.withColumn("above", above).filter(F.col("above") < top).select("lang", "source", "value", "above")
    places = scored.join(reached, ["lang", "source", "value"]).drop("size")
    terms = counts.join(places, ["lang", "source", "n", "lang_n"])
    alike = Window.partitionBy("lang", "source", "value").orderBy("term")
    ranked = terms.withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= top)
    rank = (F.col("above") + F.col("place")).cast("int")
    return ranked.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).filter(F.col("rank") <= top)


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank``: the difference of each two sources of a language over all its terms.

    Most terms are missing in one or both sources of a pair. Those count as if missing in both at
    first; what a term adds where it occurs comes from the cells of one source, and only terms
    found in both are looked at one by one.
    """
    none = groups.withColumn("n", F.lit(0)).withColumn("none", share("n")).select("lang", "source", "terms", "total", "none")

    def pair(df: DataFrame, value: str | Column) -> DataFrame:
        value = F.expr(value) if isinstance(value, str) else value
        ends = [F.least("a.source", "b.source").alias("low"), F.greatest("a.source", "b.source").alias("high")]
        return df.select(F.col("a.lang").alias("lang"), *ends, value.alias("value"))

    same_lang = F.expr("a.lang = b.lang AND a.source < b.source")
    base = none.alias("a").join(none.alias("b"), same_lang)
    parts = pair(base, F.col("a.terms") * difference("a.none", "b.none"))

    cells = counts.filter("n > 0").groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("size"))
    cells = cells.join(none, ["lang", "source"]).withColumn("p", share("n"))
    one = cells.alias("a").join(none.alias("b"), F.expr("a.lang = b.lang AND a.source != b.source"))
    parts = parts.unionByName(pair(one, F.col("a.size") * (difference("a.p", "b.none") - difference("a.none", "b.none"))))

    rated = counts.filter("n > 0").join(cells.select("lang", "source", "n", "p", "none"), ["lang", "source", "n"])
    rated = rated.select("lang", "source", "term", "p", "none")
    both = rated.alias("a").join(rated.alias("b"), F.expr("a.lang = b.lang AND a.term = b.term AND a.source < b.source"))
    apart = difference("a.p", "b.none") + difference("a.none", "b.p") - difference("a.none", "b.none")
    parts = parts.unionByName(pair(both, difference("a.p", "b.p") - apart))

    sums = parts.groupBy("lang", "low", "high").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    ways = F.explode(F.array(*(F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("low", "high"), ("high", "low")))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return sums.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value").withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """``lang, source, part, item, value, rank``: how the sources of each language differ.

    Part ``pair`` ranks the other sources of the language by the difference in their shares of
    all terms; part ``term`` gives the ``top`` terms with a larger share in the source than in
    the language. Only terms in at least ``min_docs`` documents of a language count. Ranks fall
    with the value and then rise with the item in UTF-8 order.

    A missing text, language or source is an empty one. A source without terms still has its
    pairs. Repeated rows count as often as they occur. An empty table gives no rows. Long texts
    are counted piece by piece.
    """
    found = term_counts(docs, min_docs)
    counts = found.filter("term IS NOT NULL")
    groups = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("led"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("led").alias("terms"))
    groups = stored(groups.drop("led").join(langs, "lang"))
    parts = {"pair": _source_pairs(counts, groups), "term": _typical_terms(counts, groups, top)}
    pairs, terms = (df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts.items())
    return pairs.unionByName(terms)
