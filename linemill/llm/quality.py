"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule; a policy is a set of bits, so documents can be judged again under another version,
and a rule's effect can be counted, without reading a text a second time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"

# Rules in the order of their bits: name and condition of failure over the measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BIT = {name: 1 << place for place, name in enumerate(RULES)}

# Rules that each version of the policy applies.
POLICIES = {
    "base": BIT["few_words"] | BIT["repeated_phrases"],
    "1": sum(BIT.values()),
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_phrase_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more, first ones included.

    Windows are compared by 64-bit hash. Sorted with their places, equal windows are
    neighbours; each repeated window then adds the words that the one before it left out.
    """

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(
            placed,
            lambda p: F.filter(p, lambda x, k: (F.get(p, k + 1)["h"] == x["h"]) | (F.when(k > 0, F.get(p, k - 1)["h"]) == x["h"])),
        )
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
        def step(a: Column, i: Column) -> Column:
            return F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))

        return F.aggregate(places, start, step)["n"]

    none = F.lit(0).cast("bigint")
    return bind(bind(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed``, a bit for each failed rule.

    Measurements: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``.
    A missing or empty text measures zero everywhere and fails only the rule on few words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
    )
    measured = split.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_phrase_words(F.col("words")).alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(rule), F.lit(BIT[name])).otherwise(F.lit(0)) for name, rule in RULES.items()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the rules that ``policy`` applies."""
    return F.col("failed").bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """``rule, n_failed, n_only``: documents that each rule of ``policy`` rejects, and those that only it does.

    Documents are first counted by their failure bits, which leaves at most one row for each
    combination of rules.
    """
    mask = POLICIES[policy]
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.create_map(*[F.lit(x) for name, bit in BIT.items() if bit & mask for x in (name, bit)])).alias("rule", "bit")
    return (
        counts.select("bits", "n", rules)
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.expr("bits & bit") != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
