"""Repeated passages, planted in the middle of other texts."""

from __future__ import annotations

import random

import pytest

from linemill.llm import passages


def prose(rng: random.Random, words: int) -> str:
    return " ".join(["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)])


def test_a_passage_pasted_into_other_texts_is_found(spark):
    rng = random.Random(1)
    passage = prose(rng, 90)
    texts = [prose(rng, 70) + " " + passage + " " + prose(rng, 50) if i % 3 == 0 else prose(rng, 150) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(range(3, 30, 3))
    assert {r.keep_doc_id for r in rows} == {0}
    known = set(passage.split())
    for r in rows:
        # a paragraph at the passage's edge may take in a word or two of the text around it
        words = texts[r.doc_id][r.start : r.end].split()
        assert len(words) == r.n_words and 10 * len(known & set(words)) >= 8 * len(words)
    assert all(sum(r.n_words for r in rows if r.doc_id == i) >= 40 for i in range(3, 30, 3))


@pytest.mark.parametrize("length", [5, 6, 12])
def test_a_passage_of_short_lines_is_found_whole(spark, length):
    rng = random.Random(length)

    def lines(words: int, size: int) -> str:
        return "".join([prose(rng, min(size, words - at)) + "\n" for at in range(0, words, size)])

    passage = lines(50, length)
    texts = [lines(40, 3 + i % 11) + passage + lines(40, 2 + i % 13) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {r.keep_doc_id for r in rows} == {0}
    for i, text in enumerate(texts[1:], 1):
        found = [text[r.start : r.end] for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i]
        assert " ".join(found).split() == passage.split()


def test_a_changed_line_is_found_and_odd_rows_are_harmless(spark, odd_docs, no_docs):
    line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, line * 2), (2, "other\n" + line * 2 + " more"), (3, None), (3, ""), (None, line), (4, "short line")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.doc_id, r.keep_doc_id) for r in passages.repeated_passages(docs).collect()} == {(2, 1)}
    passages.repeated_passages(odd_docs).collect()
    assert passages.repeated_passages(no_docs).count() == 0


def test_short_texts_are_compared_whole(spark):
    rows = [(1, "six words of one short text"), (2, "Six words\nof one short text"), (3, "six words of another short text"), (4, "two words"), (5, "two words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.doc_id, r.keep_doc_id) for r in passages.repeated_passages(docs).collect()} == {(2, 1), (5, 4)}


@pytest.mark.parametrize("block", [passages.BLOCK, 7])
def test_agrees_with_all_pairs(spark, block):
    rng = random.Random(5)
    stem = prose(rng, 13).split()
    lines = []
    for _ in range(120):
        # versions of one line with another word, or none, at either end
        words = list(stem)
        words[rng.choice([0, -1])] = prose(rng, rng.choice([0, 1, 1, 1]))
        lines.append(" ".join(words).strip())
    lines += [prose(rng, 12) for _ in range(60)] + lines[:20]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, lines)]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.keep_doc_id for r in passages.repeated_passages(docs, block=block).collect() if r.start == 0}
    wanted = {i: g for i, g in enumerate(group) if g != i}
    assert len(wanted) > 50
    assert sum(found.get(i) == g for i, g in wanted.items()) >= 0.9 * len(wanted)
    assert set(found) <= set(wanted)
