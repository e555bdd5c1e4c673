"""Language identification, judged on documents held out of training."""

from __future__ import annotations

import random

from linemill.llm import language, queries


def test_held_out_documents_are_recognised(spark, tables):
    docs = queries.documents(spark, tables).select("doc_id", "lang", "text")
    found = queries.languages(spark, tables).join(docs, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(found) > 40
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, tables, odd_docs, no_docs):
    model = language.train(queries.documents(spark, tables))
    rows = language.identify(odd_docs, model).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all((r.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert language.identify(odd_docs, model).count() == odd_docs.count()
    assert language.identify(no_docs, model).count() == 0
    assert language.keep_recognised(odd_docs, model, 0.0).columns == odd_docs.columns


def test_without_labels_no_language_is_known(spark, odd_docs):
    model = language.train(odd_docs.selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert {(r.lang, r.score) for r in language.identify(odd_docs, model).collect()} == {("und", 0.0)}


def test_copies_do_not_crowd_out_the_other_texts_of_a_language(spark):
    # made-up languages of different letters; nearly all texts of the first are copies of one
    rng = random.Random(3)

    def texts(letters: str, count: int) -> list[str]:
        return [" ".join(["".join(rng.choices(letters, k=4)) for _ in range(12)]) for _ in range(count)]

    first, second = texts("abcdefgh", 60), texts("mnopqrst", 60)
    rows = [(t, "first") for t in first + ["xyz zyx"] * 20000] + [(t, "second") for t in second]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert [model.predict(t)[0] for t in texts("abcdefgh", 20)] == ["first"] * 20
    assert [model.predict(t)[0] for t in texts("mnopqrst", 20)] == ["second"] * 20
