"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from linemill.llm import queries, secrets
from tests.llm.conftest import spec


def test_stages_keep_columns_and_take_effect(spark, tables, scratch):
    docs = queries.documents(spark, tables)
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        docs = seen[name] = spark.read.parquet(f"{scratch}/{name}")
    assert all(seen[name].columns == columns for name in list(seen)[:-1])
    sizes = [df.count() for df in list(seen.values())[:-1]]
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert secrets.scan(seen["secrets"], spec(queries.BYTE_LEVEL)).filter("known <> ''").isEmpty()
    assert seen["packing"].select("doc_id").distinct().count() == sizes[3]


def test_odd_and_empty_documents(spark, odd_docs, no_docs):
    for rows in (odd_docs, no_docs):
        docs = rows.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "ids AS source", "CAST(0 AS bigint) AS n_chars")
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
        docs.collect()
