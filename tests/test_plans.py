"""Plan shapes: pushdown and pruning reach the scan, aggregates are partial, lookups broadcast,
reports use bounded top-k, and the core work never evaluates Python rows."""

from __future__ import annotations

import pytest

from linemill.plans import  text, traffic
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_totals_prune_columns_and_aggregate_partially(spark):
    df = traffic.flow_totals(spark, data_root())
    plan = _plan(df)
    assert "partial_sum" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_top_reports_are_bounded(spark):
    for df in (traffic.flow_top10_with_ties(spark, data_root()), text.top_words(spark, data_root())):
        assert "TakeOrderedAndProject" in _plan(df)


def test_top_per_bucket_limits_before_shuffle(spark):
    assert "WindowGroupLimit" in _plan(traffic.flow_top_phones_per_prefix(spark, data_root()))


def test_bucket_ranking_uses_range_slices(spark):
    plan = _plan(traffic.flow_sorted_by_prefix(spark, data_root()))
    assert "rangepartitioning" in plan.lower()
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "query",
    [traffic.flow_totals, traffic.flow_sorted_by_prefix, text.word_count, text.inverted_index],
)
def test_no_python_rows_in_core_queries(spark, query):
    plan = _plan(query(spark, data_root()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark):
    lines = spark.read.parquet(data_root() + "/web_log_lines.parquet")
    from linemill.operators.weblog import without_needle

    plan = _plan(without_needle(lines.filter("file_name = 'access-web000-20260301.log'")))
    assert "EqualTo(file_name,access-web000-20260301.log)" in plan
    assert "Not(String" in plan
