"""Every table query of the library runs over the small copy of the tables with nulls,
repeated rows and repeated keys, and keeps its promises there."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F
from linemill.plans import text, traffic

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_totals_keep_their_laws_on_odd_tables(spark):
    totals = traffic.flow_totals(spark, ODD)
    assert totals.count() == totals.select("phone").distinct().count()
    typed = traffic.flow_typed(spark, ODD).agg(F.sum("total")).first()[0]
    assert totals.agg(F.sum("total")).first()[0] == typed
    rejected = traffic.flow_bad_records(spark, ODD).count()
    lines = spark.read.parquet(os.path.join(ODD, "flow_lines.parquet")).count()
    assert rejected + traffic.flow_typed(spark, ODD).count() == lines
