"""Distinct counts per group: a HyperLogLog sketch, with small groups recounted exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups whose estimate falls below this are recounted exactly: a sketch's collisions cost
# whole units there, which is a large relative error, while the exact count is cheap.
EXACT_BELOW = 200
# log2 of the sketch's register count: 2**14 registers give about 0.8% standard error.
LG_REGISTERS = 14


def approx_distinct(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str,
    lg_registers: int = LG_REGISTERS,
    exact_below: int = EXACT_BELOW,
    where: Column | None = None,
) -> DataFrame:
    """``(*group_cols, out_col)``: estimated distinct ``value_col`` per group.

    The sketch (Apache DataSketches HLL, kept as a compact binary buffer rather than one
    aggregation field per register) is a partial aggregate, so each task ships one bounded
    sketch per group however hot the group is. Groups estimated under ``exact_below`` are recounted exactly
    from only their own rows (a semi-join with the small groups, then a distinct count);
    when no group is that small the input is not read a second time. The estimates (one row
    per group) are cached for the check and the result. With ``where``, only rows meeting it
    count, folded into the aggregate so an expensive parse feeding it runs once per row.
    """
    groups = list(group_cols)
    if where is not None:
        # rows failing ``where`` feed NULL to the sketch, which ignores it; groups without any
        # qualifying row are dropped after the aggregate
        value = F.when(where, F.col(value_col))
        approx = (
            df.groupBy(*groups)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_registers)).alias(out_col), F.count_if(where).alias("_rows"))
            .filter(F.col("_rows") > 0)
            .drop("_rows")
            .persist()
        )
        df = df.filter(where)
    else:
        sketch = F.hll_sketch_agg(F.col(value_col), lg_registers)
        approx = df.groupBy(*groups).agg(F.hll_sketch_estimate(sketch).alias(out_col)).persist()
    small = approx.filter(F.col(out_col) < exact_below).select(*groups)
    if approx.agg(F.count_if(F.col(out_col) < exact_below)).first()[0] == 0:
        return approx
    exact = (
        df.select(*groups, value_col)
        .join(small, groups, "left_semi")
        .distinct()
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias(out_col))
    )
    return approx.filter(F.col(out_col) >= exact_below).unionByName(exact)
