"""Hierarchical rollups with exact distinct counts at every level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    lag,
    lit,
    row_number,
    when,
)

from starmart.functions.numbers import sum_or_zero
from starmart.operators.tasks import partial_aggregate


def rollup_with_distinct(
    df: DataFrame,
    levels: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
    row_count: int | None = None,
) -> DataFrame:
    """Roll up ``levels``, from the grand total at ``depth`` 0 down to the leaves.

    ``sums`` maps output names to expressions to sum, and ``distinct`` maps them to columns whose
    distinct non-null values are counted. Pass an estimated ``row_count`` to size the tasks without
    counting the input.

    A standard rollup expands each row once per depth and distinct count. This instead sorts each
    value's leaf groups and finds how many leading levels each shares with the previous one. Below
    that depth the value is a first occurrence in its group, so distinct counts reduce to sums.
    """
    distinct_cols = list(distinct.values())
    # Expand each row once per distinct-count column. Only the first copy contributes to the sums.
    copy_index = col("_copy")
    expanded = df.withColumn(
        "_copy", explode(lit(list(range(len(distinct_cols)))))
    ).select(
        *levels,
        *(
            when(copy_index == i, col(name)).alias(name)
            for i, name in enumerate(distinct_cols)
        ),
        *(when(copy_index == 0, value).alias(name) for name, value in sums.items()),
    )
    expanded_count = len(distinct_cols) * (
        df.count() if row_count is None else row_count
    )
    leaves = partial_aggregate(
        expanded,
        expanded_count,
        distinct_cols,
        [F.sum(name).alias(name) for name in sums],
        levels,
    )

    value_window = Window.partitionBy(*distinct_cols).orderBy(*levels)
    shared_depth = when(row_number().over(value_window) == 1, -1)
    for depth, level in enumerate(levels):
        shared_depth = shared_depth.when(
            ~equal_null(level, lag(level).over(value_window)), depth
        )
    partial_totals = (
        leaves.withColumn("_shared", shared_depth.otherwise(len(levels)))
        .groupBy(*levels, "_shared")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(count(column).alias(name) for name, column in distinct.items()),
        )
    )

    depth = col("depth")
    totals_by_depth = partial_totals.withColumn(
        "depth", explode(lit(list(range(len(levels) + 1))))
    )
    group_cols = [
        when(depth > i, col(name)).alias(name) for i, name in enumerate(levels)
    ]
    return totals_by_depth.groupBy(depth, *group_cols).agg(
        *(sum_or_zero(name).alias(name) for name in sums),
        *(
            sum_or_zero(when(depth > col("_shared"), col(name))).alias(name)
            for name in distinct
        ),
    )
