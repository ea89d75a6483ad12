"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, struct, when

from starmart.runtime.scratch import materialize


def quantile_from_histogram(
    value_col: str, cumulative_col: str, total_col: str, percentile: int
) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative count reaches ``percentile``."""
    return F.min(
        when(col(cumulative_col) * 100 >= col(total_col) * percentile, col(value_col))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, one column per entry in ``percentiles``.

    Spark's ``percentile`` collects a group's distinct values in one task. This instead computes
    cumulative counts within buckets of ``bucket_width`` and combines only each group's bucket totals.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
        .select(
            struct(*keys).alias("_group"),
            floor(col(value_col).cast("double") / bucket_width).alias("_band"),
            value_col,
            "_n",
        )
    ).filter(isnotnull(value_col))
    group_window = Window.partitionBy("_group")
    bucket_offsets = (
        histogram.groupBy("_group", "_band")
        .agg(F.sum("_n").alias("_n"))
        .select(
            "_group",
            "_band",
            (F.sum("_n").over(group_window.orderBy("_band")) - col("_n")).alias(
                "_below"
            ),
            F.sum("_n").over(group_window).alias("_size"),
        )
    )
    bucket_running_count = F.sum("_n").over(
        Window.partitionBy("_group", "_band").orderBy(value_col)
    )
    cumulative = histogram.join(bucket_offsets, ["_group", "_band"]).withColumn(
        "_reached", col("_below") + bucket_running_count
    )
    quantiles = [
        quantile_from_histogram(value_col, "_reached", "_size", percentile).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy("_group").agg(*quantiles).select("_group.*", *percentiles)
