"""Repartitioning and aggregation with bounded task sizes.

Spark splits input by compressed size and uses a fixed number of shuffle partitions. With nearly
unique grouping keys, each task's hash table then grows with the input. These helpers scale the
partition count with the row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from starmart.functions.columns import ColumnOrName

LEAST_TASK_ROWS = 2**15
MOST_TASK_ROWS = 2**20


def repartition_by_keys(
    df: DataFrame, row_count: int, *keys: ColumnOrName
) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for about ``row_count`` rows.

    Grouping by these keys, or a superset of them, then needs no further shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(row_count / MOST_TASK_ROWS),
        min(row_count // LEAST_TASK_ROWS + 1, parallelism),
    )
    return df.repartition(num_partitions, *keys)


def partial_aggregate(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute partial aggregates grouped by ``keys`` and ``within``, partitioned by ``keys``.

    Groups are salted with the input partition ID, so a hot key is spread across tasks until it is
    reduced to subtotals. The caller must merge the partial results.
    """
    salted = repartition_by_keys(
        df.withColumn("_origin", spark_partition_id()), row_count, *keys, "_origin"
    )
    aggregated = salted.groupBy(*keys, "_origin", *within).agg(*agg_exprs)
    return repartition_by_keys(aggregated.drop("_origin"), row_count, *keys)
