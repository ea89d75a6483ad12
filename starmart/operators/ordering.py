"""Distributed sorting and row numbering that avoid a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName, nulls_last_key
from starmart.functions.numbers import sum_preceding, sum_or_zero
from starmart.operators.cleansing import override_by_key
from starmart.operators.joins import Lookup, join_on, prepare_lookup, with_key_usage
from starmart.operators.tasks import LEAST_TASK_ROWS, MOST_TASK_ROWS
from starmart.runtime.scratch import materialize

ROWS_PER_REPLICATED_ENTRY = 4
MAX_BANDS = 64
SLICES_PER_TASK = 4
KEY_ROWS_PER_SLICE = 2**12

_BLOCK = "_block"


def _sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort a DataFrame globally. Columns given by name sort ascending with nulls last.

    Ties are broken by input partition ID, so heavily duplicated rows still spread across tasks.
    """
    keys = _sort_keys(order_by)
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*keys)


def preview(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows (ascending, nulls last) with a 1-based ``position``."""
    top_rows = df.orderBy(*_sort_keys(order_by)).limit(limit)
    entry = struct(
        nulls_last_key(*order_by).alias("rank"), struct(*df.columns).alias("row")
    )
    collected = top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
    return collected.select(posexplode("entries")).selectExpr(
        "pos + 1 AS position", "col.row.*"
    )


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName] = (), first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by`` if given.

    The input is materialized once, one file per partition. Each row number is the row's index in
    its file plus the row count of all preceding files, so it is stable across reads.
    """
    indexed = _with_offsets(sort_rows(df, order_by) if order_by else df, lit(0))
    return indexed.select((col("_place") + first).alias(name), *df.columns)


def number_by_group(
    df: DataFrame,
    name: str,
    group: Column,
    deal_by: Sequence[str],
    first: int = 1,
    joined_to: Lookup | None = None,
    count_from: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers and cluster by ``group``, without materializing the input.

    Groups are hash-partitioned into slices on ``deal_by``. One pass over a narrow projection counts
    each slice to determine its starting offset and task. Both depend only on column values, not on
    the input partitioning. Order within a slice is nondeterministic, so write the result once and
    read it back.

    With ``joined_to``, number the inner join with that lookup on their single common column.
    ``deal_by`` must then include the join key and determine the group. If the lookup is too large
    to broadcast, its entries are replicated to the tasks that need them, so the input is still
    shuffled only once. Several groups then share slices to limit replication.

    If ``df`` is expensive to compute, pass ``count_from`` to count instead. It must match ``df``
    row for row on ``deal_by`` and the group.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = zeroifnull(group).cast("long")
    count_from = df if count_from is None else count_from
    if joined_to:
        (join_key,) = set(df.columns) & set(joined_to.unhinted.columns)

    def join_lookup(input_df: DataFrame) -> DataFrame:
        return input_df.join(joined_to.rows, join_key) if joined_to else input_df

    joined = join_lookup(df)
    if joined_to and not joined_to.is_small:
        # Each task holds parts of several groups, so more tasks than cores would only fragment them.
        num_partitions = spark.sparkContext.defaultParallelism
        slices = _slice_by_key(
            df, count_from, group, deal_by, num_partitions, joined_to, join_key
        )
    else:
        slice_id = group * num_partitions + pmod(F.hash(*deal_by), num_partitions)
        counts = join_lookup(count_from).groupBy(slice_id.alias("_slice")).count()
        slices = _Slices(joined.withColumn("_slice", slice_id), counts)

    size_metrics = Observation()
    counts_with_offsets = slices.counts.withColumn(
        "_before", sum_preceding("count", Window.orderBy("_slice"))
    )
    offsets = prepare_lookup(
        counts_with_offsets.observe(size_metrics, F.sum("count"), F.max("count")).drop(
            "count"
        )
    )
    row_count, max_slice_rows = (size or 0 for size in size_metrics.get.values())
    target_rows = max(ceil(row_count / num_partitions), LEAST_TASK_ROWS)
    rows_per_task = min(target_rows, MOST_TASK_ROWS)
    if max_slice_rows > 2 * (target_rows if slices.entries is None else rows_per_task):
        # Hashing cannot split skew from identical rows, so fall back to materialized row indexes.
        return number_rows(joined, name, first=first)
    if slices.entries is not None:
        # Safe to broadcast: slices per task are bounded regardless of the number of groups.
        offsets = replace(offsets, is_small=True)

    def repartition_by_task(input_df: DataFrame) -> DataFrame:
        with_offset = join_on(input_df, offsets, "_slice", "_slice", "inner").drop(
            "_slice"
        )
        with_task_id = with_offset.withColumn(
            "_task", expr(f"int(_before DIV {rows_per_task})")
        )
        return with_task_id.repartitionById(row_count // rows_per_task + 1, "_task")

    partitioned = repartition_by_task(slices.rows)
    if slices.entries is not None:
        partitioned = _join_copartitioned(
            partitioned, repartition_by_task(slices.entries), ["_before", join_key]
        )
    row_number = F.row_number().over(
        Window.partitionBy("_before", "_task").orderBy(*deal_by)
    )
    return partitioned.select(
        (col("_before") + row_number + (first - 1)).alias(name), *joined.columns
    )


@dataclass(frozen=True)
class _Slices:
    """Rows tagged with ``_slice``, the output ``count`` per slice, and lookup entries to join."""

    rows: DataFrame
    counts: DataFrame
    entries: DataFrame | None = None


def _slice_by_key(
    df: DataFrame,
    count_from: DataFrame,
    group: Column,
    deal_by: Sequence[str],
    min_tasks: int,
    lookup: Lookup,
    key: str,
) -> _Slices:
    """Co-locate rows and their ``lookup`` entries in slices, for at least ``min_tasks`` tasks.

    Groups are bucketed into bands, and each band is hash-partitioned by join key. An entry is thus
    replicated once per band regardless of how many rows match it, and the band count is capped to
    keep the replicated entries well below the row count. Hot keys are salted across several slices
    using ``deal_by``.
    """
    df, count_from = (input_df.filter(isnotnull(key)) for input_df in (df, count_from))
    key_usage = with_key_usage(lookup, count_from, key, key).uses
    entries = key_usage.filter("_matches > 0")
    entry_count, row_count = entries.agg(count("*"), sum_or_zero("_uses")).first()
    num_bands = (
        min(row_count // max(ROWS_PER_REPLICATED_ENTRY * entry_count, 1), MAX_BANDS)
        or 1
    )
    slices_per_band = SLICES_PER_TASK * max(min_tasks, ceil(row_count / MOST_TASK_ROWS))
    rows_per_salt = max(
        KEY_ROWS_PER_SLICE, row_count // (SLICES_PER_TASK * slices_per_band)
    )
    num_salts = least(F.ceil(col("_uses") / rows_per_salt), lit(slices_per_band))
    hot_keys = (
        entries.filter(num_salts > 1).select(key, num_salts.alias("_spread")).distinct()
    )

    def get_slice_id(band: Column, salt: Column) -> Column:
        return band * slices_per_band + pmod(F.hash(key) + salt, slices_per_band)

    def assign_slices(input_df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are only a few hot keys per task, regardless of lookup size.
        salt = pmod(xxhash64(*deal_by), coalesce("_spread", lit(1)))
        with_num_salts = input_df.join(broadcast(hot_keys), key, "left")
        return with_num_salts.withColumn(
            "_slice", get_slice_id(pmod(group, num_bands), salt)
        ).drop("_spread")

    # Nearly every row matches exactly one entry, so only the exceptions need their counts joined in.
    match_overrides = (
        key_usage.filter("_matches != 1").select(key, "_matches").distinct()
    )
    weighted = count_from.select(*deal_by, lit(1).cast("long").alias("_matches"))
    weighted = override_by_key(weighted, key, "_matches", match_overrides).filter(
        "_matches > 0"
    )
    counts = (
        assign_slices(weighted).groupBy("_slice").agg(F.sum("_matches").alias("count"))
    )
    replicated_entries = (
        entries.withColumn(
            "_band", explode(sequence(lit(0).cast("long"), lit(num_bands - 1)))
        )
        .withColumn("_step", explode(sequence(lit(0), num_salts - 1)))
        .select(
            *lookup.unhinted.columns,
            get_slice_id(col("_band"), col("_step")).alias("_slice"),
        )
    )
    return _Slices(assign_slices(df), counts, replicated_entries)


def _join_copartitioned(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe inner join of DataFrames already partitioned by ``_task``."""
    aliases = {name: f"_their_{name}" for name in ("_task", *on)}
    conditions = [
        col("_task") == col(aliases["_task"]),
        *(equal_null(c, aliases[c]) for c in on),
    ]
    build_side = lookup_df.withColumnsRenamed(aliases).hint("shuffle_hash")
    return df.join(build_side, conditions).drop(*aliases.values())


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    position_col: str,
    name: str,
) -> DataFrame:
    """Add a 1-based ``position_col`` and the cumulative sum of ``value_col`` as ``name``."""
    indexed = _with_offsets(sort_rows(df, order_by), col(value_col))
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed.select(
        *df.columns,
        (col("_place") + 1).alias(position_col),
        (col("_carry") + zeroifnull(F.sum(value_col).over(running_window))).alias(name),
    )


def _with_offsets(df: DataFrame, value: Column) -> DataFrame:
    """Materialize ``df`` and add global offsets.

    ``_place`` is the 0-based row index, and ``_carry`` sums ``value`` over all preceding partitions.
    """
    materialized = materialize(df.withColumn(_BLOCK, spark_partition_id()))
    block_totals = materialized.groupBy(_BLOCK).agg(
        count("*").alias("rows"), sum_or_zero(value).alias("total")
    )
    row_offset, sum_offset = (
        sum_preceding(name, Window.orderBy(_BLOCK)) for name in ("rows", "total")
    )
    offsets = prepare_lookup(
        block_totals.select(
            _BLOCK, row_offset.alias("_first"), sum_offset.alias("_carry")
        )
    )
    indexed = materialized.select("*", "_metadata.row_index").join(offsets.rows, _BLOCK)
    return indexed.withColumn("_place", expr("_first + row_index"))
