"""Data profiling: value frequencies, join key counts, column statistics and snapshot diffs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    equal_null,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

from starmart.functions.columns import quoted
from starmart.functions.text import trim
from starmart.operators.cleansing import normalize_text
from starmart.operators.frames import constant_frame, union_all


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``value``, including nulls."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Like ``distinct_values``, but only for values in at least ``min_share`` of the rows.

    A fixed-size frequent-items sketch finds candidates and a second pass counts only those,
    which avoids shuffling the full key set.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    cells = []
    for name, values in zip(columns, candidates):
        is_candidate = isnull(name) | col(name).isin(
            [v for v in values if v is not None]
        )
        cell = struct(
            lit(name).alias("column_name"), col(name).cast("string").alias("value")
        )
        cells.append(when(is_candidate, cell))
    counts = (
        df.select(inline(array(*cells)))
        .filter("column_name IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    return counts.filter(
        col("row_count") >= math.ceil(Fraction(str(min_share)) * df.count())
    )


def count_keys(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``key`` in single-column DataFrames, with one count column per named side.

    Null is treated as a regular key. Use this to analyze a join without running it.
    """
    keys = union_all(
        df.toDF("key").withColumn("side", lit(side))
        for side, df in enumerate(sides.values())
    )
    counts = [
        expr(f"count_if(side = {side})").alias(name) for side, name in enumerate(sides)
    ]
    return keys.groupBy("key").agg(*counts)


def join_fanout(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row of fan-out metrics for a null-safe left join of two key columns."""
    counts = count_keys({"on_left": left_keys, "on_right": right_keys}).filter(
        "on_left > 0"
    )
    metrics = {
        "left_rows": "sum(on_left)",
        "unmatched_rows": "sum(on_left) FILTER (WHERE on_right = 0)",
        "multiplied_rows": "sum(on_left) FILTER (WHERE on_right > 1)",
        "null_matched_rows": "sum(on_left) FILTER (WHERE key IS NULL AND on_right > 0)",
        "max_matches": "max(on_right)",
        "output_rows": "sum(on_left * greatest(on_right, 1))",
    }
    return counts.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in metrics.items())
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct, blank and padded counts for every column.

    All tables are unpivoted into a single aggregation by value, so string statistics are
    computed only once per distinct value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for field in df.schema:
            stack_args.append(f"{len(column_metadata)}, {_encode_cell_sql(field)}")
            is_text = isinstance(field.dataType, StringType)
            column_metadata.append(
                (len(column_metadata), table_name, field.name, is_text)
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, text, number)"
            )
        )
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("slot", "text", "number")
        .agg(count("*").alias("n"))
    )
    statistics = (
        value_counts.withColumn("trimmed", trim("text"))
        .groupBy("slot")
        .agg(
            expr("sum(n) AS cells"),
            expr("sum(n) FILTER (WHERE text IS NULL AND number IS NULL) AS absent"),
            expr("count_if(text IS NOT NULL OR number IS NOT NULL) AS different"),
            expr("sum(n) FILTER (WHERE trimmed = '') AS blank"),
            expr("sum(n) FILTER (WHERE trimmed NOT IN ('', text)) AS padded"),
            expr("max(length(text)) AS longest"),
        )
    )
    metadata_df = constant_frame(
        value_counts.sparkSession,
        column_metadata,
        "slot int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(statistics, "slot", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(cells, 0) AS row_count",
        "coalesce(absent, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "if(is_text, coalesce(blank, 0), NULL) AS blank_count",
        "if(is_text, coalesce(padded, 0), NULL) AS padded_count",
        "if(is_text, longest, NULL) AS max_length",
    )


def _encode_cell_sql(field: StructField) -> str:
    """Build SQL that uniquely encodes a value as a (text, number) pair, with one of them null."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        number_sql = name
    elif isinstance(data_type, DateType):
        number_sql = f"unix_date({name})"
    elif isinstance(data_type, DecimalType) and data_type.precision <= 18:
        number_sql = f"{name} * {10**data_type.scale}"
    else:
        return f"string({name}), bigint(NULL)"
    return f"string(NULL), bigint({number_sql})"


def missing_shares(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``share`` of null or blank values per column, which is null for an empty table."""

    def compute_null_rates(table_name: str, df: DataFrame) -> DataFrame:
        null_rates = [avg(isnull(name).cast("int")).alias(name) for name in df.columns]
        rates_df = (
            normalize_text(df)
            .agg(*null_rates)
            .withColumn("table_name", lit(table_name))
        )
        return rates_df.unpivot("table_name", df.columns, "column_name", "share")

    return union_all(compute_null_rates(*table) for table in tables.items())


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' keys, listing the columns for changed keys."""
    value_cols = [name for name in new.columns if name != key]
    joined = old.select(key, struct(*value_cols).alias("old")).join(
        new.select(key, struct(*value_cols).alias("new")), key, "full"
    )
    changed_cols = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name) for name in value_cols
    ]
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        key,
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
