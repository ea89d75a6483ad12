"""Data cleansing: projection, filtering, deduplication and imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    negative,
    struct,
    unix_date,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column, quoted
from starmart.functions.text import blank_to_null
from starmart.operators.frames import text_columns
from starmart.operators.joins import join_on, prepare_lookup, split_by_keys
from starmart.runtime.scratch import materialize


def project(
    df: DataFrame, columns: Mapping[str, ColumnOrName] | Sequence[str]
) -> DataFrame:
    """Select the listed columns in order, or select and rename by a ``{alias: source}`` mapping."""
    if not isinstance(columns, Mapping):
        return df.select(*columns)
    return df.select(*columns.values()).toDF(*columns)


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_incomplete(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any required column. All columns are required by default.

    Unlike ``dropna``, this filter is pushed down to the scan and converts outer joins to inner.
    """
    return df.filter(is_complete(required or df.columns))


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim every string column and convert the resulting empty strings to null."""
    return df.withColumns({name: blank_to_null(name) for name in text_columns(df)})


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the latest by ``date_col``, then the smallest by ``tiebreakers``.

    ``tiebreakers`` defaults to all other columns, so the result never depends on row order. Partial
    aggregation means each task shuffles at most one row per key.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    tiebreakers = (
        [name for name in non_key_cols if name != date_col]
        if tiebreakers is None
        else tiebreakers
    )
    # One struct serves as both sort key and payload, so no value is shuffled twice.
    fields = [
        isnull(date_col).alias("_undated"),
        negative(unix_date(date_col)).alias("_age"),
    ]
    for name in dict.fromkeys((*tiebreakers, *non_key_cols)):
        fields += [isnull(quoted(name)).alias(f"_no_{name}"), col(quoted(name))]
    latest_df = df.groupBy(*keys).agg(F.min(struct(*fields)).alias("_latest"))
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def override_by_key(
    df: DataFrame, key: str, column: str, overrides: DataFrame
) -> DataFrame:
    """Overwrite ``column`` by key from ``overrides``, a (key, value) DataFrame with unique keys.

    If the overrides are too large to broadcast, only rows that may match them are shuffled.
    """
    renamed_df = overrides.toDF(key, "_override")
    lookup = prepare_lookup(
        renamed_df.withColumn(key, col(key).cast(df.schema[key].dataType))
    )

    def apply_overrides(target_df: DataFrame) -> DataFrame:
        joined_df = join_on(target_df, lookup, key, key)
        return joined_df.withColumn(column, coalesce("_override", column)).select(
            *df.columns
        )

    if lookup.is_small:
        return apply_overrides(df)
    candidates, unmatched_df = split_by_keys(df, lookup, [key])
    return unmatched_df.unionByName(materialize(apply_overrides(candidates)))


def fill_from_group(
    df: DataFrame,
    key: str,
    column: str,
    is_sound: Column,
    fallback: ColumnOrName | None = None,
) -> DataFrame:
    """Replace each invalid value with the minimum valid value among rows with the same key.

    A group with no valid value uses its minimum ``fallback``, or null if there is none. Each row
    with a null key is its own group. ``is_sound`` is the validity predicate and must never be null.

    A window would shuffle and sort the whole table, with each group in one task, to repair a few
    rows. Instead, invalid rows are handled separately and valid rows pass through. Only groups that
    may contain invalid rows are aggregated, with partial aggregation before any shuffle.
    """
    fallback = lit(None) if fallback is None else as_column(fallback)
    invalid = prepare_lookup(df.filter(~is_sound))
    keys_to_fill = invalid.no_larger(invalid.unhinted.select(key).distinct())
    fill_expr = coalesce(F.min(when(is_sound, col(column))), F.min(fallback)).alias(
        "_fill"
    )
    if invalid.is_small:
        fill_values = (
            df.join(keys_to_fill, key, "left_semi").groupBy(key).agg(fill_expr)
        )
    else:
        candidates, _ = split_by_keys(df, invalid, [key])
        fill_values = (
            candidates.groupBy(key).agg(fill_expr).join(keys_to_fill, key, "left_semi")
        )
    value = when(isnull(key), fallback).otherwise(col("_fill"))
    filled_df = join_on(
        invalid.unhinted, invalid.no_larger(fill_values), key, key
    ).withColumn(column, value)
    return df.filter(is_sound).unionByName(materialize(filled_df.drop("_fill")))
