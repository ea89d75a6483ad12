"""Key and type constraint checks, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from starmart.functions.columns import quoted
from starmart.functions.fields import try_cast_text, field_format
from starmart.operators.cleansing import is_complete
from starmart.operators.frames import union_all

_BITMAP_WORD_SQL = "key & -64L AS word"
_BITMAP_MASK_SQL = "shiftleft(1L, int(key & 63))"


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint declared on their table."""


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``problem`` and ``row_count``."""
    counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    problem = when(~is_complete(key), "null").when(col("row_count") > 1, "duplicate")
    return counts.select(*key, problem.alias("problem"), "row_count").filter(
        "problem IS NOT NULL"
    )


def foreign_key_violations(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null child ``key_value`` missing from the parent, with its ``child_rows``.

    Both sides are counted in one aggregation, so a hot key shuffles only one row per task.
    """
    keys = union_all(
        [
            child.selectExpr(f"{quoted(child_key)} AS key_value", "false AS in_parent"),
            parent.selectExpr(
                f"{quoted(parent_key)} AS key_value", "true AS in_parent"
            ),
        ]
    )
    counts = keys.groupBy("key_value").agg(
        count("key_value").alias("child_rows"), bool_or("in_parent").alias("in_parent")
    )
    return counts.filter("child_rows > 0 AND NOT in_parent").drop("in_parent")


def enforce_keys(
    table_name: str,
    df: DataFrame,
    primary_key: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> tuple[int, int] | None:
    """Validate the primary key and foreign keys, raising ``ConstraintViolation`` on failure.

    Foreign keys must be integers. All integer keys are checked in one scan, using bitmaps of 64
    consecutive values per word, so dense keys shrink 64-fold before the shuffle. A foreign key
    within the range of a parent with contiguous keys is not shuffled at all. Returns the minimum
    and maximum of an integer primary key, or None if there are no such values.
    """
    pk_types = [df.schema[column].dataType for column in primary_key]
    integer_pk = (
        primary_key
        if len(pk_types) == 1 and isinstance(pk_types[0], IntegralType)
        else []
    )
    if (
        primary_key
        and not integer_pk
        and (violation := primary_key_violations(df, primary_key).first())
    ):
        raise ConstraintViolation(
            f"the primary key of {table_name} is broken, as by {violation.asDict()}"
        )
    if not (columns := [*parents, *integer_pk]):
        return None

    ranges = _contiguous_key_ranges(parents)
    fk_exprs = {column: col(quoted(column)).cast("long") for column in parents}
    fk_exprs |= {
        c: when(~fk_exprs[c].between(*bounds), fk_exprs[c])
        for c, bounds in ranges.items()
    }
    pk_exprs = (col(quoted(column)).cast("long") for column in integer_pk)
    exploded_keys = posexplode(array(*fk_exprs.values(), *pk_exprs))
    parent_keys = (
        parent.selectExpr(
            f"{rule} AS rule", f"bigint({quoted(key)}) AS key", "true AS is_listed"
        )
        for rule, (key, parent) in enumerate(parents.items())
        if key not in ranges
    )
    word_stats = (
        union_all(
            [
                df.select(
                    exploded_keys.alias("rule", "key"), expr("false AS is_listed")
                ),
                *parent_keys,
            ]
        )
        .groupBy("rule", expr(_BITMAP_WORD_SQL))
        .agg(
            expr(
                f"""if(rule = {len(parents)}, count(*) IS DISTINCT FROM bit_count(bit_or({_BITMAP_MASK_SQL})),
                       bit_or({_BITMAP_MASK_SQL}) != bit_or(if(is_listed, {_BITMAP_MASK_SQL}, 0L)) AND count(key) > 0)
                    AS is_broken"""
            ),
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
        )
    )
    results = (
        word_stats.groupBy("rule", "is_broken")
        .agg(F.min("lowest"), F.max("highest"))
        .collect()
    )
    for rule, is_violated, min_key, _ in results:
        if is_violated:
            constraint_type = "primary key" if rule == len(parents) else "foreign key"
            location = f"near {columns[rule]} = {min_key}"
            raise ConstraintViolation(
                f"the {constraint_type} of {table_name} is broken {location}"
            )
    return next((row[2:] for row in results if row.rule == len(parents)), None)


def _contiguous_key_ranges(
    parents: Mapping[str, DataFrame],
) -> dict[str, tuple[int, int]]:
    """Return the minimum and maximum key of each parent whose keys form a contiguous range."""
    if not parents:
        return {}
    keys = union_all(
        parent.select(lit(key).alias("name"), expr(f"bigint({quoted(key)}) AS key"))
        for key, parent in parents.items()
    )
    word_stats = keys.groupBy("name", expr(_BITMAP_WORD_SQL)).agg(
        expr(f"bit_count(bit_or({_BITMAP_MASK_SQL})) AS keys"),
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
    )
    stats = (
        word_stats.groupBy("name")
        .agg(F.sum("keys"), F.min("lowest"), F.max("highest"))
        .collect()
    )
    return {
        name: (low, high) for name, n, low, high in stats if n and n == high - low + 1
    }


def convert_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their schema types, using null for values that cannot be cast.

    The added ``violation`` column describes the row's first cast failure, or is null if none.
    """
    raw_names = {field.name: f"_text_{field.name}" for field in schema}
    typed_df = df.withColumnsRenamed(raw_names).withColumns(
        {
            field.name: try_cast_text(raw_names[field.name], field.dataType)
            for field in schema
        }
    )
    error_exprs = [
        f"if({quoted(field.name)} IS NULL, '{field_format(field.dataType).problem} in "
        f"{field.name}: ' || {quoted(raw_names[field.name])}, NULL)"
        for field in schema
    ]
    violation = f"coalesce({', '.join([*error_exprs, 'string(NULL)'])}) AS violation"
    return typed_df.selectExpr(*map(quoted, df.columns), violation)
