"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def constant_rows(rows: Iterable[Sequence[object]], schema: str) -> Column:
    """Build a literal array of structs, sent to the JVM as one JSON string, not value by value."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return from_json(lit(rows_json), ArrayType(struct_type))


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or totals, without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(inline(constant_rows(rows, schema)))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def select_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select expensive columns, evaluating each only once per row. See ``with_column_once``."""
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(inline(array(values)))


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt below ``num_buckets`` that spreads a hot key's rows, including duplicates.

    The salt depends on a row's values and input partition but not on row order, so a retried task
    assigns every row to the same bucket.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), lit(num_buckets))
