"""Shared conventions and helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from starmart.functions.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"


def sanitize_text(column_name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(quoted(column_name)).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select an integer ``id`` and sanitized ``text``, dropping rows with a null id."""
    selected_df = docs.select(
        col(quoted(id_column)).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    return selected_df.filter("id IS NOT NULL")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_documents_by_id(
    docs: DataFrame,
    ids_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` whose id is in ``ids_df``, deduplicated by id and text."""
    matched_df = docs.join(ids_df.select(quoted(id_column)), id_column, "left_semi")
    hash_column = unique_column_name(docs, "version")
    hashed_df = matched_df.withColumn(hash_column, xxhash64(sanitize_text(text_column)))
    return hashed_df.dropDuplicates([id_column, hash_column]).select(
        *map(quoted, docs.columns)
    )
