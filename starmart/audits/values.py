"""Profile column values before and after decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from starmart import schemas
from starmart.operators.frames import union_all
from starmart.operators.profiling import (
    distinct_values,
    missing_shares,
    profile_columns,
)
from starmart.plans.cleaning import cleaned_layer
from starmart.sources import parsing
from starmart.sources.delivery import open_delivery
from starmart.sources.layers import raw_layer

DECODED_COLUMNS = {
    schemas.CLEAN_CUSTOMERS: ["cst_marital_status", "cst_gndr"],
    schemas.CLEAN_PRODUCTS: ["prd_line"],
    schemas.CLEAN_DEMOGRAPHICS: ["gen"],
    schemas.CLEAN_LOCATIONS: ["cntry"],
}


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, padding, distinct values and maximum length."""
    raw = raw_layer(spark, source)
    return profile_columns(
        {table.name: raw[table.name] for table in schemas.RAW_TABLES}
    )


def decoded_values(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct values of the decoded columns to help spot unmapped codes."""
    cleaned = cleaned_layer(raw_layer(spark, source))
    return union_all(
        distinct_values(cleaned[table.name], columns)
        for table, columns in DECODED_COLUMNS.items()
    )


def delivery_drift(
    spark: SparkSession,
    source: str,
    delivery: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare each column's null-or-blank rate between the raw tables and an incoming delivery.

    A column ``has_drifted`` if the rates differ by more than ``tolerance``, or if the delivery
    would leave its table empty. ``delivery`` defaults to the one at ``source``.
    """
    raw = raw_layer(spark, source)
    load = parsing.load_by_position(
        open_delivery(spark, delivery or source), schemas.RAW_TABLES
    )
    stored_rates = missing_shares(
        {table.name: raw.rows_of(table) for table in schemas.RAW_TABLES}
    )
    delivered_rates = missing_shares(
        {table.name: load.rows(table).drop("file_id") for table in schemas.RAW_TABLES}
    )
    joined = stored_rates.withColumnRenamed("share", "stored_share").join(
        delivered_rates.withColumnRenamed("share", "delivered_share"),
        ["table_name", "column_name"],
    )
    exceeds_tolerance = F.abs(col("delivered_share") - col("stored_share")) > tolerance
    return joined.withColumn(
        "has_drifted", coalesce(exceeds_tolerance, isnull("delivered_share"))
    )
