"""Data extract jobs: CSV exports, sorted listings, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, isnotnull, lit, pmod, xxhash64

from starmart import schemas
from starmart.operators.ordering import number_rows, preview
from starmart.plans.cleaning import cleaned_layer
from starmart.plans.rules import Rules
from starmart.sources.layers import raw_layer
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

_SAMPLE_BUCKETS = 1_000_000


def export_csv(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    table_name: str = schemas.RAW_CUSTOMERS.name,
) -> DataFrame:
    """Overwrite a raw table's CSV copy in the ``export`` layer and read it back.

    The round trip is lossless, except that empty strings and nulls become indistinguishable.
    """
    export = schemas.raw_table(table_name).in_layer("export", file_format="csv")
    return Warehouse.at(spark, warehouse).replace(
        export, raw_layer(spark, source)[table_name]
    )


def sorted_sales(spark: SparkSession, source: str) -> DataFrame:
    """Assign each raw sales line a ``position`` by descending order date, then other columns."""
    sales = raw_layer(spark, source).sales
    tiebreakers = [name for name in sales.columns if name != "sls_order_dt"]
    return number_rows(
        sales, "position", [desc_nulls_last("sls_order_dt"), *tiebreakers]
    )


def preview_rows(
    spark: SparkSession,
    source: str,
    table_name: str = schemas.CLEAN_SALES.name,
    limit: int = 5,
) -> DataFrame:
    """Return the first rows of a cleaned table, sorted by all columns for deterministic output."""
    df = cleaned_layer(raw_layer(spark, source), Rules.AS_WRITTEN)[table_name]
    return preview(df, limit, df.columns)


def sample_sales_by_customer(
    spark: SparkSession, source: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of customers and return all of their raw sales lines.

    Selection depends only on a seeded hash of the customer id, so it is stable as the table
    changes.
    """
    bucket = pmod(xxhash64(lit(seed), "sls_cust_id"), lit(_SAMPLE_BUCKETS))
    is_sampled = isnotnull("sls_cust_id") & (bucket < round(fraction * _SAMPLE_BUCKETS))
    return raw_layer(spark, source).sales.filter(is_sampled)
