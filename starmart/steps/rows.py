"""Row-level pipeline steps: projection, filtering, deduplication, repair and key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starmart import schemas
from starmart.functions.dates import is_date_code
from starmart.functions.numbers import sum_or_zero
from starmart.operators import cleansing
from starmart.operators.ordering import number_rows
from starmart.plans import cleaning, dimensions, facts
from starmart.sources import parsing
from starmart.sources.delivery import open_delivery
from starmart.sources.layers import raw_layer


def raw_rows(
    spark: SparkSession, source: str, table_name: str = schemas.RAW_SALES.name
) -> DataFrame:
    """Read a raw table with its declared schema, before any transformation."""
    return raw_layer(spark, source).rows_of(schemas.raw_table(table_name))


def load_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return loaded and skipped record counts per table for a dry run of a header-based load."""
    load_result = parsing.load_by_header(
        open_delivery(spark, source), schemas.RAW_TABLES
    )
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in ("rows_loaded", "rows_skipped")
    ]
    return load_result.files.groupBy("target_table").agg(*agg_exprs)


def renamed_customers(spark: SparkSession, source: str) -> DataFrame:
    """Rename the raw customer columns to match the customer dimension."""
    customers = raw_layer(spark, source).customers
    column_mapping = {
        new: old
        for new, old in dimensions.CUSTOMER_COLUMNS.items()
        if old in customers.columns
    }
    return cleansing.project(customers, column_mapping)


def product_join_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the two columns that identify a version from the cleaned products."""
    products = cleaning.clean_products(raw_layer(spark, source).products)
    return cleansing.project(products, ["prd_id", "prd_key"])


def complete_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw customer records that contain no nulls."""
    return cleansing.drop_incomplete(raw_layer(spark, source).customers)


def latest_raw_customer_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw record per customer ID, without dropping incomplete records first."""
    return cleansing.keep_latest(
        raw_layer(spark, source).customers, ["cst_id"], "cst_create_date"
    )


def closed_product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return raw product versions with both the recomputed ``valid_to`` and the source end date."""
    return cleaning.close_product_versions(raw_layer(spark, source).products)


def sales_with_date_fixes(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw sales lines with only the manual order date fixes applied."""
    raw = raw_layer(spark, source)
    return cleaning.apply_order_date_fixes(raw.sales, raw.order_date_fixes)


def _order_dates(spark: SparkSession, source: str) -> DataFrame:
    sales = cleaning.standardise_sales(raw_layer(spark, source).sales)
    return sales.selectExpr(
        "sls_ord_num", "sls_ship_dt", "sls_order_dt AS stated", "sls_order_dt"
    )


def dates_from_same_order(spark: SparkSession, source: str) -> DataFrame:
    """Fill invalid order dates from other lines of the order; ``stated`` holds the original."""
    sales = _order_dates(spark, source)
    is_valid_date = is_date_code("sls_order_dt")
    return cleansing.fill_from_group(
        sales, "sls_ord_num", "sls_order_dt", is_valid_date
    )


def dates_from_shipping(spark: SparkSession, source: str) -> DataFrame:
    """Like ``dates_from_same_order``, with a ship date fallback for orders with no valid date."""
    return cleaning.repair_order_dates(_order_dates(spark, source))


def resolvable_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return standardised sales lines that match both a cleaned customer and a cleaned product."""
    raw = raw_layer(spark, source)
    cleaned = cleaning.cleaned_layer(raw)
    sales = cleaning.standardise_sales(raw.sales)
    flagged_sales = facts.KnownKeys.of(cleaned.customers, cleaned.products).mark(sales)
    return flagged_sales.filter("has_customer AND has_product").select(*sales.columns)


def numbered_customers(spark: SparkSession, source: str) -> DataFrame:
    """Assign a surrogate ``customer_key`` to each cleaned customer under the corrected rules."""
    customers = cleaning.clean_customers(raw_layer(spark, source).customers)
    sort_keys = [desc("cst_create_date"), "cst_id"]
    return number_rows(
        customers.select("cst_id", "cst_create_date"), "customer_key", sort_keys
    )


def numbered_product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Number cleaned product versions in key order, before any fan-out from the category join."""
    sort_keys = ["prd_key", "prd_start_dt", "prd_id"]
    products = cleaning.clean_products(raw_layer(spark, source).products)
    return number_rows(products.select(*sort_keys), "version_key", sort_keys)
