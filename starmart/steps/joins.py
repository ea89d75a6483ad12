"""Run each join of the star schema build in isolation, returning left-side keys and their matches.

Under the original rules, joins are null-safe: null keys match each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import code_to_date
from starmart.operators.joins import (
    skew_safe_left_join,
    join_on,
    lookup_as_of,
    prepare_lookup,
)
from starmart.plans import cleaning, dimensions, facts
from starmart.runtime.scratch import materialize
from starmart.sources.layers import Layer, raw_layer


def _cleaned(spark: SparkSession, source: str) -> Layer:
    return cleaning.cleaned_layer(raw_layer(spark, source))


def _line_keys(spark: SparkSession, source: str, key: str) -> DataFrame:
    return cleaning.standardise_sales(raw_layer(spark, source).sales).select(
        "sls_ord_num", key
    )


def customers_with_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Left join customers to all matching demographic rows on the full customer number."""
    cleaned = _cleaned(spark, source)
    customers = cleaned.customers.select("cst_id", "cst_key")
    return skew_safe_left_join(
        customers, cleaned.demographics, "cst_key", "cid", nulls_match=True
    )


def customers_with_locations(spark: SparkSession, source: str) -> DataFrame:
    """Left join customers to all matching location rows on the full customer number."""
    cleaned = _cleaned(spark, source)
    customers = cleaned.customers.select("cst_id", "cst_key")
    return skew_safe_left_join(
        customers, cleaned.locations, "cst_key", "cid", nulls_match=True
    )


def matches_with_null_keys(spark: SparkSession, source: str) -> DataFrame:
    """Inner join customers to locations with null-safe equality, flagging matches on null keys."""
    cleaned = _cleaned(spark, source)
    customers = cleaned.customers
    locations = cleaned.locations
    joined_df = join_on(
        customers, locations, "cst_key", "cid", "inner", nulls_match=True
    )
    return joined_df.selectExpr(
        "cst_id", "cst_key", "cntry", "cst_key IS NULL AS by_null_key"
    )


def products_with_categories(spark: SparkSession, source: str) -> DataFrame:
    """Left join product versions to all matching category rows on category id."""
    cleaned = _cleaned(spark, source)
    products = cleaned.products.select("prd_id", "prd_key", "prd_subcategory")
    return skew_safe_left_join(
        products, cleaned.categories, "prd_subcategory", "id", nulls_match=True
    )


def sales_with_customer_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return sales lines with their customer's surrogate key, or null if unmatched."""
    keys = facts.customer_keys(dimensions.dim_customers(_cleaned(spark, source)))
    return _line_keys(spark, source, "sls_cust_id").join(
        keys.rows, "sls_cust_id", "left"
    )


def sales_with_all_versions(spark: SparkSession, source: str) -> DataFrame:
    """Join sales lines to every version of their product (the legacy rules' first fan-out)."""
    versions = _cleaned(spark, source).products.selectExpr(
        "prd_key AS number", "prd_id", "prd_key"
    )
    sales_lines = _line_keys(spark, source, "sls_prd_key")
    lookup = prepare_lookup(versions, "number")
    return skew_safe_left_join(
        sales_lines, lookup, "sls_prd_key", "number", nulls_match=True
    )


def sales_with_all_product_keys(spark: SparkSession, source: str) -> DataFrame:
    """Join ``sales_with_all_versions`` to all matching product dimension rows (the second fan-out).

    A line with an unknown product has a null join key, so it matches the dimension rows whose
    product number is null.
    """
    keys = dimensions.dim_products(_cleaned(spark, source)).select(
        "product_number", "product_key"
    )
    sales_lines = materialize(sales_with_all_versions(spark, source))
    lookup = prepare_lookup(keys, "product_number")
    return skew_safe_left_join(
        sales_lines, lookup, "prd_key", "product_number", nulls_match=True
    )


def sales_with_product_key_in_force(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per sales line, with the product key as of its corrected order date."""
    cleaned = _cleaned(spark, source)
    sales_lines = cleaned.sales.select(
        "sls_ord_num", "sls_prd_key", code_to_date("sls_order_dt").alias("order_date")
    )
    keys = facts.product_keys(dimensions.dim_products(cleaned))
    return lookup_as_of(sales_lines, keys, "sls_prd_key", "order_date")
