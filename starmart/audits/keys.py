"""Audit key integrity, and the unmatched rows and fan-out of the warehouse's joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart import schemas
from starmart.functions.numbers import sum_money
from starmart.functions.text import ascii_lower
from starmart.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from starmart.operators.frames import union_all
from starmart.operators.profiling import count_keys, find_heavy_hitters, join_fanout
from starmart.plans.cleaning import cleaned_layer, customer_code, standardise_sales
from starmart.sources.layers import raw_layer

EXPECTED_KEYS = {
    schemas.RAW_CUSTOMERS: ["cst_id"],
    schemas.RAW_PRODUCTS: ["prd_id"],
    schemas.RAW_SALES: ["sls_ord_num", "sls_prd_key"],
    schemas.RAW_DEMOGRAPHICS: ["cid"],
    schemas.RAW_LOCATIONS: ["cid"],
    schemas.RAW_CATEGORIES: ["id"],
}


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Find nulls and exact duplicates in each raw table's expected primary key."""
    raw = raw_layer(spark, source)
    return union_all(
        primary_key_violations(raw[table.name], key_cols).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({key_cols[0]}) AS key_1",
            f"string({key_cols[1] if len(key_cols) > 1 else 'NULL'}) AS key_2",
            "problem",
            "row_count",
        )
        for table, key_cols in EXPECTED_KEYS.items()
    )


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys in the cleaned tables with no matching customer, product or category."""
    raw = raw_layer(spark, source)
    cleaned = cleaned_layer(raw)
    sales = standardise_sales(raw.sales)
    relations = {
        "sales_customer": (sales, "sls_cust_id", cleaned.customers, "cst_id"),
        "sales_product": (sales, "sls_prd_key", cleaned.products, "prd_key"),
        "product_category": (
            cleaned.products,
            "prd_subcategory",
            cleaned.categories,
            "id",
        ),
    }
    return union_all(
        foreign_key_violations(*relation)
        .select(lit(name).alias("relation"), "*")
        .withColumn("key_value", col("key_value").cast("string"))
        for name, relation in relations.items()
    )


def product_key_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest fixes for unknown product numbers in sales with exactly one case-insensitive match.

    Includes the line count and sales amount booked under each unknown number.
    """
    raw = raw_layer(spark, source)
    case_variants = cleaned_layer(raw).products.groupBy(
        ascii_lower("prd_key").alias("folded")
    )
    unambiguous_keys = case_variants.agg(
        F.min("prd_key").alias("suggestion"), F.max("prd_key").alias("last_spelling")
    ).filter("suggestion = last_spelling")
    sales_by_product = (
        standardise_sales(raw.sales)
        .groupBy("sls_prd_key")
        .agg(count("*").alias("lines"), sum_money("sls_sales").alias("amount"))
    )
    matched = sales_by_product.join(
        unambiguous_keys, ascii_lower("sls_prd_key") == col("folded")
    )
    return matched.filter("sls_prd_key != suggestion").select(
        "sls_prd_key", "suggestion", "lines", "amount"
    )


def join_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report unmatched rows, fan-out and null-key matches for each star-schema join."""
    raw = raw_layer(spark, source)
    cleaned = cleaned_layer(raw)
    sales = standardise_sales(raw.sales)
    joins = {
        "demographics": (
            cleaned.customers.select("cst_key"),
            cleaned.demographics.select("cid"),
        ),
        "locations": (
            cleaned.customers.select("cst_key"),
            cleaned.locations.select("cid"),
        ),
        "categories": (
            cleaned.products.select("prd_subcategory"),
            cleaned.categories.select("id"),
        ),
        "customers": (sales.select("sls_cust_id"), cleaned.customers.select("cst_id")),
        "products": (sales.select("sls_prd_key"), cleaned.products.select("prd_key")),
    }
    return union_all(
        join_fanout(*sides).select(lit(name).alias("join_name"), "*")
        for name, sides in joins.items()
    )


def crm_erp_key_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find customer codes that do not appear exactly once in each of the CRM and two ERP tables."""
    cleaned = cleaned_layer(raw_layer(spark, source))
    counts = count_keys(
        {
            "crm_rows": cleaned.customers.select(customer_code("cst_key")),
            "demographic_rows": cleaned.demographics.select("cid"),
            "location_rows": cleaned.locations.select("cid"),
        }
    )
    return counts.withColumnRenamed("key", "customer_code").filter(
        "customer_code IS NOT NULL "
        "AND (crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1)"
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find product and customer keys in sales, including null, frequent enough to cause skew."""
    sales = raw_layer(spark, source).sales
    heavy_hitters = find_heavy_hitters(sales, ["sls_prd_key", "sls_cust_id"], min_share)
    return heavy_hitters.toDF("column_name", "key_value", "estimated_rows")
