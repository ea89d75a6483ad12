"""Audit sales line quality and reconcile revenue from the raw table to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, isnotnull, lit

from starmart.functions.dates import code_to_date, is_date_code
from starmart.functions.numbers import MONEY_TOTAL, sum_or_zero
from starmart.functions.text import blank_to_null
from starmart.operators.joins import join_on, prepare_lookup
from starmart.operators.profiling import count_keys
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.tasks import partial_aggregate
from starmart.plans import dimensions
from starmart.plans.cleaning import (
    cleaned_layer,
    day_before_shipping,
    standardise_sales,
)
from starmart.runtime.session import concurrently
from starmart.sources.layers import RawLayer, raw_layer

PRICE_BUCKET_WIDTH = 500


def duplicate_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate raw sales lines and the excess revenue that they add."""
    sales = raw_layer(spark, source).sales
    partial_counts = partial_aggregate(
        sales, sales.count(), sales.columns, [count("*").alias("rows")]
    )
    duplicates = (
        partial_counts.groupBy(*sales.columns)
        .agg(sum_or_zero("rows").alias("copies"))
        .filter("copies > 1")
    )
    excess_amount = expr("(copies - 1) * abs(sls_sales)").cast(MONEY_TOTAL)
    return duplicates.withColumn("excess_amount", excess_amount)


def sales_measure_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each product's raw lines by the first failed check on amount, quantity and price."""
    status = expr(
        """CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL THEN 'missing'
                WHEN sls_sales < 0 OR sls_quantity < 0 OR sls_price < 0 THEN 'negative'
                WHEN sls_sales = 0 OR sls_quantity = 0 OR sls_price = 0 THEN 'zero'
                WHEN sls_sales != sls_quantity * sls_price THEN 'mismatch'
                ELSE 'sound' END"""
    )
    sales = raw_layer(spark, source).sales
    # Pre-aggregate by the raw key so that only distinct keys are trimmed.
    status_counts = sales.groupBy("sls_prd_key", status.alias("verdict")).count()
    return status_counts.groupBy(
        blank_to_null("sls_prd_key").alias("product_number")
    ).agg(
        *(
            expr(f"sum(if(verdict = '{label}', count, 0)) AS {label}_lines")
            for label in ("missing", "negative", "zero", "mismatch", "sound")
        )
    )


def price_outliers(spark: SparkSession, source: str, factor: int = 5) -> DataFrame:
    """Find cleaned lines priced over ``factor`` times above or below their product's median."""
    lines = standardise_sales(raw_layer(spark, source).sales).selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "nullif(sls_price, 0) AS price",
    )
    medians = exact_quantiles(
        lines, ["product_number"], "price", {"median_price": 50}, PRICE_BUCKET_WIDTH
    )
    bounds = medians.selectExpr(
        "*",
        f"CAST(ceil(median_price / {factor}, 2) AS decimal(10,2)) AS lowest",
        f"try_cast(median_price * {factor} AS decimal(10,2)) AS highest",
    )
    return (
        lines.join(prepare_lookup(bounds).rows, "product_number")
        .filter("price < lowest OR price > highest")
        .select("order_number", "product_number", "price", "median_price")
    )


def order_date_repair_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare rule-derived dates with overrides for orders with an invalid date or an override."""
    raw = raw_layer(spark, source)
    orders = raw.sales.groupBy(blank_to_null("sls_ord_num").alias("order_number")).agg(
        count("*").alias("lines"),
        count_if(~is_date_code("sls_order_dt")).alias("invalid_lines"),
        F.min(code_to_date("sls_order_dt")).alias("by_sibling"),
        F.min(day_before_shipping()).alias("by_shipping"),
    )
    overrides = raw.order_date_fixes.select(
        col("sls_ord_num").alias("order_number"),
        lit(True).alias("is_listed"),
        code_to_date("new_order_dt").alias("listed_date"),
    )
    return (
        orders.join(overrides, "order_number", "left")
        .filter("order_number IS NOT NULL AND (invalid_lines > 0 OR is_listed)")
        .selectExpr(
            "order_number",
            "lines",
            "invalid_lines",
            """CASE WHEN by_sibling IS NOT NULL THEN 'sibling'
                    WHEN by_shipping IS NOT NULL THEN 'shipping' ELSE 'none' END AS rule""",
            "coalesce(by_sibling, by_shipping) AS rule_date",
            "listed_date",
            "coalesce(by_sibling, by_shipping) = listed_date AS agrees",
        )
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report line counts and revenue at each stage from raw to fact table, under both rule sets.

    The fact table is not built. Each line is weighted by the number of rows it would produce at a
    stage, so the n * n fan-out of the as-written rules only costs a multiplication.
    """

    def build_stage_sql(name: str, weight: str, amount_col: str = "amount") -> str:
        return f"""struct('{name}' AS stage,
            coalesce(sum({weight} * lines), 0) AS lines,
            coalesce(sum({weight} * unpriced), 0) AS lines_without_amount,
            CAST(coalesce(sum({weight} * {amount_col}), 0) AS {MONEY_TOTAL}) AS amount)"""

    stages = [
        build_stage_sql("raw", "1", amount_col="signed"),
        build_stage_sql("cleaned", "1"),
        build_stage_sql("no_customer", "int(customer_rows = 0)"),
        build_stage_sql("no_product", "int(customer_rows > 0 AND NOT has_product)"),
        build_stage_sql("fact_corrected", "int(customer_rows > 0 AND has_product)"),
        build_stage_sql("fact_as_written", "customer_rows * product_rows"),
    ]
    totals = _totals_by_match_count(raw_layer(spark, source))
    return totals.selectExpr(f"array({', '.join(stages)}) AS stages").select(
        inline("stages")
    )


def _totals_by_match_count(raw: RawLayer) -> DataFrame:
    """Aggregate raw lines by their customer and product match counts under the as-written rules."""
    cleaned = cleaned_layer(raw)
    erp_counts = count_keys(
        {
            "births": cleaned.demographics.select("cid"),
            "places": cleaned.locations.select("cid"),
        }
    )
    customer_counts = join_on(
        cleaned.customers, erp_counts, "cst_key", "key", nulls_match=True
    ).select(
        col("cst_id").alias("sls_cust_id"),
        expr("greatest(births, 1) * greatest(places, 1) AS customer_rows"),
    )
    product_counts = count_keys(
        {
            "versions": cleaned.products.select("prd_key"),
            "product_rows": dimensions.product_rows(cleaned).select("product_number"),
        }
    )
    customers, products = concurrently(
        raw.sales.sparkSession,
        lambda: prepare_lookup(customer_counts),
        lambda: prepare_lookup(product_counts),
    )
    null_key_row = products.unhinted.filter("key IS NULL").first()
    unknown_product_matches = null_key_row.product_rows if null_key_row else 0

    lines = raw.sales.join(customers.rows, "sls_cust_id", "left")
    lines = join_on(
        lines, products, blank_to_null("sls_prd_key"), "key", nulls_match=True
    )
    return lines.groupBy(
        expr("coalesce(customer_rows, 0) AS customer_rows"),
        expr(
            f"coalesce(versions * product_rows, {unknown_product_matches}) AS product_rows"
        ),
        (isnotnull("versions") & isnotnull(blank_to_null("sls_prd_key"))).alias(
            "has_product"
        ),
    ).agg(
        expr("count(*) AS lines"),
        expr("count_if(sls_sales IS NULL) AS unpriced"),
        expr("sum(sls_sales) AS signed"),
        expr("sum(abs(sls_sales)) AS amount"),
    )
