"""Product reports: margins, revenue rankings, market basket analysis and catalog snapshots."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from starmart.functions.dates import month_number, shift_days
from starmart.functions.numbers import MONEY_TOTAL, sum_money, ratio, sum_or_zero
from starmart.operators.baskets import Baskets, frequent_pairs, frequent_itemsets
from starmart.operators.cleansing import drop_incomplete
from starmart.operators.frames import union_all
from starmart.operators.ordering import running_total
from starmart.plans.cleaning import standardise_sales
from starmart.plans.mart import Mart
from starmart.plans.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY
from starmart.sources.layers import raw_layer

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
COST_TOTAL = "decimal(30,2)"


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute gross margin per product and year, using the product cost as of each order date.

    Lines without an amount or a quantity are excluded. Lines whose product version has no cost are
    included and counted in ``uncosted_lines``.
    """
    lines = Mart(spark, source).lines(
        "product_number", "cost", "order_date", "quantity", "sales_amount"
    )
    yearly = (
        drop_incomplete(lines, ["quantity", "sales_amount"])
        .groupBy("product_number", year("order_date").alias("order_year"))
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_money("sales_amount").alias("revenue"),
            expr("sum(quantity * cost)").cast(COST_TOTAL).alias("total_cost"),
            expr("count_if(cost = 0) AS uncosted_lines"),
        )
        .withColumn("margin", expr("revenue - total_cost").cast(COST_TOTAL))
        .withColumn("margin_rate", ratio("margin", "revenue"))
    )
    return yearly.select(*yearly.drop("uncosted_lines").columns, "uncosted_lines")


def top_products_per_country(
    spark: SparkSession, source: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue per country and year, breaking ties by product number."""
    lines = Mart(spark, source).lines(
        "country", "product_number", "order_date", "sales_amount"
    )
    revenues = (
        lines.filter("order_date IS NOT NULL")
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(sum_money("sales_amount").alias("revenue"))
    )
    # Spark applies the limit in each task before the shuffle, avoiding skew from large countries.
    country_year_window = Window.partitionBy("country", "order_year")
    rank_window = country_year_window.orderBy(desc("revenue"), "product_number")
    return revenues.select(
        "country",
        "order_year",
        row_number().over(rank_window).alias("position"),
        "product_number",
        "revenue",
    ).filter(col("position") <= top)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products by cumulative revenue: 'A' up to 80%, 'B' up to 95%, 'C', or 'unsold'."""
    mart = Mart(spark, source)
    sales = mart.lines("product_number", "sales_amount").withColumn("sold", lit(1))
    catalog = mart.products("product_number").filter("product_number IS NOT NULL")
    products = (
        union_all([sales, catalog])
        .groupBy("product_number")
        .agg(count("sold").alias("lines"), sum_money("sales_amount").alias("revenue"))
    )
    ranked = running_total(
        products,
        "revenue",
        [desc("revenue"), "product_number"],
        "position",
        "cumulative_revenue",
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    preceding_revenue_x100 = expr("(cumulative_revenue - revenue) * 100")
    abc_class = (
        when(col("lines") == 0, "unsold")
        .when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    result = ranked.withColumn(
        "cumulative_revenue", col("cumulative_revenue").cast(MONEY_TOTAL)
    )
    return result.withColumn("abc_class", abc_class)


def catalog_monthly_snapshot(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Count active products and versions and sum their cost per category at each month start.

    Versions are converted to month ranges, and identical ranges are aggregated before exploding.
    To avoid double counting, a product counts in a range only after its earlier ranges have ended.
    """

    def ceil_to_month_number(day):
        return month_number(shift_days(day, -1)) + 1

    versions = Mart(spark, source).products(
        "category", "product_number", "cost", "start_date", "end_date"
    )
    month_ranges = (
        drop_incomplete(versions, ["product_number", "start_date"])
        .groupBy(
            "category",
            "product_number",
            ceil_to_month_number(greatest("start_date", lit(first_day))).alias("first"),
            month_number(least("end_date", lit(last_day))).alias("last"),
        )
        .agg(count("*").alias("versions"), F.sum("cost").alias("cost"))
        .filter("first <= last")
    )
    preceding_window = (
        Window.partitionBy("category", "product_number")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    months = (
        month_ranges.withColumn(
            "new_from", greatest("first", F.max("last").over(preceding_window) + 1)
        )
        .groupBy("category", "first", "last", "new_from")
        .agg(
            count("*").alias("spans"),
            sum_or_zero("versions").alias("n"),
            sum_or_zero("cost").alias("cost"),
        )
        .withColumn("month", explode(sequence("first", "last")))
    )
    snapshot_date = expr(
        "make_date(int(month DIV 12), month % 12 + 1, 1) AS snapshot_date"
    )
    return months.groupBy(snapshot_date, "category").agg(
        expr("sum(if(month >= new_from, spans, 0)) AS products"),
        sum_or_zero("n").alias("versions"),
        sum_money("cost").alias("total_cost"),
    )


def _order_baskets(spark: SparkSession, source: str) -> Baskets:
    sales = standardise_sales(raw_layer(spark, source).sales)
    return Baskets.of(sales, basket="sls_ord_num", item="sls_prd_key")


def product_pairs(spark: SparkSession, source: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` orders. A ``lift`` of 1 means independence."""
    baskets = _order_baskets(spark, source)
    return frequent_pairs(baskets, min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS baskets_both",
        "support_a AS baskets_a",
        "support_b AS baskets_b",
        f"double(baskets) * {baskets.count} / (double(support_a) * support_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 10, min_share: float = 0.0002
) -> DataFrame:
    """Find product itemsets in at least ``min_baskets`` orders and ``min_share`` of all orders."""
    baskets = _order_baskets(spark, source)
    min_support = max(min_baskets, math.ceil(Fraction(str(min_share)) * baskets.count))
    return frequent_itemsets(baskets, min_support).selectExpr(
        "array_join(items, '|') AS products", "size(items) AS set_size", "baskets"
    )
