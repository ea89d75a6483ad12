"""Order and fulfilment reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, every, expr

from starmart.functions.dates import code_to_date, is_date_code, month_start
from starmart.functions.numbers import MONEY_TOTAL, sum_money, sum_or_zero
from starmart.operators.cleansing import drop_incomplete
from starmart.operators.intervals import daily_levels
from starmart.operators.quantiles import quantile_from_histogram
from starmart.operators.tasks import partial_aggregate
from starmart.plans.mart import Mart
from starmart.plans.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY
from starmart.schemas import CURATED
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

ORDER_SUMMARY = Table(
    CURATED,
    "order_summary",
    schema_of(
        order_number="string",
        customer_key="bigint",
        order_date="date",
        last_shipping_date="date",
        lines="bigint",
        products="bigint",
        units="bigint",
        amount="money_total",
        fully_shipped="boolean",
    ),
)


def order_summary(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Overwrite the per-order summary table. Multi-customer orders get a null ``customer_key``."""
    mart = Mart(spark, source)
    lines = mart.lines(
        "order_number",
        "customer_key",
        "product_number",
        "order_date",
        "shipping_date",
        "quantity",
        "sales_amount",
    )
    measures = [
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("shipping_date"),
        expr("every(shipping_date IS NOT NULL) AS fully_shipped"),
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("amount"),
    ]
    partial_aggs = partial_aggregate(
        lines.filter("order_number IS NOT NULL"),
        mart.most_lines(),
        ["order_number"],
        measures,
        within=["customer_key", "product_number"],
    )
    single_customer_key = expr(
        "if(min(customer_key) = max(customer_key), min(customer_key), NULL)"
    )
    orders = partial_aggs.groupBy("order_number").agg(
        single_customer_key.alias("customer_key"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_shipping_date"),
        F.sum("lines").alias("lines"),
        count_distinct("product_number").alias("products"),
        sum_or_zero("units").alias("units"),
        sum_money("amount").alias("amount"),
        every("fully_shipped").alias("fully_shipped"),
    )
    return Warehouse.at(spark, warehouse).replace(ORDER_SUMMARY, orders)


def shipping_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute order-to-ship days and counts of lines shipped late, by country and order month.

    Percentiles are exact. They are computed from a histogram of whole days, which stays small
    regardless of how many lines a country has.
    """
    lines = Mart(spark, source).lines(
        "country", "order_date", "shipping_date", "due_date"
    )
    histogram = (
        drop_incomplete(lines, ["order_date", "shipping_date"])
        .groupBy(
            "country",
            month_start("order_date").alias("order_month"),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(count("*").alias("n"), expr("count_if(shipping_date > due_date) AS late"))
    )
    window = Window.partitionBy("country", "order_month")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("days")),
            "size": F.sum("n").over(window),
        }
    )
    return cumulative.groupBy("country", "order_month").agg(
        sum_or_zero("n").alias("lines"),
        sum_or_zero("late").alias("late_lines"),
        expr("sum(days * n) / sum(n) AS mean_days"),
        quantile_from_histogram("days", "reached", "size", 50).alias("median_days"),
        quantile_from_histogram("days", "reached", "size", 95).alias("p95_days"),
    )


def open_backlog_daily(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Compute the daily backlog of unshipped cleaned lines: count, amount and overdue count."""
    lines = (
        Mart(spark, source)
        .cleaned_sales("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales")
        .groupBy("sls_order_dt", "sls_ship_dt", "sls_due_dt")
        .agg(count("*").alias("n"), sum_money("sls_sales").alias("amount"))
        .filter(is_date_code("sls_order_dt"))
        .withColumns(
            {
                "ordered": code_to_date("sls_order_dt"),
                "shipped": code_to_date("sls_ship_dt"),
                "due": code_to_date("sls_due_dt"),
            }
        )
        .filter("shipped IS NULL OR shipped > ordered")
        .withColumn(
            "late", expr("if(coalesce(shipped > due + 1, due IS NOT NULL), n, 0)")
        )
    )
    deltas = lines.selectExpr("""stack(3,
            ordered, n, amount, NULL,
            greatest(ordered, due + 1), NULL, NULL, late,
            shipped, -n, -amount, -late
        ) AS (snapshot_date, open_lines, open_amount, overdue_lines)""")
    backlog = daily_levels(deltas, "snapshot_date", first_day, last_day)
    return backlog.withColumn("open_amount", col("open_amount").cast(MONEY_TOTAL))
