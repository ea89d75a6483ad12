"""Revenue by geography, product hierarchy, time and demographics. Nulls form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    percentile_approx,
    year,
)

from starmart.functions.dates import age_in_years, month_number, month_start
from starmart.functions.numbers import MONEY_TOTAL, sum_money, ratio, sum_or_zero
from starmart.operators.rollups import rollup_with_distinct
from starmart.operators.tasks import partial_aggregate
from starmart.plans.mart import Mart
from starmart.plans.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY

PRODUCT_HIERARCHY = ("category", "subcategory", "product_line")
AMOUNT_PERCENTS = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 5_000
EFFECT_TOTAL = "decimal(30,2)"


def revenue_by_country_category_year(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate line count and revenue by customer country, product category and order year."""
    lines = Mart(spark, source).lines(
        "country", "category", "order_date", "sales_amount"
    )
    return lines.groupBy(
        "country", "category", year("order_date").alias("order_year")
    ).agg(count("*").alias("lines"), sum_money("sales_amount").alias("revenue"))


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by product hierarchy, from ``depth`` 0 (grand total) to 3 (product line)."""
    mart = Mart(spark, source)
    lines = mart.lines(
        *PRODUCT_HIERARCHY, "order_number", "customer_id", "quantity", "sales_amount"
    )
    totals = rollup_with_distinct(
        lines,
        PRODUCT_HIERARCHY,
        sums={
            "lines": lit(1),
            "units": col("quantity"),
            "revenue": col("sales_amount"),
        },
        distinct={"order_count": "order_number", "customers": "customer_id"},
        row_count=mart.most_lines(),
    )
    return totals.withColumn("revenue", col("revenue").cast(MONEY_TOTAL)).select(
        "depth",
        *PRODUCT_HIERARCHY,
        "lines",
        "order_count",
        "customers",
        "units",
        "revenue",
    )


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and the year-over-year ratio per category."""
    lines = Mart(spark, source).lines("category", "order_date", "sales_amount")
    monthly = (
        lines.filter("order_date IS NOT NULL")
        .groupBy("category", month_start("order_date").alias("order_month"))
        .agg(sum_money("sales_amount").alias("revenue"))
    )
    ytd_window = Window.partitionBy("category", year("order_month")).orderBy(
        "order_month"
    )
    month_window = Window.partitionBy("category").orderBy(month_number("order_month"))
    return monthly.withColumns(
        {
            "revenue_ytd": F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL),
            "revenue_prior_year": F.max("revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumn("growth", ratio("revenue", "revenue_prior_year"))


def revenue_bridge(
    spark: SparkSession,
    source: str,
    first_year: int = FIRST_REPORT_DAY.year + 1,
    last_year: int = LAST_REPORT_DAY.year,
) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, gained and lost effects.

    Products sold in only one of the two years count as gained or lost. For the rest, current units
    at the prior year's average price, rounded to the cent, separate the volume and price effects.
    Only lines with an order date, an amount and a positive quantity are included.
    """
    mart = Mart(spark, source)
    lines = mart.lines(
        "category", "product_number", "order_date", "quantity", "sales_amount"
    )
    valid_lines = lines.filter("quantity > 0 AND sales_amount IS NOT NULL")
    yearly = partial_aggregate(
        valid_lines.withColumn("sold_in", year("order_date")),
        mart.most_lines(),
        ["product_number"],
        [F.sum(name).alias(name) for name in ("quantity", "sales_amount")],
        within=["category", "sold_in"],
    )
    year_over_year = (
        yearly.selectExpr(
            "*", "stack(2, sold_in, false, sold_in + 1, true) AS (year, is_prior)"
        )
        .filter(col("year").between(first_year, last_year))
        .groupBy("category", col("year").alias("order_year"), "product_number")
        .agg(
            expr("sum(sales_amount) FILTER (WHERE is_prior) AS prior"),
            expr("sum(quantity) FILTER (WHERE is_prior) AS prior_units"),
            expr("sum(sales_amount) FILTER (WHERE NOT is_prior) AS present"),
            expr("sum(quantity) FILTER (WHERE NOT is_prior) AS units"),
        )
    )
    # Round half up using integer arithmetic on cents, because decimal division would round twice.
    numerator = "((prior * 200)::decimal(38,0) * units + prior_units)"
    cents = f"({numerator} - {numerator} % (2 * prior_units)) / (2 * prior_units)"

    def sum_effect(delta_expr: str) -> Column:
        return sum_or_zero(expr(delta_expr)).cast(EFFECT_TOTAL)

    return (
        year_over_year.withColumn(
            "at_prior_price", expr(f"({cents} / 100)::{EFFECT_TOTAL}")
        )
        .groupBy("category", "order_year")
        .agg(
            sum_money("prior").alias("prior_revenue"),
            sum_effect("at_prior_price - prior").alias("volume_effect"),
            sum_effect("present - at_prior_price").alias("price_effect"),
            sum_money(expr("if(prior IS NULL, present, 0)")).alias("gained_revenue"),
            sum_money(expr("if(present IS NULL, prior, 0)")).alias("lost_revenue"),
            sum_money("present").alias("revenue"),
        )
    )


def revenue_by_age_gender(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate buyers, lines and revenue by age decade at purchase, gender and marital status."""
    lines = Mart(spark, source).lines(
        "customer_id",
        "birthdate",
        "gender",
        "marital_status",
        "order_date",
        "sales_amount",
    )
    with_age = lines.withColumn("age", age_in_years("birthdate", "order_date"))
    return with_age.groupBy(
        expr("age - age % 10 AS age_band"), "gender", "marital_status"
    ).agg(
        count_distinct("customer_id").alias("customers"),
        count("*").alias("lines"),
        sum_money("sales_amount").alias("revenue"),
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate percentiles of line amounts per category using mergeable sketches.

    Each result is an observed amount with relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    lines = (
        Mart(spark, source)
        .lines("category", "sales_amount")
        .filter("sales_amount IS NOT NULL")
    )
    probabilities = [percent / 100 for percent in AMOUNT_PERCENTS]
    quantiles = lines.groupBy("category").agg(
        count("*").alias("lines"),
        lit(list(AMOUNT_PERCENTS)).alias("pct"),
        percentile_approx("sales_amount", probabilities, QUANTILE_ACCURACY).alias(
            "amount"
        ),
    )
    exploded = quantiles.select(
        "category", "lines", inline(arrays_zip("pct", "amount"))
    )
    return exploded.select("category", "pct", "lines", "amount")
