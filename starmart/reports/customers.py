"""Customer reports on purchasing patterns, retention and activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    lit,
    negative,
    sort_array,
    when,
)

from starmart.functions.dates import is_date_code, month_number, month_start
from starmart.functions.numbers import sum_money, ratio, sum_or_zero
from starmart.operators.frames import union_all
from starmart.operators.intervals import daily_levels
from starmart.operators.quantiles import exact_quantiles
from starmart.plans.mart import Mart
from starmart.plans.rules import AS_OF, FIRST_REPORT_DAY, LAST_REPORT_DAY
from starmart.runtime.scratch import materialize
from starmart.schemas import CURATED
from starmart.sources.layers import raw_layer
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

ACTIVITY_DAYS = (1, 30, 365)
QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}
MEASURE_BAND = 500

# An HLL sketch with 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
MONTHLY_BUYERS = Table(
    CURATED, "monthly_buyers", schema_of(month="int", lines="bigint", sketch="binary")
)


def customer_lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order count, revenue, order date range, longest gap and top category.

    A single pass aggregates lines to each customer's distinct orders, dates and categories, so the
    collected array holds at most one entry per calendar day, even for the largest accounts.
    """
    mart = Mart(spark, source)
    group_cols = ["order_number", "order_date", "category"]
    grouped = (
        mart.lines("customer_id", *group_cols, "sales_amount")
        .groupingSets(
            [["customer_id", name] for name in group_cols], "customer_id", *group_cols
        )
        .agg(
            when(grouping("category") == 0, sum_money("sales_amount")).alias("revenue")
        )
    )
    summary = (
        union_all([grouped, mart.customers("customer_id")])
        .groupBy("customer_id")
        .agg(
            count("order_number").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            sort_array(collect_list("order_date")).alias("days"),
            expr(
                "min_by(category, struct(-revenue, category)) FILTER (WHERE category IS NOT NULL)"
            ).alias("top_category"),
        )
    )
    return summary.selectExpr(
        "customer_id",
        "order_count",
        "revenue",
        "array_min(days) AS first_order_date",
        "array_max(days) AS last_order_date",
        "array_max(transform(days, (d, i) -> datediff(get(days, i + 1), d))) AS longest_gap_days",
        "top_category",
    )


def rfm_measures(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, distinct order days and spend before ``as_of``."""
    return (
        purchases.filter(col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("frequency"),
            sum_money("sales_amount").alias("monetary"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend. Ties get the same score.

    A score is 1 plus the number of quintile boundaries the buyer strictly outperforms. This needs
    four exact cut points per measure and avoids a global ranking of buyers.
    """
    measures = materialize(
        rfm_measures(Mart(spark, source).purchases("sales_amount"), as_of)
    )
    metrics = {
        "r_score": negative("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = measures.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = exact_quantiles(
        unpivoted, ["score"], "merit", QUINTILES, MEASURE_BAND
    ).collect()
    scores = {score_col: lit(1) for score_col in metrics}
    for score_col, *cutoffs in quintiles:
        scores[score_col] += sum(
            (metrics[score_col] > cutoff).cast("int") for cutoff in cutoffs
        )
    return measures.withColumns(scores)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly active customers, retention and revenue by first-purchase month cohort."""
    monthly = (
        Mart(spark, source)
        .purchases("sales_amount")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_number("month") - month_number("cohort_month")
    cohort_activity = monthly.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def rolling_active_customers(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Return exact daily counts of customers with an order in the last 1, 30 and 365 days.

    Each order date starts an activity interval that ends when the period expires or the customer
    orders again. A customer's intervals never overlap, so summing them gives a distinct count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_days = Mart(spark, source).purchases().distinct()
    intervals = order_days.withColumn("next", lead("order_date").over(customer_window))

    delta_exprs = [f"order_date, {', '.join('1' for _ in ACTIVITY_DAYS)}"]
    for period in ACTIVITY_DAYS:
        decrements = ", ".join(
            "-1" if days == period else "0" for days in ACTIVITY_DAYS
        )
        delta_exprs.append(f"least(order_date + {period}, next), {decrements}")
    deltas = intervals.selectExpr(
        f"stack({len(delta_exprs)}, {', '.join(delta_exprs)})"
    ).toDF("report_date", *(f"customers_{days}d" for days in ACTIVITY_DAYS))
    return daily_levels(deltas, "report_date", first_day, last_day)


def approx_distinct_customers(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Store monthly HLL sketches, then estimate distinct buyers per month, per year and overall.

    Only raw lines with a customer ID and a valid order date are included.
    """
    sales = raw_layer(spark, source).sales
    monthly = (
        sales.filter(isnotnull("sls_cust_id") & is_date_code("sls_order_dt"))
        .groupBy(expr("sls_order_dt DIV 100 AS month"))
        .agg(
            hll_sketch_agg("sls_cust_id", SKETCH_PRECISION).alias("sketch"),
            count("*").alias("lines"),
        )
    )
    return buyers_per_period(
        Warehouse.at(spark, warehouse).replace(MONTHLY_BUYERS, monthly)
    )


def buyers_per_period(monthly_buyers: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into one row per month, one per year and an 'all' total."""
    periods = "format_string('%d-%02d', month DIV 100, month % 100), string(month DIV 100), 'all'"
    return (
        monthly_buyers.withColumn("period", expr(f"explode(array({periods}))"))
        .groupBy("period")
        .agg(
            sum_or_zero("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
