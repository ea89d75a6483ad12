"""Predict which orders will ship after their due date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, log, zeroifnull

from starmart.models.classification import fit_logistic_regression, evaluate_predictions
from starmart.operators.cleansing import drop_incomplete
from starmart.operators.joins import Lookup, join_on, prepare_lookup
from starmart.operators.tasks import partial_aggregate
from starmart.plans.mart import Mart
from starmart.runtime.scratch import materialize
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

SHRINKAGE_ORDERS = 20

# Features available when an order is placed. All are categorical.
FEATURES = {
    "country": "min(country)",
    "month": "month(min(order_date))",
    "days_allowed": "min(days_allowed)",
    "size_class": "floor(log2(sum(lines)))",
}


def order_outcomes(lines: DataFrame, row_count: int) -> DataFrame:
    """Aggregate lines with complete dates into each order's date, features and ``late`` label.

    An order is late if any of those lines shipped after its due date.
    """
    valid_lines = drop_incomplete(
        lines, ["order_number", "order_date", "shipping_date", "due_date"]
    )
    measures = [
        F.min("order_date").alias("order_date"),
        expr("bool_or(shipping_date > due_date) AS late"),
        F.min("country").alias("country"),
        expr("min(datediff(due_date, order_date)) AS days_allowed"),
        count("*").alias("lines"),
    ]
    partial_aggs = partial_aggregate(valid_lines, row_count, ["order_number"], measures)
    return partial_aggs.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        bool_or("late").alias("late"),
        *(
            expr(f"coalesce(string({sql}), '') AS {name}")
            for name, sql in FEATURES.items()
        ),
    )


def category_risks(train_df: DataFrame) -> Lookup:
    """Compute the log ratio of the late rate to the base rate per ``feature`` and ``category``.

    Categories with fewer orders are shrunk more strongly towards the base rate.
    """
    counts = [expr("sum(weight) AS orders"), expr("sum(if(late, weight, 0)) AS late")]
    order_count, late_count = train_df.agg(*counts).first()
    base_rate = ((late_count or 0) + 1) / ((order_count or 0) + 2)
    smoothed_rate = (col("late") + SHRINKAGE_ORDERS * base_rate) / (
        col("orders") + SHRINKAGE_ORDERS
    )
    return prepare_lookup(
        train_df.unpivot(["late", "weight"], list(FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(*counts)
        .select("feature", "category", log(smoothed_rate / base_rate).alias("risk"))
    )


def with_risks(orders: DataFrame, risks: Lookup) -> DataFrame:
    """Target-encode each feature as its category's risk. Unseen categories get 0 (base rate)."""
    for name in FEATURES:
        feature_risks = risks.unhinted.filter(col("feature") == name).drop("feature")
        joined = join_on(orders, risks.no_larger(feature_risks), name, "category")
        orders = joined.withColumn(name, zeroifnull("risk")).drop("risk")
    return orders


def late_shipment_model(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on orders before the cutoff and predict the late-shipment probability of the rest.

    Orders with the same features and label are aggregated into weighted rows, so the training set
    does not grow with the history. Metrics are written to ``audit.late_shipment_quality``.
    """
    mart = Mart(spark, source)
    lines = mart.lines(
        "order_number", "country", "order_date", "shipping_date", "due_date"
    )
    orders = materialize(order_outcomes(lines, mart.most_lines()))
    train_orders = orders.filter(col("order_date") < cutoff)
    train_df = materialize(
        train_orders.groupBy("late", *FEATURES).agg(count("*").alias("weight"))
    )
    risks = category_risks(train_df)
    probability = fit_logistic_regression(
        with_risks(train_df, risks), list(FEATURES), "late"
    )
    holdout_orders = orders.filter(col("order_date") >= cutoff)
    predictions = with_risks(holdout_orders, risks).withColumn(
        "probability", probability
    )
    metrics = evaluate_predictions(predictions, "late")
    Warehouse.at(spark, warehouse).report("late_shipment_quality", metrics)
    return predictions.select("order_number", "late", "probability")
