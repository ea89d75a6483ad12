"""Predict which existing customers will order again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from starmart.models.classification import fit_logistic_regression, evaluate_predictions
from starmart.plans.mart import Mart
from starmart.runtime.scratch import materialize
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

YEAR = timedelta(days=365)

# ``age`` is the number of days from the order date to the cutoff, or null on or after the cutoff.
FEATURES = {
    "recency": "ln(min(age))",
    "tenure": "ln(max(age))",
    "order_days": "ln(count(age))",
    "order_days_last_quarter": "log1p(count_if(age <= 91))",
    "order_days_last_year": "log1p(count_if(age <= 365))",
    "usual_pauses_missed": "log1p(min(age) * (count(age) - 1) / (max(age) - min(age) + 30))",
    "years_away": "min(age) / 365",
}


def customer_snapshots(
    purchases: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and the ``bought`` label per ``cutoff`` and existing customer."""
    order_days = (
        purchases.select("customer_id", "order_date")
        .distinct()
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn(
            "age", expr("if(order_date < cutoff, datediff(cutoff, order_date), NULL)")
        )
    )
    snapshots = order_days.groupBy("cutoff", "customer_id").agg(
        expr(
            f"bool_or(order_date >= cutoff AND order_date < cutoff + {horizon_days}) AS bought"
        ),
        *(expr(f"{feature_sql} AS {name}") for name, feature_sql in FEATURES.items()),
    )
    return snapshots.filter("recency IS NOT NULL")


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    cutoff: date = date(2024, 7, 1),
    horizon_days: int = 184,
) -> DataFrame:
    """Score each existing customer's probability of ordering within ``horizon_days`` of the cutoff.

    The model is trained on the same period one year earlier, which has the same seasonality and
    ends before the cutoff. Evaluation metrics are written to ``audit.repeat_purchase_quality``.
    """
    if horizon_days > YEAR.days:
        raise ValueError(
            "a horizon of over a year would let training see beyond the cut-off"
        )
    purchases = Mart(spark, source).purchases()
    snapshots = materialize(
        customer_snapshots(purchases, [cutoff - YEAR, cutoff], horizon_days)
    )
    training_df = snapshots.filter(col("cutoff") < cutoff).withColumn("weight", lit(1))
    probability = fit_logistic_regression(training_df, list(FEATURES), "bought")
    scored_df = snapshots.filter(col("cutoff") == cutoff).withColumn(
        "probability", probability
    )
    metrics = evaluate_predictions(scored_df, "bought")
    Warehouse.at(spark, warehouse).report("repeat_purchase_quality", metrics)
    return scored_df.select("customer_id", "bought", "probability")
