"""Reports on changes to customer records over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, equal_null, lag, lead, row_number, struct

from starmart.functions.dates import shift_days
from starmart.operators.cleansing import drop_incomplete, keep_latest
from starmart.operators.profiling import diff_snapshots
from starmart.plans.cleaning import (
    CUSTOMER_TEXT,
    clean_customers,
    standardise_customers,
)
from starmart.sources.layers import raw_layer


def customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 customer history with version numbers and validity dates.

    Records are first deduplicated to one per customer per day, which bounds the size of each window
    partition. A record with unchanged attributes does not create a new version.
    """
    complete = drop_incomplete(raw_layer(spark, source).customers)
    daily = keep_latest(
        complete, ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TEXT
    )
    customer_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_TEXT)
    changes = (
        standardise_customers(daily)
        .withColumn(
            "repeats", equal_null(attributes, lag(attributes).over(customer_window))
        )
        .filter("NOT repeats")
    )
    return changes.select(
        "cst_id",
        row_number().over(customer_window).alias("version"),
        *CUSTOMER_TEXT,
        col("cst_create_date").alias("valid_from"),
        shift_days(lead("cst_create_date").over(customer_window), -1).alias("valid_to"),
    )


def customer_snapshot_diff(
    spark: SparkSession, source: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Return cleaned customers added or updated on or after ``since``, with the changed columns."""
    records = raw_layer(spark, source).customers
    prior_snapshot = clean_customers(records.filter(col("cst_create_date") < since))
    return diff_snapshots(prior_snapshot, clean_customers(records), "cst_id")
