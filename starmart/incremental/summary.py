"""Incremental aggregation of monthly revenue by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, year

from starmart import schemas
from starmart.functions.columns import fill_default
from starmart.functions.dates import code_to_date, month_start
from starmart.functions.numbers import sum_money, sum_or_zero
from starmart.incremental.merge import merge_batch
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse

REVENUE_SUMMARY = Table(
    schemas.CURATED,
    "revenue_summary",
    schema_of(
        product_number="string",
        order_month="date",
        lines="bigint",
        units="bigint",
        revenue="money_total",
        batches="int",
        order_year="int",
    ),
    partition_by="order_year",
)


def add_to_revenue_summary(
    warehouse: Warehouse, sales: DataFrame, batch_number: int
) -> bool:
    """Aggregate cleaned sales lines into the summary without rereading earlier batches.

    Returns False if the batch was already applied.
    """
    order_month = month_start(code_to_date("sls_order_dt"))
    incoming = (
        sales.groupBy(
            expr("sls_prd_key AS product_number"), order_month.alias("order_month")
        )
        .agg(
            count("*").alias("lines"),
            sum_or_zero("sls_quantity").alias("units"),
            sum_money("sls_sales").alias("revenue"),
            lit(1).alias("batches"),
        )
        .withColumn("order_year", fill_default(year("order_month"), 0))
    )
    return merge_batch(
        warehouse, REVENUE_SUMMARY, Batch(str(batch_number)), incoming, _merge_summaries
    )


def revenue_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored summary. ``batches`` counts the batches that contributed to each row."""
    return warehouse.read(REVENUE_SUMMARY).drop("order_year")


def _merge_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    grouped = stored.unionByName(incoming).groupBy(
        "product_number", "order_month", "order_year"
    )
    measures = ("lines", "units", "revenue", "batches")
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in measures))
