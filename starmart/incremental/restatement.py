"""Sales partitioned by order month, restated when new order date corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, struct

from starmart import schemas
from starmart.functions.dates import month_of_code
from starmart.functions.numbers import sum_money
from starmart.incremental.merge import partitions_of
from starmart.operators.cleansing import override_by_key
from starmart.operators.frames import union_all
from starmart.plans.cleaning import clean_sales
from starmart.sources.tables import Table, nested, schema_of
from starmart.sources.warehouse import Warehouse

# Corrections are keyed on the raw order number, so it is stored alongside the trimmed one.
SALES_BY_MONTH = Table(
    schemas.TRANSFORMATION,
    "sales_by_month",
    schema_of(
        *schemas.CLEAN_SALES.schema,
        nested("raw", schemas.RAW_SALES, ["sls_ord_num"]),
        order_month="int",
    ),
    partition_by="order_month",
)


def store_sales_by_month(
    warehouse: Warehouse, sales: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Clean raw sales, apply the corrections and overwrite ``transformation.sales_by_month``."""
    cleaned = clean_sales(sales.withColumn("raw", struct("sls_ord_num")), corrections)
    by_month = cleaned.withColumn("order_month", month_of_code("sls_order_dt"))
    return warehouse.replace(SALES_BY_MONTH, by_month)


def restate_order_dates(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply order date corrections, rewriting only the old and new partitions of changed lines.

    Returns each month's line count and amount before and after, and whether it was rewritten.
    """
    corrections = corrections.selectExpr(
        "sls_ord_num AS delivered_number", "new_order_dt"
    )

    def add_join_key(stored: DataFrame) -> DataFrame:
        return stored.withColumn("delivered_number", col("raw.sls_ord_num"))

    def restate(stored: DataFrame) -> DataFrame:
        corrected = override_by_key(
            add_join_key(stored), "delivered_number", "sls_order_dt", corrections
        )
        restated = corrected.withColumn("order_month", month_of_code("sls_order_dt"))
        return restated.select(*stored.columns)

    sales_before = warehouse.read(SALES_BY_MONTH)
    affected_months = (
        add_join_key(sales_before)
        .join(corrections, "delivered_number")
        .filter("sls_order_dt IS DISTINCT FROM new_order_dt")
        .select(
            explode(array("order_month", month_of_code("new_order_dt"))).alias("month")
        )
    )
    affected_partitions = partitions_of(affected_months, "month")
    if affected_partitions:
        warehouse.publish(
            warehouse.stage_rewrite(SALES_BY_MONTH, affected_partitions, restate)
        )

    snapshots = {"before": sales_before, "after": warehouse.read(SALES_BY_MONTH)}
    lines = union_all(
        df.selectExpr(
            "order_month", f"1 AS line_{label}", f"sls_sales AS sales_{label}"
        )
        for label, df in snapshots.items()
    )
    return lines.groupBy("order_month").agg(
        *(count(f"line_{label}").alias(f"lines_{label}") for label in snapshots),
        *(sum_money(f"sales_{label}").alias(f"amount_{label}") for label in snapshots),
        col("order_month").isin(affected_partitions).alias("rewritten"),
    )
