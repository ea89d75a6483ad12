"""Audit daily batches for late-arriving facts and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, when

from starmart import schemas
from starmart.functions.dates import code_to_date
from starmart.functions.text import blank_to_null
from starmart.operators.cleansing import is_complete
from starmart.operators.frames import union_all
from starmart.operators.joins import Lookup, join_on, prepare_lookup
from starmart.plans.cleaning import product_number
from starmart.runtime.session import concurrently
from starmart.sources.layers import raw_layer, read_table
from starmart.sources.tables import Table


def arrival_delays(spark: SparkSession, source: str, late_days: int = 30) -> DataFrame:
    """Count late, early-arriving and orphaned sales lines per daily batch.

    A line is late if it arrives over ``late_days`` after its raw order date, which shows how far
    back reports get restated. It is ahead of its customer or product if their first usable record
    arrives in a later batch, so a retry would load it. It is orphaned if either never arrives.
    """
    raw = raw_layer(spark, source)

    def build_first_arrival_lookup(
        table: Table, key: Column, output_col: str
    ) -> Lookup:
        initial_df = raw[table.name].withColumn(
            "arrival_date", expr("DATE '1900-01-01'")
        )
        arrivals = union_all(
            [initial_df, read_table(spark, source, schemas.DAILY_TABLES[table])]
        )
        return prepare_lookup(
            arrivals.groupBy(key.alias("key")).agg(
                F.min("arrival_date").alias(output_col)
            )
        )

    customer_key = when(is_complete(schemas.RAW_CUSTOMERS.columns), col("cst_id"))
    product_key = blank_to_null(product_number("prd_key"))
    customers, products = concurrently(
        spark,
        lambda: build_first_arrival_lookup(
            schemas.RAW_CUSTOMERS, customer_key, "customer_since"
        ),
        lambda: build_first_arrival_lookup(
            schemas.RAW_PRODUCTS, product_key, "product_since"
        ),
    )
    lines = read_table(spark, source, schemas.DAILY_TABLES[schemas.RAW_SALES])
    lines = join_on(lines, customers, "sls_cust_id", "key")
    lines = join_on(lines, products, blank_to_null("sls_prd_key"), "key")
    delay_days = datediff("arrival_date", code_to_date("sls_order_dt"))
    return lines.groupBy("arrival_date").agg(
        count("*").alias("lines"),
        count_if(delay_days > late_days).alias("late_lines"),
        F.max(delay_days).alias("longest_delay_days"),
        expr("count_if(customer_since > arrival_date) AS ahead_of_customer"),
        expr("count_if(product_since > arrival_date) AS ahead_of_product"),
        expr(
            "count_if(customer_since IS NULL OR product_since IS NULL) AS orphaned_lines"
        ),
    )
