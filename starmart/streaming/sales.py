"""Streaming jobs that build the sales fact, daily revenue and dated orders from raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.dates import code_to_date, is_date_code, month_of_code
from starmart.functions.numbers import abs_as_long, sum_money, sum_or_zero
from starmart.functions.text import blank_to_null
from starmart.incremental.merge import merge_into_buckets, partitions_of
from starmart.operators.frames import select_once, union_all
from starmart.operators.joins import prepare_lookup, split_by_keys
from starmart.plans import facts
from starmart.plans.cleaning import clean_sales, day_before_shipping
from starmart.plans.rules import Rules
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import Inbox, start_stream

# Orders whose numbers differ only in this many trailing characters share a bucket.
ORDER_SUFFIX_DIGITS = 3

LIVE_FACT_SALES = Table(
    schemas.CURATED, "live_fact_sales", schema_of(*schemas.FACT_SALES.schema.fields[1:])
)
LIVE_UNRESOLVED_SALES = Table(
    schemas.QUARANTINE,
    "live_unresolved_sales",
    schema_of(*schemas.CLEAN_SALES.schema, customer_key="bigint", product_key="bigint"),
)
SEEN_LINES = Table(
    schemas.INGESTION,
    "seen_sales_lines",
    schema_of(*schemas.RAW_SALES.schema, order_month="int"),
    partition_by="order_month",
    sort_by=("sls_order_dt",),
)
DAILY_REVENUE = Table(
    schemas.CURATED,
    "daily_revenue",
    schema_of(order_date="date", lines="bigint", units="bigint", revenue="money_total"),
)
DATED_ORDERS = Table(
    schemas.CURATED,
    "dated_orders",
    schema_of(
        order_number="string",
        order_date="date",
        date_source="string",
        lines="bigint",
        undated_lines="bigint",
        amount="money_total",
        bucket="int",
    ),
    partition_by="bucket",
)


def stream_fact(
    warehouse: Warehouse, inbox: Inbox, date_fixes: DataFrame
) -> StreamingQuery:
    """Look up dimension keys for incoming lines and append them to ``curated.live_fact_sales``.

    An order may still be incomplete, so dates are repaired only from ``date_fixes``. The lookup
    uses the dimensions published at stream start, which must follow the corrected rules. Lines
    with an unresolved key are quarantined.
    """
    dimensions = (schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCTS)
    warehouse.require(*dimensions)
    warehouse.require_rules(Rules.CORRECTED, schemas.DIM_CUSTOMERS)
    key_resolver = facts.KeyResolver.of(*warehouse.read_together(*dimensions))
    targets = [LIVE_FACT_SALES, LIVE_UNRESOLVED_SALES]
    columns = facts.line_columns(
        [*LIVE_FACT_SALES.columns, *LIVE_UNRESOLVED_SALES.columns]
    )
    destination = when(facts.is_resolved(), LIVE_FACT_SALES.name).otherwise(
        LIVE_UNRESOLVED_SALES.name
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        keyed_sales = select_once(
            key_resolver.resolve(clean_sales(batch_df, date_fixes)), columns
        )
        changes = warehouse.stage_routed(keyed_sales, destination, append=targets)
        warehouse.publish(*changes, batch=batch)

    stream_df = inbox.read(warehouse.spark, schemas.RAW_SALES)
    return start_stream("fact", stream_df, inbox, warehouse, targets, write_batch)


def stream_revenue(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Update ``curated.daily_revenue``, deduplicating sales lines within and across batches."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        seen_lines_change = warehouse.stage_append(
            SEEN_LINES, _deduplicate_against_seen(warehouse, batch_df)
        )
        new_sales = warehouse.read_added(seen_lines_change).select(
            code_to_date("sls_order_dt").alias("order_date"),
            lit(1).alias("lines"),
            abs_as_long("sls_quantity").alias("units"),
            F.abs("sls_sales").alias("revenue"),
        )
        daily_totals = (
            union_all([warehouse.read(DAILY_REVENUE), new_sales])
            .groupBy("order_date")
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("lines", "units", "revenue")
                )
            )
        )
        warehouse.publish(
            seen_lines_change, warehouse.stage(DAILY_REVENUE, daily_totals), batch=batch
        )

    stream_df = inbox.read(warehouse.spark, schemas.RAW_SALES)
    with_month_df = stream_df.withColumn("order_month", month_of_code("sls_order_dt"))
    return start_stream(
        "revenue",
        with_month_df,
        inbox,
        warehouse,
        [DAILY_REVENUE, SEEN_LINES],
        write_batch,
    )


def stream_orders(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert order totals into ``curated.dated_orders``, updating dates as more lines arrive.

    Each order uses its earliest valid order date, falling back to the day before its earliest ship
    date; ``date_source`` records which was used. Lines without an order number are ignored.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        order_prefix = expr(
            f"left(order_number, length(order_number) - {ORDER_SUFFIX_DIGITS})"
        )
        merge_into_buckets(
            warehouse,
            DATED_ORDERS,
            batch,
            _as_orders(batch_df),
            order_prefix,
            _merge_orders,
        )

    stream_df = inbox.read(warehouse.spark, schemas.RAW_SALES)
    projected_df = stream_df.select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_sales"
    )
    return start_stream(
        "orders", projected_df, inbox, warehouse, [DATED_ORDERS], write_batch
    )


def dated_orders(warehouse: Warehouse) -> DataFrame:
    """Read the current snapshot of the orders maintained by the stream."""
    return warehouse.read(DATED_ORDERS).drop("bucket")


def _deduplicate_against_seen(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the distinct lines that did not appear in an earlier batch.

    Duplicates share an order date, so only stored lines with the batch's order dates are read. Of
    those, only the few whose hash may match the batch are shuffled for a full comparison.
    """
    batch_lookup = prepare_lookup(lines)
    date_codes = partitions_of(
        batch_lookup.unhinted, expr("if(order_month = 0, 0, sls_order_dt)")
    )
    candidates = warehouse.read(
        SEEN_LINES, {date_code // 100 for date_code in date_codes}
    ).filter(
        f"order_month = 0 OR sls_order_dt IN ({', '.join(map(str, [0, *date_codes]))})"
    )
    seen_lines, _ = split_by_keys(candidates, batch_lookup, lines.columns)
    combined_lines = union_all(
        [batch_lookup.unhinted, seen_lines.withColumn("seen", lit(True))]
    )
    seen_counts = combined_lines.groupBy(*lines.columns).agg(
        count("seen").alias("seen")
    )
    return seen_counts.filter("seen = 0").drop("seen")


def _as_orders(lines: DataFrame) -> DataFrame:
    """Convert each sales line to a single-line order record."""
    has_valid_date = is_date_code("sls_order_dt")
    date_source = when(has_valid_date, "order").when(
        is_date_code("sls_ship_dt"), "shipping"
    )
    orders = lines.select(
        blank_to_null("sls_ord_num").alias("order_number"),
        coalesce(code_to_date("sls_order_dt"), day_before_shipping()).alias(
            "order_date"
        ),
        date_source.otherwise("none").alias("date_source"),
        lit(1).alias("lines"),
        (~has_valid_date).cast("int").alias("undated_lines"),
        F.abs("sls_sales").alias("amount"),
    )
    return orders.filter("order_number IS NOT NULL")


def _merge_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    min_stated_date_sql = "min(if(date_source = 'order', order_date, NULL))"
    return (
        stored.unionByName(incoming)
        .groupBy("order_number")
        .agg(
            expr(f"coalesce({min_stated_date_sql}, min(order_date)) AS order_date"),
            expr(f"""CASE WHEN {min_stated_date_sql} IS NOT NULL THEN 'order'
                         WHEN min(order_date) IS NOT NULL THEN 'shipping'
                         ELSE 'none' END AS date_source"""),
            sum_or_zero("lines").alias("lines"),
            sum_or_zero("undated_lines").alias("undated_lines"),
            sum_money("amount").alias("amount"),
        )
    )
