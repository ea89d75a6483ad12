"""Upserts that maintain each customer's latest state under a stable surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from starmart import schemas
from starmart.incremental.merge import merge_into_buckets
from starmart.operators.cleansing import keep_latest
from starmart.operators.ordering import number_rows
from starmart.plans.cleaning import (
    CUSTOMER_TEXT,
    latest_customer_records,
    standardise_customers,
)
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table, nested, schema_of
from starmart.sources.warehouse import Warehouse

IDS_PER_RANGE = 2**10

# The raw text is stored with the cleaned columns because it breaks ties between same-day records.
CUSTOMER_STATE = schema_of(
    *schemas.CLEAN_CUSTOMERS.schema,
    nested("raw", schemas.RAW_CUSTOMERS, CUSTOMER_TEXT),
    bucket="int",
)
KEYED_CUSTOMERS = Table(
    schemas.CURATED,
    "keyed_customers",
    schema_of(
        *CUSTOMER_STATE,
        customer_key="bigint",
        inserted_batch="int",
        updated_batch="int",
    ),
    partition_by="bucket",
)


def customer_id_range() -> Column:
    """Return the id range index, used to place consecutive customer ids in the same bucket."""
    return expr(f"cst_id DIV {IDS_PER_RANGE}")


def build_customer_states(raw_customers: DataFrame) -> DataFrame:
    """Return each customer's latest record, cleaned, with its original text in a ``raw`` struct."""
    latest = latest_customer_records(raw_customers).withColumn(
        "raw", struct(*CUSTOMER_TEXT)
    )
    return standardise_customers(latest)


def newest_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest state per customer, preferring the stored row for identical records."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return keep_latest(combined, ["cst_id"], "cst_create_date", ["raw", "is_new"]).drop(
        "is_new"
    )


def upsert_customers(
    warehouse: Warehouse, raw_customers: DataFrame, batch_number: int
) -> bool:
    """Upsert raw customer records into ``curated.keyed_customers``.

    An older record never overwrites a newer one. New ids are assigned the next surrogate keys in
    id order. Returns False if the batch was already applied.
    """

    def merge_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        stored_keys = stored.select("cst_id", "customer_key", "inserted_batch")
        new_ids = incoming.select("cst_id").join(stored_keys, "cst_id", "left_anti")
        # Keys are contiguous, so the max key equals the row count stored in the Parquet footers.
        next_key = warehouse.read(KEYED_CUSTOMERS).count() + 1
        new_keys = number_rows(new_ids, "customer_key", ["cst_id"], first=next_key)
        keys = stored_keys.unionByName(
            new_keys.withColumn("inserted_batch", lit(batch_number))
        )
        updates = incoming.join(keys, "cst_id").withColumn(
            "updated_batch", lit(batch_number)
        )
        return newest_states(stored, updates)

    batch = Batch(str(batch_number))
    states = build_customer_states(raw_customers)
    return merge_into_buckets(
        warehouse, KEYED_CUSTOMERS, batch, states, customer_id_range(), merge_states
    )


def keyed_customers(warehouse: Warehouse) -> DataFrame:
    """Read the stored customers with the batch numbers that inserted and last updated them."""
    return warehouse.read(KEYED_CUSTOMERS).select(
        "customer_key",
        *schemas.CLEAN_CUSTOMERS.columns,
        "inserted_batch",
        "updated_batch",
    )
