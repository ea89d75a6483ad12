"""Streaming upserts into the cleaned customer table, with support for out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.incremental.customers import (
    CUSTOMER_STATE,
    build_customer_states,
    customer_id_range,
    newest_states,
)
from starmart.incremental.merge import merge_into_buckets
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import Inbox, start_stream

LATEST_CUSTOMERS = Table(
    schemas.TRANSFORMATION, "latest_customers", CUSTOMER_STATE, partition_by="bucket"
)


def stream_customers(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert incoming raw customer records. A late, older record never overwrites a newer one."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        states = build_customer_states(batch_df)
        merge_into_buckets(
            warehouse,
            LATEST_CUSTOMERS,
            batch,
            states,
            customer_id_range(),
            newest_states,
        )

    stream_df = inbox.read(warehouse.spark, schemas.RAW_CUSTOMERS)
    return start_stream(
        "customers", stream_df, inbox, warehouse, [LATEST_CUSTOMERS], write_batch
    )


def latest_customers(warehouse: Warehouse) -> DataFrame:
    """Read the current snapshot of the cleaned customers maintained by the stream."""
    return warehouse.read(LATEST_CUSTOMERS).select(*schemas.CLEAN_CUSTOMERS.columns)
