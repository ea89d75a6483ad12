"""Test that streams match their SQL definitions despite out-of-order data, crashes and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starmart.sources.delivery import open_delivery
from starmart.sources.warehouse import Warehouse
from starmart.streaming import customers, extracts, runner, sales
from starmart.streaming.runner import Inbox
from tests.support import assert_matches_sql_definition


class CrashAfterPublish(Warehouse):
    """Simulate the worst-case crash: after rows are published, before Spark commits the batch."""

    def publish(self, *changes, **record):
        super().publish(*changes, **record)
        raise InterruptedError("made-up crash")


@pytest.fixture
def run_through(spark, awkward_source, warehouse, tmp_path, monkeypatch):
    """Stream a table in random order as two files. The first run crashes; the second compacts."""
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)

    def run(table_name, start_stream):
        table = pq.read_table(f"{awkward_source}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        inbox = Inbox(str(tmp_path / "inbox"))
        Path(inbox.path).mkdir()
        pq.write_table(table.take(shuffled_indices[::2]), f"{inbox.path}/first.parquet")
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_stream(
                CrashAfterPublish(spark, warehouse.location), inbox
            ).awaitTermination()
        pq.write_table(
            table.take(shuffled_indices[1::2]), f"{inbox.path}/second.parquet"
        )
        start_stream(warehouse, inbox).awaitTermination()

    return run


def test_extracts(spark, awkward_source, warehouse, run_through):
    files = open_delivery(spark, awkward_source).files
    run_through("extract_lines", partial(extracts.stream_extracts, files=files))
    assert_matches_sql_definition(
        extracts.ingested_files(warehouse), awkward_source, "ingested_files"
    )


def test_latest_customers(awkward_source, warehouse, run_through):
    run_through("crm_cust_info", customers.stream_customers)
    assert_matches_sql_definition(
        customers.latest_customers(warehouse), awkward_source, "clean_customers"
    )


def test_daily_revenue(awkward_source, warehouse, run_through):
    run_through("crm_sales_details", sales.stream_revenue)
    assert_matches_sql_definition(
        warehouse.read(sales.DAILY_REVENUE), awkward_source, "daily_revenue"
    )


def test_dated_orders(awkward_source, warehouse, run_through):
    run_through("crm_sales_details", sales.stream_orders)
    assert_matches_sql_definition(
        sales.dated_orders(warehouse), awkward_source, "dated_orders"
    )


def test_polling_stream_ingests_files_on_arrival(awkward_source, warehouse, tmp_path):
    records = pq.read_table(f"{awkward_source}/crm_cust_info.parquet")
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    query = customers.stream_customers(warehouse, Inbox(str(inbox_dir), poll_seconds=1))
    try:
        for file_name, chunk in (
            ("a.parquet", records[60:]),
            ("b.parquet", records[:60]),
        ):
            pq.write_table(chunk, tmp_path / file_name)
            (tmp_path / file_name).rename(inbox_dir / file_name)
            # The first call may return on a directory listing that began before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql_definition(
        customers.latest_customers(warehouse), awkward_source, "clean_customers"
    )
