"""Test that incremental merges match a full reload regardless of how rows are batched."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart import cli, schemas
from starmart.incremental import customers, parking, products, restatement, summary
from tests.support import assert_matches_sql_definition, to_multiset, create_df, run_sql


def split_into_batches(spark, source, table, num_batches=3):
    rows, _ = run_sql(source, f"FROM {table.name}")
    return [
        create_df(spark, rows[start::num_batches], table.schema)
        for start in range(num_batches)
    ]


def record(cst_id, name, year):
    return cst_id, "K", name, "Moss", "M", "F", date(year, 1, 1)


def make_sales_line(order_number, order_date, customer_id=1):
    return (
        order_number,
        "P",
        customer_id,
        order_date,
        None,
        None,
        Decimal(10),
        1,
        Decimal(10),
    )


def test_out_of_order_customer_upserts_match_full_reload(
    spark, awkward_source, warehouse
):
    keys = set()
    for batch_number, batch_df in enumerate(
        split_into_batches(spark, awkward_source, schemas.RAW_CUSTOMERS)
    ):
        assert customers.upsert_customers(warehouse, batch_df, batch_number)
        stored_df = customers.keyed_customers(warehouse)
        previous_keys, keys = keys, set(
            stored_df.select("customer_key", "cst_id").collect()
        )
        assert previous_keys <= keys
    assert not customers.upsert_customers(warehouse, batch_df, batch_number)
    assert sorted(key for key, _ in keys) == list(range(1, len(keys) + 1))
    cleaned_df = stored_df.select(*schemas.CLEAN_CUSTOMERS.columns)
    assert_matches_sql_definition(cleaned_df, awkward_source, "clean_customers")


def test_out_of_order_product_version_merges_match_full_reload(
    spark, awkward_source, warehouse
):
    def read_history():
        return products.product_history(warehouse, batch_number)

    for batch_number, batch_df in enumerate(
        split_into_batches(spark, awkward_source, schemas.RAW_PRODUCTS)
    ):
        previous_history = to_multiset(read_history().drop("action"))
        assert products.merge_product_versions(warehouse, batch_df, batch_number)
        assert read_history().filter("action = 'inserted'").count() == batch_df.count()
        assert (
            to_multiset(read_history().filter("action = 'unchanged'").drop("action"))
            <= previous_history
        )
    assert not products.merge_product_versions(warehouse, batch_df, batch_number)

    cost_overflow_rows = [(1, "SH-TN-P-1", "Tent", 10**8, "R", None, None)]
    with pytest.raises(PySparkException):
        products.merge_product_versions(
            warehouse, create_df(spark, cost_overflow_rows, batch_df.schema), 99
        )
    assert_matches_sql_definition(
        read_history().drop("action"), awkward_source, "clean_products"
    )


def test_restatement_rewrites_only_affected_month_partitions(spark, warehouse):
    lines = [
        make_sales_line("A", 20240105),
        make_sales_line("B", 0),
        make_sales_line(" A", 20240305),
        make_sales_line("C", 20240405),
    ]
    fixes = [("A", 20240201), ("B", 20240202), ("C", 20240405)]
    fixes = create_df(spark, fixes, schemas.ORDER_DATE_FIXES.schema)
    sales_df = create_df(spark, lines, schemas.RAW_SALES.schema)
    restatement.store_sales_by_month(warehouse, sales_df, fixes.limit(0))
    unaffected_files = warehouse.read(
        restatement.SALES_BY_MONTH, [202403, 202404]
    ).inputFiles()

    months_df = restatement.restate_order_dates(warehouse, fixes).drop(
        "amount_before", "amount_after"
    )
    assert to_multiset(months_df) == to_multiset(
        [(0, 1, 0, True), (202401, 1, 0, True), (202402, 0, 2, True)]
        + [(202403, 1, 1, False), (202404, 1, 1, False)]
    )
    assert set(unaffected_files) < set(
        warehouse.read(restatement.SALES_BY_MONTH).inputFiles()
    )

    folders = warehouse.folders(restatement.SALES_BY_MONTH)
    assert (
        restatement.restate_order_dates(warehouse, fixes).filter("rewritten").isEmpty()
    )
    assert warehouse.folders(restatement.SALES_BY_MONTH) == folders


def test_pending_sales_load_once_for_late_arriving_customers(spark, warehouse):
    def make_customers_df(*ids):
        return create_df(
            spark, [record(i, "a", 2020) for i in ids], schemas.CLEAN_CUSTOMERS.schema
        )

    lines = [make_sales_line("A", 0, customer_id) for customer_id in (1, 2, 2, 3, None)]
    sales_df = create_df(spark, lines, schemas.CLEAN_SALES.schema)
    assert parking.load_or_defer_sales(warehouse, sales_df, make_customers_df(1), 1)
    assert not parking.load_or_defer_sales(warehouse, sales_df, make_customers_df(1), 1)
    for _ in range(2):
        parking.replay_pending_sales(warehouse, make_customers_df(1, 2), 2)
    stored_df = parking.read_loaded_and_pending_sales(warehouse).select(
        "sls_cust_id", "load_round"
    )
    assert to_multiset(stored_df) == to_multiset(
        [(1, 1), (2, 2), (2, 2), (3, None), (None, None)]
    )
    assert warehouse.read(parking.PENDING_SALES).count() == 2


def test_cli_reports_already_applied_batch(awkward_source, warehouse, capsys):
    sales_path = f"{awkward_source}/crm_sales_details.parquet"
    options = [
        "--warehouse",
        warehouse.location,
        "--sales",
        sales_path,
        "--batch-number",
        "1",
    ]
    for is_repeat in (False, True):
        cli.main(["merge", "add-to-revenue-summary", *options])
        assert ("applied before" in capsys.readouterr().out) == is_repeat
