"""Test shuffle volume and memory usage when dimensions are too large to broadcast."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull, when

from starmart import schemas
from starmart.audits.sales import duplicate_sales_lines
from starmart.incremental.fact import append_sales_to_fact
from starmart.models.late_shipment import late_shipment_model
from starmart.operators import cleansing, joins, tasks
from starmart.reports.orders import order_summary
from starmart.reports.revenue import revenue_bridge, revenue_rollup
from starmart.steps.joins import sales_with_all_product_keys
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql_definition,
    to_multiset,
    run_sql_definition,
    get_final_plan,
    create_df,
    measured,
    settings,
    write_source,
)

LINES = 100_000
LINES_PER_ORDER = 50
CUSTOMERS = 1_000

# Product keys fit under this threshold, but customer keys do not.
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "3KB"}

# By default, AQE does not convert a sort-merge join to a shuffled hash join.
SORT_MERGE_JOIN_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write synthetic sales data with some null dates, null customers and unknown products."""

    def make_sales_line(index):
        order_id = index // LINES_PER_ORDER
        order_date = (
            20230101 + order_id % 2 * 10_000 + order_id % 3 * 100 + order_id % 7
        )
        date_codes = (
            (order_date, order_date + order_id % 5, order_date + 2)
            if order_id % 97
            else (None, None, None)
        )
        customer_id = order_id % (CUSTOMERS + 9) if order_id % 101 else None
        return (
            f"SO{order_id}",
            f"P{index % 21}",
            customer_id,
            *date_codes,
            Decimal(8),
            2,
            Decimal(4),
        )

    def make_product_version(index, year):
        return index + year, f"SH-TN-P{index}", "Tent", 3, "R", date(year, 1, 1), None

    def make_customer(customer_id):
        return (
            customer_id,
            f"K{customer_id:05}",
            "Kim",
            "Test",
            "S",
            "F",
            date(2020, 1, 1),
        )

    return write_source(
        tmp_path_factory.mktemp("shop"),
        crm_sales_details=map(make_sales_line, range(LINES)),
        crm_prd_info=[
            *(make_product_version(index, 2020) for index in range(20)),
            make_product_version(0, 2024),
        ],
        crm_cust_info=map(make_customer, range(CUSTOMERS)),
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task row limit and return the expected task count for the sales lines."""
    monkeypatch.setattr(tasks, "MOST_TASK_ROWS", LINES // 80)
    return 80


def test_sales_join_all_product_keys_without_sorting(spark, source):
    with settings(spark, SORT_MERGE_JOIN_CONF):
        joined_df = sales_with_all_product_keys(spark, source)
        assert "Sort" not in get_final_plan(joined_df)
        assert_matches_sql_definition(joined_df, source, "sales_with_all_product_keys")


def test_skewed_lookup_avoids_shuffled_hash_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "LARGEST_HASHED_SHARE_BYTES", 20_000)
    with settings(spark, SORT_MERGE_JOIN_CONF):
        for key_expr, expect_hash_join in (("id", True), ("0L", False)):
            lookup = joins.prepare_lookup(
                spark.range(1_000).selectExpr(f"{key_expr} AS k"), "k"
            )
            plan = get_final_plan(joins.join_on(spark.range(9), lookup, "id", "k"))
            assert ("ShuffledHashJoin" in plan) == expect_hash_join


@pytest.mark.parametrize("text_length", [64, 64_000])
def test_keep_latest_shuffles_each_record_once(spark, text_length):
    # Use random text. At the larger length, shuffle compression cannot mask a duplicate copy.
    rng = random.Random(3)
    records = [
        (
            record_id,
            date(2024, 1, 1),
            *(rng.randbytes(text_length // 2).hex() for _ in range(5)),
        )
        for record_id in range(320_000 // text_length)
    ]
    text_columns_ddl = ", ".join(f"text_{index} string" for index in range(5))
    df = create_df(spark, records, f"id long, day date, {text_columns_ddl}")
    with measured(spark) as baseline_metrics:
        expected = to_multiset(df.repartition("id"))
    with measured(spark) as dedup_metrics:
        assert to_multiset(cleansing.keep_latest(df, ["id"], "day")) == expected
    assert dedup_metrics["shuffled_bytes"] < 1.05 * baseline_metrics["shuffled_bytes"]


def test_fill_from_group_fills_many_nulls_without_shuffling_complete_groups(spark):
    df = spark.range(60_000).selectExpr(
        "id DIV 2 AS k", "if(id % 200 = 0, NULL, id) AS v"
    )
    with settings(spark, NO_BROADCAST), measured(spark) as metrics:
        filled_df = cleansing.fill_from_group(df, "k", "v", isnotnull("v"))
    assert metrics["shuffled"] < 3_000
    assert to_multiset(filled_df) == to_multiset(
        (n // 2, n + (n % 200 == 0)) for n in range(60_000)
    )


def test_late_shipment_task_count_scales_with_input(spark, source, small_tasks):
    with measured(spark) as metrics:
        scored_df = late_shipment_model(spark, source)
    assert metrics["widest"] == small_tasks
    orders = run_sql_definition(source, "order_summary")
    holdout_orders = [
        number
        for number, _, order_date, *_ in orders
        if order_date and order_date.year == 2024
    ]
    assert to_multiset(scored_df.drop("probability")) == to_multiset(
        (n, int(n[2:]) % 5 > 2) for n in holdout_orders
    )


def test_duplicate_audit_task_count_scales_with_input(spark, source, small_tasks):
    with measured(spark) as metrics:
        assert_matches_sql_definition(
            duplicate_sales_lines(spark, source), source, "duplicate_sales_lines"
        )
    assert metrics["widest"] == small_tasks


def test_order_summary_task_count_scales_with_input(spark, source, small_tasks):
    with measured(spark) as metrics:
        assert_matches_sql_definition(
            order_summary(spark, source), source, "order_summary"
        )
    assert metrics["widest"] == small_tasks


def test_revenue_bridge_task_count_scales_with_input(spark, source, small_tasks):
    with measured(spark) as metrics:
        assert_matches_sql_definition(
            revenue_bridge(spark, source), source, "revenue_bridge"
        )
    assert metrics["widest"] == small_tasks


def test_revenue_rollup_task_count_scales_with_input(spark, source, small_tasks):
    with measured(spark) as metrics:
        assert_matches_sql_definition(
            revenue_rollup(spark, source), source, "revenue_rollup"
        )
    assert metrics["widest"] == 2 * small_tasks


def test_rows_are_routed_to_target_tables_without_sorting(spark, warehouse):
    tables = schemas.RAW_DEMOGRAPHICS, schemas.RAW_LOCATIONS
    df = spark.range(900).selectExpr(
        "string(id) cid", "date(NULL) bdate", "'F' gen", "'' cntry"
    )
    target = when(col("cid").endswith("0"), tables[0].name).otherwise(tables[1].name)
    with measured(spark) as metrics:
        warehouse.publish(*warehouse.stage_routed(df, target, replace=tables))
    assert metrics["memory"] == 0
    assert [warehouse.read(table).count() for table in tables] == [90, 810]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
