"""Test building the fact table when neither customers nor products can be broadcast."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, rand, udf
from starmart.incremental.fact import append_sales_to_fact
from starmart.operators import joins, ordering
from starmart.runtime import scratch
from starmart.sources.layers import raw_layer
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    create_df,
    measured,
    settings,
    write_source,
)

# Exceeds the minimum rows per task, so the sales lines are distributed across multiple tasks.
LINES = 40_000
CUSTOMERS = 400
PRODUCTS = 300

# About half of the product versions fit under this threshold, as do half of the customers.
NO_DIMENSION_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "1KB"}
# All customers fit under this threshold, but not all product versions.
NO_PRODUCT_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "2KB"}


def write_synthetic_source(folder, num_versions):
    """Write synthetic sales skewed toward ten products; the first has ``num_versions`` versions."""
    rng = random.Random(7)

    def make_sales_line(index):
        date_code = 20230000 + rng.randint(1, 12) * 100 + rng.randint(1, 28)
        product_key = f"P{rng.randrange(10 if index % 5 else PRODUCTS + 9)}"
        customer_id = rng.randrange(-9, CUSTOMERS - 9) if index % 6 else 0
        keys = product_key if index % 97 else None, customer_id if index % 101 else None
        return (
            f"SO{index}",
            *keys,
            date_code,
            date_code,
            date_code,
            Decimal(8),
            2,
            Decimal(4),
        )

    def make_product_version(key, week):
        return week, key, "Tent", 3, "R", date(2023, 2, 1) + timedelta(weeks=week), None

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

    versions = [make_product_version(f"SH-TN-P{index}", 0) for index in range(PRODUCTS)]
    versions += [
        make_product_version("SH-TN-P0", week) for week in range(1, num_versions)
    ]
    return write_source(
        folder,
        crm_sales_details=map(make_sales_line, range(LINES)),
        crm_prd_info=[
            *versions,
            make_product_version("SH-TN-P99", 9),
            make_product_version(None, 0),
        ],
        crm_cust_info=map(make_customer, range(CUSTOMERS)),
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_synthetic_source(
        tmp_path_factory.mktemp("shop"), joins.VERSIONS_PER_INDEX_PAGE + 1
    )


def assert_fact_complete(fact_df, source, definition):
    assert_matches_sql_definition(fact_df.drop("sales_key"), source, definition)
    assert to_multiset(fact_df.select("sales_key")) == to_multiset(
        zip(range(1, fact_df.count() + 1))
    )


def test_joined_row_numbering_handles_skewed_duplicate_and_unmatched_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "LEAST_TASK_ROWS", 1_000)
    monkeypatch.setattr(ordering, "KEY_ROWS_PER_SLICE", 100)
    input_rows = [
        (n % 700, (n % 60 if n % 2 else 0) if n % 97 else None) for n in range(6_000)
    ]
    lookup_rows = [
        (k, copy) for k in (None, *range(50)) for copy in range(2 if k in (0, 7) else 1)
    ]
    df = create_df(spark, input_rows, "day int, k long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}), measured(
        spark
    ) as metrics:
        lookup = joins.Lookup(
            create_df(spark, lookup_rows, "k long, copy int"), len(lookup_rows), False
        )
        month = expr("day DIV 30")
        actual = ordering.number_by_group(
            df, "n", month, ["day", "k"], 5, lookup
        ).collect()
    expected = [
        (k, day, c)
        for day, k in input_rows
        for key, c in lookup_rows
        if k is not None and k == key
    ]
    assert to_multiset(row[1:] for row in actual) == to_multiset(expected)
    assert sorted(row.n for row in actual) == list(range(5, 5 + len(expected)))
    assert metrics["shuffled"] < 2.2 * len(input_rows)


def test_ensure_repeatable_materializes_potentially_nondeterministic_inputs(
    spark, source, tmp_path
):
    products_df = raw_layer(spark, source).products
    (tmp_path / "ids.csv").write_text("1\n2\n")
    non_repeatable_dfs = [
        products_df.filter(rand() < 0.5),
        products_df.withColumn("seen", current_timestamp()),
        products_df.select(
            udf(lambda _: random.random(), "double")("prd_id").alias("drawn")
        ),
        products_df.filter(col("prd_id") >= products_df.agg(F.min("prd_id")).scalar()),
        products_df.limit(PRODUCTS),
        spark.read.csv(str(tmp_path / "ids.csv"), "id int"),
    ]
    for df in non_repeatable_dfs:
        assert set(scratch.ensure_repeatable(df).inputFiles()).isdisjoint(
            df.inputFiles()
        )


def test_ensure_repeatable_materializes_filtered_scans_only_when_selective(
    spark, source
):
    sales_df = raw_layer(spark, source).sales
    large_df = sales_df.filter("sls_cust_id != 5")
    small_df = sales_df.filter("sls_cust_id = 5")
    assert scratch.ensure_repeatable(large_df) is large_df
    materialized_df = scratch.ensure_repeatable(small_df)
    assert set(materialized_df.inputFiles()).isdisjoint(
        sales_df.inputFiles()
    ) and to_multiset(materialized_df) == to_multiset(small_df)
