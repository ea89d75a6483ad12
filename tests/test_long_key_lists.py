"""Test loads, appends and purges when even unknown or inactive keys are too large to broadcast."""

from datetime import date
from decimal import Decimal

import pytest
from starmart.incremental.fact import append_sales_to_fact
from starmart.operators import constraints, joins
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    create_df,
    measured,
    settings,
    write_source,
)

LINES = 40_000
CUTOFF = date(2022, 1, 1)

# About 200 keys fit under this threshold, so only the product keys can be broadcast.
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "1KB"}


def make_sales_line(index, product_key, customer_id):
    date_code = 20230101 + index % 3 * 100 + index % 28
    return (
        f"SO{index}",
        product_key,
        customer_id,
        date_code,
        date_code,
        date_code,
        Decimal(8),
        2,
        Decimal(4),
    )


def write_synthetic_source(folder, num_customers):
    """Write synthetic data where every 20th customer has no sales and some lines have unknown keys."""

    def generate_sales_line(index):
        product_key = f"P{index % 7}" if index % 23 else f"X{index}"
        customer_id = index % num_customers if index % 20 else -1 - index
        keys = product_key if index % 97 else None, customer_id if index % 101 else None
        return make_sales_line(index, *keys)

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
        folder,
        crm_sales_details=map(generate_sales_line, range(LINES)),
        crm_prd_info=[
            (n, f"SH-TN-P{n}", "Tent", 3, "R", date(2020, 1, 1), None) for n in range(7)
        ],
        crm_cust_info=map(make_customer, range(num_customers)),
        erp_cust_az12=[
            (f"A{n:05}", date(1980, 1, 1), "F") for n in range(num_customers)
        ],
        erp_loc_a101=[(f"B{n:05}", "DE") for n in range(num_customers)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    df = spark.range(2_000).selectExpr("id", "int(nullif(id % 500, 3)) AS k")
    lookup_rows = [(1, "a"), (1, "b"), (7, None), (None, "c"), (-1, "d")]
    with settings(spark, NO_BROADCAST):
        lookup = joins.prepare_lookup(
            create_df(spark, lookup_rows, "key long, v string")
        )
        with measured(spark) as metrics:
            actual = to_multiset(joins.join_sparse(df, lookup, "k", "key", how))
        assert actual == to_multiset(joins.join_on(df, lookup, "k", "key", how))
    assert metrics["shuffled"] < 100


def test_foreign_key_check_avoids_full_shuffle_for_contiguous_parent_keys(spark):
    parents = {"k": spark.range(1, 64_001).toDF("k")}
    df = spark.range(0, LINES, 1, 40).selectExpr("id % 1000 * 64 + 1 AS k")
    with measured(spark) as metrics:
        constraints.enforce_keys("rows", df, (), parents)
    assert metrics["shuffled"] < 0.1 * LINES


@pytest.mark.parametrize(
    ("listed", "sound", "broken"),
    [
        ([-1, 0, 1, 2], [-1, 2, None], [-2, 3]),
        ([1, 1, 3, None], [1, 3], [2]),
        ([-(2**63), 2**63 - 1], [2**63 - 1], [0]),
        ([None], [None], [0]),
        ([], [None], [0]),
    ],
)
def test_foreign_key_check_rejects_keys_missing_from_parent(
    spark, listed, sound, broken
):
    parents = {"k": create_df(spark, zip(listed), "k long")}
    constraints.enforce_keys(
        "rows", create_df(spark, zip(sound), "k long"), (), parents
    )
    for orphan_key in broken:
        df = create_df(spark, zip([*sound, orphan_key]), "k long")
        with pytest.raises(constraints.ConstraintViolation, match="foreign key"):
            constraints.enforce_keys("rows", df, (), parents)
