"""Test that table writes are atomic, enforce key constraints and apply each batch exactly once."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from starmart.operators.constraints import ConstraintViolation
from starmart.sources.catalog import Catalog
from starmart.sources.ledger import Batch, ConcurrentWriteError
from starmart.sources.tables import ColumnMismatch, Table, schema_of
from starmart.sources.warehouse import Warehouse
from tests.support import to_multiset, create_df, measured, settings

SHOPS = Table(
    "test", "shops", schema_of(shop="int", name="string"), primary_key=("shop",)
)
VISITS = Table("test", "visits", schema_of(shop="int", month="int"), parents=(SHOPS,))
MONTHLY = replace(VISITS, parents=(), partition_by="month")
EXISTING_ROWS = [(1, "old")]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.replace(SHOPS, create_df(spark, EXISTING_ROWS, SHOPS.schema))
    return warehouse


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.has(SHOPS)
    assert warehouse.read(SHOPS).dtypes == [("shop", "int"), ("name", "string")]
    assert warehouse.read(SHOPS).count() == 0


def test_staged_rows_are_visible_only_after_publish(spark, stocked):
    old_snapshot_df, (old_dir,) = stocked.read(SHOPS), stocked.folders(SHOPS)
    change = stocked.stage(SHOPS, create_df(spark, [(2, "new")], SHOPS.schema))
    assert to_multiset(stocked.read(SHOPS)) == to_multiset(EXISTING_ROWS)
    stocked.publish(change)
    assert to_multiset(Warehouse(spark, stocked.location).read(SHOPS)) == to_multiset(
        [(2, "new")]
    )
    assert to_multiset(old_snapshot_df) == to_multiset(EXISTING_ROWS)
    assert stocked.superseded_folders() == [old_dir]


def test_partition_rewrite_avoids_full_scan_but_rejects_duplicate_key(spark, warehouse):
    keyed_table = replace(MONTHLY, primary_key=("shop",))
    warehouse.replace(
        keyed_table, spark.range(1000).selectExpr("id AS shop", "int(id < 5) AS month")
    )
    with measured(spark) as metrics:
        warehouse.publish(
            warehouse.stage_rewrite(keyed_table, [1], lambda df: df.filter("shop > 0"))
        )
    assert metrics["read"] < 100 and warehouse.entry(keyed_table).top_key == 999

    conflicting_change = warehouse.stage_rewrite(
        keyed_table, [1], lambda df: df.replace(4, 500, "shop")
    )
    with pytest.raises(ConstraintViolation):
        warehouse.publish(conflicting_change)


def test_failed_write_preserves_existing_rows(spark, stocked):
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "id AS shop", "string(assert_true(id < 8)) AS name"
    )
    with pytest.raises(PySparkException):
        stocked.replace(SHOPS, failing_df)
    assert to_multiset(stocked.read(SHOPS)) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize("rows", [[(2, "a"), (2, "b")], [(None, "a")]])
def test_primary_key_violation_preserves_existing_rows(spark, stocked, rows):
    with pytest.raises(ConstraintViolation, match="primary key of test.shops"):
        stocked.replace(SHOPS, create_df(spark, rows, SHOPS.schema))
    assert to_multiset(stocked.read(SHOPS)) == to_multiset(EXISTING_ROWS)


def test_foreign_key_violation_publishes_neither_table(spark, stocked):
    shops_change = stocked.stage(SHOPS, create_df(spark, [(2, "new")], SHOPS.schema))
    with pytest.raises(ConstraintViolation, match="foreign key"):
        stocked.publish(
            shops_change,
            stocked.stage(VISITS, create_df(spark, [(1, 1)], VISITS.schema)),
        )
    assert to_multiset(stocked.read(SHOPS)) == to_multiset(
        EXISTING_ROWS
    ) and not stocked.has(VISITS)
    stocked.publish(
        shops_change,
        stocked.stage(VISITS, create_df(spark, [(2, 1), (None, 1)], VISITS.schema)),
    )


def test_child_table_is_read_with_referenced_parent_snapshot(spark, stocked):
    stocked.replace(VISITS, create_df(spark, [(1, 1)], VISITS.schema))
    stocked.append(SHOPS, create_df(spark, [(2, "added")], SHOPS.schema))
    referenced_dirs = stocked.folders(SHOPS)
    stocked.replace(SHOPS, create_df(spark, [(1, "another shop")], SHOPS.schema))
    stocked.append(VISITS, create_df(spark, [(2, 1)], VISITS.schema))
    assert to_multiset(stocked.read_together(SHOPS, VISITS)[0]) == to_multiset(
        [*EXISTING_ROWS, (2, "added")]
    )
    assert stocked.superseded_folders() == []

    stocked.replace(VISITS, create_df(spark, [(1, 2)], VISITS.schema))
    assert to_multiset(stocked.read_together(SHOPS, VISITS)[0]) == to_multiset(
        [(1, "another shop")]
    )
    assert set(referenced_dirs) < set(stocked.superseded_folders())


def test_append_rejects_existing_primary_key(spark, stocked):
    for shop in (70, 5):
        stocked.append(SHOPS, create_df(spark, [(shop, "new")], SHOPS.schema))
    with pytest.raises(ConstraintViolation, match="primary key"):
        stocked.append(
            SHOPS, create_df(spark, [(70, "again"), (71, "new")], SHOPS.schema)
        )
    assert stocked.entry(SHOPS).top_key == 70


def test_integer_overflow_fails_even_without_ansi_mode(spark, stocked):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        PySparkException
    ):
        stocked.replace(
            SHOPS, create_df(spark, [(2**31, "a")], "shop bigint, name string")
        )


def test_append_resolves_columns_by_name_and_is_idempotent_per_batch(spark, stocked):
    reordered_df = create_df(spark, [("new", 2)], "name string, shop int")
    for _ in range(2):
        stocked.append(SHOPS, reordered_df, Batch("second"))
    stocked.compact(SHOPS)
    assert to_multiset(stocked.read(SHOPS)) == to_multiset([*EXISTING_ROWS, (2, "new")])
    assert len(stocked.folders(SHOPS)) == 1 and stocked.has_batch(
        SHOPS, Batch("second")
    )


@pytest.mark.parametrize(
    "columns", [["shop"], ["shop", "name", "extra"], ["shop", "name", "name"]]
)
def test_append_rejects_mismatched_columns(spark, stocked, columns):
    with pytest.raises(ColumnMismatch):
        stocked.append(
            SHOPS, spark.range(1).select(*(lit(5).alias(c) for c in columns))
        )


def test_publish_rejects_stale_change_after_concurrent_write(spark, stocked):
    stale_change = stocked.stage_append(
        SHOPS, create_df(spark, [(2, "slow")], SHOPS.schema)
    )
    Warehouse(spark, stocked.location).append(
        SHOPS, create_df(spark, [(3, "fast")], SHOPS.schema)
    )
    with pytest.raises(ConcurrentWriteError):
        stocked.publish(stale_change)


def test_publish_rejects_batch_already_applied_by_another_writer(spark, stocked):
    stocked.append(
        SHOPS, create_df(spark, [(2, "theirs")], SHOPS.schema), Batch("same")
    )
    change = stocked.stage_append(SHOPS, create_df(spark, [(3, "ours")], SHOPS.schema))
    with pytest.raises(ConcurrentWriteError):
        stocked.publish(change, batch=Batch("same"))


def test_catalog_reflects_table_after_append_and_replace(spark, stocked):
    def register_and_read():
        Catalog(stocked, "following_").register([SHOPS])
        return to_multiset(spark.table("following_test.shops"))

    assert register_and_read() == to_multiset(EXISTING_ROWS)
    stocked.append(SHOPS, create_df(spark, [(2, "added")], SHOPS.schema))
    assert register_and_read() == to_multiset([*EXISTING_ROWS, (2, "added")])
    stocked.replace(SHOPS, create_df(spark, [(3, "reloaded")], SHOPS.schema))
    assert register_and_read() == to_multiset([(3, "reloaded")])


def test_rewrite_moves_rows_drops_empty_partition_and_preserves_others(
    spark, warehouse
):
    warehouse.replace(
        MONTHLY, create_df(spark, [(1, 1), (2, 2), (3, 3)], MONTHLY.schema)
    )
    untouched_files = warehouse.read(MONTHLY, [3]).inputFiles()
    target_month = lit(2)
    change = warehouse.stage_rewrite(
        MONTHLY, [1, 2], lambda df: df.withColumn("month", target_month)
    )
    warehouse.publish(change)
    assert to_multiset(warehouse.read(MONTHLY)) == to_multiset([(1, 2), (2, 2), (3, 3)])
    assert warehouse.read(MONTHLY, [1]).inputFiles() == []
    assert warehouse.read(MONTHLY, [3]).inputFiles() == untouched_files


def test_compaction_merges_only_small_files_within_a_partition(spark, warehouse):
    large_df = spark.range(20_000).selectExpr("hash(id) AS shop", "1 AS month")
    warehouse.append(
        MONTHLY, large_df.union(create_df(spark, [(0, 2)], MONTHLY.schema))
    )
    original_dirs = warehouse.folders(MONTHLY)
    for shop in range(3):
        warehouse.append(MONTHLY, create_df(spark, [(shop, 1)], MONTHLY.schema))
    warehouse.compact(MONTHLY, small_bytes=10_000)
    assert (
        set(original_dirs) < set(warehouse.folders(MONTHLY))
        and len(warehouse.folders(MONTHLY)) == 3
    )
    assert warehouse.read(MONTHLY).count() == 20_004


def test_reopened_warehouse_finds_latest_of_many_versions(spark, warehouse):
    for i in range(1, 40):
        warehouse.create(replace(SHOPS, name=f"t{i}"))
        assert Warehouse(spark, warehouse.location).has(replace(SHOPS, name=f"t{i}"))
