"""Test that query plans keep the properties needed to scale on a cluster."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from starmart.functions.dates import month_of_code
from starmart.incremental.fact import append_sales_to_fact
from starmart.incremental.products import merge_product_versions
from starmart.operators import cleansing, joins, ordering
from starmart.plans import cleaning
from starmart.reports import customers, orders, products, revenue
from starmart.runtime import scratch
from starmart.runtime.session import concurrently
from starmart.sources.layers import raw_layer
from starmart.streaming import sales as sales_streams
from tests.support import NO_BROADCAST, get_final_plan, create_df, measured, settings

# The JVM does not JIT-compile methods above this size, and interpreting is several times slower.
JIT_HUGE_METHOD_LIMIT = 8000

SKEW_JOIN_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = create_skewed_df(spark)
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = joins.join_on(skewed_df, skewed_df.groupBy("k").count(), "k", "k")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("k").agg(F.max("v"), F.max("count"))
        )


def test_skew_join_applies_to_right_side_of_left_join(spark):
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            joins.skew_safe_left_join(
                spark.range(99), create_skewed_df(spark), "id", "k"
            )
        )


def test_lookup_is_broadcast_only_below_threshold(spark):
    text_df = spark.range(100).selectExpr("id", "sha2(string(id), 512) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        for extra_expr, is_broadcast in (
            ("1", True),
            ("text", False),
            ("array(text)", False),
        ):
            lookup = joins.prepare_lookup(
                text_df.selectExpr("id", f"{extra_expr} AS extra")
            )
            plan = get_final_plan(joins.join_on(spark.range(9), lookup, "id", "id"))
            assert lookup.is_small == ("BroadcastHashJoin" in plan) == is_broadcast


def test_sort_rows_spreads_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).selectExpr("id DIV 8000 AS k")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = (
            ordering.sort_rows(duplicates_df, ["k"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) <= 3000


@pytest.mark.parametrize(
    "report",
    [
        revenue.revenue_by_country_category_year,
        products.product_abc_classes,
        orders.shipping_performance,
        customers.rolling_active_customers,
    ],
)
def test_report_plans_are_parallel_and_jit_compilable(
    spark, small_source, capsys, report
):
    result_df = report(spark, small_source)
    plan = get_final_plan(result_df)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plan)
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_cleaning_valid_sales_avoids_shuffle_and_prunes_columns(spark, small_source):
    with settings(spark, NO_BROADCAST):
        cleaned_df = cleaning.clean_sales_corrected(
            raw_layer(spark, small_source).sales
        )
        plan = get_final_plan(cleaned_df.select("sls_cust_id"))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>" in plan


@pytest.mark.parametrize(
    "report",
    [
        revenue.revenue_by_country_category_year,
        revenue.revenue_rollup,
        revenue.monthly_revenue_trend,
        revenue.revenue_bridge,
        revenue.revenue_by_age_gender,
        revenue.approx_amount_quantiles,
        products.product_margin,
        products.top_products_per_country,
        products.product_abc_classes,
        orders.order_summary,
        orders.shipping_performance,
        customers.customer_lifetime_summary,
    ],
)
def test_reports_use_skew_join_for_hot_product_key(
    spark, small_source, monkeypatch, report
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if "sales_amount" in writer._df._jdf.queryExecution().analyzed().toString():
            plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, SKEW_JOIN_CONF | many_partitions_conf):
        plans.append(get_final_plan(report(spark, small_source)))
    product_join_pattern = r"Join(\(skew=true\))? \[(?:coalesce\()?product_number.*_key"
    product_joins = re.findall(product_join_pattern, "\n".join(plans))
    assert product_joins and all(product_joins)


def test_large_override_table_shuffles_only_matching_rows(spark):
    overrides_df = spark.range(1, 600, 3).selectExpr("int(id)", "-1")
    with settings(spark, NO_BROADCAST), measured(spark) as metrics:
        updated_df = cleansing.override_by_key(
            create_skewed_df(spark), "k", "v", overrides_df
        )
        assert updated_df.selectExpr("count(*)", "count_if(v = -1)").first() == (
            60_000,
            200,
        )
    assert metrics["shuffled"] < 1_000


def test_deduplicating_small_sales_batch_shuffles_few_seen_lines(
    spark, medium_source, warehouse
):
    sales_df = raw_layer(spark, medium_source).sales
    seen_df = warehouse.replace(
        sales_streams.SEEN_LINES,
        sales_df.withColumn("order_month", month_of_code("sls_order_dt")),
    )
    duplicate_rows = seen_df.sample(0.004, seed=1).collect()
    batch_df = create_df(
        spark, [*duplicate_rows, *[("NEW", *duplicate_rows[0][1:])] * 2], seen_df.schema
    )
    with measured(spark) as metrics:
        new_rows = sales_streams._deduplicate_against_seen(
            warehouse, batch_df
        ).collect()
    assert [row.sls_ord_num for row in new_rows] == ["NEW"] and metrics[
        "shuffled"
    ] < 1_000


def test_releasing_scratch_deletes_intermediate_tables(spark):
    with scratch.releasing_scratch(spark):
        (materialized_df,) = concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_intermediate_tables_are_written_to_shared_directory(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_cluster_without_shared_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)
