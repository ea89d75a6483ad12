"""Audit the product validity intervals provided by the source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, datediff, expr, lead

from starmart.functions.text import blank_to_null
from starmart.plans.cleaning import product_number
from starmart.sources.layers import raw_layer


def product_interval_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find products whose versions have missing start dates, inverted intervals, overlaps or gaps.

    Versions are ordered by start date, then by end date with open-ended ones last. They are
    pre-aggregated by start date: all but the last version of a date have a successor on that same
    date, so only the last is compared with the next start, and the window holds one row per date.
    """
    versions = raw_layer(spark, source).products.select(
        blank_to_null(product_number("prd_key")).alias("product_number"),
        col("prd_start_dt").alias("start"),
        datediff("prd_end_dt", "prd_start_dt").alias("span"),
    )
    daily_stats = (
        versions.filter("product_number IS NOT NULL")
        .groupBy("product_number", "start")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(span < 0) AS inverted"),
            expr("count_if(span < -1) AS gapped_to_own_start"),
            expr("if(count(span) = count(*), max(span), NULL) AS last_span"),
        )
    )
    window = Window.partitionBy("product_number").orderBy(asc_nulls_last("start"))
    with_days_to_next = daily_stats.withColumn(
        "to_next", datediff(lead("start").over(window), "start")
    )
    overlap_count_sql = """if(start IS NULL, 0,
        versions - inverted - int(coalesce(last_span >= 0, true))
        + int(to_next IS NOT NULL AND coalesce(last_span >= to_next, true)))"""
    gap_count_sql = """gapped_to_own_start - int(coalesce(last_span < -1, false))
        + int(coalesce(last_span < to_next - 1, false))"""
    product_stats = with_days_to_next.groupBy("product_number").agg(
        expr("sum(versions) AS versions"),
        expr("sum(if(start IS NULL, versions, 0)) AS undated"),
        expr("sum(inverted) AS inverted"),
        expr(f"sum({overlap_count_sql}) AS overlapping"),
        expr(f"sum({gap_count_sql}) AS gapped"),
    )
    return product_stats.filter("undated + inverted + overlapping + gapped > 0")
