"""Audit customers for records dropped in cleaning, CRM/ERP conflicts and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, when

from starmart.functions.numbers import MONEY_TOTAL
from starmart.functions.text import ascii_lower, blank_to_null
from starmart.operators.cleansing import is_complete
from starmart.operators.components import connected_components
from starmart.operators.joins import join_on
from starmart.operators.similarity import similar_pairs
from starmart.plans.cleaning import cleaned_layer, customer_code, standardise_sales
from starmart.plans.mart import Mart
from starmart.plans.rules import GENDERS
from starmart.sources.layers import raw_layer


def customer_drop_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer ids with records dropped in cleaning, and each one's ``outcome``.

    An id is 'lost' if none of its records is complete, 'stale' if an incomplete record is newer
    than the one kept, and otherwise 'current'.
    """
    customers = raw_layer(spark, source).customers
    customer_stats = (
        customers.withColumn("complete", is_complete(customers.columns))
        .groupBy("cst_id")
        .agg(
            expr("count(*) AS raw_rows"),
            expr("count_if(NOT complete) AS incomplete_rows"),
            expr("greatest(count_if(complete) - 1, 0) AS superseded_rows"),
            expr("""CASE WHEN NOT bool_or(complete) THEN 'lost'
                        WHEN max(cst_create_date) > max(if(complete, cst_create_date, NULL))
                        THEN 'stale' ELSE 'current' END AS outcome"""),
        )
    )
    return customer_stats.filter("incomplete_rows + superseded_rows > 0")


def gender_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose ERP gender conflicts with the CRM value or could fill a missing one."""
    cleaned = cleaned_layer(raw_layer(spark, source))
    known_genders = list(GENDERS.values())
    erp_genders = (
        cleaned.demographics.filter(col("gen").isin(known_genders))
        .select("cid", "gen")
        .distinct()
    )
    matched = join_on(
        cleaned.customers, erp_genders, customer_code("cst_key"), "cid", "inner"
    )
    return matched.filter("gen IS DISTINCT FROM cst_gndr").select(
        col("cst_id").alias("customer_id"),
        col("gen").alias("erp_gender"),
        col("cst_gndr").alias("crm_gender"),
        when(col("cst_gndr").isin(known_genders), "conflict")
        .otherwise("fillable")
        .alias("finding"),
    )


def fuzzy_duplicate_customers(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Find customer pairs with the same birthdate and full names within ``max_edits`` edits."""
    customers = Mart(spark, source).customers(
        "customer_id", "first_name", "last_name", "birthdate"
    )
    full_name = ascii_lower(concat("first_name", lit(" "), "last_name"))
    candidates = customers.withColumn("name", full_name)
    return similar_pairs(candidates, "customer_id", "birthdate", "name", max_edits)


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids transitively linked by shared codes, including superseded records.

    Each cluster is identified by its smallest customer id.
    """
    records = raw_layer(spark, source).customers.filter("cst_id IS NOT NULL")
    id_codes = records.select(
        "cst_id", customer_code(blank_to_null("cst_key")).alias("code")
    )
    id_codes = id_codes.filter("code IS NOT NULL")
    # An edge from each id to its code's smallest id connects them without generating all pairs.
    min_id_by_code = id_codes.groupBy("code").agg(F.min("cst_id").alias("first_holder"))
    edges = join_on(id_codes, min_id_by_code, "code", "code", "inner").drop("code")
    clusters = connected_components(edges).withColumnRenamed("node", "cst_id")
    return (
        records.select("cst_id")
        .distinct()
        .join(clusters, "cst_id", "left")
        .selectExpr(
            "cst_id",
            "coalesce(component, cst_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def customer_merge_plan(spark: SparkSession, source: str) -> DataFrame:
    """Preview the sales reassigned by merging each identity cluster into its smallest id.

    Returns one row per id that would be retired, with its sales totals and the ``surviving_id``.
    """
    retired_ids = customer_identity_clusters(spark, source).filter(
        "cst_id != cluster_id"
    )
    sales = standardise_sales(raw_layer(spark, source).sales)
    sales_by_customer = sales.groupBy(col("sls_cust_id").alias("cst_id")).agg(
        count("*").alias("lines"), F.sum("sls_sales").alias("amount")
    )
    return retired_ids.join(sales_by_customer, "cst_id", "left").selectExpr(
        "cst_id AS retired_id",
        "cluster_id AS surviving_id",
        "coalesce(lines, 0) AS lines",
        f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL}) AS amount",
    )
