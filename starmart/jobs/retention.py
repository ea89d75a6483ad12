"""Purge the personal data of long-inactive customers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from starmart import schemas
from starmart.functions.dates import code_to_date
from starmart.functions.text import blank_to_null, trim
from starmart.jobs.totals import null_cells
from starmart.operators.frames import constant_frame, union_all
from starmart.operators.joins import Lookup, join_sparse, join_on, prepare_lookup
from starmart.plans.cleaning import customer_code
from starmart.plans.rules import Rules
from starmart.runtime.scratch import releasing_scratch
from starmart.runtime.session import concurrently
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def purge_inactive_customers(
    spark: SparkSession, warehouse: Warehouse | str, cutoff: date
) -> DataFrame:
    """Purge customers with no new record or order since the cutoff from all three layers.

    Deletes their CRM rows and any ERP rows whose code is not shared with an active customer. The
    dimension retains only their key and ID, so sales and products are unchanged. Tables outside
    the three layers, such as hand-off and streaming tables, are not checked.

    Earlier table versions still contain the purged data. Versions written through the given
    ``Warehouse`` are deleted. Those from other runs are listed in ``audit.copies_to_erase``, and
    the purge is complete only once their owner has removed them. Returns each table's row counts
    before and after the purge, and its null cell count.
    """
    warehouse = Warehouse.at(spark, warehouse)
    tables = schemas.WAREHOUSE_TABLES
    warehouse.require(*tables)
    warehouse.require_rules(Rules.CORRECTED, schemas.CLEAN_SALES)
    star_folders = warehouse.folders_together(*schemas.STAR_TABLES)
    if star_folders[schemas.DIM_CUSTOMERS] != warehouse.folders(schemas.DIM_CUSTOMERS):
        raise RuntimeError(
            "the fact still uses an earlier customer dimension; finish its reload"
        )

    counts_before = concurrently(
        spark, *(warehouse.read(table).count for table in tables)
    )
    with releasing_scratch(spark):
        ids, codes = _find_inactive_ids_and_codes(warehouse, cutoff)
        purge_filters = _build_purge_filters(ids, codes)
        if ids.row_count:
            updates = (
                partial(warehouse.stage_update, *pair) for pair in purge_filters.items()
            )
            warehouse.publish(*concurrently(spark, *updates))

    remaining = warehouse.erase_unused(purge_filters)
    warehouse.report(
        "copies_to_erase", constant_frame(spark, zip(remaining), "folder string")
    )
    if remaining:
        log.warning(
            "remove the %d folders in audit.copies_to_erase to finish", len(remaining)
        )
    return union_all(
        df.agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(count).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            null_cells(df),
        )
        for table, count, df in zip(
            tables, counts_before, warehouse.read_together(*tables)
        )
    )


def _find_inactive_ids_and_codes(
    warehouse: Warehouse, cutoff: date
) -> tuple[Lookup, Lookup]:
    """Return inactive customer IDs and the codes used exclusively by those customers."""
    customers = warehouse.read(schemas.RAW_CUSTOMERS).filter("cst_id IS NOT NULL")
    recent_sales = warehouse.read(schemas.CLEAN_SALES).filter(
        code_to_date("sls_order_dt") >= cutoff
    )
    crm_activity = customers.select(
        "cst_id", (col("cst_create_date") >= cutoff).alias("is_active")
    )
    activity = crm_activity.union(recent_sales.select("sls_cust_id", lit(True)))
    candidate_ids = prepare_lookup(
        _find_inactive_keys(activity, "cst_id").withColumn("is_inactive", lit(True))
    )
    ids = _exclude_recent_buyers(warehouse, candidate_ids, cutoff)
    code_activity = join_sparse(customers, ids, "cst_id", "cst_id").select(
        customer_code(blank_to_null("cst_key")).alias("code"),
        isnull("is_inactive").alias("is_active"),
    )
    return ids, prepare_lookup(_find_inactive_keys(code_activity, "code"))


def _exclude_recent_buyers(warehouse: Warehouse, ids: Lookup, cutoff: date) -> Lookup:
    """Exclude IDs that have an order in the fact table on or after the cutoff.

    Orders appended since the last full load exist only in the fact table. Only the given IDs are
    looked up, which avoids shuffling other customers' order lines.
    """
    customers, _, fact = warehouse.read_together(*schemas.STAR_TABLES)
    customer_keys = customers.select("customer_key", "customer_id")
    candidate_keys = prepare_lookup(
        join_sparse(customer_keys, ids, "customer_id", "cst_id", "left_semi")
    )
    recent_sales = fact.filter(col("order_date") >= cutoff).select("customer_key")
    candidate_sales = join_sparse(
        recent_sales, candidate_keys, "customer_key", "customer_key", "inner"
    )
    buyers = prepare_lookup(candidate_sales.select("customer_id").distinct())
    if not buyers.row_count:
        return ids
    return prepare_lookup(
        join_on(ids.unhinted, buyers, "cst_id", "customer_id", "left_anti")
    )


def _find_inactive_keys(activity: DataFrame, key: str) -> DataFrame:
    activity_counts = activity.groupBy(key).agg(count_if("is_active").alias("signs"))
    return activity_counts.filter("signs = 0").select(key)


def _build_purge_filters(
    ids: Lookup, codes: Lookup
) -> dict[Table, Callable[[DataFrame], DataFrame]]:
    def exclude(
        lookup: Lookup, key: str, value: Column
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: join_sparse(df, lookup, value, key, "left_anti")

    def redact_pii(customers: DataFrame) -> DataFrame:
        pii_columns = set(customers.columns) - {"customer_key", "customer_id"}
        redactions = {
            name: when(isnull("is_inactive"), col(name)) for name in pii_columns
        }
        flagged_customers = join_sparse(customers, ids, "customer_id", "cst_id")
        return flagged_customers.withColumns(redactions).drop("is_inactive")

    # Match raw ERP rows on the normalized ID that the cleaning step would produce.
    return {
        schemas.RAW_CUSTOMERS: exclude(ids, "cst_id", col("cst_id")),
        schemas.CLEAN_CUSTOMERS: exclude(ids, "cst_id", col("cst_id")),
        schemas.RAW_DEMOGRAPHICS: exclude(
            codes, "code", blank_to_null(customer_code("cid"))
        ),
        schemas.CLEAN_DEMOGRAPHICS: exclude(codes, "code", col("cid")),
        schemas.RAW_LOCATIONS: exclude(
            codes, "code", blank_to_null(customer_code(trim("cid")))
        ),
        schemas.CLEAN_LOCATIONS: exclude(codes, "code", col("cid")),
        schemas.DIM_CUSTOMERS: redact_pii,
    }
