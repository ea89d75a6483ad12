"""Incremental product history (SCD Type 2) that supports out-of-order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from starmart import schemas
from starmart.incremental.merge import merge_into_buckets
from starmart.operators.frames import union_all
from starmart.operators.joins import join_on
from starmart.plans.cleaning import (
    close_product_versions,
    product_number,
    standardise_products,
)
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table, nested, schema_of
from starmart.sources.warehouse import Warehouse

# Raw values are stored with the cleaned columns because versions are grouped and ordered by them.
# ``action`` records whether the batch in ``changed_by`` inserted or updated the row.
PRODUCT_HISTORY = Table(
    schemas.TRANSFORMATION,
    "product_history",
    schema_of(
        *schemas.CLEAN_PRODUCTS.schema,
        nested("raw", schemas.RAW_PRODUCTS, schemas.RAW_PRODUCTS.columns),
        action="string",
        changed_by="int",
        bucket="int",
    ),
    partition_by="bucket",
)


def merge_product_versions(
    warehouse: Warehouse, versions: DataFrame, batch_number: int
) -> bool:
    """Insert raw versions into the history and recompute the end dates of adjacent versions.

    Only products with incoming versions are re-sorted. Returns False if the batch was already
    applied.
    """
    join_key = product_number("raw.prd_key")
    incoming = schemas.RAW_PRODUCTS.conform(versions).select(struct("*").alias("raw"))

    def merge_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        incoming_keys = incoming.select(join_key.alias("number")).distinct()
        unaffected = join_on(stored, incoming_keys, join_key, "number", "left_anti")
        affected = join_on(stored, incoming_keys, join_key, "number", "left_semi")
        combined = union_all([affected, incoming]).selectExpr(
            "raw.*", "raw", "action", "changed_by", "prd_end_dt AS old_end"
        )
        # Keep duplicates in a stable order: stored rows by end date, then new rows.
        end_dated = close_product_versions(
            combined.withColumn("is_new", isnull("action")),
            more_ties=["is_new", "old_end"],
        )
        is_changed = expr("is_new OR valid_to IS DISTINCT FROM old_end")
        action = expr("if(is_new, 'inserted', 'updated')")
        annotated = end_dated.withColumns(
            {
                "action": when(is_changed, action).otherwise(col("action")),
                "changed_by": when(is_changed, batch_number).otherwise(
                    col("changed_by")
                ),
            }
        )
        return unaffected.unionByName(
            standardise_products(annotated.drop("is_new", "old_end"))
        )

    batch = Batch(str(batch_number))
    return merge_into_buckets(
        warehouse, PRODUCT_HISTORY, batch, incoming, join_key, merge_history
    )


def product_history(warehouse: Warehouse, batch_number: int) -> DataFrame:
    """Read all versions, labelled as 'inserted', 'updated' or 'unchanged' by the latest batch."""
    action = when(col("changed_by") == batch_number, col("action")).otherwise(
        "unchanged"
    )
    return warehouse.read(PRODUCT_HISTORY).select(
        *schemas.CLEAN_PRODUCTS.columns, action.alias("action")
    )
