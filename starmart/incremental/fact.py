"""Incremental appends to the sales fact table, without reloading it or reassigning keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.plans import facts
from starmart.plans.cleaning import clean_sales_corrected
from starmart.plans.rules import Rules
from starmart.runtime.scratch import releasing_scratch, ensure_repeatable
from starmart.runtime.session import concurrently
from starmart.sources.ledger import Batch
from starmart.sources.warehouse import Warehouse


def append_sales_to_fact(
    warehouse: Warehouse, sales: DataFrame, batch_number: int
) -> bool:
    """Clean a batch of complete raw orders and append it to the fact and quarantine tables.

    Keys are resolved against the stored dimensions using the corrected rules; a star schema built
    with other rules is rejected. Sales keys continue from the recorded maximum, so the fact table
    is not scanned. The raw customer table is used to distinguish dropped customers from unknown
    ones. Returns False if the batch was already applied.
    """
    batch = Batch(str(batch_number))
    if warehouse.has_batch(schemas.FACT_SALES, batch):
        return False
    warehouse.require_rules(Rules.CORRECTED, schemas.DIM_CUSTOMERS, schemas.FACT_SALES)
    warehouse.require(schemas.RAW_CUSTOMERS, *schemas.FACT_SALES.parents)
    customers, products, _ = warehouse.read_together(*schemas.STAR_TABLES)
    with releasing_scratch(warehouse.spark):
        cleaned, resolver = concurrently(
            warehouse.spark,
            lambda: clean_sales_corrected(
                ensure_repeatable(schemas.RAW_SALES.conform(sales))
            ),
            lambda: facts.KeyResolver.of(customers, products),
        )
        resolver = resolver.for_lines(cleaned)
        max_key = warehouse.entry(schemas.FACT_SALES).top_key or 0
        new_facts = facts.fact_sales(cleaned, resolver, first_key=max_key + 1)
        raw_customers = warehouse.read(schemas.RAW_CUSTOMERS)
        unresolved = facts.explain_resolver_rejects(
            resolver.left_out(cleaned), raw_customers
        )
        warehouse.publish(
            warehouse.stage_append(schemas.FACT_SALES, new_facts, is_clustered=True),
            warehouse.stage_append(schemas.UNRESOLVED_SALES, unresolved),
            batch=batch,
            rules=Rules.CORRECTED,
        )
    return True
