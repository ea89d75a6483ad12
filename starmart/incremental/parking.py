"""Late-arriving customer handling: sales stay in a pending table until their customer exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from starmart import schemas
from starmart.operators.frames import union_all
from starmart.operators.joins import Lookup, prepare_lookup
from starmart.sources.ledger import Batch
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse

LOADED_SALES = Table(
    schemas.CURATED,
    "loaded_sales",
    schema_of(*schemas.CLEAN_SALES.schema, load_round="int"),
)
PENDING_SALES = Table(schemas.CURATED, "parked_sales", schemas.CLEAN_SALES.schema)


def load_or_defer_sales(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame, load_round: int
) -> bool:
    """Load sales lines that match a customer and append the rest to the pending table.

    Both inputs must already be cleaned. Returns False if the batch was already applied.
    """
    batch = Batch(str(load_round))
    if warehouse.has_batch(LOADED_SALES, batch):
        return False
    routed = _route_sales(_build_customer_id_lookup(customers), sales, load_round)
    changes = warehouse.stage_routed(*routed, append=[LOADED_SALES, PENDING_SALES])
    warehouse.publish(*changes, batch=batch)
    return True


def replay_pending_sales(
    warehouse: Warehouse, customers: DataFrame, load_round: int
) -> None:
    """Load pending sales lines that now match a customer.

    Both tables are updated atomically, so each line is always in exactly one of them.
    """
    routed = _route_sales(
        _build_customer_id_lookup(customers), warehouse.read(PENDING_SALES), load_round
    )
    changes = warehouse.stage_routed(
        *routed, replace=[PENDING_SALES], append=[LOADED_SALES]
    )
    warehouse.publish(*changes)


def read_loaded_and_pending_sales(warehouse: Warehouse) -> DataFrame:
    """Read all sales lines with their ``load_round``, which is null for pending lines."""
    return union_all(warehouse.read_together(LOADED_SALES, PENDING_SALES))


def _build_customer_id_lookup(customers: DataFrame) -> Lookup:
    return prepare_lookup(customers.select("cst_id").distinct())


def _route_sales(
    id_lookup: Lookup, sales: DataFrame, load_round: int
) -> tuple[DataFrame, Column]:
    joined = sales.join(id_lookup.rows, expr("sls_cust_id = cst_id"), "left")
    destination = when(isnull("cst_id"), PENDING_SALES.name).otherwise(
        LOADED_SALES.name
    )
    return joined.withColumn("load_round", lit(load_round)), destination
