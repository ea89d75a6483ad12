"""Jobs that provision an empty warehouse or register a loaded one in the SQL catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.runtime.session import concurrently
from starmart.sources.tables import ColumnMismatch, Table
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

DECLARED_TABLES = (*schemas.RAW_TABLES, *schemas.CLEAN_TABLES, *schemas.STAR_TABLES)


def create_warehouse_tables(
    spark: SparkSession,
    source: str | None = None,
    warehouse: WarehouseOrLocation = None,
    catalog_prefix: str = "",
) -> DataFrame:
    """Create the three layers if missing, then drop their 15 tables and recreate them empty.

    Other tables are unaffected. If a ``source`` folder of raw tables is given, their schemas are
    validated first, to avoid emptying a warehouse that cannot be reloaded. Subsequent loads are
    immediately visible in these tables. Returns the resulting catalog metadata, one row per
    column.
    """
    if source:
        concurrently(
            spark,
            *(
                partial(_validate_source_schema, spark, source, t)
                for t in schemas.RAW_TABLES
            ),
        )
    warehouse = Warehouse.at(spark, warehouse)
    catalog = warehouse.expose(catalog_prefix)
    catalog.drop(DECLARED_TABLES)
    warehouse.create(*DECLARED_TABLES)
    return catalog.describe(DECLARED_TABLES)


def _validate_source_schema(spark: SparkSession, source: str, table: Table) -> None:
    actual = dict(spark.read.parquet(f"{source}/{table.name}.parquet").dtypes)
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    if actual != expected:
        raise ColumnMismatch(
            f"{table.name} at {source} has {actual}, but {expected} is declared"
        )


def register_warehouse_tables(
    spark: SparkSession, source: str, catalog_prefix: str = ""
) -> DataFrame:
    """Register the tables published at ``source`` in the catalog and return their metadata."""
    warehouse = Warehouse(spark, source)
    tables = [t for t in schemas.WAREHOUSE_TABLES if warehouse.has(t)]
    if not tables:
        raise LookupError(f"nothing is published at {warehouse.location}")
    catalog = warehouse.expose(catalog_prefix)
    catalog.register(tables)
    return catalog.describe(tables)
