"""Jobs that import and export warehouse layers over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart import schemas
from starmart.jobs.curation import fact_sales_corrected
from starmart.jobs.totals import null_cells, star_totals, table_totals, text_chars
from starmart.operators.frames import union_all
from starmart.plans.rules import AS_OF, Rules
from starmart.runtime.scratch import materialize
from starmart.sources.jdbc import Database, Target, read_jdbc, replace_tables
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

log = logging.getLogger(__name__)

# The column used to range-partition each source table across JDBC connections. Sales uses the
# order number to avoid skew, since one account or product can dominate the table.
PARTITION_COLUMNS = {
    schemas.RAW_CUSTOMERS.name: "cst_id",
    schemas.RAW_PRODUCTS.name: "prd_id",
    schemas.RAW_SALES.name: "sls_ord_num",
    schemas.RAW_DEMOGRAPHICS.name: "cid",
    schemas.RAW_LOCATIONS.name: "cid",
}


def export_layer_to_database(
    spark: SparkSession, source: str, database: Database, layer: str = schemas.CURATED
) -> DataFrame:
    """Copy a layer of the warehouse at ``source`` into the database schema of the same name.

    The schema must already exist. Its tables are replaced in one atomic operation. Returns the row
    counts and amount totals of the copied tables.
    """
    warehouse = Warehouse(spark, source)
    _export(warehouse, schemas.LAYERS[layer], database, f"{layer}.")
    return table_totals(warehouse, schemas.LAYERS[layer]).drop("published_by")


def publish_star_to_database(
    spark: SparkSession, source: str, database: Database, as_of: date = AS_OF
) -> DataFrame:
    """Publish the corrected star schema from ``source`` to the database's default schema.

    Existing tables are replaced, with string lengths declared and keys enforced in the database.
    A rejected or interrupted load raises with the cause and preserves all existing rows. Returns
    the result of ``database_star_totals``.
    """
    warehouse = Warehouse(spark, source)
    warehouse.require_rules(Rules.CORRECTED, schemas.FACT_SALES)
    if not warehouse.has(schemas.FACT_SALES):
        warehouse = Warehouse(spark)
        fact_sales_corrected(spark, source, warehouse, as_of)
    _export(warehouse, schemas.STAR_TABLES, database)
    return database_star_totals(spark, database)


def database_star_totals(spark: SparkSession, database: Database) -> DataFrame:
    """Compute control totals, null counts and character counts for a database's star schema."""
    star_dfs = {
        table.name: materialize(
            read_jdbc(spark, database, table.name, *table.primary_key)
        )
        for table in schemas.STAR_TABLES
    }
    cell_stats = union_all(
        df.agg(lit(name).alias("table_name"), null_cells(df), text_chars(df))
        for name, df in star_dfs.items()
    )
    return star_totals(star_dfs.values()).join(cell_stats, "table_name")


def load_raw_from_database(
    spark: SparkSession, database: Database, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Overwrite the six raw tables with those in the database's ``ingestion`` schema."""
    warehouse = Warehouse.at(spark, warehouse)

    def read_table(table: Table) -> DataFrame:
        return read_jdbc(
            spark, database, table.full_name, PARTITION_COLUMNS.get(table.name)
        )

    warehouse.replace_all(schemas.RAW_TABLES, read_table)
    return table_totals(warehouse, schemas.RAW_TABLES).drop("published_by")


def load_tables(
    database: Database, table_dfs: dict[Table, DataFrame], prefix: str = ""
) -> None:
    """Replace the given tables in the database, declaring their keys and string length limits."""
    targets = [
        Target(
            prefix + table.name,
            table.conform(table_dfs[table]),
            table.primary_key,
            {parent.primary_key[0]: prefix + parent.name for parent in table.parents},
            schemas.TEXT_LIMITS,
            PARTITION_COLUMNS.get(table.name),
        )
        for table in table_dfs
    ]
    try:
        replace_tables(database, targets)
    except Exception as error:
        log.warning(
            "the load into the database failed: %s", str(error).partition("\n")[0]
        )
        raise


def _export(
    warehouse: Warehouse, tables: Sequence[Table], database: Database, prefix: str = ""
) -> None:
    warehouse.require(*tables)
    load_tables(database, dict(zip(tables, warehouse.read_together(*tables))), prefix)
