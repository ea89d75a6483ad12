"""Jobs that clean the raw tables, write the results as CSV hand-offs and load the cleaned layer.

A hand-off is an intermediate CSV table in the ``handoff`` layer. Consumers outside Spark can
locate its current folder with ``Warehouse.folders``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_size, col, count_if, expr, isnotnull

from starmart import schemas
from starmart.functions.fields import split_record
from starmart.jobs.totals import cell_totals
from starmart.operators.cleansing import normalize_text
from starmart.operators.constraints import ConstraintViolation, convert_columns
from starmart.operators.frames import union_all
from starmart.operators.profiling import distinct_values
from starmart.plans.cleaning import cleaned_layer
from starmart.plans.rules import AS_OF, Rules
from starmart.runtime.files import Folder
from starmart.runtime.session import concurrently, results_in_order
from starmart.sources.csv_folder import WRONG_WIDTH_RECORD, read_csv_fields
from starmart.sources.delivery import ManifestEntry, read_delivery
from starmart.sources.layers import raw_layer
from starmart.sources.ledger import StagedChange
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

log = logging.getLogger(__name__)


def handoff(table: Table) -> Table:
    """Return the definition of the CSV hand-off that a cleaned table is loaded from."""
    return table.in_layer("handoff", file_format="csv")


def _write_handoff(
    warehouse: Warehouse,
    source: str,
    table: Table,
    rules: Rules = Rules.AS_WRITTEN,
    as_of: date = AS_OF,
) -> DataFrame:
    cleaned = cleaned_layer(raw_layer(warehouse.spark, source), rules, as_of)
    return warehouse.replace(handoff(table), cleaned[table.name], rules)


def clean_customers(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Write a hand-off of each customer's latest complete record, with codes mapped to labels."""
    return _write_handoff(
        Warehouse.at(spark, warehouse), source, schemas.CLEAN_CUSTOMERS
    )


def clean_products(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Write the product hand-off with split keys, corrected costs and rebuilt validity periods."""
    return _write_handoff(
        Warehouse.at(spark, warehouse), source, schemas.CLEAN_PRODUCTS
    )


def clean_sales(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Write the sales hand-off with positive measures and manual order date corrections."""
    return _write_handoff(Warehouse.at(spark, warehouse), source, schemas.CLEAN_SALES)


def clean_sales_corrected(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Write the sales hand-off with positive measures and rule-based order date corrections."""
    return _write_handoff(
        Warehouse.at(spark, warehouse), source, schemas.CLEAN_SALES, Rules.CORRECTED
    )


def clean_demographics(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the ERP demographics hand-off and report its distinct genders in ``audit.genders``."""
    warehouse = Warehouse.at(spark, warehouse)
    df = _write_handoff(warehouse, source, schemas.CLEAN_DEMOGRAPHICS, as_of=as_of)
    warehouse.report("genders", distinct_values(df, ["gen"]))
    return df


def clean_locations(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Write the ERP locations hand-off and report its distinct countries in ``audit.countries``."""
    warehouse = Warehouse.at(spark, warehouse)
    df = _write_handoff(warehouse, source, schemas.CLEAN_LOCATIONS)
    warehouse.report("countries", distinct_values(df, ["cntry"]))
    return df


def clean_categories(
    spark: SparkSession, source: str, warehouse: WarehouseOrLocation = None
) -> DataFrame:
    """Overwrite the cleaned category table with the trimmed category list."""
    categories = cleaned_layer(raw_layer(spark, source)).categories
    return Warehouse.at(spark, warehouse).replace(schemas.CLEAN_CATEGORIES, categories)


def stage_csv_folder(
    warehouse: Warehouse, table: Table, folder: str
) -> tuple[StagedChange, int]:
    """Stage a table from CSV by header name and return the change and the skipped record count.

    Every field is trimmed. A value that cannot be cast or is too long raises, so nothing is
    published. Records with the wrong field count, including blank lines, are skipped and listed in
    ``audit.skipped_<table>``.
    """
    parsed = read_csv_fields(warehouse.spark, folder, table)
    flagged = parsed.select(
        *table.columns, isnotnull(WRONG_WIDTH_RECORD).alias("ragged")
    )
    metrics = Observation()
    converted = convert_columns(normalize_text(flagged), table.schema).observe(
        metrics,
        count_if("ragged").alias("skipped"),
        expr("min(if(ragged, NULL, violation)) AS violation"),
    )
    invalid_lines = warehouse.spark.read.text(folder).filter(
        "value = '' OR NOT is_valid_utf8(value)"
    )
    change, invalid_line_count = concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            table, converted.filter("NOT ragged").select(*table.columns)
        ),
        invalid_lines.count,
    )
    if violation := metrics.get["violation"]:
        raise ConstraintViolation(
            f"a value for {table.full_name} does not fit: {violation}"
        )

    # Spark's CSV reader omits line numbers and blank lines, so auditing needs a second pass.
    audit_name = f"skipped_{table.name}"
    if not (
        metrics.get["skipped"]
        or invalid_line_count
        or warehouse.has_findings(audit_name)
    ):
        return change, 0
    skipped = warehouse.report(
        audit_name, _find_ragged_records(warehouse.spark, table, folder)
    ).count()
    if skipped:
        log.warning(
            "%s: %d records skipped (see audit.%s)",
            table.full_name,
            skipped,
            audit_name,
        )
    return change, skipped


def _find_ragged_records(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    file_names = [name for name in Folder(spark, folder).names() if name[0] not in "._"]
    num_columns = len(table.columns)
    delivery = read_delivery(
        spark, folder, [ManifestEntry(table.name, n, num_columns) for n in file_names]
    )
    if file := delivery.files.filter("read_problem IS NOT NULL").first():
        raise ConstraintViolation(
            f"{file.file_name} for {table.full_name}: {file.read_problem}"
        )
    records = delivery.records.withColumn(
        "found_fields", array_size(split_record("line_text"))
    )
    ragged = records.filter(col("found_fields") != num_columns).join(
        delivery.files, "file_id"
    )
    return ragged.select("file_name", "line_no", "found_fields", "line_text")


def load_cleaned_layer(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    rules: Rules = Rules.AS_WRITTEN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Clean all six tables and load each from its hand-off, as in ``load_handoffs``."""
    warehouse = Warehouse.at(spark, warehouse)

    def clean_and_stage(table: Table) -> tuple[StagedChange, int]:
        _write_handoff(warehouse, source, table, rules, as_of)
        return _stage_handoff(warehouse, table)

    return _publish_in_order(warehouse, schemas.CLEAN_TABLES, clean_and_stage)


def load_handoffs(spark: SparkSession, warehouse: Warehouse | str) -> DataFrame:
    """Overwrite each cleaned table from its hand-off, if any, creating the layer if needed.

    Tables are staged concurrently but published in order, each atomically. An error stops the job,
    leaving the failed table and all later ones unchanged. Returns control totals computed from the
    stored tables.
    """
    warehouse = Warehouse.at(spark, warehouse)
    tables = [table for table in schemas.CLEAN_TABLES if warehouse.has(handoff(table))]
    if not tables:
        raise LookupError(
            f"no cleaner has handed anything over at {warehouse.location}"
        )
    return _publish_in_order(warehouse, tables, partial(_stage_handoff, warehouse))


def _stage_handoff(warehouse: Warehouse, table: Table) -> tuple[StagedChange, int]:
    return stage_csv_folder(warehouse, table, warehouse.single_folder(handoff(table)))


def _publish_in_order(
    warehouse: Warehouse,
    tables: Sequence[Table],
    stage: Callable[[Table], tuple[StagedChange, int]],
) -> DataFrame:
    totals = []
    for change, skipped in results_in_order(
        warehouse.spark, [partial(stage, t) for t in tables]
    ):
        warehouse.publish(change, rules=warehouse.entry(handoff(change.table)).rules)
        totals.append(cell_totals(warehouse, change.table, skipped))
    return union_all(totals)
