"""Streaming ingestion of CSV records."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.operators.frames import union_all
from starmart.runtime.session import concurrently
from starmart.sources import parsing
from starmart.sources.delivery import EXTRACT_LINES
from starmart.sources.ledger import Batch, StagedChange
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import Inbox, start_stream

# Streaming versions of the raw tables, with lineage columns identifying each row's source record.
TRACED_RAW_TABLES = tuple(
    replace(table, schema=schema_of(*table.schema, file_id="bigint", line_no="bigint"))
    for table in schemas.RAW_TABLES
)
BAD_RECORDS = Table(
    schemas.QUARANTINE,
    "bad_records",
    schema_of(*EXTRACT_LINES.schema, target_table="string", problem="string"),
)


def stream_extracts(
    warehouse: Warehouse, inbox: Inbox, files: DataFrame
) -> StreamingQuery:
    """Append incoming records of the listed ``files`` to raw tables, mapping fields by position.

    Records with the wrong field count or an invalid value go to ``quarantine.bad_records`` with a
    rejection reason. The rest of the file is still loaded.
    """
    parser = parsing.Parser.by_position(files, schemas.RAW_TABLES)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        def stage_rows(raw_table: Table, traced_table: Table) -> StagedChange:
            return warehouse.stage_append(
                traced_table, parser.rows(batch_df, raw_table)
            )

        rejected_df = parser.bad_records(batch_df).select(*BAD_RECORDS.columns)
        changes = concurrently(
            warehouse.spark,
            partial(warehouse.stage_append, BAD_RECORDS, rejected_df),
            *(
                partial(stage_rows, *pair)
                for pair in zip(schemas.RAW_TABLES, TRACED_RAW_TABLES)
            ),
        )
        warehouse.publish(*changes, batch=batch)

    stream_df = inbox.read(warehouse.spark, EXTRACT_LINES)
    targets = [BAD_RECORDS, *TRACED_RAW_TABLES]
    return start_stream("extracts", stream_df, inbox, warehouse, targets, write_batch)


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return the number of records the stream has loaded and rejected for each file."""
    *loaded_dfs, rejected_df = warehouse.read_together(*TRACED_RAW_TABLES, BAD_RECORDS)
    records = union_all(
        [
            rejected_df.select("file_id", "target_table", "problem"),
            *(
                df.select("file_id", lit(table.name).alias("target_table"))
                for table, df in zip(TRACED_RAW_TABLES, loaded_dfs)
            ),
        ]
    )
    return (
        records.filter("file_id IS NOT NULL")
        .groupBy("file_id", "target_table")
        .agg(
            expr("count_if(problem IS NULL) AS rows_loaded"),
            expr(f"count_if(problem = '{parsing.WRONG_WIDTH}') AS rows_wrong_width"),
            expr(f"count_if(problem = '{parsing.BAD_VALUE}') AS rows_bad_value"),
        )
    )
