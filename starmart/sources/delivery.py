"""Read a delivery, a set of CSV files that each target one raw table, as unparsed records."""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.columns import switch
from starmart.operators.frames import constant_frame
from starmart.runtime.files import Folder
from starmart.runtime.scratch import materialize
from starmart.sources.layers import read_table
from starmart.sources.lines import split_blocks_into_lines, read_file_lines
from starmart.sources.records import MAX_RECORD_BYTES, Records, assemble_records
from starmart.sources.tables import Table, schema_of
from starmart.sources.warehouse import LOGGED_ROWS

log = logging.getLogger(__name__)

EXTRACT_FILES = Table(
    "delivery",
    "extract_files",
    schema_of(
        file_id="bigint",
        target_table="string",
        file_name="string",
        column_count="int",
        header_line="string",
    ),
)
EXTRACT_LINES = Table(
    "delivery",
    "extract_lines",
    schema_of(file_id="bigint", line_no="bigint", line_text="string"),
)
DELIVERY_FILES = Table(
    "delivery", "delivery_files", schema_of(*EXTRACT_FILES.schema.fields[:3])
)
DELIVERY_BLOCKS = Table(
    "delivery",
    "delivery_blocks",
    schema_of(file_id="bigint", block_no="bigint", content="binary"),
)

MANIFEST_NAME = "manifest.json"


@dataclass(frozen=True)
class ManifestEntry:
    """One file in a delivery: its target table, relative path and column count."""

    table: str
    file: str
    columns: int


# The standard CRM and ERP extracts, used when a delivery has no manifest.
STANDARD_MANIFEST = (
    ManifestEntry("crm_cust_info", "cust_info.csv", 7),
    ManifestEntry("crm_prd_info", "prd_info.csv", 7),
    ManifestEntry("crm_sales_details", "sales_details.csv", 9),
    ManifestEntry("erp_cust_az12", "CUST_AZ12.csv", 3),
    ManifestEntry("erp_loc_a101", "LOC_A101.csv", 2),
    ManifestEntry("erp_px_cat_g1v2", "PX_CAT_G1V2.csv", 4),
)


@dataclass(frozen=True)
class Delivery:
    """File metadata (``EXTRACT_FILES`` schema) and unparsed records (``EXTRACT_LINES`` schema).

    A file that could not be split into records has none; ``read_problem`` gives the reason.
    """

    files: DataFrame
    records: DataFrame

    def only(self, table: Table) -> Delivery:
        """Filter to one table's files. Records are pruned by ID range, so others may remain."""
        files_df = self.files.filter(col("target_table") == table.name)
        min_id, max_id = files_df.agg(F.min("file_id"), F.max("file_id")).first()
        return Delivery(
            files_df, self.records.filter(col("file_id").between(min_id, max_id))
        )


def open_delivery(spark: SparkSession, source: str) -> Delivery:
    """Open the delivery at ``source``, which is one of:

    - a JSON manifest, a list of ``{"table", "file", "columns"}`` with paths relative to it;
    - a directory containing the tables ``extract_files`` and ``extract_lines``;
    - a directory of CSV files, with either a ``manifest.json`` or the standard file names.
    """
    source = str(source)
    if source.endswith(".json"):
        parent, name = posixpath.split(source)
        return _open_manifest(spark, parent or ".", name)
    folder = Folder(spark, source)
    if folder.has(f"{EXTRACT_FILES.name}.parquet"):
        records_df = read_table(spark, source, EXTRACT_LINES)
        return Delivery(read_table(spark, source, EXTRACT_FILES), records_df)
    if folder.has(MANIFEST_NAME):
        return _open_manifest(spark, source, MANIFEST_NAME)
    return read_delivery(spark, source, STANDARD_MANIFEST)


def _open_manifest(spark: SparkSession, folder: str, name: str) -> Delivery:
    entries = json.loads(Folder(spark, folder).read_text(name))
    return read_delivery(spark, folder, [ManifestEntry(**entry) for entry in entries])


def read_delivery(
    spark: SparkSession, folder: str, manifest: Sequence[ManifestEntry]
) -> Delivery:
    """Read the manifest's CSV files. Each file's ID is its 1-based position in the manifest."""
    if not manifest:
        raise ValueError(f"the manifest for {folder} lists no files")
    manifest_df = constant_frame(
        spark,
        [(file_id, *astuple(entry)) for file_id, entry in enumerate(manifest, 1)],
        "file_id bigint, target_table string, file_name string, column_count int",
    )
    lines_df = read_file_lines(
        Folder(spark, folder), [entry.file for entry in manifest]
    )
    return _with_headers(manifest_df, assemble_records(lines_df))


def open_block_delivery(spark: SparkSession, source: str) -> Delivery:
    """Read CSV files stored as binary blocks in ``delivery_files`` and ``delivery_blocks``."""
    column_counts = {table.name: len(table.columns) for table in schemas.RAW_TABLES}
    manifest_df = read_table(spark, source, DELIVERY_FILES)
    lines_df, line_errors_df = split_blocks_into_lines(
        read_table(spark, source, DELIVERY_BLOCKS), MAX_RECORD_BYTES
    )
    records_df, record_errors_df = assemble_records(lines_df)
    return _with_headers(
        manifest_df.withColumn("column_count", switch("target_table", column_counts)),
        Records(records_df, record_errors_df.union(line_errors_df)),
    )


def _with_headers(manifest_df: DataFrame, records: Records) -> Delivery:
    first_records_df = records.rows.filter("block = 0 AND line_no = 1")
    headers_df = first_records_df.selectExpr("file_id", "line_text AS header_line")
    with_headers_df = manifest_df.join(headers_df, "file_id", "left")
    files_df = materialize(with_headers_df.join(records.problems, "file_id", "left"))
    for file in files_df.filter("read_problem IS NOT NULL").take(LOGGED_ROWS):
        log.warning("%s cannot be read: %s", file.file_name, file.read_problem)
    return Delivery(files_df, records.rows.filter("line_no > 1").drop("block"))
