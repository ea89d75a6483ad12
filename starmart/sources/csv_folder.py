"""Read and write the CSV directories exchanged between jobs: UTF-8, with a header per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.tables import Table

WRONG_WIDTH_RECORD = "wrong_width_record"

# Multiline CSV files cannot be split across tasks, so keep them small.
RECORDS_PER_FILE = 1_000_000

# Escape quotes by doubling and disable the default special handling of backslash and NUL.
# An explicit line separator preserves carriage returns inside fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory, untrimmed. Nulls and empty strings become empty fields."""
    df.write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)


def _reader(spark: SparkSession):
    return spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, columnPruning=False
    )


def read_csv(
    spark: SparkSession, folders: str | list[str], schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output. A header mismatch or malformed record fails the job."""
    return _reader(spark).csv(folders, schema, mode="FAILFAST")


def read_csv_fields(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's columns as strings, matched by name against the files' shared header.

    The header may list the columns in any order and case. The raw text of a record with too few
    or too many fields is kept in the extra column ``wrong_width_record``.
    """
    header = _reader(spark).csv(folder).columns
    column_names = [name.strip().lower() for name in header]
    table.check_columns(column_names)
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*header, WRONG_WIDTH_RECORD)]
    )
    df = _reader(spark).csv(
        folder, string_schema, columnNameOfCorruptRecord=WRONG_WIDTH_RECORD
    )
    return df.toDF(*column_names, WRONG_WIDTH_RECORD).select(
        *table.columns, WRONG_WIDTH_RECORD
    )
