"""Parse a delivery's records into typed rows.

Records are parsed without repartitioning by file, so skewed file sizes do not raise the cost per
row. One cheap pass validates the files, and a second produces the typed rows for all tables.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    expr,
    get,
    isnotnull,
    min_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from starmart.functions.columns import switch
from starmart.functions.fields import (
    try_cast_text,
    field_format,
    is_plain_record,
    split_record,
)
from starmart.functions.text import ascii_lower, blank_to_null, empty_to_null, trim
from starmart.operators.frames import constant_rows, with_column_once
from starmart.operators.joins import join_on
from starmart.runtime.scratch import materialize
from starmart.sources.delivery import Delivery
from starmart.sources.tables import Table

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
EMPTY_FILE = "empty file"


@dataclass(frozen=True)
class Parser:
    """Parses the records of a set of files into ``tables``.

    ``layouts`` has one row per file, with its field count (``width``), the ``positions`` of its
    target table's columns, and a ``file_problem`` if the whole file should be skipped.
    """

    layouts: DataFrame
    tables: Sequence[Table]
    file_id_ranges: Mapping[str, tuple[int, int]]
    trims_fields: bool

    @staticmethod
    def by_position(files: DataFrame, tables: Sequence[Table]) -> Parser:
        """Create a parser that maps fields to target columns by position, without trimming."""
        layouts = files.withColumn(
            "width", array_size(_target_columns(tables))
        ).selectExpr(
            "*",
            "sequence(0, width - 1) AS positions",
            "false AS header_is_short",
            "if(width IS NULL, 'unknown target table', NULL) AS file_problem",
        )
        return Parser(
            layouts, tables, _file_id_ranges(files, tables), trims_fields=False
        )

    @staticmethod
    def by_header(files: DataFrame, tables: Sequence[Table]) -> Parser:
        """Create a parser that trims fields and maps them to target columns by header name.

        The first ``column_count`` header names must list each target column exactly once, ignoring
        case and surrounding whitespace.
        """
        header_names = expr("slice(header, 1, greatest(column_count, 0))")
        name_columns = {
            "names": transform(header_names, lambda name: ascii_lower(trim(name))),
            "wanted": _target_columns(tables)["column_name"],
        }
        headers_df = with_column_once(
            files, "header", split_record("header_line")
        ).withColumns(name_columns)
        layouts = headers_df.selectExpr(
            *files.columns,
            "column_count AS width",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS positions",
            "coalesce(array_size(header) != column_count, false) AS header_warning",
            "array_size(header) < column_count AS header_is_short",
            f"""CASE WHEN header_line IS NULL THEN '{EMPTY_FILE}'
                    WHEN wanted IS NULL THEN 'unknown target table'
                    WHEN sort_array(names) != sort_array(wanted)
                    THEN 'header does not name each column once' END AS file_problem""",
        )
        return Parser(
            layouts, tables, _file_id_ranges(files, tables), trims_fields=True
        )

    def bad_records(self, records: DataFrame) -> DataFrame:
        """Return invalid records with their ``problem``, ``found_fields`` and ``violations``."""
        validated_df = self._judge(
            self._readable(records).filter(~self._is_plain(self.tables))
        )
        error_columns = "target_table", "found_fields", "problem", "violations"
        return validated_df.filter("problem IS NOT NULL").select(
            *records.columns, *error_columns
        )

    def tally(self, records: DataFrame) -> DataFrame:
        """Return the record count and first line number per file, ``problem`` and ``complaint``.

        Valid records are grouped under nulls. Those that pass the fast-path check are never split.
        """
        text_to_validate = when(~self._is_plain(self.tables), col("line_text"))
        validated_df = self._judge(
            with_column_once(self._readable(records), "line_text", text_to_validate)
        )
        error_message = expr(
            """if(violations IS NULL, concat(found_fields, ' fields'),
                  concat(get(violations, 0).problem, ' in ', get(violations, 0).column_name))"""
        )
        return validated_df.groupBy(
            "file_id", "problem", error_message.alias("complaint")
        ).agg(count("*").alias("records"), F.min("line_no").alias("line_no"))

    def rows(
        self, records: DataFrame, table: Table, values_checked: bool = False
    ) -> DataFrame:
        """Return a table's valid records as ``file_id``, ``line_no`` and its typed columns.

        Set ``values_checked`` to skip value validation when all values are known to be valid.
        """
        min_id, max_id = self.file_id_ranges.get(table.name, (1, 0))
        table_records = self._readable(
            records.filter(col("file_id").between(min_id, max_id))
        )
        table_records = table_records.filter(col("target_table") == table.name)
        valid_df = with_column_once(table_records, "fields", split_record("line_text"))
        valid_df = valid_df.filter("size(fields) = width")
        if not values_checked:
            valid_df = valid_df.filter(
                self._is_plain([table]) | (size(self._violations) == 0)
            )
        raw_df = valid_df.selectExpr(
            "file_id",
            "line_no",
            *(
                f"get(fields, get(positions, {i})) AS {c}"
                for i, c in enumerate(table.columns)
            ),
        )
        return self._typed(raw_df, table.schema)

    def checked_rows(self, records: DataFrame) -> DataFrame:
        """Parse all tables' records that have the expected field count, assuming valid values."""
        exprs_by_field: dict[StructField, dict[str, Column]] = defaultdict(dict)
        for table in self.tables:
            for index, field in enumerate(table.schema):
                exprs_by_field[field][table.name] = expr(
                    f"get(fields, get(positions, {index}))"
                )
        split_df = with_column_once(
            self._readable(records), "fields", split_record("line_text")
        )
        columns = (
            switch("target_table", exprs).alias(field.name)
            for field, exprs in exprs_by_field.items()
        )
        valid_df = split_df.filter("size(fields) = width")
        return self._typed(valid_df.select("target_table", *columns), exprs_by_field)

    def _typed(self, raw_df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
        return raw_df.withColumns(
            {
                f.name: self._tidy(f.name).try_cast(f.dataType.simpleString())
                for f in fields
            }
        )

    def _readable(self, records: DataFrame) -> DataFrame:
        files = self.layouts.filter("file_problem IS NULL").selectExpr(
            "file_id",
            "target_table",
            "width",
            "positions",
            "size(positions) = width AND positions = sort_array(positions) AS in_order",
        )
        return join_on(records, files, "file_id", "file_id", "inner")

    def _judge(self, records: DataFrame) -> DataFrame:
        split_df = with_column_once(records, "fields", split_record("line_text"))
        violations = when(expr("array_size(fields) = width"), self._violations)
        return with_column_once(split_df, "violations", violations).selectExpr(
            "*",
            "array_size(fields) AS found_fields",
            f"""CASE WHEN array_size(fields) != width THEN '{WRONG_WIDTH}'
                     WHEN size(violations) > 0 THEN '{BAD_VALUE}' END AS problem""",
        )

    def _is_plain(self, tables: Sequence[Table]) -> Column:
        patterns = {
            table.name: is_plain_record("line_text", table.schema) for table in tables
        }
        return col("in_order") & switch("target_table", patterns)

    def _tidy(self, field: Column | str) -> Column:
        return blank_to_null(field) if self.trims_fields else empty_to_null(field)

    @cached_property
    def _violations(self) -> Column:
        """An array of (column_name, value, problem) for the ``fields`` that cannot be cast."""
        types = {
            f.dataType.simpleString(): f.dataType for t in self.tables for f in t.schema
        }

        def validate_value(value: Column, column: Column) -> Column:
            can_cast = {
                name: isnotnull(try_cast_text(value, dtype))
                for name, dtype in types.items()
            }
            violation = struct(
                column["column_name"].alias("column_name"),
                value.alias("value"),
                column["problem"].alias("problem"),
            )
            return when(isnotnull(value) & ~switch(column["type"], can_cast), violation)

        values = transform(
            "positions", lambda position: self._tidy(get("fields", position))
        )
        return array_compact(
            zip_with(values, _target_columns(self.tables), validate_value)
        )


def _file_id_ranges(
    files: DataFrame, tables: Sequence[Table]
) -> dict[str, tuple[int, int]]:
    """Return each table's min and max file id, so scans can skip other tables' records."""
    matched_files = files.filter(
        col("target_table").isin([table.name for table in tables])
    )
    ranges = (
        matched_files.groupBy("target_table")
        .agg(F.min("file_id"), F.max("file_id"))
        .collect()
    )
    return {table: (min_id, max_id) for table, min_id, max_id in ranges}


def _target_columns(tables: Sequence[Table]) -> Column:
    """Return the column metadata of a row's ``target_table``, or null if not in ``tables``."""

    def build_column_metadata(table: Table) -> Column:
        return constant_rows(
            [
                (f.name, f.dataType.simpleString(), field_format(f.dataType).problem)
                for f in table.schema
            ],
            "column_name string, type string, problem string",
        )

    return switch(
        "target_table", {table.name: build_column_metadata(table) for table in tables}
    )


@dataclass(frozen=True)
class LoadResult:
    """A delivery with the validation result for each of its files.

    ``files`` has the ``status``, the ``reason`` if that is not 'loaded', ``rows_loaded`` and
    ``rows_skipped``. ``parser`` reads only the loaded files.
    """

    files: DataFrame
    records: DataFrame
    parser: Parser

    def rows(self, table: Table) -> DataFrame:
        """Return the ``file_id`` and typed columns of the rows loaded for a table."""
        return self.parser.rows(self.records, table, values_checked=True).drop(
            "line_no"
        )

    def all_rows(self) -> DataFrame:
        """Return all tables' rows in one pass, with ``target_table`` and every table's columns."""
        return self.parser.checked_rows(self.records)

    def skipped(self) -> DataFrame:
        """Return the records in loaded files that were skipped for having the wrong field count."""
        skipped_parser = replace(
            self.parser, layouts=self.parser.layouts.filter("rows_skipped > 0")
        )
        return skipped_parser.bad_records(self.records).drop("problem", "violations")


def load_by_position(delivery: Delivery, tables: Sequence[Table]) -> LoadResult:
    """Load strictly: ignore headers, and fail any file that is empty or has an invalid record."""
    parser = Parser.by_position(delivery.files, tables)
    return _validate_files(
        delivery.records, parser, (WRONG_WIDTH, BAD_VALUE), if_empty="failed"
    )


def load_by_header(delivery: Delivery, tables: Sequence[Table]) -> LoadResult:
    """Load leniently, skipping records with the wrong field count.

    An invalid header or value fails the whole file.
    """
    parser = Parser.by_header(delivery.files, tables)
    return _validate_files(delivery.records, parser, (BAD_VALUE,), if_empty="empty")


def _validate_files(
    records: DataFrame, parser: Parser, fatal_problems: Sequence[str], if_empty: str
) -> LoadResult:
    is_fatal = col("problem").isin(*fatal_problems)
    error_message = expr("concat('line ', line_no, ': ', complaint)")
    counts = (
        parser.tally(records)
        .groupBy("file_id")
        .agg(
            expr("sum(if(problem IS NULL, records, 0)) AS sound"),
            expr("sum(if(problem IS NULL, 0, records)) AS bad"),
            min_by(error_message, when(is_fatal, col("line_no"))).alias("fatal"),
        )
    )
    read_problem_sql = (
        "read_problem" if "read_problem" in parser.layouts.columns else "NULL"
    )
    reason_sql = f"""coalesce({read_problem_sql}, if(header_line IS NULL, '{EMPTY_FILE}', file_problem),
        fatal, if(header_is_short AND sound > 0, 'records are wider than the header', NULL))"""
    status_df = (
        parser.layouts.join(counts, "file_id", "left")
        .withColumn("file_problem", expr(reason_sql))
        .selectExpr(
            "* EXCEPT (header_line, header_is_short, sound, bad, fatal)",
            f"""CASE WHEN file_problem = '{EMPTY_FILE}' THEN '{if_empty}'
                     WHEN file_problem IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status""",
            "if(file_problem IS NULL, coalesce(sound, 0), 0) AS rows_loaded",
            "if(file_problem IS NULL, coalesce(bad, 0), 0) AS rows_skipped",
        )
    )
    validated_df = materialize(status_df.drop("read_problem"))
    files = validated_df.drop("width", "positions").withColumnRenamed(
        "file_problem", "reason"
    )
    return LoadResult(files, records, replace(parser, layouts=validated_df))
