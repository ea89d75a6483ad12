"""Register warehouse tables in the Spark catalog for SQL access, with one database per layer.

A non-empty table is exposed as a view over its published directories, so readers never need to
refresh. The three star schema tables select from one shared view, so they update atomically.
"""

from __future__ import annotations

import posixpath
import threading
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.columns import quoted
from starmart.operators.frames import constant_rows, union_all
from starmart.runtime.session import concurrently
from starmart.sources.tables import Table

if TYPE_CHECKING:
    from starmart.sources.warehouse import Warehouse

_REGISTRATION_LOCK = threading.Lock()

_STAR_ROWS = Table(
    schemas.CURATED,
    "star_rows",
    StructType(
        list({f.name: f for t in schemas.STAR_TABLES for f in t.schema}.values())
    ),
)


class Catalog:
    """Manages one warehouse's catalog entries. ``prefix`` namespaces its databases."""

    def __init__(self, warehouse: Warehouse, prefix: str = ""):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._prefix = prefix

    def name_of(self, table: Table) -> str:
        return f"{quoted(self._prefix + table.layer)}.{quoted(table.name)}"

    def create_layers(self, layers: Iterable[str]) -> None:
        """Create each layer's database if it does not exist."""
        for layer in layers:
            location = _sql_literal(f"{self._warehouse.location}/{layer}")
            database = quoted(self._prefix + layer)
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

    def drop(self, tables: Sequence[Table]) -> None:
        """Drop tables from the catalog, child tables before the parents they reference."""
        for table in sorted(tables, key=lambda table: not table.parents):
            self._spark.sql(
                f"DROP {self._kind(table) or 'TABLE'} IF EXISTS {self.name_of(table)}"
            )

    def register(self, tables: Sequence[Table]) -> None:
        """Create or update catalog entries to point at the tables' published data."""
        steps = [
            partial(self._register, t) for t in tables if t not in schemas.STAR_TABLES
        ]
        if len(steps) < len(tables):
            steps.append(self._register_star)
        with _REGISTRATION_LOCK:
            self.create_layers(dict.fromkeys(table.layer for table in tables))
            concurrently(self._spark, *steps)

    def follow(self, changed_tables: Iterable[Table]) -> None:
        """Register the changed tables that belong to the three warehouse layers."""
        names = {table.full_name for table in changed_tables}
        self.register(
            [table for table in schemas.WAREHOUSE_TABLES if table.full_name in names]
        )

    def describe(self, tables: Iterable[Table]) -> DataFrame:
        """Return one row of catalog metadata per column, including its table's row count."""
        metadata_dfs = []
        for table in tables:
            df = self._spark.table(self.name_of(table))
            columns = constant_rows(
                [
                    (table.layer, table.name, i, *name_and_type)
                    for i, name_and_type in enumerate(df.dtypes, 1)
                ],
                "layer string, table_name string, position int, column_name string, "
                "data_type string",
            )
            row_count_df = df.agg(count("*").alias("row_count"))
            metadata_dfs.append(row_count_df.select(inline(columns), "row_count"))
        return union_all(metadata_dfs)

    def _kind(self, table: Table) -> str | None:
        if not self._spark.catalog.tableExists(self.name_of(table)):
            return None
        is_view = self._spark.catalog.getTable(self.name_of(table)).tableType == "VIEW"
        return "VIEW" if is_view else "TABLE"

    def _register(self, table: Table) -> None:
        if folders := self._warehouse.folders(table):
            self._define_view(
                table, _build_select_sql(map(quoted, table.columns), folders)
            )
        else:
            self.drop([table])
            empty_folder = self._warehouse.single_folder(table)
            self._spark.catalog.createTable(
                self.name_of(table), empty_folder, "parquet", table.schema
            )

    def _register_star(self) -> None:
        folders_by_table = self._warehouse.folders_together(*schemas.STAR_TABLES)
        if not any(folders_by_table.values()):
            self.drop([*folders_by_table, _STAR_ROWS])
            for table in folders_by_table:
                self._register(table)
            return

        def align_columns(table: Table) -> list[str]:
            return [
                (
                    f.name
                    if f.name in table.columns
                    else f"NULL::{f.dataType.simpleString()} {f.name}"
                )
                for f in _STAR_ROWS.schema
            ]

        queries = (
            _build_select_sql([f"'{t.name}' table_name", *align_columns(t)], f)
            for t, f in folders_by_table.items()
            if f
        )
        self._define_view(_STAR_ROWS, " UNION ALL ".join(queries))
        for table in folders_by_table:
            if self._kind(table) != "VIEW":
                source_sql = (
                    f"{self.name_of(_STAR_ROWS)} WHERE table_name = '{table.name}'"
                )
                self._define_view(
                    table, f"SELECT {', '.join(table.columns)} FROM {source_sql}"
                )

    def _define_view(self, table: Table, query: str) -> None:
        table_type = self._kind(table)
        if table_type == "TABLE":
            self.drop([table])
        command = "ALTER" if table_type == "VIEW" else "CREATE"
        self._spark.sql(f"{command} VIEW {self.name_of(table)} AS {query}")


def _build_select_sql(columns: Iterable[str], folders: Sequence[str]) -> str:
    """Build a query over Parquet directories. Partitions written together share one scan."""
    sources, partitions = [], defaultdict(list)
    for folder in folders:
        parent, name = posixpath.split(folder)
        if "=" in name:
            column, value = name.split("=")
            partitions[f"parquet.{quoted(parent)} WHERE {column}"].append(
                _sql_literal(value)
            )
        else:
            sources.append(f"parquet.{quoted(folder)}")
    sources += (
        f"{source} IN ({', '.join(values)})" for source, values in partitions.items()
    )
    select_list = ", ".join(columns)
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM {source}" for source in sources
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
