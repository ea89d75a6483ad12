"""A file-based warehouse with atomic table updates.

Overwriting a Parquet folder in place leaves it empty if the write fails. Every write is therefore
staged in a new folder, validated there, and made visible only once it is committed to the ledger.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr

from starmart.functions.columns import quoted
from starmart.operators import constraints
from starmart.runtime.files import Folder
from starmart.runtime.scratch import scratch_path
from starmart.runtime.session import concurrently, default_setting
from starmart.sources.catalog import Catalog
from starmart.sources.csv_folder import read_csv, write_csv
from starmart.sources.ledger import (
    LEDGER_FOLDER,
    Batch,
    StagedChange,
    LedgerEntry,
    Ledger,
)
from starmart.sources.tables import Table

log = logging.getLogger(__name__)

AUDIT_LAYER = "audit"
LOGGED_ROWS = 20
SMALL_FOLDER_BYTES = 2**30
OPEN_FILES_PER_TASK = 16

_PART = "part"
_ROUTED = "routed"
_EMPTY = "empty"
_PREFIXES = "_catalog"
_PREFIX_SUFFIX = "layers"


class RulesMismatch(LookupError):
    """Raised when a table was built with a different rule set than its reader requires."""


class Warehouse:
    """Tables stored under one location. Without a location, it lasts only for the session."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._root = Folder(spark, location or scratch_path(spark, "warehouse"))
        self.location = self._root.path
        self._ledger = Ledger(Folder(spark, f"{self.location}/{LEDGER_FOLDER}"))
        self._dry_run_prefix = "" if location else f"dry_run_{uuid.uuid4().hex[:8]}_"
        self._written: set[str] = set()

    @staticmethod
    def at(spark: SparkSession, target: WarehouseOrLocation) -> Warehouse:
        """Return ``target`` if it is a warehouse, otherwise open the warehouse at that location."""
        return target if isinstance(target, Warehouse) else Warehouse(spark, target)

    def entry(self, table: Table) -> LedgerEntry:
        """Return a table's current ledger entry, or an empty entry if it was never published."""
        return self._ledger.entries().get(table.full_name, LedgerEntry())

    def has(self, table: Table) -> bool:
        return table.full_name in self._ledger.entries()

    def require(self, *tables: Table) -> None:
        """Raise unless all the tables are published, so a missing table is not read as empty."""
        if missing := [table.full_name for table in tables if not self.has(table)]:
            raise LookupError(f"load {', '.join(missing)} at {self.location} first")

    def require_rules(self, rules: str, *tables: Table) -> None:
        """Raise if the ledger shows that any of the tables was built with a different rule set."""
        for table in tables:
            if (recorded_rules := self.entry(table).rules) not in (None, rules):
                raise RulesMismatch(
                    f"{table.full_name} at {self.location} follows the rules '{recorded_rules}'; "
                    f"reload it by the rules '{rules}'"
                )

    def expose(self, prefix: str = "") -> Catalog:
        """Sync every future publish to Spark's catalog, in databases named with ``prefix``.

        A temporary warehouse adds its own prefix, so a dry run never affects live tables.
        """
        prefix = self._dry_run_prefix + prefix
        marker_folder = Folder(self.spark, self._root.create_subfolder(_PREFIXES))
        marker_folder.create_text(prefix + _PREFIX_SUFFIX, "")
        return Catalog(self, prefix)

    def has_batch(self, table: Table, batch: Batch) -> bool:
        return self.entry(table).has(batch)

    def folders(self, table: Table) -> list[str]:
        """Return the paths of a table's current data, for readers outside this library."""
        return self._paths(self.entry(table).folders)

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted values of a table's non-empty partitions."""
        return sorted(
            {int(folder.rpartition("=")[2]) for folder in self.entry(table).folders}
        )

    def single_folder(self, table: Table) -> str:
        """Return a single existing path that contains all of a table's rows.

        Raises if the table spans several folders, which only appends and partitioning can cause.
        """
        if len(self.entry(table).folders) > 1:
            raise ValueError(f"{table.full_name} spans several folders")
        empty_folder = f"{table.layer}/{table.name}/{_EMPTY}"
        return next(iter(self.folders(table)), None) or self._root.create_subfolder(
            empty_folder
        )

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table's published rows, optionally limited to ``partitions``."""
        folders = self.entry(table).folders
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        return self._scan(table, folders)

    def folders_together(self, *tables: Table) -> dict[Table, list[str]]:
        """Return the paths of several tables from one consistent snapshot.

        A parent requested with its child is pinned to the version that the child's foreign keys
        reference, even if the parent has since been replaced.
        """
        return {
            table: self._paths(folders)
            for table, folders in self._together(tables).items()
        }

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one consistent snapshot; see ``folders_together``."""
        return [
            self._scan(table, folders)
            for table, folders in self._together(tables).items()
        ]

    def read_staged(self, change: StagedChange) -> DataFrame:
        """Read a table as it will be once ``change`` is published."""
        return self._scan(change.table, change.folders)

    def read_added(self, change: StagedChange) -> DataFrame:
        """Read only the rows that were written for ``change``."""
        return self._scan(change.table, change.added)

    def stage(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> StagedChange:
        """Stage a full overwrite of a table.

        Set ``is_clustered`` to skip the shuffle when each table partition spans only a few tasks.
        """
        base_entry = self.entry(table)
        return StagedChange(
            table, base_entry, self._write(table, df, is_clustered), replaces_all=True
        )

    def stage_append(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> StagedChange:
        """Stage an append to a table."""
        base_entry = self.entry(table)
        return StagedChange(
            table, base_entry, base_entry.folders + self._write(table, df, is_clustered)
        )

    def stage_update(
        self, table: Table, update: Callable[[DataFrame], DataFrame]
    ) -> StagedChange:
        """Stage ``update`` applied to all rows. Keys must still identify the same entities."""
        base_entry = self.entry(table)
        return StagedChange(
            table,
            base_entry,
            self._write(table, update(self._scan(table, base_entry.folders))),
        )

    def stage_rewrite(
        self,
        table: Table,
        partitions: Collection[int],
        rewrite: Callable[[DataFrame], DataFrame],
        is_clustered: bool = False,
    ) -> StagedChange:
        """Stage an overwrite of ``partitions`` with the result of applying ``rewrite`` to them.

        A partition with no output rows is cleared, and the files of all others are untouched.
        Set ``is_clustered`` if ``rewrite`` keeps each row in the same task and partition.
        """
        base_entry = self.entry(table)
        if not partitions:
            return StagedChange(table, base_entry, base_entry.folders)
        replaced = _filter_partition_folders(base_entry.folders, partitions)
        retained = sorted(set(base_entry.folders) - set(replaced))
        written = self._write(table, rewrite(self._scan(table, replaced)), is_clustered)
        return StagedChange(table, base_entry, retained + written)

    def stage_routed(
        self,
        df: DataFrame,
        table_name: Column,
        replace: Collection[Table] = (),
        append: Collection[Table] = (),
    ) -> list[StagedChange]:
        """Stage writes to several tables in a single pass, routing each row by ``table_name``.

        Both ``df`` and the output files have the columns of all the tables. Columns outside a row's
        target table are written as null, and each table reads only its own columns.
        """
        entries = {table: self.entry(table) for table in (*replace, *append)}
        routed_df = _nullify_other_table_columns(
            df.withColumn(_PART, table_name), entries
        )
        written = self._write_few_parts(routed_df, f"{_ROUTED}/{uuid.uuid4().hex}")
        changes = []
        for table, base_entry in entries.items():
            retained = base_entry.folders if table in append else []
            added = _filter_partition_folders(written, [table.name])
            changes.append(
                StagedChange(
                    table, base_entry, retained + added, replaces_all=table in replace
                )
            )
        return changes

    def publish(
        self,
        *changes: StagedChange,
        batch: Batch | None = None,
        run: int | None = None,
        rules: str | None = None,
    ) -> None:
        """Validate the tables' key constraints, then commit all the changes atomically.

        The other arguments are recorded in the same commit, so later jobs can rely on them.
        """
        staged = {change.table: replace(change, rules=rules) for change in changes}
        checks = (
            partial(self._with_keys_checked, change, staged)
            for change in staged.values()
        )
        self._ledger.record(concurrently(self.spark, *checks), batch, run)
        for name in self._root.names(_PREFIXES):
            if name.endswith(_PREFIX_SUFFIX):
                Catalog(self, name.removesuffix(_PREFIX_SUFFIX)).follow(staged)

    def replace(
        self, table: Table, df: DataFrame, rules: str | None = None
    ) -> DataFrame:
        """Replace a table and return it as stored. A failure leaves the old rows readable."""
        self.publish(self.stage(table, df), rules=rules)
        return self.read(table)

    def replace_all(
        self,
        tables: Iterable[Table],
        build_df: Callable[[Table], DataFrame],
        rules: str | None = None,
    ) -> None:
        """Write several tables concurrently and replace them in one atomic commit."""
        tasks = [
            lambda table=table: self.stage(table, build_df(table)) for table in tables
        ]
        self.publish(*concurrently(self.spark, *tasks), rules=rules)

    def append(self, table: Table, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, matching columns by name. Idempotent when ``batch`` is given."""
        if batch is None or not self.has_batch(table, batch):
            self.publish(self.stage_append(table, df), batch=batch)

    def create(self, *tables: Table) -> None:
        """Create empty tables, truncating any that already exist."""
        self.publish(
            *(StagedChange(t, self.entry(t), [], replaces_all=True) for t in tables)
        )

    def compact(self, table: Table, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders left by appends, per partition if the table is partitioned."""
        base_entry = self.entry(table)
        small_folders = {
            folder: _basename(folder) if table.partition_by else None
            for folder in base_entry.folders
            if self._root.size_of(folder) < small_bytes
        }
        folder_counts = Counter(small_folders.values())
        if to_compact := [
            folder
            for folder, partition in small_folders.items()
            if folder_counts[partition] > 1
        ]:
            retained = sorted(set(base_entry.folders) - set(to_compact))
            compacted = self._write(
                table, self._scan(table, to_compact).hint("rebalance")
            )
            self.publish(StagedChange(table, base_entry, retained + compacted))

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Save a job's findings as a table in the audit layer, and log the first few rows."""
        audit_df = self.replace(
            Table(AUDIT_LAYER, name, findings.schema.toNullable()), findings
        )
        if log.isEnabledFor(logging.INFO):
            for row in audit_df.take(LOGGED_ROWS):
                log.info("%s.%s: %s", AUDIT_LAYER, name, row.asDict())
        return audit_df

    def has_findings(self, name: str) -> bool:
        return f"{AUDIT_LAYER}.{name}" in self._ledger.entries()

    def findings(self, name: str) -> DataFrame:
        """Read the latest audit findings reported under ``name``."""
        entry = self._ledger.entries()[f"{AUDIT_LAYER}.{name}"]
        return self.spark.read.parquet(*self._paths(entry.folders))

    def superseded_folders(self) -> list[str]:
        """Return paths that are no longer published, for a retention policy to remove."""
        return self._paths(self._ledger.superseded_folders())

    def erase_unused(self, tables: Iterable[Table]) -> list[str]:
        """Delete the tables' unused folders written by this instance; return the other unused ones.

        A folder is unused if it was superseded or never published. Output of earlier runs is never
        deleted here, because only its owner knows whether it still has readers.
        """
        routed_dirs = [f"{_ROUTED}/{name}" for name in self._root.names(_ROUTED)]
        folders = set()
        for table in tables:
            table_dir = f"{table.layer}/{table.name}"
            folders.update(
                f"{table_dir}/{name}"
                for name in self._root.names(table_dir)
                if name != _EMPTY
            )
            folders.update(
                filter(
                    self._root.has, (f"{r}/{_PART}={table.name}" for r in routed_dirs)
                )
            )
        unused = folders - self._ledger.folders_in_use()
        for folder in self._written & unused:
            Folder(self.spark, f"{self.location}/{folder}").remove()
        return self._paths(sorted(unused - self._written))

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.location}/{folder}" for folder in folders]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = self._paths(folders)
        if not paths:
            return table.empty(self.spark)
        if table.file_format == "csv":
            return read_csv(self.spark, paths, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _together(self, tables: Collection[Table]) -> dict[Table, list[str]]:
        published = self._ledger.entries()
        entries = {
            table: published.get(table.full_name, LedgerEntry()) for table in tables
        }
        pinned = {
            n: f for e in entries.values() if e.folders for n, f in e.parents.items()
        }
        return {
            table: pinned.get(table.full_name, e.folders)
            for table, e in entries.items()
        }

    def _write(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> list[str]:
        df = table.conform(df)
        folder = f"{table.layer}/{table.name}/{uuid.uuid4().hex}"
        if table.partition_by:
            output_df = df.withColumn(_PART, expr(table.partition_by))
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = (
                output_df if is_clustered else output_df.hint("rebalance", _PART)
            )
            if table.sort_by or not is_clustered:
                return self._write_parts(
                    output_df.sortWithinPartitions(_PART, *table.sort_by), folder
                )
            return self._write_few_parts(output_df, folder)
        if table.file_format == "csv":
            write_csv(df, f"{self.location}/{folder}")
        else:
            _writer(df).parquet(f"{self.location}/{folder}")
        self._written.add(folder)
        return [folder]

    def _write_few_parts(self, df: DataFrame, folder: str) -> list[str]:
        """Write with one open file per partition; a task sorts only if it hits the writer limit."""
        config_key = "spark.sql.maxConcurrentOutputFileWriters"
        with default_setting(df.sparkSession, config_key, OPEN_FILES_PER_TASK):
            return self._write_parts(df, folder)

    def _write_parts(self, df: DataFrame, folder: str) -> list[str]:
        _writer(df).partitionBy(_PART).parquet(f"{self.location}/{folder}")
        partition_dirs = [
            f"{folder}/{n}"
            for n in self._root.names(folder)
            if n.startswith(f"{_PART}=")
        ]
        self._written.update(partition_dirs)
        return partition_dirs

    def _with_keys_checked(
        self, change: StagedChange, staged: dict[Table, StagedChange]
    ) -> StagedChange:
        """Validate key constraints and return the change with its ``top_key`` set.

        Only the new rows are validated if their keys are greater than all existing keys or are
        reused from the rows they replace.
        """
        table = change.table
        base_entry = LedgerEntry() if change.replaces_all else change.before
        if not change.folders or not (table.primary_key or table.parents):
            return change
        snapshot = self._together(
            [*table.parents, *([table] if base_entry.folders else [])]
        )
        parents = {
            p.primary_key[0]: self._scan(
                p, staged[p].folders if p in staged else snapshot[p]
            )
            for p in table.parents
        }

        def validate_and_get_key_range(df: DataFrame) -> tuple[int, int] | None:
            return constraints.enforce_keys(
                table.full_name, df, table.primary_key, parents
            )

        def reuses_only_replaced_keys() -> bool:
            (key,) = table.primary_key
            replaced_df = self._scan(
                table, sorted(set(base_entry.folders) - set(change.folders))
            )
            reused_df = self.read_added(change).filter(col(key) <= base_entry.top_key)
            try:
                constraints.enforce_keys(
                    table.full_name, reused_df, (), {key: replaced_df}
                )
            except constraints.ConstraintViolation:
                return False
            return True

        if base_entry.top_key is not None and set(base_entry.folders) & set(
            change.folders
        ):
            added_range = validate_and_get_key_range(self.read_added(change))
            if (
                not added_range
                or added_range[0] > base_entry.top_key
                or reuses_only_replaced_keys()
            ):
                return replace(
                    change, top_key=max([base_entry.top_key, *(added_range or ())])
                )
        key_range = validate_and_get_key_range(self.read_staged(change))
        return replace(change, top_key=key_range and key_range[1])


WarehouseOrLocation = Warehouse | str | None


def _writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression, unless the session configures a codec."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def _nullify_other_table_columns(
    routed_df: DataFrame, tables: Iterable[Table]
) -> DataFrame:
    tables_by_column: dict[str, list[str]] = {}
    for table in tables:
        for column in table.columns:
            tables_by_column.setdefault(quoted(column), []).append(f"'{table.name}'")
    columns = [
        f"if({_PART} IN ({', '.join(t)}), {c}, NULL) AS {c}"
        for c, t in tables_by_column.items()
    ]
    return routed_df.selectExpr(_PART, *columns)


def _filter_partition_folders(
    folders: list[str], values: Iterable[object]
) -> list[str]:
    names = {f"{_PART}={value}" for value in values}
    return [folder for folder in folders if _basename(folder) in names]


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
