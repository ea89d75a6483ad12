"""The transaction log that tracks which directories make up each warehouse table.

The ledger is a series of small, versioned JSON snapshots, the latest of which is the current
state. Each snapshot covers all tables, so one commit can update any number of them atomically.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from typing import NamedTuple

from starmart.runtime.files import Folder
from starmart.sources.tables import Table

LEDGER_FOLDER = "_ledger"

_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table after this write started."""


class Batch(NamedTuple):
    """An idempotency key for a write. A stream reuses one name and increments ``sequence``."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class LedgerEntry:
    """A table's committed state: its directories, applied batches and the run that wrote it.

    ``rules`` names the rule set that built it, and ``top_key`` is its maximum integer key.
    ``parents`` holds the directories of the tables its foreign keys reference. When a parent is
    overwritten, they stay pinned until this table is overwritten too.
    """

    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    run: int | None = None
    rules: str | None = None
    top_key: int | None = None
    parents: dict[str, list[str]] = field(default_factory=dict)

    def has(self, batch: Batch) -> bool:
        return self.batches.get(batch.name, -1) >= batch.sequence


@dataclass(frozen=True)
class StagedChange:
    """A table change that has been written but is not yet visible to readers."""

    table: Table
    before: LedgerEntry
    folders: list[str]
    replaces_all: bool = False
    rules: str | None = None
    top_key: int | None = None

    @property
    def added(self) -> list[str]:
        return sorted(set(self.folders) - set(self.before.folders))


class Ledger:
    """The transaction log stored in ``folder``."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._newest: tuple[int, dict[str, LedgerEntry]] = (0, {})

    def entries(self) -> dict[str, LedgerEntry]:
        """Return the current entries, keyed by full table name."""
        return self._catch_up()[1]

    def record(
        self, changes: Sequence[StagedChange], batch: Batch | None, run_id: int | None
    ) -> None:
        """Commit all changes as one new version, retrying on top of any concurrent commits."""
        with _COMMIT_LOCK:
            committed = False
            while not committed:
                version, snapshot = self._catch_up()
                entries = dict(snapshot)
                for change in sorted(
                    changes, key=lambda change: bool(change.table.parents)
                ):
                    _apply_change(entries, change, batch, run_id)
                payload = json.dumps(entries, default=asdict, indent=1)
                committed = self._folder.create_text(_file_name(version + 1), payload)

    def folders_in_use(self) -> set[str]:
        """Return every table's current directories and the parent directories it references."""
        entries = self.entries().values()
        return set().union(
            *(paths for e in entries for paths in (e.folders, *e.parents.values()))
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories from earlier versions that are no longer in use."""
        history = (
            self._read(version).values() for version in range(1, self._catch_up()[0])
        )
        historical_folders = {
            folder
            for entries in history
            for entry in entries
            for folder in entry.folders
        }
        return sorted(historical_folders - self.folders_in_use())

    def _catch_up(self) -> tuple[int, dict[str, LedgerEntry]]:
        """Return the latest version and entries, using exponential search to avoid a listing."""
        cached = self._newest
        version, stride = cached[0], 1
        while stride:
            if self._folder.has(_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > cached[0]:
            cached = self._newest = (version, self._read(version))
        return cached

    def _read(self, version: int) -> dict[str, LedgerEntry]:
        raw_entries = json.loads(self._folder.read_text(_file_name(version)))
        known_fields = {field.name for field in fields(LedgerEntry)}
        return {
            name: LedgerEntry(
                **{key: entry[key] for key in known_fields & entry.keys()}
            )
            for name, entry in raw_entries.items()
        }


def _apply_change(
    entries: dict[str, LedgerEntry],
    change: StagedChange,
    batch: Batch | None,
    run_id: int | None,
) -> None:
    name = change.table.full_name
    current_entry = entries.get(name, LedgerEntry())
    base_entry = LedgerEntry() if change.replaces_all else current_entry
    if (
        current_entry.folders != change.before.folders
        or batch
        and base_entry.has(batch)
    ):
        raise ConcurrentWriteError(f"{name} changed while its rows were being written")
    parent_folders = {
        p.full_name: entries.get(p.full_name, LedgerEntry()).folders
        for p in change.table.parents
    }
    entries[name] = LedgerEntry(
        change.folders,
        base_entry.batches | dict([batch] if batch else []),
        run_id or base_entry.run,
        change.rules or base_entry.rules,
        change.top_key,
        base_entry.parents if base_entry.folders else parent_folders,
    )
    for child, entry in entries.items():
        if not change.replaces_all and entry.parents.get(name) == base_entry.folders:
            entries[child] = replace(
                entry, parents=entry.parents | {name: change.folders}
            )


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
