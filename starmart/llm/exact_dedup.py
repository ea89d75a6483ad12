"""Exact deduplication, aggregated in three stages to avoid skew from large duplicate groups.

1. Combine duplicates locally within each task.
2. Merge the local winners across tasks by digest and salt.
3. Merge the per-salt winners by digest alone, with at most ``salts`` rows per text.

The digest only co-locates candidates; every stage compares full content before merging. Only
winners pass their compressed content to the next stage. Other rows just reference their winner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit, struct

from starmart.llm.batches import map_rows
from starmart.llm.documents import WHITESPACE_BYTES, select_id_and_text
from starmart.operators.joins import join_on

LOCAL_BUFFER_BYTES = 2**25
LOCAL_ROWS = 2**16

_GROUP_SCHEMA = (
    "digest binary, salt int, winner long, length long, size long, content binary, "
    "members array<long>"
)


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 256,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return each row's id with ``keep_id``, ``group_size``, ``kept`` and a binary text ``digest``.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. Each group keeps the text with the most code points, breaking ties by
    smallest id. Texts are compared in full regardless of length. Repeated rows are counted and
    returned once per occurrence, and rows with a null id are dropped. Other columns are ignored,
    and empty input produces an empty result.
    """
    texts_df = select_id_and_text(docs, id_column, text_column)
    combined_df = map_rows(
        texts_df, partial(_combine_locally, salts=salts, digest=digest), _GROUP_SCHEMA
    )
    salted_df = map_rows(
        _partition_and_sort_groups(combined_df), _merge_salted_groups, _GROUP_SCHEMA
    )
    candidates_df = salted_df.filter("content IS NOT NULL").withColumn("salt", lit(0))
    resolved_df = map_rows(
        _partition_and_sort_groups(candidates_df),
        _resolve_global_winners,
        "digest binary, winner long, keep_id long, group_size long",
    ).selectExpr("struct(digest, winner) AS finalist", "keep_id", "group_size")

    members_df = salted_df.select("digest", "winner", explode("members").alias("id"))
    return join_on(
        members_df, resolved_df, struct("digest", "winner"), "finalist", "inner"
    ).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        expr("id = keep_id AS kept"),
        "digest",
    )


def _combine_locally(
    rows: Iterator[tuple], salts: int, digest: Callable[[bytes], bytes]
) -> Iterator[tuple]:
    """Group a partition's rows by content, flushing the buffer whenever it is full.

    The salt derives from the partition id, so a retried task routes its rows deterministically.
    """
    salt = TaskContext.get().partitionId() % salts
    compress = zstandard.ZstdCompressor(level=1).compress
    buffer: dict[bytes, list[tuple[int, int]]] = {}

    def flush() -> Iterator[tuple]:
        while buffer:
            content, sort_keys = buffer.popitem()
            (neg_length, winner), ids = min(sort_keys), [
                row_id for _, row_id in sort_keys
            ]
            yield digest(content), salt, winner, -neg_length, len(ids), compress(
                content
            ), ids

    buffered_bytes = buffered_rows = 0
    for row_id, text in rows:
        content = text.encode().translate(None, WHITESPACE_BYTES)
        sort_keys = buffer.setdefault(content, [])
        buffered_bytes += 0 if sort_keys else len(content)
        buffered_rows += 1
        sort_keys.append((-len(text), row_id))
        if buffered_bytes >= LOCAL_BUFFER_BYTES or buffered_rows >= LOCAL_ROWS:
            yield from flush()
            buffered_bytes = buffered_rows = 0
    yield from flush()


@dataclass
class _DuplicateGroup:
    """A group of rows with identical content, represented by its top-ranked row."""

    winner: int
    length: int
    content: bytes
    size: int = 0

    def holds(self, content: bytes) -> bool:
        if content == self.content:
            return True
        return zstandard.decompress(content) == zstandard.decompress(self.content)


def _add_to_group(
    groups: list[_DuplicateGroup], winner: int, length: int, size: int, content: bytes
) -> _DuplicateGroup:
    """Merge a partial group into ``groups`` by content. Input is in rank order; the first wins."""
    group = next((existing for existing in groups if existing.holds(content)), None)
    if group is None:
        groups.append(group := _DuplicateGroup(winner, length, content))
    group.size += size
    return group


def _partition_and_sort_groups(groups_df: DataFrame) -> DataFrame:
    partitioned_df = groups_df.repartition("digest", "salt")
    return partitioned_df.sortWithinPartitions(
        "digest", "salt", desc("length"), "winner"
    )


def _merge_salted_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield member rows that reference their per-salt winner, then each winner with its content."""
    for key, key_rows in groupby(rows, lambda row: row[:2]):
        groups: list[_DuplicateGroup] = []
        for _, _, *fields, members in key_rows:
            yield *key, _add_to_group(groups, *fields).winner, None, None, None, members
        for group in groups:
            yield *key, group.winner, group.length, group.size, group.content, None


def _resolve_global_winners(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Map each per-salt winner to its global winner and total group size."""
    for digest, digest_rows in groupby(rows, lambda row: row[0]):
        groups: list[_DuplicateGroup] = []
        group_by_candidate = {
            fields[0]: _add_to_group(groups, *fields)
            for _, _, *fields, _ in digest_rows
        }
        for candidate_id, group in group_by_candidate.items():
            yield digest, candidate_id, group.winner, group.size
