"""Read-only tables of counts keyed by 64-bit hash, built by Spark and memory-mapped by workers.

A table is sharded by the high bits of the hash, with each shard small enough to merge in memory.
A shard is a sorted array of keys (the low 48 bits). A bucket directory implies their top 16 bits
and rows are dictionary-encoded, so an entry takes five or six bytes. At a few million entries per
shard, about one lookup in a hundred million collides and returns another hash's row.

The shard count grows with the data, but a batch of hashes is never split into more than
``fan_out`` runs: partial sums reach their shard through a radix shuffle, and adjacent shards share
a file, where they are searched in a single pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from posixpath import basename
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starmart.llm.batches import map_rows, segment_offsets, run_starts

RUNS_SCHEMA = "shard int, keys binary, weights binary"

_KEY_BITS = 48
_KEY_MASK = np.uint64(2**_KEY_BITS - 1)
_TAIL_BITS = 32
_BUCKETS = 2 ** (_KEY_BITS - _TAIL_BITS)
_MERGE_ENTRIES = 2**19
# Fields per shard in the file footer: directory offset (in words), codes offset (in bits),
# dictionary offset (in rows) and code width (in bits).
_INDEX_FIELDS = 4


@dataclass(frozen=True)
class HashTable:
    """The location (a URI) and layout of a sharded hash table."""

    folder: str
    shards: int
    columns: int
    fan_out: int = 256

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("the fan-out must be 2 or more")

    @property
    def mounted_path(self) -> str | None:
        location = urlparse(self.folder)
        return location.path if location.scheme == "file" else None

    @property
    def shards_per_file(self) -> int:
        return ceil(self.shards / self.fan_out)

    @property
    def spans(self) -> list[int]:
        """The number of adjacent shards that a run covers at each shuffle stage."""
        spans = [1]
        while spans[0] < self.shards_per_file:
            spans.insert(
                0, spans[0] * min(self.fan_out, ceil(self.shards_per_file / spans[0]))
            )
        return spans

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * np.uint64(self.shards)) >> 32).astype(np.uint32)

    def runs(self, hashes: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Sum rows of ``weights`` by hash into at most ``fan_out`` sorted, compressed runs."""
        return self._runs(hashes, weights, self.spans[0])

    def write(self, runs_df: DataFrame) -> DataFrame:
        """Merge runs into the table files. Return each distinct ``row`` with its ``entries`` count.

        Weights must sum to integers. Files are written lazily when the result is evaluated, and a
        retried task overwrites its own files.
        """
        for span, next_span in pairwise(self.spans):
            # Spread each span's runs across as many partitions as it has shards.
            partition_id = expr(f"int(shard + pmod(xxhash64(keys), {span}))")
            shuffled_df = runs_df.repartitionById(
                ceil(self.shards / span) * span, partition_id
            )
            runs_df = map_rows(
                shuffled_df, partial(self._narrow, span=next_span), RUNS_SCHEMA
            )

        # Add one empty run per shard so that shards with no entries are still written.
        empty_runs_df = runs_df.sparkSession.range(self.shards).select(
            col("id").cast("int").alias("shard")
        )
        file_id = expr(f"int(shard DIV {self.shards_per_file})")
        partitioned_df = (
            runs_df.unionByName(empty_runs_df, allowMissingColumns=True)
            .repartitionById(ceil(self.shards / self.shards_per_file), file_id)
            .sortWithinPartitions("shard")
        )
        return map_rows(
            partitioned_df, self._write_files, "row array<long>, entries long"
        )

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the table to the executors, unless it is on a mounted file system."""
        if not self.mounted_path:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def _runs(
        self, hashes: np.ndarray, weights: np.ndarray, span: int
    ) -> Iterator[tuple]:
        """Yield a run per ``span`` shards, keyed by the first. Only a span of 1 truncates hashes."""
        compress = zstandard.ZstdCompressor(level=1).compress
        order, groups = _group_indices(self.shards_of(hashes) // span)
        for group_id, group_slice in groups:
            keys = hashes[order[group_slice]]
            keys = keys & _KEY_MASK if span == 1 else keys
            key_order = np.argsort(keys)
            keys = keys[key_order]
            starts = run_starts(keys)
            sums = _sum_runs(
                weights.take(order[group_slice][key_order], axis=0), starts
            )
            deltas = np.diff(keys[starts], prepend=np.uint64(0))
            # Byte-shuffle the deltas for better compression; the high bytes are nearly all zero.
            byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
            yield group_id * span, compress(byte_planes.tobytes()), compress(sums)

    def _narrow(self, runs: Iterator[tuple], span: int) -> Iterator[tuple]:
        return self._runs(*self._merge(runs), span)

    def _write_files(self, runs: Iterator[tuple]) -> Iterator[tuple]:
        fs, folder = pyarrow.fs.FileSystem.from_uri(self.mounted_path or self.folder)
        for file_id, file_runs in groupby(
            runs, lambda run: run[0] // self.shards_per_file
        ):
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            index = []
            with fs.open_output_stream(temp_path) as file:
                for _, shard_runs in groupby(file_runs, lambda run: run[0]):
                    keys, sums = self._merge(shard_runs)
                    rows, codes = _dictionary_encode(np.rint(sums).astype(np.int64))
                    index.append(_append_shard(file, keys, codes, rows))
                    yield from zip(rows[1:].tolist(), np.bincount(codes)[1:].tolist())
                file.write(np.array(index, np.int64).tobytes())
            fs.move(temp_path, f"{folder}/{file_id}.bin")

    def _merge(self, runs: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs incrementally so that memory use scales with the shard's distinct keys."""
        buffer = [(np.empty(0, np.uint64), np.empty((0, self.columns)))]
        pending_entries = 0
        for _, byte_planes, weights in runs:
            if byte_planes is None:
                continue
            deltas = (
                np.frombuffer(zstandard.decompress(byte_planes), np.uint8)
                .reshape(8, -1)
                .T.copy()
            )
            sums = np.frombuffer(zstandard.decompress(weights)).reshape(
                -1, self.columns
            )
            buffer.append((np.cumsum(deltas.view(np.uint64)), sums))
            pending_entries += len(sums)
            if pending_entries >= _MERGE_ENTRIES:
                buffer, pending_entries = [_sum_by_key(buffer)], 0
        return _sum_by_key(buffer)


class TableReader:
    """Hash table reader. Tasks memory-map files on first use, and workers share the pages."""

    def __init__(self, table: HashTable):
        self._table = table
        self._mapped: dict[int, _MappedFile] = {}

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is not in the table."""
        table = self._table
        order, file_groups = _group_indices(
            table.shards_of(hashes) // table.shards_per_file
        )
        results = np.empty((len(hashes), table.columns), np.int64)
        for file_id, file_slice in file_groups:
            file_hashes = hashes[order[file_slice]]
            shard_ids = (
                table.shards_of(file_hashes).astype(np.intp)
                - file_id * table.shards_per_file
            )
            self._file(file_id).find(
                shard_ids, file_hashes & _KEY_MASK, out=results[file_slice]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return results.take(inverse_order, axis=0)

    def _file(self, file_id: int) -> _MappedFile:
        if file_id not in self._mapped:
            table = self._table
            folder = table.mounted_path or SparkFiles.get(basename(table.folder))
            num_shards = min(
                table.shards_per_file, table.shards - file_id * table.shards_per_file
            )
            self._mapped[file_id] = _MappedFile(
                f"{folder}/{file_id}.bin", num_shards, table.columns
            )
        return self._mapped[file_id]


class _MappedFile:
    """A memory-mapped file of shards, viewed both as 32-bit words and as rows."""

    def __init__(self, path: str, num_shards: int, columns: int):
        with pa.memory_map(path) as file:
            self._words = np.frombuffer(file.read_buffer(), np.uint32)
        values = self._words.view(np.int64)
        self._rows = values[: len(values) // columns * columns].reshape(-1, columns)
        self._index = (
            values[-num_shards * _INDEX_FIELDS :].reshape(num_shards, -1).T.copy()
        )

    def find(self, shard_ids: np.ndarray, keys: np.ndarray, out: np.ndarray) -> None:
        """Write each key's row to ``out``, using a vectorized binary search within its bucket."""
        read_words = partial(self._words.take, mode="clip")
        directory_start, codes_start, rows_start, code_bits = self._index.take(
            shard_ids, axis=1
        )
        bucket = directory_start + (keys >> _TAIL_BITS).view(np.int64)
        tails_start = directory_start + _BUCKETS + 1
        first = tails_start + read_words(bucket)
        last = tails_start + read_words(bucket + 1) - 1
        pos = first.copy()
        key_tails = keys.astype(np.uint32)
        for bit in reversed(range(int((last - first).max()).bit_length())):
            pos += (read_words(np.minimum(pos + (1 << bit), last)) <= key_tails) * (
                1 << bit
            )
        pos = np.minimum(pos, last)
        is_match = (pos >= first) & (read_words(pos) == key_tails)
        bit_offset = codes_start + (pos - tails_start) * code_bits
        code = (read_words(bit_offset >> 5) >> (bit_offset & 31)) & (
            (1 << code_bits) - 1
        )
        self._rows.take(rows_start + code * is_match, axis=0, out=out, mode="clip")


def _append_shard(
    file: pa.NativeFile, keys: np.ndarray, codes: np.ndarray, rows: np.ndarray
) -> tuple[int, int, int, int]:
    """Write a shard's directory, key tails, codes and rows, and return its index entry."""

    def write_aligned(array: np.ndarray, alignment: int) -> int:
        file.write(bytes(-file.tell() % alignment))
        start = file.tell()
        file.write(array.tobytes())
        return start

    bucket_bounds = np.arange(_BUCKETS + 1, dtype=np.uint64) << _TAIL_BITS
    directory_start = (
        write_aligned(np.searchsorted(keys, bucket_bounds).astype(np.uint32), 4) // 4
    )
    write_aligned(keys.astype(np.uint32), 4)
    codes_start = 8 * write_aligned(codes, 4)
    return (
        directory_start,
        codes_start,
        write_aligned(rows, rows[0].nbytes) // rows[0].nbytes,
        8 * codes.itemsize,
    )


def _group_indices(group_ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that sort small integer group ids, and each non-empty group's slice."""
    sizes = np.bincount(group_ids)
    offsets = segment_offsets(sizes).tolist()
    slices = [
        (n, slice(offsets[n], offsets[n + 1])) for n in np.flatnonzero(sizes).tolist()
    ]
    return (
        np.argsort(group_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"),
        slices,
    )


def _sum_by_key(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = map(np.concatenate, zip(*runs))
    runs.clear()
    order = np.argsort(keys, kind="stable")
    keys, sums = keys[order], sums.take(order, axis=0)
    starts = run_starts(keys)
    return keys[starts], _sum_runs(sums, starts)


def _sum_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of rows. Most runs have a single row, which is simply copied."""
    lengths = np.diff(starts, append=len(rows))
    sums = rows.take(starts, axis=0)
    is_multi_row = lengths > 1
    rows_to_sum = rows.compress(np.repeat(is_multi_row, lengths), axis=0)
    sums[is_multi_row] = np.add.reduceat(
        rows_to_sum, segment_offsets(lengths[is_multi_row])[:-1]
    )
    return sums


def _dictionary_encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary of distinct rows and each row's code. Code 0 is a reserved zero row."""
    row_bytes = rows.shape[1] * rows.itemsize
    packed = pa.Array.from_buffers(
        pa.binary(row_bytes), len(rows), [None, pa.py_buffer(rows)]
    )
    encoded = packed.dictionary_encode()
    dictionary = b"".join([bytes(row_bytes), *encoded.dictionary.to_pylist()])
    dictionary = np.frombuffer(dictionary, np.int64).reshape(-1, rows.shape[1])
    return dictionary, (encoded.indices.to_numpy() + 1).astype(
        np.min_scalar_type(len(dictionary))
    )
