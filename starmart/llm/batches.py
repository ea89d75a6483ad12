"""Utilities for processing Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 5 * 2**20
SLICE_BYTES = 2**18
SLICE_ROWS = 2**13

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Larger text batches are no faster, and the JVM and the Python worker each buffer several.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, defaulting to a small batch size."""
    prefer_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        count = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right") - start, 1, SLICE_ROWS
            )
        )
        yield texts.slice(start, count)
        start += count


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], dict[str, object]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a ``schema`` struct per text. ``func`` maps a slice of texts to a dict of columns."""

    def apply(batch: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(func(chunk)) for chunk in iter_text_slices(batch, max_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    prefer_small_batches(SparkSession.active())
    return arrow_udf(apply, schema)(texts)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, with each group's rows contiguous.

    Unlike ``applyInArrow``, this handles many small groups per call. Group size must be bounded.
    """

    def apply(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            pending = pa.concat_batches([*carryover, batch])
            last_group_start = int(run_starts(pending[key].to_numpy())[-1])
            if last_group_start:
                yield func(pending.slice(0, last_group_start))
            carryover = [pending.slice(last_group_start)]
        yield from map(func, carryover)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def rows_of(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples, converting a few hundred at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 2**21
) -> Batches:
    """Batch tuples, flushing at ``SLICE_ROWS`` rows or about ``max_bytes`` of variable-size data."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes, np.ndarray))
        )
        if buffer_size >= max_bytes or len(buffer) == SLICE_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, using Arrow for serialization."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: rows_to_batches(func(rows_of(batches)), arrow_schema),
        schema,
    )
