"""Exact cosine nearest-neighbour search, as a block matrix join on 8-bit quantised vectors.

Queries and candidates are packed into blocks, and each pair of blocks forms a tile. Within a tile,
dot products of the quantised codes estimate every cosine similarity, and the norms of the
quantisation errors bound the estimation error. Only pairs that could still be in the top k are
rescored from the original vectors. A heap then merges each query's results from all tiles. The
bound always holds, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import FloatType

from starmart.functions.columns import quoted
from starmart.llm.batches import map_rows
from starmart.operators.joins import prepare_lookup
from starmart.runtime.scratch import materialize

MAX_QUANTISED_VALUE = 127

_MAX_CHUNK_CELLS = 2**21
# Maximum number of code products that float32 can sum exactly.
_MAX_EXACT_TERMS = 2**24 // MAX_QUANTISED_VALUE**2
# Allows for rounding error in the bounds themselves, which are computed in float32.
_BOUND_TOLERANCE = 1e-5
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


class _QuantisedBlock(NamedTuple):
    """Vectors with their int8 codes: ``codes * step`` is within ``error`` of the unit vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    step: np.ndarray
    error: np.ndarray

    def rows(self, row_slice: slice) -> _QuantisedBlock:
        return _QuantisedBlock(*(column[row_slice] for column in self))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**19,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the cosine similarity of the original vectors in double precision. Ties go to the
    smaller id, and a query never matches its own id. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Only vectors of
    the same dimension are compared. Rows are deduplicated by id and dimension, keeping the
    lexicographically smallest vector. Other columns are ignored, and the result is empty if either
    input is. Each block holds about ``block_values`` vector elements.
    """
    left, left_block_counts = _build_vector_blocks(
        queries, id_column, vector_column, block_values
    )
    right, right_block_counts = _build_vector_blocks(
        candidates, id_column, vector_column, block_values
    )
    tile_keys = ["width", "query_block", "candidate_block"]
    tile_results = (
        _replicate_to_tiles(left, "query_block", right_block_counts, "candidate_block")
        .groupBy(tile_keys)
        .cogroup(
            _replicate_to_tiles(
                right, "candidate_block", left_block_counts, "query_block"
            ).groupBy(tile_keys)
        )
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            "query_id long, ids array<long>, scores array<double>",
        )
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    schema = "query_id long, rank int, id long, score double"
    return map_rows(by_query, partial(_merge, k=k), schema).withColumnRenamed(
        "id", id_column
    )


def _build_vector_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors packed into one row per block, and the block count per dimension."""
    vector = col(quoted(vector_column))
    if df.select(vector).schema[0].dataType.elementType != FloatType():
        vector = vector.cast("array<double>")
    valid_vectors = materialize(
        df.select(
            col(quoted(id_column)).cast("long").alias("id"), vector.alias("vector")
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
        .groupBy("id", size("vector").alias("width"))
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = ceil(F.sum("width") / block_values).alias("blocks")
    block_counts = prepare_lookup(valid_vectors.groupBy("width").agg(num_blocks)).rows
    blocks = (
        valid_vectors.join(block_counts, "width")
        .groupBy("width", pmod(xxhash64("id"), "blocks").alias("block"))
        .agg(collect_list(struct("id", "vector")).alias("members"))
    )
    return blocks, block_counts


def _replicate_to_tiles(
    blocks: DataFrame,
    block_column: str,
    other_counts: DataFrame,
    other_block_column: str,
) -> DataFrame:
    """Replicate each block once per block on the other side of the join."""
    return blocks.join(other_counts, "width").select(
        col("width").alias("width"),
        col("block").alias(block_column),
        explode(sequence(lit(0), col("blocks") - 1)).alias(other_block_column),
        col("members").alias("members"),
    )


def _quantise(block: pa.Table) -> _QuantisedBlock:
    members = block["members"][0].values
    members = members.take(np.argsort(members.field("id").to_numpy()))
    values = members.field("vector").flatten().to_numpy().reshape(len(members), -1)
    # Scaling by a power of two preserves cosine similarity and keeps squares from overflowing.
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    vectors = np.ldexp(values.astype(np.float64), -exponents)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    step = (np.abs(unit_vectors).max(axis=1) / MAX_QUANTISED_VALUE).astype(np.float32)
    codes = np.rint(unit_vectors / step[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * step[:, None], axis=1).astype(
        np.float32
    )
    return _QuantisedBlock(
        members.field("id").to_numpy(), vectors, norms, codes, step, error
    )


def _quantised_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of integer codes using the much faster floating-point kernels."""
    slices = (
        slice(i, i + _MAX_EXACT_TERMS)
        for i in range(0, left.shape[1], _MAX_EXACT_TERMS)
    )
    return sum(
        left[:, s].astype(np.float32) @ right[:, s].astype(np.float32).T for s in slices
    )


def _prune_candidates(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int
) -> np.ndarray:
    """Return a mask of pairs whose upper bound is at least their query's k-th best lower bound."""
    estimate = _quantised_dot_products(queries.codes, candidates.codes)
    estimate *= queries.step[:, None] * candidates.step
    margin = (
        queries.error[:, None] * (1 + candidates.error)
        + candidates.error
        + _BOUND_TOLERANCE
    )
    ids_differ = queries.ids[:, None] != candidates.ids
    lower_bound = np.where(ids_differ, estimate - margin, -np.inf)
    kth = max(len(candidates.ids) - k, 0)
    return ids_differ & (
        estimate + margin >= np.partition(lower_bound, kth, axis=1)[:, kth, None]
    )


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    if not len(query_block) or not len(candidate_block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    queries = _quantise(query_block)
    candidates = _quantise(candidate_block)
    chunk_rows = max(_MAX_CHUNK_CELLS // len(candidates.ids), 1)
    ids, scores = [], []
    for start in range(0, len(queries.ids), chunk_rows):
        chunk = queries.rows(slice(start, start + chunk_rows))
        candidate_masks = _prune_candidates(chunk, candidates, k)
        for vector, norm, mask in zip(chunk.vectors, chunk.norms, candidate_masks):
            indices = np.flatnonzero(mask)
            dot_products = (candidates.vectors[indices] * vector).sum(axis=1)
            cosines = dot_products / (candidates.norms[indices] * norm)
            top_k = np.argsort(-cosines, kind="stable")[:k]
            ids.append(candidates.ids[indices[top_k]])
            scores.append(cosines[top_k])
    return pa.table([queries.ids, ids, scores], schema=_NEIGHBOURS_SCHEMA)


def _merge(lists: Iterator[tuple], k: int) -> Iterator[tuple]:
    """Merge each query's per-tile results using a heap of at most ``k`` neighbours."""
    for query_id, rows in groupby(lists, lambda row: row[0]):
        candidates = (
            (-score, id_) for _, ids, scores in rows for id_, score in zip(ids, scores)
        )
        for rank, (negated_score, neighbour_id) in enumerate(
            heapq.nsmallest(k, candidates), 1
        ):
            yield query_id, rank, neighbour_id, -negated_score
