"""Perplexity scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is not pruned. N-grams are counted from the highest order down, with one corpus pass per
order. Each order needs sums over the *distinct* n-grams of the next higher order, computed by
looking up each higher-order n-gram's count and weighting every occurrence by 1 / count. N-grams are
therefore only shuffled by their own hash, after map-side aggregation, so frequent words or contexts
cannot cause partition skew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, octet_length, when

from starmart.llm.batches import (
    Batches,
    rows_to_batches,
    map_batches,
    map_texts,
    segment_offsets,
    positions_in_segments,
    iter_text_slices,
)
from starmart.llm.documents import sanitize_text
from starmart.llm.hash_tables import RUNS_SCHEMA, HashTable, TableReader
from starmart.llm.hashing import extend, word_hashes
from starmart.runtime.files import Folder
from starmart.runtime.scratch import scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = 0.5, 1.0, 1.5

# Row layout: the n-gram's adjusted count, followed (except at the highest order) by its raw count,
# the total count of the n-grams that extend it, and how many of those have counts of 1, 2 and 3+.
_ADJUSTED = 0
_PLAIN = 1
_TOTAL = 2
_KINDS = slice(3, 6)
_START = np.uint64(0x5851F42D4C957F2D)
_END = np.uint64(0x14057B7EF767814F)
_TEXT_SLICE_BYTES = 3 * 2**20


@dataclass(frozen=True)
class NgramModel:
    """Count tables and discounts for each order, starting at unigrams, plus vocabulary totals."""

    tables: tuple[HashTable, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, ...]

    @property
    def tokens(self) -> int:
        return self.empty_context[_PLAIN]

    @property
    def vocabulary(self) -> int:
        return sum(self.empty_context[_KINDS])


class _Tokens:
    """A batch of texts as a flat array of token hashes, with start and end markers per text."""

    def __init__(self, texts: pa.Array):
        words, lengths = map(
            np.concatenate, zip(*map(word_hashes, iter_text_slices(texts)))
        )
        self.lengths = lengths + 2
        self.places = positions_in_segments(self.lengths)
        self.hashes = np.where(self.places == 0, _START, _END)
        self.hashes[(self.places > 0) & (np.roll(self.places, -1) > 0)] = words
        self._by_order = [self.hashes]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of n-grams that do not cross a text boundary."""
        ends = np.flatnonzero(self.places >= order - 1)
        return ends, self._ending(order)[ends]

    def rows(self, order: int, reader: TableReader) -> np.ndarray:
        """Look up the row for the n-gram ending at each position, or zeros if there is none."""
        rows = reader.rows(self._ending(order))
        rows[np.flatnonzero(self.places < order - 1)] = 0
        return rows

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values of each text, excluding the start marker."""
        return np.add.reduceat(
            np.where(self.places > 0, values, 0), segment_offsets(self.lengths)[:-1]
        )

    def _ending(self, order: int) -> np.ndarray:
        while len(self._by_order) < order:
            self._by_order.append(extend(np.roll(self._by_order[-1], 1), self.hashes))
        return self._by_order[order - 1]


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    text_column: str = "text",
    output_dir: str | None = None,
    shard_text_bytes: int = 2**23,
    fan_out: int = 256,
) -> NgramModel:
    """Fit a model on the full texts, writing tables to ``output_dir`` (default: session scratch).

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is added per text.
    Null texts are treated as empty, and duplicate rows are counted each time they occur. An empty
    DataFrame produces a model with an empty vocabulary.

    Each table has one shard per ``shard_text_bytes`` of text, and merging a shard needs about 20x
    that much memory. Shards are stored in at most ``fan_out`` files, each written by one task and
    read by every batch of texts, so more files suit a large cluster while fewer speed up lookups.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_column).alias("text"))
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    num_shards = max(ceil((total_bytes or 0) / shard_text_bytes), 1)
    model_dir = Folder(spark, output_dir or scratch_path(spark, "ngrams"))

    tables, summaries = [], []
    for n in range(order, 0, -1):
        path = model_dir.create_subfolder(f"{n}-grams-{uuid.uuid4().hex}")
        table = HashTable(path, num_shards, columns=6 if tables else 1, fan_out=fan_out)
        counts_df = table.write(
            _count_ngrams(texts, n, table, tables[0] if tables else None)
        )
        tables.insert(0, table)
        summaries.insert(0, _summarise_counts(counts_df))
        table.distribute(spark)

    adjusted_total, num_tokens, vocab_size, n1, n2, *_ = summaries[0]
    empty_context = 0, num_tokens, adjusted_total, n1, n2, vocab_size - n1 - n2
    return NgramModel(
        tuple(tables), tuple(_discounts(*s[3:]) for s in summaries), empty_context
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    text_column: str = "text",
    smoothing: float = 0.1,
) -> DataFrame:
    """Add ``log10_probability`` and ``perplexity`` columns, scoring each text in full.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts the in-vocabulary
    tokens. All out-of-vocabulary words share one extra vocabulary entry.
    ``unigram_log10_probability`` is a baseline from raw word counts with additive ``smoothing``.
    Null texts are treated as empty and therefore have one token. All rows, including duplicates,
    and all other columns are preserved.
    """
    readers = [TableReader(table) for table in model.tables]

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = _Tokens(texts)
        probs = np.full(len(tokens.hashes), 1 / (model.vocabulary + 1))
        context = np.array([model.empty_context])
        for order, (reader, discounts) in enumerate(zip(readers, model.discounts), 1):
            rows = tokens.rows(order, reader)
            if order == 1:
                counts = rows[:, _PLAIN].copy()
            probs[1:] = _interpolate(rows[1:, _ADJUSTED], context, discounts, probs[1:])
            context = rows[:-1]

        unigram_probs = (counts + smoothing) / (
            model.tokens + smoothing * (model.vocabulary + 1)
        )
        log10_probability = tokens.totals(np.log10(probs))
        return {
            "n_tokens": tokens.lengths - 1,
            "n_known": tokens.totals(counts > 0),
            "unigram_log10_probability": tokens.totals(np.log10(unigram_probs)),
            "log10_probability": log10_probability,
            "perplexity": 10 ** (-log10_probability / (tokens.lengths - 1)),
        }

    fields = {
        "n_tokens": "long",
        "n_known": "long",
        "unigram_log10_probability": "double",
        "log10_probability": "double",
        "perplexity": "double",
    }
    schema = ", ".join(map(" ".join, fields.items()))
    scores = map_texts(
        sanitize_text(text_column), score_batch, schema, _TEXT_SLICE_BYTES
    )
    return docs.withColumns({name: scores[name] for name in fields})


def _count_ngrams(
    texts: DataFrame, order: int, table: HashTable, higher_table: HashTable | None
) -> DataFrame:
    def generate_runs(batches: Batches) -> Iterator[tuple]:
        higher_reader = higher_table and TableReader(higher_table)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _TEXT_SLICE_BYTES):
                yield from _build_ngram_runs(text_slice, order, table, higher_reader)

    schema = pa.schema(
        {"shard": pa.int32(), "keys": pa.binary(), "weights": pa.binary()}
    )
    return map_batches(
        texts,
        lambda batches: rows_to_batches(generate_runs(batches), schema),
        RUNS_SCHEMA,
    )


def _build_ngram_runs(
    texts: pa.Array, order: int, table: HashTable, higher_reader: TableReader | None
) -> Iterator[tuple]:
    tokens = _Tokens(texts)
    ends, hashes = tokens.ngrams(order)
    if not higher_reader:
        return table.runs(hashes, np.ones((len(ends), 1)))
    return table.runs(
        hashes,
        _count_contributions(
            tokens, tokens.rows(order + 1, higher_reader), order, ends
        ),
    )


def _count_contributions(
    tokens: _Tokens, higher_rows: np.ndarray, order: int, ends: np.ndarray
) -> np.ndarray:
    """Compute the contribution of each occurrence in ``ends`` to its n-gram's count columns."""
    raw_counts = higher_rows[
        :, _PLAIN if higher_rows.shape[1] > _PLAIN else _ADJUSTED
    ].copy()
    inv_counts = (raw_counts > 0) / np.maximum(raw_counts, 1)
    positions = tokens.places[ends]
    # An end marker is always followed by a start marker, where no higher-order n-gram ends.
    next_inv_counts, count = (
        a.take(ends + 1, mode="wrap") for a in (inv_counts, higher_rows[:, _ADJUSTED])
    )

    weights = np.empty((6, len(ends)))
    weights[_PLAIN] = positions > 0
    # An n-gram beginning with the start marker has no left context, so it keeps its raw count.
    weights[_ADJUSTED] = np.where(positions >= order, inv_counts[ends], weights[_PLAIN])
    for row, factor in zip(
        weights[_TOTAL:], (count, count == 1, count == 2, count > 2)
    ):
        np.multiply(next_inv_counts, factor, out=row)
    return np.ascontiguousarray(weights.T)


def _summarise_counts(counts_df: DataFrame) -> tuple[int, ...]:
    """Return adjusted and raw totals, the number of nonzero counts, and counts-of-counts for 1-4.

    This action triggers the table write, so its shuffle is cleaned up before the next order starts.
    """
    count = col("row")[_ADJUSTED]
    entries = col("entries")
    conditions = (count > 0, *(count == n for n in range(1, 5)))
    terms = (
        count * entries,
        get("row", _PLAIN) * entries,
        *(when(c, entries) for c in conditions),
    )
    summary_rdd = counts_df.agg(*map(F.sum, terms)).rdd
    (totals,) = summary_rdd.collect()
    summary_rdd.cleanShuffleDependencies(blocking=True)
    return tuple(total or 0 for total in totals)


def _discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = (None, *counts_of_counts)
    scale = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    counts: np.ndarray,
    context: np.ndarray,
    discounts: tuple[float, ...],
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Discount the counts and redistribute the removed mass using the lower-order probabilities."""
    discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
    backoff_mass = sum(
        n_k * discount for n_k, discount in zip(context[:, _KINDS].T, discounts)
    )
    total = context[:, _TOTAL]
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_probs) / np.maximum(total, 1),
        lower_probs,
    )
