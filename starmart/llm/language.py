"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample using follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., KDD
2013). Shards train in parallel, and their states are averaged after each epoch. A held-out split of
the sample is used to calibrate probabilities with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from starmart.functions.columns import quoted
from starmart.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    segment_offsets,
    run_starts,
    iter_text_slices,
)
from starmart.llm.documents import sanitize_text
from starmart.runtime.scratch import Workspace

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 18
MAX_LANGUAGES = 1000
CALIBRATION_INTERVAL = 8

_CALIBRATION_SHARD = -1
_MIN_ROWS_PER_SHARD = 1000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_rows`` caps the sample, which is balanced across languages as far as possible. ``passes``
    is the number of epochs. In each epoch, a shard iterates over all its rows, repeating until it
    has made at least ``min_steps`` updates.
    """

    max_rows: int = 20_000
    max_shards: int = 8
    passes: int = 3
    batch_rows: int = 16
    min_steps: int = 150
    learning_rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.01


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse rows in a CSR-like layout. Rows are never empty because texts are space-padded."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, segment_offsets(self.lengths)[:-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.sums(row[self.features] * self.values) for row in weights]
        )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets = np.cumsum(self.lengths)[:-1]
        return zip(np.split(self.features, offsets), np.split(self.values, offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one weight row per language. Unseen n-grams map to feature 0."""

    languages: tuple[str, ...]
    feature_of_bucket: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> _SparseVectors:
        """Return L2-normalised TF-IDF vectors with sublinear term frequency."""
        counts = _ngram_counts(texts)
        features = self.feature_of_bucket[counts.features]
        values = (1 + np.log(counts.values)) * self.idf[features]
        norms = np.sqrt(np.maximum(counts.sums(values * values), 1e-12))
        return _SparseVectors(
            counts.lengths, features, values / np.repeat(norms, counts.lengths)
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        return (
            self.vectors(texts).times(self.weights).astype(np.float64)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> dict[str, object]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        probs = _softmax(self.logits(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, probs.max(axis=1), 0.0),
        }


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its calibrated probability, ``score``.

    Prediction uses the full text and no other columns. Texts that are null or contain no letters
    get ``und`` with a score of 0, as do all texts if the model has no languages. Ties are broken by
    language name. All rows, including duplicates, and all other columns are preserved.
    """
    prediction = predict_language(text_column, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def predict_language(text_column: str, model: LanguageModel) -> Column:
    """Return ``lang_pred`` and ``score`` as a struct column. See ``identify_language``."""
    return map_texts(
        sanitize_text(text_column), model.predict, "lang_pred string, score double"
    )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a classifier on the labelled rows whose text contains at least one letter.

    If no rows qualify, the model has no languages. The sample is deduplicated by label and text,
    and the result does not depend on row order.
    """
    labelled_df = docs.select(
        sanitize_text(text_column).alias("text"),
        col(quoted(label_column)).cast("string").alias("label"),
    ).filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    keyed_df = labelled_df.withColumn("key", xxhash64("text"))

    with Workspace(docs.sparkSession) as workspace:
        keys_df = workspace.materialize(keyed_df.select("label", "key").distinct())
        label_counts = dict(
            keys_df.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages"
            )
        model = _init_model(labelled_df, tuple(label_counts))
        if not label_counts:
            return model

        sampled_keys_df = broadcast(_sample_keys(keys_df, label_counts, config))
        sample_df = workspace.materialize(
            keyed_df.join(sampled_keys_df, ["label", "key"]).dropDuplicates(
                ["label", "key"]
            )
        )
        is_holdout = col("shard") == _CALIBRATION_SHARD
        model = _fit_weights(model, sample_df.filter(~is_holdout), config)
        return _calibrate(model, sample_df.filter(is_holdout))


def _ngram_counts(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams after lowercasing and collapsing runs of ASCII non-letters to a space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 0x80)
    )
    keep_mask = np.concatenate([[True], ~(is_separator[1:] & is_separator[:-1])])
    keep_mask[segment_offsets(lengths)[:-1]] = True
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask]
    row_prefixes = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << BUCKET_BITS, lengths
    )[keep_mask]

    keys_by_order = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        is_same_row = row_prefixes[: len(hashes)] == row_prefixes[offset:]
        keys_by_order.append(
            (row_prefixes[offset:] | hashes >> (32 - BUCKET_BITS))[is_same_row]
        )
    keys = np.sort(np.concatenate(keys_by_order))
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    keys = keys[starts]
    return _SparseVectors(
        np.bincount(keys >> BUCKET_BITS), keys & (2**BUCKET_BITS - 1), counts
    )


def _init_model(labelled_df: DataFrame, languages: tuple[str, ...]) -> LanguageModel:
    """Build an untrained model's feature index and IDF. Collects one row per hash bucket."""

    def count_doc_freqs(batches: Batches) -> Batches:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                np.add.at(counts, _ngram_counts(text_slice).features, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    counts_df = map_batches(
        labelled_df.select("text"), count_doc_freqs, "bucket long, texts long"
    )
    totals = sorted(counts_df.groupBy("bucket").sum("texts").collect())
    buckets, doc_freqs = np.array(totals, np.int64).reshape(-1, 2).T
    feature_of_bucket = np.zeros(2**BUCKET_BITS, np.int32)
    feature_of_bucket[buckets] = np.arange(1, len(buckets) + 1)
    # Every text contains the padding, so the maximum document frequency is the document count.
    idf = 1 + np.log((1 + doc_freqs.max(initial=0)) / (1 + doc_freqs))
    idf = np.concatenate([[0], idf]).astype(np.float32)
    weights = np.zeros((len(languages), len(idf)), np.float32)
    return LanguageModel(languages, feature_of_bucket, idf, weights)


def _sample_keys(
    keys_df: DataFrame, label_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_rows`` keys and assign shards. A language's first rows are never held out."""
    label_count = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )[col("label")]
    approx_rank = (pmod("key", lit(2**40)) / 2**40) * label_count
    sampled_keys_df = keys_df.orderBy(approx_rank, "key", "label").limit(
        config.max_rows
    )
    num_rows = min(sum(label_counts.values()), config.max_rows)
    num_shards = min(config.max_shards, ceil(num_rows / _MIN_ROWS_PER_SHARD))
    row_num = row_number().over(Window.partitionBy("label").orderBy("key"))
    shard = when(row_num % CALIBRATION_INTERVAL == 0, _CALIBRATION_SHARD).otherwise(
        (row_num - floor(row_num / CALIBRATION_INTERVAL)) % num_shards
    )
    return sampled_keys_df.withColumn("shard", shard)


def _fit_weights(
    model: LanguageModel, train_df: DataFrame, config: TrainingConfig
) -> LanguageModel:
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(config.passes):
        state = _run_averaged_epoch(model, train_df, state, config, epoch)
    return replace(model, weights=_ftrl_weights(state, config))


def _run_averaged_epoch(
    model: LanguageModel,
    train_df: DataFrame,
    initial_state: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("label", "ascending")])
        labels = pc.index_in(shard["label"], pa.array(model.languages)).to_numpy()
        text_slices = iter_text_slices(shard["text"].combine_chunks())
        rows = [
            row
            for text_slice in text_slices
            for row in model.vectors(text_slice).rows()
        ]
        state = initial_state.copy()
        rng = np.random.default_rng(seed)
        num_batches = ceil(len(rows) / config.batch_rows)
        for _ in range(ceil(config.min_steps / num_batches)):
            for batch in np.array_split(rng.permutation(len(rows)), num_batches):
                _ftrl_update(state, [rows[i] for i in batch], labels[batch], config)
        return pa.table({"shard": shard["shard"][:1], "state": [state.tobytes()]})

    shard_states = (
        train_df.groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .collect()
    )
    total = sum(np.frombuffer(state, np.float32) for _, state in sorted(shard_states))
    return total.reshape(initial_state.shape) / len(shard_states)


def _ftrl_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Return the weights minimising the cumulative regularised linear loss. L1 makes them sparse."""
    linear, grad_sq_sum = state
    quadratic = (
        config.smoothing + np.sqrt(grad_sq_sum)
    ) / config.learning_rate + config.l2
    return -np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0) / quadratic


def _ftrl_update(
    state: np.ndarray, rows: list[tuple], labels: np.ndarray, config: TrainingConfig
) -> None:
    """Apply one in-place FTRL update to the features active in a mini-batch."""
    features, values = map(np.concatenate, zip(*rows))
    active, inverse = np.unique(features, return_inverse=True)
    lengths = np.array([len(row[0]) for row in rows])
    linear, grad_sq_sum = active_state = state[:, :, active]
    weights = _ftrl_weights(active_state, config)

    errors = _softmax(_SparseVectors(lengths, inverse, values).times(weights))
    errors[np.arange(len(rows)), labels] -= 1
    gradient = np.array(
        [np.bincount(inverse, np.repeat(e, lengths) * values) for e in errors.T]
    )
    new_grad_sq_sum = grad_sq_sum + gradient**2
    sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / config.learning_rate
    state[:, :, active] = linear + gradient - sigma * weights, new_grad_sq_sum


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    """Select the temperature that minimises log loss on held-out rows, or keep 1 if there are none.

    Targets are smoothed as in Platt scaling. Otherwise, a perfectly classified holdout set would
    drive the temperature to 0.
    """
    scored = map_texts(
        col("text"),
        lambda texts: {"logits": list(model.logits(texts))},
        "logits array<double>",
    )
    rows = sorted(holdout_df.select("label", scored["logits"]).collect())
    if not rows:
        return model
    logits = np.array([row[1] for row in rows])
    one_hot = np.array([row[0] for row in rows])[:, None] == np.array(model.languages)
    targets = (one_hot * len(rows) + 1 / len(model.languages)) / (len(rows) + 1)

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))

    return replace(
        model, temperature=float(min(np.geomspace(0.05, 20, 241), key=log_loss))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
