"""PII detection using weak supervision.

Pattern, gazetteer and context labelers vote on every candidate span in a corpus. There is no ground
truth, so expectation-maximisation alternates between estimating soft labels and refitting two
components: each labeler's reliability, and a logistic regression on span shape features (Raykar et
al., "Learning From Crowds", JMLR 2010). Together they form the final classifier.

Votes and shapes have low cardinality, so Spark aggregates all spans into counts of at most a few
thousand patterns. Fitting on those counts is equivalent to fitting on the full corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import map_rows, map_texts
from starmart.llm.documents import sanitize_text
from starmart.llm.pii_labelers import (
    FOR,
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
    standard_form,
)

EM_STEPS = 50
PRIOR_VOTES = 20
RELIABILITY_RANGE = 0.55, 0.99
SHAPE_PENALTY = 0.1

_SHAPE_COUNT = 4
_ASSUMED_RELIABILITY = np.array(list(LABELERS.values()))
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one PII kind, with estimated labeler reliabilities and shape weights."""

    reliability: np.ndarray
    shape_weights: np.ndarray

    def probability(self, votes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        vote_weights = np.log(self.reliability / (1 - self.reliability))
        return _sigmoid(votes @ vote_weights + shapes @ self.shape_weights)


def fit_span_classifiers(
    docs: DataFrame, text_column: str = "text"
) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII kind on the full text of all documents.

    Kinds with no candidate spans keep the prior reliabilities.
    """

    def count_patterns(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter(
            (span.kind, _collect_votes(span, text), _shape_features(span))
            for (text,) in rows
            for span in find_candidates(text)
        )
        return ((*pattern, count) for pattern, count in counts.items())

    partial_counts = map_rows(
        docs.select(sanitize_text(text_column).alias("text")),
        count_patterns,
        "kind string, votes array<int>, shape array<int>, spans long",
    )
    patterns = sorted(
        partial_counts.groupBy("kind", "votes", "shape").sum("spans").collect()
    )
    return {
        kind: _fit_classifier([row[1:] for row in patterns if row.kind == kind])
        for kind in PII_KINDS
    }


def tag_personal_data(
    docs: DataFrame,
    classifiers: dict[str, SpanClassifier],
    text_column: str = "text",
    threshold: float = 0.6,
) -> DataFrame:
    """Add the detected PII ``spans`` and a ``redacted`` text that replaces them with placeholders.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    in ``PII_KINDS`` order, then by start. Valid spans in a standard format are ``certain`` and
    always reported; others are included if they meet ``threshold`` and overlap no reported span.

    Null texts are treated as empty, and long texts are scanned in full, in linear time. All rows,
    including duplicates, and all other columns are preserved.
    """

    def tag(texts: pa.Array) -> dict[str, pa.Array]:
        detections = [
            (text, _detect_spans(text, classifiers, threshold))
            for text in texts.to_pylist()
        ]
        spans = [
            [(*span[:3], span.certain) for span in spans] for _, spans in detections
        ]
        return {
            "spans": pa.array(spans, _SPANS),
            "redacted": [_redact(*pair) for pair in detections],
        }

    span_schema = "struct<kind string, start long, end long, certain boolean>"
    tagged = map_texts(
        sanitize_text(text_column), tag, f"spans array<{span_schema}>, redacted string"
    )
    return docs.withColumns({name: tagged[name] for name in ("spans", "redacted")})


def _collect_votes(span: Candidate, text: str) -> tuple[int, ...]:
    return tuple(labeler(span, text) for labeler in LABELERS)


def _shape_features(span: Candidate) -> tuple[int, ...]:
    """One-hot encode a span's shape: standard or non-standard format, with or without separators."""
    index = 2 * span.is_standard + span.value.isalnum()
    return tuple(int(index == shape) for shape in range(_SHAPE_COUNT))


def _fit_classifier(patterns: list[tuple]) -> SpanClassifier:
    model = SpanClassifier(_ASSUMED_RELIABILITY, np.zeros(_SHAPE_COUNT))
    if not patterns:
        return model
    votes, shapes, counts = (np.array(column, np.float64) for column in zip(*patterns))
    is_certain = votes[:, list(LABELERS).index(standard_form)] == FOR
    penalty = PRIOR_VOTES + SHAPE_PENALTY * (counts @ shapes)

    for _ in range(EM_STEPS):
        soft_labels = np.where(is_certain, 1, model.probability(votes, shapes))

        correct_votes = counts @ (
            (votes > 0) * soft_labels[:, None]
            + (votes < 0) * (1 - soft_labels[:, None])
        )
        total_votes = counts @ np.abs(votes)
        reliability = (correct_votes + PRIOR_VOTES * _ASSUMED_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )

        # Update the shape weights with one Newton step on the soft labels.
        predicted = _sigmoid(shapes @ model.shape_weights)
        gradient = (
            shapes.T @ (counts * (soft_labels - predicted))
            - penalty * model.shape_weights
        )
        hessian = (shapes.T * counts * predicted * (1 - predicted)) @ shapes + np.diag(
            penalty
        )
        weights = model.shape_weights + np.linalg.solve(hessian, gradient)
        model = SpanClassifier(np.clip(reliability, *RELIABILITY_RANGE), weights)
    return model


def _detect_spans(
    text: str, classifiers: dict[str, SpanClassifier], threshold: float
) -> list[Candidate]:
    candidates = sorted(
        find_candidates(text),
        key=lambda span: (not span.certain, span.start - span.end),
    )
    accepted = []
    covered = bytearray(len(text) if candidates else 0)
    for span in candidates:
        if not span.certain:
            features = np.array(_collect_votes(span, text)), np.array(
                _shape_features(span)
            )
            meets_threshold = classifiers[span.kind].probability(*features) >= threshold
            if not meets_threshold or any(covered[span.start : span.end]):
                continue
        accepted.append(span)
        covered[span.start : span.end] = b"\x01" * len(span.value)
    return sorted(accepted, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _redact(text: str, spans: list[Candidate]) -> str:
    segments, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            segments += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join(segments) + text[offset:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
