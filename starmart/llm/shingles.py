"""Word shingling and MinHash signatures: the task-local steps of near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from starmart.llm.batches import segment_offsets, positions_in_segments, run_starts
from starmart.llm.hashing import extend, mix64, word_hashes

SIGNATURE_TYPE = np.dtype("<u2")

# Maximum probability that signature screening rejects a pair exactly at the threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-9
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and MinHash LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability
    ``(1 - threshold ** band_rows) ** bands``: by default 3e-6 at 0.8, and 7e-9 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def hash_count(self) -> int:
        return self.bands * self.band_rows

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values required to pass screening.

        A true match falls below it with probability at most ``SCREENING_FALSE_NEGATIVE_RATE``.
        """
        n, p = self.hash_count, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, prob in enumerate(cdf) if prob > SCREENING_FALSE_NEGATIVE_RATE
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words, lengths = word_hashes(texts)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    offsets = segment_offsets(lengths)
    starts = np.repeat(offsets[:-1], counts) + positions_in_segments(counts)
    ends = np.repeat(offsets[1:], counts)
    hashes = words[starts]
    for step in range(1, width):
        next_words = words.take(starts + step, mode="clip")
        hashes = extend(hashes, np.where(starts + step < ends, next_words, 0))
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def minhash_signatures(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Compute MinHash signatures with multiply-add hashes, as 16-bit fingerprints of the minima."""
    num_hashes = similarity.hash_count
    coeffs = extend(
        np.arange(1, 2 * num_hashes + 1, dtype=np.uint64), np.uint64(similarity.seed)
    )
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    starts = segment_offsets(sizes)[:-1][sizes > 0]

    minima = np.empty((num_hashes, len(starts)), np.uint64)
    hashed = np.empty_like(shingles)
    for minima_row, multiplier, addend in zip(
        minima, coeffs[:num_hashes] | 1, coeffs[num_hashes:]
    ):
        np.multiply(shingles, multiplier, out=hashed)
        hashed += addend
        np.minimum.reduceat(hashed, starts, out=minima_row)
    signatures = np.zeros((len(sets), num_hashes), SIGNATURE_TYPE)
    signatures[sizes > 0] = mix64(minima).T >> 48
    return signatures


def is_candidate_pair(
    left: np.ndarray,
    right: np.ndarray,
    bands: np.ndarray,
    band_rows: int,
    min_matches: int,
) -> np.ndarray:
    """Return a mask of the signature pairs with at least ``min_matches`` equal values.

    To avoid duplicates, a pair is accepted only in the first band in which it collides.
    """
    matches = left == right
    is_candidate = matches.sum(axis=1, dtype=np.uint16) >= min_matches
    band_matches = (
        matches[is_candidate]
        .reshape(-1, matches.shape[1] // band_rows, band_rows)
        .all(axis=2)
    )
    is_candidate[is_candidate] = band_matches.argmax(axis=1) == bands[is_candidate]
    return is_candidate


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = _intersection_sizes(sets, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator

    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Multiply the incidence matrix of shared shingles by its transpose, in column blocks."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = segment_offsets(doc_freqs)

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(doc_freqs), width):
        block_freqs = doc_freqs[start : start + width]
        incidence = np.zeros((len(sets), len(block_freqs)), np.float32)
        rows = set_ids[offsets[start] : offsets[start + len(block_freqs)]]
        incidence[rows, np.repeat(np.arange(len(block_freqs)), block_freqs)] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
