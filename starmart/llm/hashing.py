"""Vectorized 64-bit hashing of words and word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import segment_offsets, positions_in_segments

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one hashed item."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + item_hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    encoded = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte chunks; the shift discards any bytes past the end of the word.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * positions_in_segments(chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    windows = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    chunks = windows[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.cumsum(extend(remaining, mix64(chunks)))[
        np.cumsum(chunk_counts) - 1
    ]

    text_starts = segment_offsets(pc.binary_length(texts).to_numpy() + 1)
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, text_starts)
    )
