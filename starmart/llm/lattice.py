"""SentencePiece vocabulary and chunked Viterbi tokenization using max-plus algebra.

An encoding is the best path through the lattice of all pieces that occur in a text. For a unigram
model, a transition's weight is the score of its piece. For a BPE model, the weight is 0 if BPE
merges would leave the piece and its predecessor unchanged, and negative infinity otherwise. Exactly
one path then has a finite weight, and it matches the BPE encoding of the whole text.

The *state* at a chunk boundary is the piece covering the preceding character. A chunk's transfer
matrix holds the best path weight from each entry state to each exit state.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from starmart.llm.batches import segment_offsets

SPACE_MARKER = "▁"
NEG_INF = -np.inf

_WORD_START = re.compile(f"(?<=[^{SPACE_MARKER}]){SPACE_MARKER}")
_CACHED_STEPS = 2**19
_DECODED_ROWS = 256
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()
_UNKNOWN_PENALTY = 10


class Chunk(NamedTuple):
    """A chunk of normalised text, ``text[start:end]``, with its surrounding context."""

    text: str
    start: int
    end: int


class Vocabulary:
    """A SentencePiece model's vocabulary. Requires byte fallback and no multi-word pieces."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self.scores))
        self.is_bpe = proto.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self._prefix = b" " * proto.normalizer_spec.add_dummy_prefix
        if (
            not proto.trainer_spec.byte_fallback
            or any(piece.type == piece.USER_DEFINED for piece in proto.pieces)
            or any(map(_WORD_START.search, self.scores))
        ):
            raise ValueError(
                "a model needs byte fallback and no user-defined or multi-word piece"
            )
        surfaces = [_decode_piece(piece) for piece in proto.pieces]
        self._surfaces = pa.array([*surfaces, _UNKNOWN], pa.large_binary())
        self.normalise = sentencepiece.SentencePieceProcessor(
            model_proto=model
        ).normalize

        # Disable normalisation, since words are already normalised when they are tokenized.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self._cutter = sentencepiece.SentencePieceProcessor(
            model_proto=proto.SerializeToString()
        )
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._never_joined = _never_joined(surfaces)
        self._steps: dict[tuple[str, str], float] = {}

    def ids_of_words(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode normalised texts consisting of whole words as token IDs.

        Every path has a boundary between two bytes that are never adjacent within a piece.
        Fragments between these boundaries tokenize independently of context, so each distinct
        fragment is encoded only once.
        """
        encoded = [text.replace(SPACE_MARKER, " ").encode() for text in texts]
        data = b"".join([*encoded, b" "])
        offsets = segment_offsets([len(text) for text in encoded])
        byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        is_boundary = np.concatenate([[True], self._never_joined[byte_pairs]])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        fragment_tokens = self._cutter.encode(
            fragments.dictionary.to_pylist(), num_threads=1
        )
        ids = pa.array(fragment_tokens, pa.list_(pa.int32())).take(fragments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[str | None]:
        """Decode each list of token IDs. Unknown IDs and invalid byte sequences become U+FFFD."""
        unknown_id = len(self._surfaces) - 1
        separator = pa.scalar(b"", pa.large_binary())
        for start in range(0, len(id_lists), _DECODED_ROWS):
            batch = id_lists.slice(start, _DECODED_ROWS)
            ids = batch.flatten().fill_null(unknown_id).to_numpy()
            pieces = self._surfaces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            offsets = segment_offsets(batch.value_lengths().fill_null(0).to_numpy())
            grouped = pa.LargeListArray.from_arrays(
                offsets, pieces, mask=batch.is_null()
            )
            for text in pc.binary_join(grouped, separator).to_pylist():
                is_null = text is None
                yield (
                    None
                    if is_null
                    else text.removeprefix(self._prefix).decode(errors="replace")
                )

    def ids_of_piece(self, piece: str) -> list[int]:
        tokens = (
            [piece]
            if piece in self.scores
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        return [self._cutter.piece_to_id(token) for token in tokens]

    def step(self, prev_piece: str, piece: str) -> float:
        """Return the transition weight from ``prev_piece`` (empty at text start) to ``piece``."""
        if not self.is_bpe:
            return self.scores.get(piece, self._unknown_score)
        if (weight := self._steps.get((prev_piece, piece))) is None:
            if len(self._steps) > _CACHED_STEPS:
                self._steps.clear()
            unmerged_ids = self.ids_of_piece(prev_piece) + self.ids_of_piece(piece)
            weight = (
                0.0
                if self._cutter.encode(prev_piece + piece) == unmerged_ids
                else NEG_INF
            )
            self._steps[prev_piece, piece] = weight
        return weight

    def chunks(self, text: str, chunk_size: int) -> list[Chunk]:
        """Normalise a text and split it every ``chunk_size`` characters, ignoring word boundaries."""
        text = self.normalise(text)
        chunk_size = max(chunk_size, self.longest)
        chunks = []
        for start in range(0, max(len(text), 1), chunk_size):
            left_overlap = min(start, self.longest)
            end = min(start + chunk_size, len(text))
            context = text[start - left_overlap : end + self.longest]
            chunks.append(Chunk(context, left_overlap, left_overlap + end - start))
        return chunks


class Lattice:
    """The lattice of pieces that start in a chunk, excluding the whole words in its middle.

    Those words add the same weight to every path, so only the partial words at each end need to be
    searched.
    """

    def __init__(self, vocabulary: Vocabulary, chunk: Chunk):
        self._vocabulary = vocabulary
        text, start, end = chunk
        first_boundary = _WORD_START.search(text, start + 1, end)
        self._seam = tail_start = first_boundary.start() if first_boundary else end
        if first_boundary:
            tail_start = len(
                text[: text.rindex(SPACE_MARKER, 0, end)].rstrip(SPACE_MARKER)
            )
        self.middle = text[self._seam : tail_start]
        self._text = text[: self._seam] + text[tail_start:]
        self._start, self._end = start, end - len(self.middle)
        self._entries = self._states(self._start)
        self._exits = self._states(self._end)
        self._is_last = self._end == len(self._text)

    def transfer_matrix(self) -> np.ndarray:
        """Return the best entry-to-exit weights. The last chunk's only exit is the end of the text."""
        best = self._forward(np.where(np.eye(len(self._entries)), 0, NEG_INF))
        matrix = np.column_stack([best[end][start] for start, end in self._exits])
        return matrix.max(axis=1, keepdims=True) if self._is_last else matrix

    def backtrace(
        self, entry_state: int, exit_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs before and after ``middle`` on the best path between two states."""
        best = self._forward(
            np.where(np.eye(len(self._entries))[:, [entry_state]], 0, NEG_INF)
        )
        start, end = self._exits[exit_state]
        if self._is_last:
            start = max(best[end], key=lambda pos: best[end][pos][0])
        head, tail = [], []
        while start >= self._start and end > start:
            piece = self._text[start:end]
            ids = tail if start >= self._seam else head
            ids += reversed(self._vocabulary.ids_of_piece(piece))
            weights = self._arrivals(best, start, piece)
            start, end = max(weights, key=lambda pos: weights[pos][0]), start
        return np.array(head[::-1], np.int32), np.array(tail[::-1], np.int32)

    def _pieces_from(self, start: int) -> list[int]:
        """Return the end offsets of pieces at ``start``. A single character is always a candidate."""
        ends = range(
            start + 2, min(start + self._vocabulary.longest, len(self._text)) + 1
        )
        return [
            start + 1,
            *(e for e in ends if self._text[start:e] in self._vocabulary.scores),
        ]

    def _states(self, boundary: int) -> list[tuple[int, int]]:
        starts = range(max(boundary - self._vocabulary.longest, 0), boundary)
        return [
            (s, e) for s in starts for e in self._pieces_from(s) if e >= boundary
        ] or [(0, 0)]

    def _forward(self, initial_weights: np.ndarray) -> dict[int, dict[int, np.ndarray]]:
        """Run the Viterbi forward pass and return the best weights, keyed by piece end, then start.

        Each value holds one weight per column of ``initial_weights``.
        """
        best: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        unreachable = np.full(initial_weights.shape[1], NEG_INF)
        for (start, end), weights in zip(self._entries, initial_weights):
            best[end][start] = weights
        for start in range(self._start, self._end):
            for end in self._pieces_from(start):
                incoming_weights = self._arrivals(
                    best, start, self._text[start:end]
                ).values()
                best[end][start] = reduce(np.maximum, incoming_weights, unreachable)
            if len(unreachable) > 1:
                del best[start]
        return best

    def _arrivals(self, best: dict, start: int, piece: str) -> dict[int, np.ndarray]:
        """Return the path weights after appending ``piece``, keyed by the previous piece's start."""
        transitions = (
            (pos, self._vocabulary.step(self._text[pos:start], piece))
            for pos in best[start]
        )
        return {
            pos: best[start][pos] + weight
            for pos, weight in transitions
            if weight > NEG_INF
        }


def backtrace_all(
    vocabulary: Vocabulary, chunks: Iterable[Chunk], states: Iterable[tuple[int, int]]
) -> list[np.ndarray]:
    """Return the token IDs of each chunk, given its entry and exit states."""
    lattices = [Lattice(vocabulary, chunk) for chunk in chunks]
    middle_ids = vocabulary.ids_of_words(lattice.middle for lattice in lattices)
    outer_ids = (
        lattice.backtrace(*state_pair) for lattice, state_pair in zip(lattices, states)
    )
    return [
        np.concatenate([head, ids.values, tail])
        for (head, tail), ids in zip(outer_ids, middle_ids)
    ]


def max_plus_product(matrices: list[np.ndarray]) -> np.ndarray:
    """Combine the transfer matrices of consecutive segments using the max-plus product."""
    return reduce(lambda left, right: (left[:, :, None] + right).max(axis=1), matrices)


def find_boundary_states(
    matrices: list[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the state at each segment boundary on the best path from entry to exit."""
    weights = [matrices[0][entry_state]]
    for matrix in matrices[1:-1]:
        weights.append((weights[-1][:, None] + matrix).max(axis=0))
    states = [exit_state]
    for forward_weights, matrix in reversed(list(zip(weights, matrices[1:]))):
        states.append(int((forward_weights + matrix[:, states[-1]]).argmax()))
    return [entry_state, *reversed(states)]


def _never_joined(surfaces: list[bytes]) -> np.ndarray:
    """Return a mask of the little-endian byte pairs that never occur within a piece or character."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[0x80:0xC0] = False
    for first, second in {pair for surface in surfaces for pair in pairwise(surface)}:
        is_boundary[second, first] = False
    return is_boundary.ravel()


def _decode_piece(piece: model_format.ModelProto.SentencePiece) -> bytes:
    """Decode a piece to bytes. Control tokens decode to an empty byte string."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == piece.UNKNOWN:
        return _UNKNOWN
    return (
        b""
        if piece.type == piece.CONTROL
        else piece.piece.replace(SPACE_MARKER, " ").encode()
    )
