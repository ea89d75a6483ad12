"""SentencePiece encoding and decoding, using a parallel max-plus scan for long documents.

A long document is split into chunks that are distributed across tasks. Each chunk yields a transfer
matrix (see ``lattice``). The matrix product is associative, so a tree reduction covers the whole
document, and a down-sweep of that tree determines the state at every chunk boundary. Each chunk is
then backtraced independently. The token ids match those from encoding the full text in one pass.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    length,
    lit,
    sha2,
    sort_array,
    struct,
)

from starmart.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_rows,
    rows_of,
    iter_text_slices,
)
from starmart.llm.documents import select_id_and_text
from starmart.llm.lattice import (
    Chunk,
    Lattice,
    Vocabulary,
    backtrace_all,
    find_boundary_states,
    max_plus_product,
)
from starmart.operators.joins import prepare_lookup
from starmart.runtime.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

_DOCUMENT_KEY = ["id", "text_sha256"]
_PART_SCHEMA = "id long, text_sha256 string, part int"
_ENCODED_SCHEMA = "id long, n_chunks int, round_trip boolean, token_ids array<int>"
_MATRIX_SCHEMA = "matrix array<array<double>>"


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode_documents(
    docs: DataFrame,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 2**14,
    fan_in: int = 64,
) -> DataFrame:
    """Encode each row's full text, returning id, ``n_chunks``, ``round_trip`` and ``token_ids``.

    Token ids are decoded immediately, and ``round_trip`` is true if that reproduces the text.

    Null and empty texts have no tokens. No control tokens are added, and any that appear literally
    in a text are treated as plain text. Duplicate rows are preserved, with multi-chunk duplicates
    encoded only once; rows with a null id are dropped. Other columns are ignored, and empty input
    produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("the fan-in must be 2 or more")
    texts = select_id_and_text(docs, id_column, text_column).select(
        "id", sha2("text", 256).alias("text_sha256"), "text"
    )
    needs_chunking = length("text") > chunk_chars
    encoded_short = _encode_single_chunks(texts.filter(~needs_chunking), model)
    encoded_long = _encode_by_scan(
        texts.filter(needs_chunking), model, chunk_chars, fan_in
    )
    return encoded_short.unionByName(encoded_long).withColumnRenamed("id", id_column)


def decode_tokens(token_ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Null ids, unknown ids and invalid byte sequences become U+FFFD. SentencePiece represents a space
    as U+2581, so that character decodes to a space.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            yield pa.array(vocabulary.decode(batch), pa.string())

    return arrow_udf(decode, "string")(token_ids)


def _encode_single_chunks(texts: DataFrame, model: bytes) -> DataFrame:
    """Encode single-chunk texts. Both boundary states are fixed, so no scan or shuffle is needed."""

    def encode(batches: Batches) -> Batches:
        vocabulary = Vocabulary(model)
        for batch in _slice_batches(batches):
            ids = vocabulary.ids_of_words(
                map(vocabulary.normalise, batch["text"].to_pylist())
            )
            is_lossless = _check_round_trips(
                vocabulary, ids, batch["text_sha256"].to_pylist()
            )
            columns = [batch["id"], np.ones(len(batch), np.int32), is_lossless, ids]
            yield pa.record_batch(
                columns, ["id", "n_chunks", "round_trip", "token_ids"]
            )

    return map_batches(texts, encode, _ENCODED_SCHEMA)


def _check_round_trips(
    vocabulary: Vocabulary, ids: pa.ListArray, digests: list[str]
) -> list[bool]:
    decoded_digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in vocabulary.decode(ids)
    )
    return [digest == expected for digest, expected in zip(decoded_digests, digests)]


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], 2 * BATCH_BYTES):
            yield batch.slice(texts.offset - batch["text"].offset, len(texts))


def _encode_by_scan(
    texts: DataFrame, model: bytes, chunk_chars: int, fan_in: int
) -> DataFrame:
    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = Vocabulary(model)
        for *document_key, text in rows:
            for part, chunk in enumerate(vocabulary.chunks(text, chunk_chars)):
                yield *document_key, part, *chunk

    def add_transfer_matrices(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = Vocabulary(model)
        for *part_key, text, start, end, copies in rows:
            matrix = Lattice(vocabulary, Chunk(text, start, end)).transfer_matrix()
            yield *part_key, text, start, end, copies, matrix.tolist()

    def backtrace_chunks(batches: Batches) -> Batches:
        vocabulary = Vocabulary(model)
        for batch in _slice_batches(batches):
            chunks = map(Chunk._make, rows_of([batch.select(Chunk._fields)]))
            paths = backtrace_all(
                vocabulary, chunks, rows_of([batch.select(["entry", "exit"])])
            )
            parts = batch.select([*_DOCUMENT_KEY, "part", "copies"])
            yield parts.append_column("ids", [ids.tobytes() for ids in paths])

    def assemble_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = Vocabulary(model)
        for (row_id, digest), parts in groupby(rows, lambda row: row[:2]):
            *_, copies, paths = zip(*parts)
            ids = np.frombuffer(b"".join(paths), np.int32)
            (is_lossless,) = _check_round_trips(vocabulary, pa.array([ids]), [digest])
            yield row_id, len(paths), is_lossless, ids, copies[0]

    chunk_schema = f"{_PART_SCHEMA}, text string, start int, end int"
    raw_chunks = map_rows(texts, split_into_chunks, chunk_schema)
    distinct_chunks = raw_chunks.groupBy(raw_chunks.columns).count()
    chunks = materialize(
        map_rows(
            distinct_chunks,
            add_transfer_matrices,
            f"{chunk_schema}, copies long, {_MATRIX_SCHEMA}",
        )
    )
    (last_part,) = chunks.agg(F.max("part")).first()
    states = _scan(
        chunks.select(*_DOCUMENT_KEY, "part", "matrix"), (last_part or 0) + 1, fan_in
    )

    with_states = chunks.drop("matrix").join(
        prepare_lookup(states).rows, [*_DOCUMENT_KEY, "part"]
    )
    encoded = map_batches(
        with_states, backtrace_chunks, f"{_PART_SCHEMA}, copies long, ids binary"
    )
    documents = map_rows(
        encoded.repartition(*_DOCUMENT_KEY).sortWithinPartitions(
            *_DOCUMENT_KEY, "part"
        ),
        assemble_documents,
        f"{_ENCODED_SCHEMA}, copies long",
    )
    return documents.withColumn("copies", expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def _scan(matrices: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` state.

    Each task processes at most ``fan_in`` matrices at a time.
    """
    sorted_matrices = sort_array(collect_list(struct("part", "matrix")))["matrix"]
    groups = (
        matrices.groupBy(*_DOCUMENT_KEY, expr(f"int(part DIV {fan_in}) AS parent"))
        .agg(sorted_matrices.alias("matrices"))
        .withColumnRenamed("parent", "part")
    )

    def multiply_matrices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, children in rows:
            yield *part_key, max_plus_product(list(map(np.array, children))).tolist()

    def propagate_states(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *document_key, parent, children, entry_state, exit_state in rows:
            states = find_boundary_states(
                list(map(np.array, children)), entry_state, exit_state
            )
            for part, state_pair in enumerate(pairwise(states), parent * fan_in):
                yield *document_key, part, *state_pair

    if max_parts <= fan_in:
        with_states = groups.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        products = materialize(
            map_rows(groups, multiply_matrices, f"{_PART_SCHEMA}, {_MATRIX_SCHEMA}")
        )
        parent_states = _scan(products, ceil(max_parts / fan_in), fan_in)
        with_states = groups.join(parent_states, [*_DOCUMENT_KEY, "part"])
    return map_rows(
        with_states, propagate_states, f"{_PART_SCHEMA}, entry int, exit int"
    )
