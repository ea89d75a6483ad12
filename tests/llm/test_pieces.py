from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starmart.llm.lattice import (
    Lattice,
    Vocabulary,
    backtrace_all,
    find_boundary_states,
    max_plus_product,
)
from starmart.llm.pieces import decode_tokens, encode_documents, read_model
from starmart.llm.queries import document_tokens
from tests.llm.corpora import documents, generate_text, read_stored_rows
from tests.support import to_multiset, create_df

TEXTS = strategies.lists(
    strategies.sampled_from(
        [
            *"ae- \n\t▁é梦😀\x00",
            "the",
            "information",
            "   ",
            "-" * 9,
            "aaaaa",
            "<s>",
            "𓀀",
            " of ",
        ]
    ),
    max_size=40,
).map("".join)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def bpe(model):
    return Vocabulary(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def unigram(model):
    """Load the BPE model's pieces as a unigram model with random scores."""
    proto = ModelProto.FromString(model)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(
        proto.pieces, np.random.default_rng(0).uniform(-12, -3, 32_000)
    ):
        piece.score = score
    unigram_model = proto.SerializeToString()
    return Vocabulary(unigram_model), SentencePieceProcessor(model_proto=unigram_model)


def encode_in_chunks(vocabulary, text, chunk_size):
    chunks = vocabulary.chunks(text, chunk_size)
    boundary_states = find_boundary_states(
        [Lattice(vocabulary, c).transfer_matrix() for c in chunks], 0, 0
    )
    return np.concatenate(
        backtrace_all(vocabulary, chunks, pairwise(boundary_states))
    ).tolist()


@settings(max_examples=400, deadline=None)
@given(text=TEXTS, size=strategies.integers(16, 40))
def test_chunked_bpe_encoding_matches_sentencepiece(bpe, text, size):
    vocabulary, reference = bpe
    assert encode_in_chunks(vocabulary, text, size) == reference.encode(text)


@settings(max_examples=200, deadline=None)
@given(text=TEXTS, size=strategies.integers(16, 40))
def test_chunked_unigram_encoding_finds_optimal_path(unigram, text, size):
    vocabulary, reference = unigram
    actual = encode_in_chunks(vocabulary, text, size)
    expected = reference.encode(text)
    assert reference.decode(actual) == reference.decode(expected)
    assert sum(map(reference.get_score, actual)) == pytest.approx(
        sum(map(reference.get_score, expected))
    )


def test_transfer_matrix_product_is_associative(unigram):
    vocabulary, _ = unigram
    chunks = vocabulary.chunks("internationalisation" * 5, 17)
    a, b, c = (Lattice(vocabulary, chunk).transfer_matrix() for chunk in chunks[1:4])
    assert min(b.shape) > 1
    assert max_plus_product([max_plus_product([a, b]), c]) == pytest.approx(
        max_plus_product([a, max_plus_product([b, c])])
    )


def test_edge_case_and_long_documents_match_sentencepiece(spark, model, bpe):
    long_text = generate_text(1, 400, "bb")
    texts = [
        None,
        "",
        " ",
        "</s> short",
        long_text,
        long_text,
        "ab" * 700,
        " " * 300,
        "梦😀" * 99,
    ]
    rows = [*enumerate(texts), (4, long_text), (4, long_text[::-1]), (3, texts[3])]
    docs_df = documents(spark, [*rows, (None, long_text)])
    actual = encode_documents(docs_df, model, chunk_chars=50, fan_in=5).collect()
    assert max(row.n_chunks for row in actual) > 5 * 5
    assert to_multiset((row.doc_id, *row.token_ids) for row in actual) == to_multiset(
        (doc_id, *bpe[1].encode(text or "")) for doc_id, text in rows
    )


def test_empty_input_returns_no_tokens(spark, model):
    assert encode_documents(documents(spark, []), model).count() == 0


def test_decodes_valid_invalid_and_null_token_ids(spark, model, bpe):
    text = "  two\tcafés 𓀀 "
    cases = [(bpe[1].encode(text, add_bos=True), text), ([], ""), (None, None)]
    cases.append(([None, -1, 32_000, 258], "����"))
    cases_df = create_df(spark, cases, "ids array<int>, text string")
    for expected, decoded in cases_df.select(
        "text", decode_tokens("ids", model)
    ).collect():
        assert decoded == expected


def test_report_token_ids_match_sentencepiece(spark, medium_source, bpe):
    texts = dict(read_stored_rows(medium_source, "documents", "doc_id", "text"))
    actual = document_tokens(spark, medium_source).collect()
    assert len(actual) == len(texts) and any(row.n_chunks > 1 for row in actual)
    assert all(
        r.round_trip and r.token_ids == bpe[1].encode(texts[r.doc_id]) for r in actual
    )
