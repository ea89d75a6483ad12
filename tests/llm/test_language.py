import numpy as np
import pytest

from starmart.llm.language import TrainingConfig, fit_language_model, identify_language
from starmart.llm.queries import document_languages
from tests.llm.corpora import SYLLABLES, documents, generate_text, read_stored_rows

LABELLED_ROWS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]
UNUSABLE_ROWS = [
    (90, None, "aa"),
    (91, "123", "dd"),
    (92, generate_text(92, 40, "bb"), None),
    LABELLED_ROWS[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, LABELLED_ROWS + UNUSABLE_ROWS), TrainingConfig(passes=2)
    )


def test_predicts_language_or_und_for_edge_case_texts(spark, model):
    rows = [
        (1, generate_text(101, 3, "cc").upper(), "aa"),
        (2, None),
        (3, ""),
        (4, "12 + 7 € ①"),
        (5, generate_text(102, 2_000, "aa") + " " + generate_text(103, 100_000, "bb")),
        (None, generate_text(104, 5, "aa")),
        (None, generate_text(104, 5, "aa")),
    ]
    actual = identify_language(documents(spark, rows), model).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert len(actual) == len(rows) and {row.key for row in actual} == {"in the way"}
    expected = {1: "cc", 2: "und", 3: "und", 4: "und", 5: "bb", None: "aa"}
    assert {row.doc_id: row.lang_pred for row in actual} == expected
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )


def test_model_is_independent_of_partitioning(spark, model):
    docs_df = documents(spark, (LABELLED_ROWS + UNUSABLE_ROWS)[::-1], partitions=5)
    refit = fit_language_model(docs_df, TrainingConfig(passes=2))
    assert (
        np.array_equal(refit.weights, model.weights)
        and refit.temperature == model.temperature
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = fit_language_model(
        documents(spark, LABELLED_ROWS), TrainingConfig(passes=1, l1=1, max_rows=30)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_model_fit_on_empty_input_predicts_und(spark):
    model = fit_language_model(documents(spark, []))
    (row,) = identify_language(documents(spark, [(1, "words")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(documents(spark, []), model).count() == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_source):
    labels = dict(read_stored_rows(medium_source, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, medium_source).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert 0.2 < len(held_out) / len(labels) < 0.3 and accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
