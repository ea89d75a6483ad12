from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm.corpora import SYLLABLES, documents, generate_text

LONG_TEXT = generate_text(50, 6_000)
CLEAN_ROWS = [
    (n, generate_text(n, 400, lang), lang, "ab"[n % 2])
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (50, LONG_TEXT, None, None),
    (51, LONG_TEXT + " ka", "aa", "a"),
    (52, CLEAN_ROWS[1][1] + "  ", "bb", "b"),
    (53, None, "aa", "a"),
    (54, "", "aa", "a"),
    (55, "12345", "aa", "a"),
    (None, generate_text(56, 40), "aa", "a"),
]
IDS = [*range(30), 50, 51, 52, 53, 54, 55]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outputs(spark):
    """Run all stages concurrently, each on the edge-case rows and on empty input."""

    def run_stage(name, rows):
        return STAGES[name](spark, documents(spark, rows), "").collect()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: [pool.submit(run_stage, name, rows) for rows in (ROWS, [])]
            for name in STAGES
        }


def get_sorted_doc_ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id is not None)


@pytest.mark.parametrize(
    "name, dropped, repeated",
    [
        ("language_id", {53, 54, 55}, [0]),
        ("exact_dedup", {1, 54}, []),
        ("near_dedup", {51, 52}, []),
        ("sentencepiece", set(), [0]),
    ],
)
def test_stage_drops_only_expected_documents(outputs, name, dropped, repeated):
    assert get_sorted_doc_ids(outputs[name][0].result()) == sorted(
        [*(set(IDS) - dropped), *repeated]
    )


def test_mix_upsamples_and_downsamples_sources_by_weight(outputs):
    ids = get_sorted_doc_ids(outputs["mix_sources"][0].result())
    high_weight_count, low_weight_count = (
        sum(n < 30 and n % 2 == parity for n in ids) for parity in (0, 1)
    )
    assert (
        high_weight_count >= 15 >= low_weight_count > 0
        and len(ids) > len(set(ids))
        and not {53, 54} & set(ids)
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_rows_pass_through_unchanged(spark, outputs, name):
    input_rows = documents(spark, ROWS).collect()
    output_rows = outputs[name][0].result()
    assert (
        set(output_rows) <= set(input_rows)
        and output_rows[0].__fields__ == input_rows[0].__fields__
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(outputs, name):
    assert outputs[name][1].result() == []


def test_pipeline_filters_and_tokenizes_end_to_end(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(row.round_trip and row.token_ids for row in actual)
    assert (
        set(range(0, 30, 2))
        <= set(get_sorted_doc_ids(actual))
        <= set(IDS) - {1, 51, 53, 54, 55}
    )
