import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from starmart.definitions import build_definition_sql
from starmart.llm import exact_dedup
from starmart.llm.documents import filter_documents_by_id
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.queries import exact_duplicate_groups
from tests.llm.corpora import documents, generate_text
from tests.support import to_multiset, get_final_plan

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    (1, "a b"),
    (2, "ab"),
    (3, "a\tb"),
    (4, "A b"),
    (5, "a b"),
    (6, None),
    (7, ""),
    (8, " \x0b\r"),
    (9, "twice"),
    (9, "twice"),
    (None, "ab    "),
    (10, LONG_TEXT),
    (11, LONG_TEXT + "\n"),
    (12, LONG_TEXT + "."),
    *((n, "the hot text" + " " * (n % 3)) for n in range(100, 400)),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], content)
        for content, group in groups.items()
        for _, doc_id in group
    ]


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    expected = [
        (*row, hashlib.sha256(content.encode()).digest())
        for *row, content in brute_force_dedup(ROWS)
    ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, ROWS, 7), salts=3)
    ) == to_multiset(expected)


@pytest.mark.parametrize("local_rows", [2, 1000])
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch, local_rows):
    monkeypatch.setattr(exact_dedup, "LOCAL_ROWS", local_rows)
    result = find_exact_duplicates(
        documents(spark, ROWS, 5), salts=2, digest=lambda content: b"same"
    )
    assert to_multiset(result.drop("digest")) == to_multiset(
        row[:4] for row in brute_force_dedup(ROWS)
    )


def test_input_is_scanned_once(spark, small_source):
    assert "ReusedExchange" in get_final_plan(
        exact_duplicate_groups(spark, small_source)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_removes_duplicates_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = filter_documents_by_id(
        docs, find_exact_duplicates(docs).filter("kept")
    )
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        1,
        4,
        5,
        8,
        9,
        11,
        12,
        101,
    ]


def test_report_matches_sql_definition(spark, medium_source):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_source}/documents.parquet").create_view("documents")
        expected = conn.sql(build_definition_sql("exact_duplicate_groups")).fetchall()
    assert to_multiset(exact_duplicate_groups(spark, medium_source)) == to_multiset(
        expected
    )
