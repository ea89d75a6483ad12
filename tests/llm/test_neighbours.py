import math

import duckdb
import numpy as np
import pyarrow as pa

from starmart.definitions import build_definition_sql
from starmart.llm import neighbours
from starmart.llm.neighbours import find_nearest_neighbours
from starmart.llm.queries import embedding_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, create_df

SCHEMA = "vec_id long, embedding array<double>"


def find_neighbours_brute_force(queries, candidates, k):
    def cosine_similarity(a, b):
        a = np.divide(a, math.hypot(*a))
        b = np.divide(b, math.hypot(*b))
        return round(float(a @ b), 13)

    results = []
    for query_id, query in queries:
        eligible = [
            (i, v) for i, v in candidates if i != query_id and len(v) == len(query)
        ]
        top_k = sorted(
            (-cosine_similarity(query, vector), i) for i, vector in eligible
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return results


def test_tiled_search_matches_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    base_vector = rng.normal(size=8)
    vectors = [
        *rng.normal(size=(150, 8)),
        *[base_vector] * 80,
        # These vectors are too close to distinguish after 8-bit quantisation.
        *(-base_vector + rng.normal(size=(40, 8)) * 1e-3),
        rng.normal(size=8) * 1e200,
        rng.normal(size=8) * 1e-200,
        [1.0, 2.0],
        [-3.0, 1.0],
    ]
    valid_rows = [(i, list(map(float, vector))) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([value, *base_vector[1:]] for value in (None, math.nan, math.inf)),
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 900),
        (None, valid_rows[0][1]),
        valid_rows[0],
    ]
    query_rows = valid_rows[::7] + valid_rows[-4:-1]
    queries_df, candidates_df = (
        with_conflicting_columns(create_df(spark, rows + edge_cases, SCHEMA))
        for rows in (query_rows, valid_rows)
    )
    actual_df = find_nearest_neighbours(
        queries_df, candidates_df.repartition(3), k=4, block_values=200
    )
    assert to_multiset(actual_df) == to_multiset(
        find_neighbours_brute_force(query_rows, valid_rows, 4)
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = create_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(queries_df, candidates_df).count() == 0


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    members = [{"id": i, "vector": vector} for i, vector in enumerate(vectors)]
    block = neighbours._quantise(pa.table({"members": [members]}))
    candidate_counts = neighbours._prune_candidates(
        block.rows(slice(50)), block, 5
    ).sum(axis=1)
    assert candidate_counts.min() >= 5 and candidate_counts.mean() < 15


def test_report_matches_sql_definition(spark, medium_source):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_source}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(build_definition_sql("embedding_neighbours")).fetchall()
    assert expected and to_multiset(
        embedding_neighbours(spark, medium_source)
    ) == to_multiset(expected)
