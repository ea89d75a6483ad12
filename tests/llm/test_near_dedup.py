import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from starmart.llm.hashing import word_hashes
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.queries import near_duplicate_groups
from starmart.llm.shingles import SimilarityConfig, shingle_sets, minhash_signatures
from starmart.llm.stars import find_connected_components
from tests.llm.corpora import (
    documents,
    generate_text,
    read_stored_rows,
    words,
    tokenize,
)
from tests.support import to_multiset, create_df


def build_component_lookup(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return find_root


def deduplicate_brute_force(rows, threshold_pct):
    rows = [(doc_id, tokenize(text)) for doc_id, text in rows if doc_id is not None]
    doc_shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()}
        for n, w in rows
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in doc_shingles.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    find_root = build_component_lookup(
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * len(doc_shingles[a] | doc_shingles[b])
    )
    return [(i, len(doc_shingles[i]), find_root(i), find_root(i) == i) for i, _ in rows]


def apply_random_edits(tokens, seed, num_edits):
    rng, edited = random.Random(seed), list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    numbered_words = [f"w{n}" for n in range(24)]
    long_doc = words(1, 60_000)
    rows = [
        (1, " ".join(numbered_words)),
        (2, " ".join(numbered_words[:21])),
        (3, " ".join(numbered_words[4:])),
        (4, "Two Words"),
        (5, "two\twords "),
        (6, "two wörds"),
        (7, "two wÖrds"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, "twice"),
        (11, "twice"),
        (None, "two words"),
        (-12, " ".join(long_doc)),
        (13, " ".join(apply_random_edits(long_doc, 1, 50))),
        (14, " ".join(long_doc[:45_000] + words(2, 15_000))),
    ]
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85)
    ).collect()
    assert to_multiset(actual) == to_multiset(deduplicate_brute_force(rows, 85))
    assert {row.doc_id for row in actual if not row.kept} == {2, 5, 13}


def test_finds_all_duplicates_in_skewed_lsh_buckets(spark):
    base, texts = words(3, 300), []
    for cluster in range(25):
        # Clusters share most LSH bands, but documents only match within their own cluster.
        template = apply_random_edits(base, cluster, 5)
        texts += [
            apply_random_edits(template, 1000 + 10 * cluster + variant, 1)
            for variant in range(3)
        ]
    texts += [apply_random_edits(base, 2000 + n, 12) for n in range(30)]
    texts += [apply_random_edits(words(4, 300), 3000 + n, 1) for n in range(60)]
    ids = random.Random(0).sample(range(1000), len(texts))
    rows = list(zip(ids, map(" ".join, texts)))
    config = SimilarityConfig(0.8, bands=24, band_rows=2)
    actual_df = find_near_duplicates(documents(spark, rows), config, block_rows=4)
    assert to_multiset(actual_df) == to_multiset(deduplicate_brute_force(rows, 80))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, medium_source):
    rows = read_stored_rows(medium_source, "documents", "doc_id", "text")
    assert to_multiset(near_duplicate_groups(spark, medium_source)) == to_multiset(
        deduplicate_brute_force(rows, 85)
    )


def test_finds_connected_components_for_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 300)),
        (7, 7),
        (500, 100),
    ]
    find_root = build_component_lookup(edges)
    nodes = {node for edge in edges for node in edge}
    actual_df = find_connected_components(create_df(spark, edges, "a long, b long"))
    assert to_multiset(actual_df) == to_multiset(
        (node, find_root(node)) for node in nodes if find_root(node) != node
    )


@given(strategies.lists(strategies.text("aAbé\x00 \t\x0b ", max_size=40), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, counts = word_hashes(pa.array(texts))
    tokens = [word for text in texts for word in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(tokens, hashes.tolist())))
        == len(set(tokens))
        == len(set(hashes.tolist()))
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = pa.array(
        [generate_text(1, 900) + " " + generate_text(seed, 300) for seed in (2, 3)]
    )
    a, b = doc_shingles = shingle_sets(texts, 5)
    left, right = minhash_signatures(doc_shingles, SimilarityConfig(bands=400))
    jaccard = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert np.mean(left == right) == pytest.approx(jaccard, abs=0.04)
