import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.mixing import (
    MixLayout,
    document_sizes,
    sample_hypergeometric,
    apply_mix,
    permute_index,
    plan_mix,
)
from starmart.llm.queries import source_mix, plan_standard_mix
from tests.llm.corpora import documents, generate_text, read_stored_rows, tokenize
from tests.support import to_multiset, get_final_plan, create_df

WEIGHTS = {"hot": 1, "tiny": 5, "Zed": 2, "unwanted": 0, "blank": 4, None: 2}
ROWS = [
    *((n, generate_text(n, 5 + n % 30), None, "hot") for n in range(300)),
    *(
        (n, generate_text(n, 20), None, source)
        for n, source in enumerate([None, "Zed", "unwanted", "unlisted"] * 100, 300)
    ),
    (700, "three short\x0bwords", None, "tiny"),
    (700, "three short\x0bwords", None, "tiny"),
    (701, None, None, "blank"),
    (702, " ", None, "hot"),
    (None, "no id", None, "tiny"),
]
LAYOUT = MixLayout(block_words=16, min_shards=7)


def compute_reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes.keys() - capped.keys()
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def build_mix_plan(spark, num_partitions):
    weights_df = create_df(spark, WEIGHTS.items(), "source string, weight int")
    return plan_mix(
        document_sizes(documents(spark, ROWS, num_partitions)),
        weights_df,
        layout=LAYOUT,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark, 3)


def test_mix_meets_source_targets_and_balances_shards(mix):
    docs_by_id = {row.id: row for row in mix.documents.collect()}
    sizes = Counter()
    sampled_words = Counter()
    shard_words = Counter()
    for doc_id, text, _, source in set(ROWS[:-1]):
        assert docs_by_id[doc_id].size == len(tokenize(text))
        sizes[source] += docs_by_id[doc_id].size
    targets = compute_reference_targets(sizes, WEIGHTS)
    assert {row.source: row.target for row in docs_by_id.values()} == pytest.approx(
        targets
    )

    placements = mix.placements.collect()
    for row in placements:
        sampled_words[docs_by_id[row.id].source] += row.words
        shard_words[row.shard, docs_by_id[row.id].source] += row.words
    assert sampled_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert sampled_words["tiny"] == 9
    assert len({(row.id, row.epoch) for row in placements}) == len(placements)
    assert max(row.epoch for row in placements) == 2
    assert sum(row.words < row.size for row in placements) <= 3
    for shard in range(7):
        assert shard_words[shard, "Zed"] == pytest.approx(targets["Zed"] / 7, rel=0.35)


def test_mix_is_deterministic_and_avoids_python_udfs_and_cartesian_products(spark, mix):
    rerun_df = build_mix_plan(spark, 5).placements
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_final_plan(rerun_df))
    assert to_multiset(rerun_df) == to_multiset(mix.placements)


def test_apply_mix_repeats_and_shuffles_whole_documents(spark, mix):
    docs_df = documents(spark, ROWS)
    mixed = apply_mix(docs_df, mix).collect()
    expected_df = mix.placements.where("2 * words >= size").select("id")
    assert to_multiset((row.doc_id,) for row in mixed) == to_multiset(
        expected_df
    ) and set(mixed) <= set(docs_df.collect())
    assert sum(a.source != b.source for a, b in zip(mixed, mixed[1:])) > len(mixed) / 2


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_standard_mix(docs_df)).count() == 0


def test_samples_follow_hypergeometric_distribution(spark):
    params = (lit(value).cast("long") for value in (20, 14, 9))
    counts_df = (
        spark.range(20_000).groupBy(sample_hypergeometric(*params, col("id"))).count()
    )
    expected_pmf = {k: comb(14, k) * comb(6, 9 - k) / comb(20, 9) for k in range(3, 10)}
    assert {k: n / 20_000 for k, n in counts_df.collect()} == pytest.approx(
        expected_pmf, abs=0.01
    )


def test_permute_index_returns_a_permutation(spark):
    indices = (
        spark.range(101).select(permute_index(col("id"), lit(101), lit(7))).collect()
    )
    assert indices != sorted(indices) == [(n,) for n in range(101)]


def test_report_assigns_source_weights_round_robin(spark, medium_source):
    rows = read_stored_rows(medium_source, "documents", "doc_id", "text", "source")
    source_by_id = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    targets = compute_reference_targets(sizes, dict(zip(sorted(sizes), [5, 2, 1] * 9)))
    actual = source_mix(spark, medium_source).collect()
    assert len(actual) == len(rows)
    for row in actual:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[source], targets[source])
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
