"""Test the generic operators against brute force on synthetic rows with hot keys, ties and nulls."""

import itertools
import math
import random
from contextlib import nullcontext
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, expr

from starmart.operators import (
    baskets,
    cleansing,
    constraints,
    intervals,
    joins,
    ordering,
)
from starmart.operators.components import connected_components
from starmart.operators.profiling import diff_snapshots, find_heavy_hitters
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.similarity import similar_pairs
from tests.support import NO_BROADCAST, to_multiset, create_df, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def nulls_last(values):
    return [(value is None, value or 0) for value in values]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request):
    with settings(spark, NO_BROADCAST if request.param == "shuffled" else {}):
        yield


def test_keep_latest_breaks_ties_by_value_with_nulls_last(spark):
    rows = [
        (1, day(1), "b"),
        (1, day(1), "a"),
        (1, day(1), None),
        (1, None, "0"),
        (2, None, None),
    ]
    latest_df = cleansing.keep_latest(
        create_df(spark, rows, "k int, d date, v string"), ["k"], "d"
    )
    assert to_multiset(latest_df) == to_multiset([(1, day(1), "a"), (2, None, None)])


def test_fill_from_group(spark, either_join):
    rows = [
        ("a", 5, 1),
        ("a", 3, 1),
        ("a", -1, 1),
        ("b", None, 8),
        ("b", 0, 7),
        ("c", 0, None),
    ]
    rows += [(None, 2, 1), (None, 0, 9), (None, 0, None)]
    input_df = create_df(spark, rows, "k string, v int, spare int")
    filled_df = cleansing.fill_from_group(
        input_df, "k", "v", expr("v > 0 IS TRUE"), "spare"
    )
    values = [5, 3, 3, 7, 7, None, 2, 9, None]
    assert to_multiset(filled_df) == to_multiset(
        (k, v, fallback) for (k, _, fallback), v in zip(rows, values)
    )


@pytest.mark.parametrize("nulls_match, for_null", [(True, "n"), (False, None)])
def test_skew_safe_left_join_fans_out_keeps_unmatched_rows_and_adds_suffix(
    spark, nulls_match, for_null
):
    left = create_df(spark, [(1, "x"), (2, "y"), (None, "z")], "k int, v string")
    right = create_df(spark, [(1, "a"), (1, "a"), (None, "n")], "id int, v string")
    joined_df = joins.skew_safe_left_join(
        left, right, "k", "id", nulls_match, suffix="_erp"
    )
    assert joined_df.columns == ["k", "v", "v_erp"]
    assert to_multiset(joined_df) == to_multiset(
        [(1, "x", "a")] * 2 + [(2, "y", None), (None, "z", for_null)]
    )


@pytest.mark.parametrize("history", [12, 5 * joins.VERSIONS_PER_INDEX_PAGE])
def test_lookup_as_of(spark, chance, either_join, history):
    starts = [("hot", chance.randrange(history)) for _ in range(history)]
    starts += [("hot", None), (None, 0)] + [("undated", None), ("tie", 3)] * 2
    versions = [(key, day(start), rank) for rank, (key, start) in enumerate(starts)]
    keys = ["hot", "undated", "tie", "unknown", None]
    lookups = [(key, day(n)) for key in keys for n in (None, *range(-1, history + 1))]

    def get_expected_rank(key, as_of):
        key_versions = [
            (start, rank) for k, start, rank in versions if key and k == key
        ]
        started_versions = [
            (start, rank)
            for start, rank in key_versions
            if start and as_of and start <= as_of
        ]
        return (
            max(started_versions)
            if started_versions
            else min(key_versions, key=nulls_last, default=(None, None))
        )[1]

    versions_df = create_df(spark, versions, "k string, start date, rank int")
    index = joins.index_versions(versions_df, "k", "start", "rank", ["rank"])
    assert (index.pages is not None) == (history > joins.VERSIONS_PER_INDEX_PAGE)
    result_df = joins.lookup_as_of(
        create_df(spark, lookups, "k string, on date"), index, "k", "on"
    )
    assert to_multiset(result_df) == to_multiset(
        (key, as_of, get_expected_rank(key, as_of)) for key, as_of in lookups
    )


def test_join_in_tiles_returns_each_pair_once(spark):
    sizes = 2 * joins.TILE_ROWS + 1, joins.TILE_ROWS + 1
    left, right = (
        spark.range(size).selectExpr(
            f"id AS {name}", f"{sizes[0]} AS m", f"{sizes[1]} AS n"
        )
        for name, size in zip("ab", sizes)
    )
    pairs_df = joins.join_in_tiles(left, right, ["m", "n"], "m", "n")
    assert pairs_df.count() == pairs_df.distinct().count() == math.prod(sizes)


def test_close_intervals(spark, chance):
    rows = [
        (
            chance.choice(["hot"] * 4 + ["b", None]),
            day(chance.choice([0, 1, 5, 9, None])),
            tiebreaker,
        )
        for tiebreaker in chance.choices([1, 2, None], k=200)
    ]
    expected = [(*row, None) for row in rows if row[0] is None]
    for key in ("hot", "b"):
        key_rows = sorted((row for row in rows if row[0] == key), key=nulls_last)
        next_starts = [start for _, start, _ in key_rows[1:]] + [None]
        expected += [
            (*row, start and start - timedelta(1))
            for row, start in zip(key_rows, next_starts)
        ]
    input_df = create_df(spark, rows, "k string, start date, tie int").repartition(7)
    assert to_multiset(
        intervals.close_intervals(input_df, "k", "start", ["tie"], "end")
    ) == to_multiset(expected)


def test_daily_levels_carry_forward_across_years(spark):
    changes = [
        (day(-400), 5),
        (day(-1), 1),
        (day(0), 2),
        (day(370), -3),
        (day(999), 7),
        (None, 9),
    ]
    levels_df = intervals.daily_levels(
        create_df(spark, changes, "d date, n int"), "d", day(-3), day(372)
    )
    expected = [
        (day(i), sum(n for d, n in changes if d and d <= day(i)))
        for i in range(-3, 373)
    ]
    assert to_multiset(levels_df) == to_multiset(expected)


def test_number_rows_follows_sort_order_across_partitions(spark, chance):
    rows = [
        (chance.choice([None, 1, 1, 1, 2, 3]), chance.randrange(4)) for _ in range(500)
    ]
    input_df = create_df(spark, rows, "a int, b int").repartition(5)
    with settings(
        spark, NO_PARTITION_COALESCING | {"spark.sql.files.maxRecordsPerFile": "10"}
    ):
        numbered_df = ordering.number_rows(input_df, "n", ["a", desc("b")], first=10)
    sorted_rows = sorted(rows, key=lambda row: nulls_last([row[0], -row[1]]))
    assert to_multiset(numbered_df) == to_multiset(
        (n, *row) for n, row in enumerate(sorted_rows, 10)
    )


@pytest.mark.parametrize("value", ["id", "0"])
def test_number_by_group_leaves_no_gaps_even_with_many_duplicates(
    spark, monkeypatch, value
):
    monkeypatch.setattr(ordering, "LEAST_TASK_ROWS", 10)
    for num_partitions in (1, 7):
        input_df = spark.range(0, 600, 1, num_partitions).selectExpr(
            "nullif(id % 3, 2) g", f"{value} v"
        )
        numbered_rows = ordering.number_by_group(
            input_df, "n", col("g"), ["v"], first=5
        ).collect()
        assert sorted(row.n for row in numbered_rows) == list(range(5, 605))
        assert to_multiset(row[1:] for row in numbered_rows) == to_multiset(input_df)


def test_running_total(spark, chance):
    values = [chance.choice([None, 1, 5]) for _ in range(300)]
    input_df = create_df(spark, enumerate(values), "i int, v int")
    with settings(spark, NO_PARTITION_COALESCING):
        totals_df = ordering.running_total(input_df, "v", ["i"], "position", "so_far")
    sums = itertools.accumulate(v or 0 for v in values)
    assert to_multiset(totals_df) == to_multiset(
        (i, v, i + 1, s) for (i, v), s in zip(enumerate(values), sums)
    )


def test_exact_quantiles_across_buckets(spark, chance):
    groups = {
        "hot": [chance.randrange(-50, 400) for _ in range(501)],
        None: [4, 2],
        "one": [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    percentiles = {"low": 1, "median": 50, "top": 100}
    result_df = exact_quantiles(
        create_df(spark, rows, "k string, v int"), ["k"], "v", percentiles, 16
    )
    assert to_multiset(result_df) == to_multiset(
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize(
    "keys, is_sound",
    [
        ([-64, -1, 0, 63, 64, 2**62], True),
        ([], True),
        ([63, 5, 63], False),
        ([1, None], False),
    ],
)
def test_enforce_keys_agrees_with_primary_key_violations(spark, keys, is_sound):
    input_df = create_df(spark, [(key,) for key in keys], "k bigint")
    with nullcontext() if is_sound else pytest.raises(constraints.ConstraintViolation):
        constraints.enforce_keys("rows", input_df, ["k"], {})
    assert constraints.primary_key_violations(input_df, ["k"]).isEmpty() == is_sound


def test_foreign_keys_allow_null_and_ignore_duplicate_parent_keys(spark):
    child_df = create_df(spark, [(1,), (2,), (2,), (None,)], "k int")
    parent_df = create_df(spark, [(1,), (1,), (3,)], "id int")
    assert to_multiset(
        constraints.foreign_key_violations(child_df, "k", parent_df, "id")
    ) == to_multiset([(2, 2)])


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN NULL WHEN id >= 19800 THEN -1 WHEN id < 150 THEN -2
                  ELSE id END"""
    input_df = spark.range(0, 20_000, 1, 5).selectExpr(f"{key_expr} AS k")
    assert to_multiset(find_heavy_hitters(input_df, ["k"], 0.009)) == to_multiset(
        [("k", None, 200), ("k", "-1", 198)]
    )


def test_diff_snapshots(spark):
    old_df = create_df(
        spark,
        [(1, "a", None), (2, "a", None), (3, None, None)],
        "k int, x string, y int",
    )
    new_df = create_df(
        spark, [(1, "a", None), (2, "A", 0), (4, None, None)], "k int, x string, y int"
    )
    expected = [(2, "changed", "x,y"), (3, "removed", None), (4, "added", None)]
    assert to_multiset(diff_snapshots(old_df, new_df, "k")) == to_multiset(expected)


def test_connected_components_of_chain_star_and_ring(spark, chance):
    chain = chance.sample(range(200), 200)
    star = range(1000, 1300)
    ring = [-1, -2, -3]
    edges = [
        *zip(chain, chain[1:]),
        *((1150, n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        create_df(spark, [*edges, (5000, 5000), (1, None)], "a int, b int")
    )
    components = (chain, star, ring)
    assert to_multiset(result_df) == to_multiset(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits, crowd", [(1, 1000), (2, 1000), (2, 3), (3, 5)])
def test_similar_pairs_matches_brute_force(spark, chance, max_edits, crowd):
    words = [
        "".join(chance.choices("aé😀", k=chance.randrange(10))) for _ in range(220)
    ]
    rows = [
        (i, chance.choice([1, 1, 1, 2, None]), w) for i, w in enumerate([*words, None])
    ]
    expected = [
        (a, b, block, distance)
        for (a, block, x), (b, other_block, y) in itertools.combinations(rows, 2)
        if block and block == other_block and None not in (x, y)
        if (distance := edit_distance(x, y)) <= max_edits
    ]
    input_df = create_df(spark, rows, "id int, block int, word string")
    assert to_multiset(
        similar_pairs(input_df, "id", "block", "word", max_edits, crowd)
    ) == to_multiset(expected)


@pytest.mark.parametrize("small_basket", [baskets.MAX_SMALL_BASKET_SIZE, 3])
def test_frequent_itemsets(spark, chance, small_basket):
    basket_items = [
        set(chance.choices("aaabbcdefg", k=chance.randrange(1, 9))) for _ in range(60)
    ]
    rows = [
        (n, item)
        for n, items in enumerate(basket_items)
        for item in (*items, *items, None)
    ]
    counts = Counter(
        subset
        for items in basket_items
        for size in range(2, len(items) + 1)
        for subset in itertools.combinations(sorted(items), size)
    )
    input_df = create_df(spark, [*rows, (None, "a")], "b int, item string")
    result_df = baskets.frequent_itemsets(
        baskets.Baskets.of(input_df, "b", "item", small_basket), 3
    )
    expected = {subset: n for subset, n in counts.items() if n >= 3}
    assert max(map(len, expected)) >= 4
    assert to_multiset(
        (tuple(items), n) for items, n in result_df.collect()
    ) == to_multiset(expected.items())


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    num_items = 100_000
    input_df = spark.range(num_items).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS b", "id AS item"
    )
    pairs_df = baskets.frequent_pairs(baskets.Baskets.of(input_df, "b", "item"), 3)
    pair_counts_df = pairs_df.groupBy(expr("item_b - item_a"), "baskets").count()
    assert to_multiset(pair_counts_df) == to_multiset([(1, 3, num_items // 2)])
