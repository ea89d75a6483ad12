"""Exact frequent pair and itemset mining for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, sort_array

from starmart.operators.frames import union_all
from starmart.operators.joins import Lookup, join_in_tiles, join_on, prepare_lookup
from starmart.runtime.scratch import materialize
from starmart.runtime.session import concurrently

MAX_SMALL_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) ``contents``, each item's ``support``, and the ``large`` baskets."""

    contents: DataFrame
    count: int
    support: Lookup
    large: Lookup

    @staticmethod
    def of(
        df: DataFrame,
        basket: str,
        item: str,
        max_small_size: int = MAX_SMALL_BASKET_SIZE,
    ) -> Baskets:
        """Build baskets from ``df``, ignoring duplicates and rows with a null basket or item."""
        pairs = df.select(basket, item).toDF("basket", "item")
        contents = materialize(
            pairs.filter("basket IS NOT NULL AND item IS NOT NULL").distinct()
        )
        observation = Observation()
        sizes = contents.groupBy("basket").agg(F.count("*").alias("size"))
        sizes = sizes.observe(observation, F.count("*").alias("baskets"))
        support, large_baskets = concurrently(
            df.sparkSession,
            lambda: prepare_lookup(
                contents.groupBy("item").agg(F.count("*").alias("support"))
            ),
            lambda: prepare_lookup(sizes.filter(col("size") > max_small_size)),
        )
        return Baskets(contents, observation.get["baskets"], support, large_baskets)


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    The ``baskets`` column is the co-occurrence count; ``support_a`` and ``support_b`` are each
    item's basket count. Only baskets known to be small are collected into arrays and expanded into
    pairs; ``_count_pairs_with_large_baskets`` handles the rest.
    """
    frequent_items = baskets.support.rows.filter(col("support") >= min_baskets)
    contents = baskets.contents.join(frequent_items, "item", "left_semi")
    small_baskets = contents
    if baskets.large.row_count:
        small_baskets = join_on(
            contents, baskets.large, "basket", "basket", "left_anti"
        )
    small_basket_pairs = (
        small_baskets.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
    )
    if baskets.large.row_count:
        large_baskets = join_on(contents, baskets.large, "basket", "basket", "inner")
        counts = _count_pairs_with_large_baskets(
            small_basket_pairs, large_baskets, min_baskets
        )
    else:
        counts = _count_pairs(small_basket_pairs)
    pairs = counts.filter(col("baskets") >= min_baskets)
    for side in "ab":
        pairs = pairs.join(
            frequent_items.toDF(f"item_{side}", f"support_{side}"), f"item_{side}"
        )
    return pairs.select("item_a", "item_b", "baskets", "support_a", "support_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _count_pairs_with_large_baskets(
    small_basket_pairs: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Count pair occurrences across ``small_basket_pairs`` and the contents of the large baskets.

    A frequent pair must also occur outside the ``min_baskets - 1`` largest baskets of its first
    item. Those baskets are therefore excluded from pair generation and only probed for candidates
    found elsewhere, so the cost of a single very large basket is linear in its size.
    """
    size_window = Window.partitionBy("item_a").orderBy(desc("size"), "basket")
    items_a = large_baskets.selectExpr("basket", "size", "item AS item_a")
    items_b = large_baskets.selectExpr("basket", "size", "item AS item_b")
    ranked_df = items_a.withColumn("place", row_number().over(size_window))
    largest_baskets = ranked_df.filter(col("place") < min_baskets)
    deferred_baskets = prepare_lookup(largest_baskets.select("item_a", "basket"))

    remaining_items_a = items_a.join(
        deferred_baskets.rows, ["item_a", "basket"], "left_anti"
    )
    joined_df = join_in_tiles(
        remaining_items_a, items_b, ["basket", "size"], "size", "size"
    )
    large_basket_pairs = joined_df.filter("item_a < item_b").select("item_a", "item_b")
    candidates = materialize(
        _count_pairs(small_basket_pairs.unionByName(large_basket_pairs))
    )

    probe_df = join_on(candidates, deferred_baskets, "item_a", "item_a", "inner")
    deferred_counts = _count_pairs(
        probe_df.join(items_b, ["basket", "item_b"], "left_semi")
    )
    partial_counts = candidates.unionByName(deferred_counts)
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return sorted sets of two or more ``items`` with a ``baskets`` count >= ``min_baskets``.

    Uses Apriori (Agrawal and Srikant, VLDB 1994): itemsets are extended one item at a time, in
    ascending order of support, and candidates with an infrequent subset are pruned. Each level only
    checks the baskets that contained the prefix, and never collects a basket into a single row.
    """
    rarest_first = (
        "if(support_a <= support_b, array(item_a, item_b), array(item_b, item_a))"
    )
    pairs = frequent_pairs(baskets, min_baskets).selectExpr(
        f"{rarest_first} AS items", "baskets"
    )
    levels = [prepare_lookup(pairs)]
    matches = None
    while levels[-1].row_count:
        candidates = prepare_lookup(_candidate_itemsets(levels[-1], pairs=levels[0]))
        if not candidates.row_count:
            break
        if matches is None:
            singletons = baskets.contents.selectExpr("basket", "array(item) AS items")
            matches = _extend_itemset_matches(singletons, levels[0], baskets.contents)
        matches = materialize(
            _extend_itemset_matches(matches, candidates, baskets.contents)
        )
        counts = matches.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(prepare_lookup(counts.filter(col("baskets") >= min_baskets)))
    itemsets = union_all(level.unhinted for level in levels)
    return itemsets.withColumn("items", sort_array("items"))


def _candidate_itemsets(itemsets: Lookup, pairs: Lookup) -> DataFrame:
    extensions = pairs.rows.selectExpr("items[0] AS last", "items[1] AS next")
    extended_df = itemsets.unhinted.join(
        extensions, expr("element_at(items, -1) = last")
    )
    subsets = extended_df.selectExpr("array_append(items, next) AS items").selectExpr(
        "items",
        "explode(transform(items, item -> array_remove(items, item))) AS subset",
    )
    frequent_df = subsets.join(
        itemsets.rows.selectExpr("items AS subset"), "subset", "left_semi"
    )
    return (
        frequent_df.groupBy("items")
        .count()
        .filter("count = size(items)")
        .select("items")
    )


def _extend_itemset_matches(
    matches: DataFrame, itemsets: Lookup, contents: DataFrame
) -> DataFrame:
    """Return the baskets containing each itemset, given ``matches`` for all but its last item."""
    extensions = itemsets.rows.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS item",
        "items",
    )
    candidates = matches.withColumnRenamed("items", "stem").join(extensions, "stem")
    relevant_df = contents.join(extensions.select("item"), "item", "left_semi")
    return candidates.join(relevant_df, ["basket", "item"], "left_semi").select(
        "basket", "items"
    )
