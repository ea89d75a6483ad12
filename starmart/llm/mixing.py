"""Mix data sources to target weights using only built-in Spark functions.

Each source's documents are concatenated in random order and repeated over epochs until they reach
its target size. That stream is split into blocks, and the block count is the source's quota. A
binary tree distributes the quotas across output shards: each node samples its left child's counts
from a multivariate hypergeometric distribution, so shards are as well mixed as after a full shuffle
and quotas stay exact. Each shard then takes its own range of a permutation of each source's blocks
and shuffles its rows. All randomness is hash-based, so results are deterministic under any
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.functions.columns import quoted
from starmart.llm.documents import WORD, sanitize_text, unique_column_name
from starmart.operators.joins import join_on
from starmart.operators.ordering import running_total
from starmart.runtime.scratch import materialize

MAX_SOURCES = 10_000

_PERMUTATION_ROUNDS = 24
_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class MixLayout:
    """Block and shard settings. More than ``min_shards`` are used if shards would be too large."""

    block_words: int = 1024
    min_shards: int = 256
    max_shard_blocks: int = 2**14
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix.

    ``documents`` has each ``id`` with its ``source``, ``size``, ``source_size`` and ``target``.
    ``placements`` has one row per sampled occurrence of an ``id``: its ``epoch``, the number of
    ``words`` sampled out of its ``size``, its ``shard`` and its sort key in that shard, ``lot``.
    """

    documents: DataFrame
    placements: DataFrame


def document_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each ``id`` with its ``source`` and ``size``, the word count of its full text.

    Null, empty and blank texts have size 0, and null is treated as a regular source. Rows with a
    null id are dropped. Rows are deduplicated by id, keeping the largest. Other columns are
    ignored.
    """
    sizes = docs.select(
        col(quoted(id_column)).alias("id"),
        regexp_count(sanitize_text(text_column), lit(WORD)).cast("long").alias("size"),
        col(quoted(source_column)).alias("source"),
    )
    largest = (
        sizes.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(struct("size", "source")))
    )
    return materialize(largest.toDF("id", "row").select("id", "row.*"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    layout: MixLayout = MixLayout(),
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, from ``document_sizes`` and weights.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not
    sampled. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Each source contributes its target rounded to whole words, with at most
    one document partially sampled. Documents without words are never sampled, and empty input
    produces an empty mix.
    """
    sources = materialize(
        _compute_source_targets(sizes, weights, share, max_epochs, layout)
    )
    num_sources, num_blocks = sources.agg(F.count("*"), F.sum("quota")).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    num_shards = max(
        layout.min_shards, ceil((num_blocks or 0) / layout.max_shard_blocks)
    )

    documents = join_on(
        sizes, broadcast(sources), "source", "source", "inner", nulls_match=True
    )
    assignments = _assign_blocks_to_shards(
        _split_quotas(sources, num_shards, layout.seed), sources, layout.seed
    )
    placements = (
        _build_source_streams(documents, layout)
        # Force a sort-merge join: Spark estimates this side's size from the tree's root and would
        # otherwise broadcast it.
        .join(assignments.hint("merge"), ["rank", "block"]).select(
            "id",
            "epoch",
            "size",
            "words",
            "shard",
            xxhash64(lit(layout.seed), "epoch", "id").alias("lot"),
        )
    )
    return MixPlan(
        documents.select("id", "source", "size", "source_size", "target"), placements
    )


def apply_mix(docs: DataFrame, mix: MixPlan, id_column: str = "doc_id") -> DataFrame:
    """Return one row of ``docs`` per sampled occurrence, partitioned by shard in shuffled order.

    Texts are never truncated: a partially sampled document is included if at least half of it was
    sampled. Input rows are deduplicated by id, keeping an arbitrary one. All columns are preserved.
    """
    placement_column = unique_column_name(docs, "places")
    placements_by_id = (
        mix.placements.filter("2 * words >= size")
        .groupBy(col("id").alias(id_column))
        .agg(collect_list(struct("shard", "lot")).alias(placement_column))
    )
    sampled_docs = docs.join(placements_by_id, id_column).dropDuplicates([id_column])
    exploded = sampled_docs.withColumn(placement_column, explode(placement_column))
    ordered = exploded.repartition(col(placement_column)["shard"]).sortWithinPartitions(
        placement_column
    )
    return ordered.select(*map(quoted, docs.columns))


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    layout: MixLayout,
) -> DataFrame:
    """Compute each source's ``target``, block ``quota``, ``rank`` and word offset (``before``).

    Uses water-filling: sources reach their cap in order of capacity per unit weight. Assuming that
    the first n are capped gives a fill level for the rest, and the highest such level is correct.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * max_epochs
    fill_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    name_window = Window.orderBy(asc_nulls_last("source"))
    global_window = Window.partitionBy()
    preceding = Window.unboundedPreceding, -1

    total_target = F.sum("source_size").over(global_window) * share
    remaining_words = total_target - zeroifnull(
        F.sum(capacity).over(fill_window.rowsBetween(*preceding))
    )
    remaining_weight = F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        join_on(totals, source_weights, "source", "source", nulls_match=True)
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .select(
            "source",
            "source_size",
            least(
                capacity, zeroifnull(F.max("level").over(global_window)) * weight
            ).alias("target"),
            (row_number().over(name_window) - 1).alias("rank"),
            zeroifnull(
                F.sum("source_size").over(name_window.rowsBetween(*preceding))
            ).alias("before"),
        )
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn(
            "quota", expr(f"(goal + {layout.block_words - 1}) DIV {layout.block_words}")
        )
    )


def _build_source_streams(documents: DataFrame, layout: MixLayout) -> DataFrame:
    """Return each document occurrence within its source's ``goal``, with its starting block."""
    non_empty_docs = documents.filter("size > 0").select(
        "id", "size", "rank", "before", "source_size", "goal"
    )
    sort_keys = ["rank", xxhash64(lit(layout.seed), "id").asc(), "id"]
    return (
        running_total(non_empty_docs, "size", sort_keys, "position", "end")
        .withColumn("first", expr("end - size - before"))
        .filter("first < goal")
        .selectExpr(
            "*", "posexplode(sequence(first, goal - 1, source_size)) AS (epoch, start)"
        )
        .selectExpr(
            "id",
            "size",
            "rank",
            "epoch",
            "least(size, goal - start) AS words",
            f"start DIV {layout.block_words} AS block",
        )
    )


def _split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split quotas into a range of draws (``first``, ``count``) per ``shard`` and source ``rank``.

    Each tree node covers ``width`` shards starting at ``shard`` and holds their ranges.
    """
    ranges = struct(
        "rank", lit(0).cast("long").alias("first"), col("quota").alias("count")
    )
    nodes = sources.agg(sort_array(collect_list(ranges)).alias("ranges")).selectExpr(
        "0L AS shard", f"{num_shards}L AS width", "ranges"
    )
    max_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn(
            "left", explode(array(_sample_left_counts(seed)))
        ).selectExpr(
            """stack(2,
                shard, width DIV 2,
                zip_with(ranges, left, (r, n) -> named_struct(
                    'rank', r.rank, 'first', r.first, 'count', n)),
                shard + width DIV 2, width - width DIV 2,
                zip_with(ranges, left, (r, n) -> named_struct(
                    'rank', r.rank, 'first', r.first + n, 'count', r.count - n))
            ) AS (shard, width, ranges)"""
        )
        nodes = nodes.filter("width > 0").withColumn(
            "ranges", expr("filter(ranges, r -> r.count > 0)")
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            # Nodes are small but CPU-heavy, so the partition count must not depend on data size.
            nodes = nodes.repartition(min(2**level, max_partitions), "shard")
    return nodes.select("shard", inline("ranges"))


def _sample_left_counts(seed: int) -> Column:
    """Sample how many blocks of each source go to a node's left child, one source at a time."""
    total_blocks = expr("aggregate(ranges, 0L, (n, r) -> n + r.count)")
    left_width = expr("cast(width DIV 2 AS decimal(18))")
    total_draws = call_function("div", total_blocks * left_width, col("width"))

    def make_state(blocks: Column, draws: Column, counts: Column) -> Column:
        return struct(
            blocks.alias("blocks"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_source(state: Column, source: Column) -> Column:
        draw_seed = xxhash64(lit(seed), "shard", "width", source["rank"])
        count = sample_hypergeometric(
            state["blocks"], source["count"], state["draws"], draw_seed
        )
        return _let(
            count,
            lambda n: make_state(
                state["blocks"] - source["count"],
                state["draws"] - n,
                array_append(state["counts"], n),
            ),
        )

    return aggregate(
        "ranges",
        make_state(total_blocks, total_draws, array().cast("array<long>")),
        sample_source,
    )["counts"]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, using ``seed``.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the
    argmax. Tail outcomes with total probability below 1e-21 by Hoeffding's bound are skipped,
    because the noise is never large enough to select them.
    """
    failures = population - successes
    mean = zeroifnull(try_divide(successes.cast("double") * draws, population))
    max_deviation = 5 * sqrt(least(successes, draws)) + 1
    lower_bound = greatest(lit(0), draws - failures, floor(mean - max_deviation))
    upper_bound = least(successes, draws, F.ceil(mean + max_deviation))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("leader"))

    def update_state(state: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        candidate = make_candidate(state["log_weight"] - log(-log(uniform)), k)
        pmf_ratio = (
            (successes - k) / (k + 1) * ((draws - k) / (failures - draws + k + 1))
        )
        next_log_weight = state["log_weight"] + zeroifnull(log(pmf_ratio))
        return make_state(next_log_weight, greatest(state["leader"], candidate))

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "leader"
    ]["outcome"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudo-random swap-or-not permutation of 0 to ``size`` - 1."""

    def apply_round(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_number), size) - position, size)
        should_swap = xxhash64(seed, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_PERMUTATION_ROUNDS))
    return aggregate(rounds, index.cast("long"), apply_round)


def _assign_blocks_to_shards(
    ranges: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign every ``block`` of every source to a ``shard``."""
    draws = ranges.join(broadcast(sources.select("rank", "quota")), "rank").filter(
        "count > 0"
    )
    draws = draws.withColumn(
        "draw", expr("explode(sequence(first, first + count - 1))")
    )
    block = permute_index(col("draw"), col("quota"), xxhash64(lit(seed), "rank"))
    return draws.select("rank", "shard", explode(array(block)).alias("block"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]
