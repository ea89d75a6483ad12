"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Strings are deduplicated first. Candidate pairs then come from two filters, neither of which has
false negatives. The cheaper one splits a string into ``max_edits + 1`` segments, so at least one
must be unchanged (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings that share a
high-frequency segment, such as a common first name, are instead joined on their deletion variants,
which match only when the strings are similar over their full length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    xxhash64,
)

from starmart.operators.frames import constant_rows
from starmart.operators.joins import join_in_tiles, prepare_lookup
from starmart.runtime.scratch import materialize

LARGE_BLOCK_THRESHOLD = 64


def similar_pairs(
    df: DataFrame,
    key: str,
    block_col: str,
    text_col: str,
    max_edits: int,
    skew_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all row pairs in the same block with an edit distance of at most ``max_edits``.

    ``key`` must be unique. The output has ``<key>_a``, ``<key>_b`` (the greater key), the blocking
    column and the ``distance`` in code points. Rows with a null block or text are excluded.
    """
    records = materialize(
        df.select(key, block_col, text_col)
        .toDF("key", "block", "text")
        .filter("block IS NOT NULL AND text IS NOT NULL")
    )
    texts = records.groupBy("block", "text").agg(count("*").alias("copies"))
    fuzzy_matches = (
        _candidate_pairs(texts, max_edits, skew_threshold)
        .filter("(length(text_a), text_a) < (length(text_b), text_b AS text_a)")
        .withColumn("distance", levenshtein("text_a", "text_b", max_edits))
        .filter("distance >= 0")
        .distinct()
    )
    exact_matches = texts.filter("copies > 1").selectExpr(
        "block",
        "text AS text_a",
        "copies AS copies_a",
        "text AS text_b",
        "copies AS copies_b",
        "0 AS distance",
    )
    matches = prepare_lookup(fuzzy_matches.unionByName(exact_matches)).rows

    def join_records(side: str) -> DataFrame:
        renamed = records.toDF(f"key_{side}", "block", f"text_{side}")
        return renamed.join(matches, ["block", f"text_{side}"])

    pairs = join_in_tiles(
        join_records("a"), join_records("b"), matches.columns, "copies_a", "copies_b"
    )
    return pairs.filter("distance > 0 OR key_a < key_b").select(
        least("key_a", "key_b").alias(f"{key}_a"),
        greatest("key_a", "key_b").alias(f"{key}_b"),
        col("block").alias(block_col),
        "distance",
    )


def _candidate_pairs(
    texts: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Generate candidates that include every true match with its shorter string on side a."""
    parts = range(max_edits + 1)
    segments = _segment_signatures(texts, max_edits, [(0, part, 0) for part in parts])
    # Shifts are bounded: for some segment, each side of it has no more edits than segments.
    placements = [
        (length_diff, part, shift)
        for length_diff in range(max_edits + 1)
        for part in parts
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= max_edits - part
    ]
    probes = _segment_signatures(texts, max_edits, placements)
    hot_signatures = prepare_lookup(
        segments.groupBy("signature").count().filter(col("count") > skew_threshold)
    )
    if not hot_signatures.row_count:
        return _join_on_signature(segments, probes)

    def drop_skewed(signatures: DataFrame) -> DataFrame:
        return signatures.join(hot_signatures.rows, "signature", "left_anti")

    skewed_texts = (
        probes.join(hot_signatures.rows, "signature", "left_semi")
        .drop("signature")
        .distinct()
    )
    variants = _deletion_signatures(skewed_texts, max_edits)
    return _join_on_signature(drop_skewed(segments), drop_skewed(probes)).unionByName(
        _join_on_signature(variants, variants)
    )


def _segment_signatures(
    texts: DataFrame, max_edits: int, placements: list[tuple[int, int, int]]
) -> DataFrame:
    """Hash one segment of each string per ``(growth, part, shift)`` placement.

    The bounds are those of segment ``part`` in a string ``growth`` characters shorter, offset by
    ``shift``.
    """
    length = "(length(text) - growth)"
    start, end = (
        f"int({length} * {boundary} DIV {max_edits + 1})"
        for boundary in ("part", "(part + 1)")
    )
    segment = f"substring(text, {start} + shift + 1, {end} - {start})"
    placement = inline(constant_rows(placements, "growth int, part int, shift int"))
    signature = f"xxhash64(block, {length}, part, {segment}) AS signature"
    return texts.select("*", placement).selectExpr(*texts.columns, signature)


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each string with up to ``max_edits`` characters deleted."""
    variants = texts.selectExpr("*", "text AS rest", "0 AS cut")
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(rest)))")
        )
        variants = variants.withColumn(
            "rest", expr("left(rest, cut) || substr(rest, cut + 2)")
        )
    return variants.select(*texts.columns, xxhash64("block", "rest").alias("signature"))


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    left, right = (
        signatures.withColumnsRenamed(
            {"text": f"text_{side}", "copies": f"copies_{side}"}
        )
        for side, signatures in (("a", left), ("b", right))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could cause a broadcast.
    return left.join(right.hint("merge"), ["signature", "block"]).drop("signature")
