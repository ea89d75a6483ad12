"""Impute missing product lines."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from starmart.functions.columns import nulls_last_key
from starmart.functions.numbers import sum_or_zero
from starmart.functions.text import ascii_lower
from starmart.operators.joins import join_on
from starmart.plans.cleaning import cleaned_layer
from starmart.plans.rules import PRODUCT_LINES
from starmart.runtime.scratch import materialize
from starmart.sources.layers import raw_layer
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

LINES = tuple(PRODUCT_LINES.values())

# Probability that an informative hint determines the product line; otherwise the prior applies.
INFORMATIVE_HINT_STRENGTH = 0.9

# Cap on log odds to prevent overflow. A hint is effectively certain at this value.
_MAX_LOG_ODDS = 500.0


def first_versions(products: DataFrame) -> DataFrame:
    """Return the earliest version of each cleaned product, with its ``known_line`` if any.

    ``hints`` holds the features: the tokens of the product name, plus the subcategory.
    """
    sort_key = nulls_last_key(
        "prd_start_dt", "prd_id", "prd_line", "prd_nm", "prd_subcategory"
    )
    version = struct("prd_start_dt", "prd_line", "prd_nm", "prd_subcategory")
    earliest_versions = (
        products.filter("prd_key IS NOT NULL")
        .groupBy(col("prd_key").alias("product_number"))
        .agg(min_by(version, sort_key).alias("first"))
    )
    name = ascii_lower(coalesce("first.prd_nm", lit("")))
    tokens = regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0)
    subcategory = concat(lit("in "), "first.prd_subcategory")
    return earliest_versions.select(
        "product_number",
        "first.prd_start_dt",
        array_compact(array_union(tokens, array(subcategory))).alias("hints"),
        when(col("first.prd_line").isin(*LINES), col("first.prd_line")).alias(
            "known_line"
        ),
    )


def predict_lines(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's number, known line and most likely line (``predicted_line``).

    Each hint is modelled as either uninformative or indicative of one line, with the probability
    of each case estimated from the training data. Uninformative tokens contribute almost nothing
    to the score, so they cannot outweigh an informative token, regardless of its position.
    """
    counts = [expr(f"count_if(known_line = '{line}') AS {line}") for line in LINES]
    class_counts = train_df.agg(*counts).first()
    priors = {
        line: (n + 1) / (sum(class_counts) + len(LINES))
        for line, n in zip(LINES, class_counts)
    }

    def lift(line: str, hinted_line: str) -> float:
        """Return the lift of ``line`` over its prior, given a hint indicating ``hinted_line``."""
        return (
            1
            - INFORMATIVE_HINT_STRENGTH
            + INFORMATIVE_HINT_STRENGTH * (line == hinted_line) / priors[line]
        )

    def compute_posterior_odds(hinted_line: str) -> Column:
        log_likelihood_ratio = sum(
            col(line) * math.log(lift(line, hinted_line)) for line in LINES
        )
        return (
            priors[hinted_line] * exp(least(log_likelihood_ratio, lit(_MAX_LOG_ODDS)))
        ).alias(hinted_line)

    def compute_log_lift(line: str) -> Column:
        weighted_lift = 1 + sum(
            col(hinted_line) * lift(line, hinted_line) for hinted_line in LINES
        )
        return log(weighted_lift / (1 + sum(map(col, LINES)))).alias(line)

    hint_counts = (
        train_df.withColumn("hint", explode("hints")).groupBy("hint").agg(*counts)
    )
    hint_scores = join_on(
        products.withColumn("hint", explode_outer("hints")),
        hint_counts.select("hint", *map(compute_posterior_odds, LINES)).select(
            "hint", *map(compute_log_lift, LINES)
        ),
        "hint",
        "hint",
    )
    scores = (
        struct(
            (sum_or_zero(line) + math.log(p)).alias("score"), lit(line).alias("line")
        )
        for line, p in priors.items()
    )
    predicted_line = greatest(*scores)["line"].alias("predicted_line")
    return hint_scores.groupBy("product_number", "known_line").agg(predicted_line)


def product_line_imputation(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    cutoff: date = date(2021, 1, 1),
) -> DataFrame:
    """Train on labelled products listed before the cutoff and predict the line of all others.

    Accuracy on held-out products with a known line is written to ``audit.product_line_quality``.
    """
    products = materialize(
        first_versions(cleaned_layer(raw_layer(spark, source)).products)
    )
    is_train = isnotnull("known_line") & (col("prd_start_dt") < cutoff).eqNullSafe(True)
    predictions = predict_lines(products.filter(is_train), products.filter(~is_train))
    accuracy = predictions.selectExpr(
        "count(known_line) AS cases",
        "avg(int(known_line = predicted_line)) AS accuracy",
    )
    Warehouse.at(spark, warehouse).report("product_line_quality", accuracy)
    return predictions
