"""Training and evaluation of binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, lit

from starmart.operators.frames import constant_frame

SCORE_BINS = 10_000


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    The ``weight`` column holds the number of identical examples that each row represents. Returns
    a constant 0.5 if the training set is empty.
    """
    if train_df.isEmpty():
        return lit(0.5)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled = assembler.transform(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        labelled
    )
    terms = (
        col(name) * float(coeff) for name, coeff in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_predictions(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the case count, positive rate, mean probability and ROC AUC.

    AUC is computed from a probability histogram with ``SCORE_BINS`` bins to avoid a global sort.
    """
    bins = sorted(
        predictions.groupBy(floor(col("probability") * SCORE_BINS).alias("bin"))
        .agg(count_if(label_col), count_if(~col(label_col)), F.sum("probability"))
        .collect()
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in bins:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    cases = positives + negatives
    rates = (positives / cases, probability_sum / cases) if cases else (None, None)
    roc_auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return constant_frame(
        predictions.sparkSession,
        [(cases, *rates, roc_auc)],
        "cases bigint, actual_share double, mean_probability double, roc_auc double",
    )
