"""Test that models beat naive baselines on holdout data, avoid leakage and handle small datasets."""

from datetime import date, timedelta

import numpy as np
import pytest

from starmart import schemas
from starmart.definitions import build_definition_sql
from starmart.models import (
    forecast,
    late_shipment,
    product_lines,
    repeat_purchase,
    segments,
)
from starmart.operators.joins import prepare_lookup
from tests.support import to_multiset, run_sql_definition, run_sql, write_source

CUTOFF = date(2024, 7, 1)
STAR_LINES_SQL = f"({build_definition_sql('star_lines')})"


def assert_prediction_quality(predictions, metrics, min_auc, max_calibration_error):
    labels, probabilities = np.array([row[1:] for row in predictions], dtype=float).T
    pairwise_signs = np.sign(
        probabilities[labels == 1][:, None] - probabilities[labels == 0]
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_calibration_error
    assert metrics.roc_auc == pytest.approx(auc, abs=0.005)


def test_segment_clusters_are_compact_and_model_is_saved(
    spark, medium_source, warehouse
):
    rows = segments.customer_segments(spark, medium_source, warehouse).collect()
    scores = run_sql_definition(medium_source, "customer_rfm_scores")
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        row[:4] for row in scores
    )

    log_rfm = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert warehouse.read(segments.SEGMENT_MODEL).count() == 15


def test_repeat_purchase_model_meets_quality_thresholds(
    spark, medium_source, warehouse
):
    predictions = repeat_purchase.repeat_purchase_model(
        spark, medium_source, warehouse
    ).collect()
    expected_labels, _ = run_sql(
        medium_source,
        f"""SELECT customer_id, bool_or(order_date BETWEEN '{CUTOFF}' AND '2024-12-31')
            FROM ({build_definition_sql("purchases")}) GROUP BY 1 HAVING min(order_date) < '{CUTOFF}'""",
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected_labels)
    assert_prediction_quality(
        predictions, warehouse.findings("repeat_purchase_quality").first(), 0.8, 0.08
    )


def test_late_shipment_model_meets_quality_thresholds(spark, medium_source, warehouse):
    predictions = late_shipment.late_shipment_model(
        spark, medium_source, warehouse
    ).collect()
    expected_labels, _ = run_sql(
        medium_source,
        f"""SELECT order_number, bool_or(shipping_date > due_date) FROM {STAR_LINES_SQL}
            WHERE COLUMNS('order_number|order_date|shipping_date|due_date') IS NOT NULL
            GROUP BY 1 HAVING min(order_date) >= '2024-01-01'""",
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected_labels)
    assert_prediction_quality(
        predictions, warehouse.findings("late_shipment_quality").first(), 0.7, 0.03
    )


def test_forecast_beats_prior_year_mean_baseline(spark, medium_source, warehouse):
    daily_units, _ = run_sql(
        medium_source,
        f"""SELECT category, order_date, coalesce(sum(quantity), 0) FROM {STAR_LINES_SQL}
            WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )

    def sum_units(category, start_date, num_days):
        return sum(
            n
            for c, d, n in daily_units
            if c == category and 0 <= (d - start_date).days < num_days
        )

    rows = forecast.demand_forecast(spark, medium_source, warehouse).collect()
    baseline = {
        c: sum_units(c, CUTOFF - timedelta(364), 364) / 52
        for c in {c for c, _, _ in daily_units}
    }
    week_starts = [CUTOFF + timedelta(weeks=week) for week in range(26)]
    actuals = [
        (c, week_start, sum_units(c, week_start, 7))
        for c in baseline
        for week_start in week_starts
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(actuals)
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(abs(baseline[row.category] - row.actual_units) for row in rows)
    assert error < baseline_error
    metrics = warehouse.findings("forecast_quality").first()
    assert metrics[1:] == pytest.approx((error, baseline_error))


def test_forecast_beats_baseline_by_15_percent_on_large_dataset(
    spark, large_source, warehouse
):
    forecast.demand_forecast(spark, large_source, warehouse)
    units, error, baseline_error = warehouse.findings("forecast_quality").first()
    assert units >= 50_000 and error <= 0.85 * baseline_error


@pytest.mark.parametrize("strays", [[], [-260], [-520], [-50_000, -700, -300]])
def test_forecast_is_robust_to_early_date_outliers(strays):
    def compute_demand(week):
        return (
            3000 + 4 * week + 600 * np.sin(2 * np.pi * week / forecast.WEEKS_PER_YEAR)
        )

    weekly_units = {
        week: round(compute_demand(week)) for week in range(-180, 0)
    } | dict.fromkeys(strays, 1)
    assert forecast.seasonal_forecast(weekly_units, 26) == pytest.approx(
        compute_demand(np.arange(26)), rel=0.01
    )


def test_forecast_transitions_smoothly_from_mean_to_seasonal_as_history_grows():
    def forecast_from_history(num_weeks):
        weekly_units = {
            w: 100 + 50 * np.sin(2 * np.pi * w / 52) for w in range(-num_weeks, 0)
        }
        return np.array(forecast.seasonal_forecast(weekly_units, 26))

    assert (
        np.ptp(forecast_from_history(5)) < 1 and np.ptp(forecast_from_history(104)) > 40
    )
    assert all(
        np.abs(forecast_from_history(n + 1) - forecast_from_history(n)).mean() < 4
        for n in range(1, 104)
    )


def test_risk_encoding_handles_high_cardinality_features(spark):
    other_features = (f"'' AS {name}" for name in list(late_shipment.FEATURES)[1:])
    training_df = spark.range(3000).selectExpr(
        "id % 2 = 0 late", "string(id) country", *other_features
    )
    risks = late_shipment.category_risks(training_df.selectExpr("*", "30 AS weight"))
    encoded_df = late_shipment.with_risks(training_df, risks)
    assert encoded_df.filter("country != 0 AND late = (country > 0)").count() == 3000


def test_imputation_uses_predictive_tokens_in_any_position_and_ignores_future_labels(
    spark, tmp_path
):
    def make_product(product_id, token, line_code, year):
        return (
            product_id,
            f"SH-TN-{product_id}",
            f"Acme {token} {product_id}",
            5,
            line_code,
            date(year, 1, 1),
            None,
        )

    training_rows = [
        make_product(n, *[("Summit", "M"), ("Tarmac", "R")][n % 2], 2020)
        for n in range(10)
    ]
    mislabelled_rows = [make_product(n, "SUMMIT", "R", 2022) for n in range(10, 40)]
    source = write_source(tmp_path, crm_prd_info=training_rows + mislabelled_rows)
    predictions_df = product_lines.product_line_imputation(spark, source)
    assert to_multiset(predictions_df.drop("product_number")) == to_multiset(
        [("Road", "Mountain")] * 30
    )


def test_product_lines_are_predicted_from_names(spark, medium_source, warehouse):
    rows = product_lines.product_line_imputation(
        spark, medium_source, warehouse
    ).collect()
    assert {row.predicted_line for row in rows} <= set(product_lines.LINES)
    accuracy = np.mean(
        [row.known_line == row.predicted_line for row in rows if row.known_line]
    )
    assert accuracy >= 0.75
    assert warehouse.findings("product_line_quality").first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    "model, outcome",
    [
        (forecast.demand_forecast, "actual_units"),
        (late_shipment.late_shipment_model, "late"),
    ],
)
def test_outcomes_after_cutoff_do_not_leak_into_predictions(
    spark, small_source, tmp_path, model, outcome
):
    tables = {
        t.name: run_sql(small_source, f"FROM {t.name}")[0] for t in schemas.RAW_TABLES
    }
    lines = [
        line
        for line in run_sql_definition(small_source, "clean_sales_corrected")
        if line[3]
    ]
    results = []
    for ship_date, units in ((20240701, 1), (20300101, 99)):
        tables["crm_sales_details"] = [
            (
                (f"{r[0]}+", *r[1:4], ship_date, *r[5:7], units, None)
                if r[3] >= 20240701
                else r
            )
            for r in lines
        ]
        results.append(model(spark, write_source(tmp_path / str(units), **tables)))
    assert to_multiset(results[0]) != to_multiset(results[1])
    assert to_multiset(results[0].drop(outcome)) == to_multiset(
        results[1].drop(outcome)
    )
