"""Weekly demand forecasting by product category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, expr, floor, lit, posexplode

from starmart.functions.numbers import sum_or_zero
from starmart.plans.mart import Mart
from starmart.runtime.scratch import materialize
from starmart.sources.warehouse import Warehouse, WarehouseOrLocation

WEEKS_PER_YEAR = 365.2425 / 7
RECENT_WEEKS = 52
HALF_LIFE_YEARS = 5
HARMONICS = 8
RIDGE = 1.0


def seasonal_forecast(units: Mapping[int, int], weeks: int) -> list[float]:
    """Forecast from week 0, given history keyed by negative week offset. Missing weeks count as 0.

    The model is a linear trend plus yearly harmonics, fitted to all weeks by weighted ridge
    regression. Weights decay with a half-life of ``HALF_LIFE_YEARS``. Weeks are also heavily
    downweighted until cumulative sales reach a typical week's level, so the gap after an early
    outlier is not mistaken for years of zero demand. Shorter histories are regularized more
    strongly towards the mean.
    """
    past_weeks = np.arange(min(units, default=-1), 0)
    observed = np.array([units.get(week, 0) for week in past_weeks], dtype=float)
    if not observed.any():
        return [0.0] * weeks
    ramp_up = np.minimum(np.cumsum(observed) / _typical_weekly_level(observed), 1) ** 2
    weights = ramp_up * 0.5 ** (-past_weeks / WEEKS_PER_YEAR / HALF_LIFE_YEARS)

    def build_design_matrix(week: np.ndarray) -> np.ndarray:
        years = week / WEEKS_PER_YEAR
        angles = 2 * np.pi * np.outer(years, np.arange(1, HARMONICS + 1))
        return np.column_stack(
            [np.ones_like(years), years, np.sin(angles), np.cos(angles)]
        )

    design = build_design_matrix(past_weeks)
    ridge = RIDGE * (1 + (RECENT_WEEKS / weights.sum()) ** 4)
    penalty = np.diag([0.0] + [ridge] * (design.shape[1] - 1))
    coeffs = np.linalg.solve(
        design.T * weights @ design + penalty, design.T @ (weights * observed)
    )
    return np.maximum(build_design_matrix(np.arange(weeks)) @ coeffs, 0).tolist()


def _typical_weekly_level(observed: np.ndarray) -> float:
    """Return the median of the top ``RECENT_WEEKS`` sales weeks, which is robust to outliers."""
    return float(np.median(np.sort(observed[observed > 0])[-RECENT_WEEKS:]))


def demand_forecast(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseOrLocation = None,
    cutoff: date = date(2024, 7, 1),
    weeks: int = 26,
) -> DataFrame:
    """Return forecast and actual units per category and week, starting at the cutoff.

    Per-category series are noisy, so seasonality and trend are fitted to total demand, which is
    then allocated by each category's share of the last year. ``audit.forecast_quality`` compares
    the error against a baseline of last year's weekly mean.
    """
    lines = Mart(spark, source).lines("category", "order_date", "quantity")
    week = floor(datediff("order_date", lit(cutoff)) / 7).cast("int")
    weekly = materialize(
        lines.filter("category IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("category", week.alias("week"))
        .agg(sum_or_zero("quantity").alias("units"))
    )
    history = weekly.filter("week < 0")
    weekly_totals = dict(history.groupBy("week").agg(sum_or_zero("units")).collect())
    recent_total = sum(weekly_totals.get(-lag, 0) for lag in range(1, RECENT_WEEKS + 1))
    forecast_totals = seasonal_forecast(weekly_totals, weeks)

    forecasts = (
        history.groupBy("category")
        .agg(expr(f"sum(if(week >= -{RECENT_WEEKS}, units, 0)) AS recent"))
        .select("*", posexplode(lit(forecast_totals)).alias("week", "overall"))
        .join(weekly, ["category", "week"], "left")
        .select(
            "category",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            expr("coalesce(units, 0) AS actual_units"),
            expr(f"overall * recent / {max(recent_total, 1)} AS forecast_units"),
            expr(f"recent / {RECENT_WEEKS} AS baseline_units"),
        )
    )
    errors = forecasts.selectExpr(
        "sum(actual_units) AS actual_units",
        "sum(abs(forecast_units - actual_units)) AS absolute_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_absolute_error",
    )
    Warehouse.at(spark, warehouse).report("forecast_quality", errors)
    return forecasts.drop("baseline_units")
