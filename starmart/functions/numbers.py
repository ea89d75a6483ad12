"""Helpers for cleaning and aggregating numeric measures."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    nanvl,
    regexp_replace,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName, as_column

MONEY_TOTAL = "decimal(20,2)"


def clamp_min(col: ColumnOrName, min_value: int = 0) -> Column:
    """Clamp values to at least ``min_value``. Nulls also become ``min_value``."""
    return greatest(col, lit(min_value))


def abs_as_long(col: ColumnOrName) -> Column:
    """Return the absolute value of a 32-bit integer as a long, so the minimum cannot overflow."""
    return F.abs(as_column(col).cast("bigint"))


def unit_price(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return amount per unit, rounded half up to cents; null if either is null or quantity is 0."""
    amount = as_column(amount)
    quantity = as_column(quantity)
    # Most lines have a quantity of 1, and decimal division is by far the costliest per-row step.
    return when(quantity == 1, amount).otherwise(
        F.round(try_divide(amount, quantity), 2)
    )


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace floating-point NaN with null."""
    return nanvl(col, lit(None))


def normalize_integer_text(text: ColumnOrName) -> Column:
    """Normalize integers that were serialized as floats: ``'12.0'`` becomes ``'12'``.

    The value is never cast to a float, so ids beyond 53 bits stay exact.
    """
    return regexp_replace(text, r"\.0+\z", "")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is null or zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts with ``sum_or_zero`` and cast to the type used by all reports."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def sum_preceding(col: ColumnOrName, window: WindowSpec) -> Column:
    """Sum the preceding rows of an ordered window, returning 0 for the first row."""
    return zeroifnull(
        F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
