"""Helpers for dates and the yyyymmdd integer date codes used in the sales extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, day, expr, floor, month, trunc, when, year

from starmart.functions.columns import ColumnOrName, as_column, quoted

_MONTH_LENGTHS = (0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def is_date_code(name: str) -> Column:
    """Return whether the named column holds a valid eight-digit yyyymmdd date; never null.

    Uses plain arithmetic, which is several times faster than formatting and parsing strings. The
    second half accepts 29 February in leap years: divisible by 4, and not by 100 unless by 400.
    """
    code = quoted(name)
    return expr(f"""({code} >= 10000101 AND {code} <= 99991231 AND (
                pmod({code} - 1, 100) < get(array{_MONTH_LENGTHS}, int({code} % 10000 DIV 100))
                OR {code} % 40000 = 229 AND ({code} % 1000000 != 229 OR {code} % 4000000 = 229)
            )) IS TRUE""")


def code_to_date(name: str) -> Column:
    """Convert the named column's date code to a date, or null if the code is invalid."""
    code = quoted(name)
    parsed = expr(
        f"make_date(int({code} DIV 10000), int({code} DIV 100 % 100), int({code} % 100))"
    )
    return when(is_date_code(name), parsed)


def date_to_code(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return year(date_col) * 10000 + month(date_col) * 100 + day(date_col)


def null_after(date_col: ColumnOrName, max_date: date) -> Column:
    """Replace dates later than ``max_date`` with null."""
    date_col = as_column(date_col)
    return when(date_col <= max_date, date_col)


def shift_days(date_col: ColumnOrName, days: int) -> Column:
    """Shift a date forward by ``days``, or backward if negative."""
    return date_add(date_col, days)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return months since year 0, so that subtracting two gives a difference in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def age_in_years(birthdate: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age on ``as_of``; null before birth. In non-leap years, 29 Feb counts as 1 March."""
    difference = date_to_code(as_of) - date_to_code(birthdate)
    return when(difference >= 0, floor(difference / 10000).cast("int"))


def month_of_code(name: str) -> Column:
    """Return the yyyymm part of the named column's date code, or 0 if the code is invalid."""
    return when(is_date_code(name), expr(f"int({name} DIV 100)")).otherwise(0)
