"""Validity intervals and daily running totals over active intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    make_date,
    sequence,
    transform,
    when,
)

from starmart.functions.dates import shift_days
from starmart.operators.frames import salt, union_all

SALT_BUCKETS = 256


def close_intervals(
    df: DataFrame, key: str, start_col: str, tiebreakers: Sequence[str], end_col: str
) -> DataFrame:
    """Set ``end_col`` to the day before the next version of the same key starts.

    Versions are ordered by ``start_col``, then ``tiebreakers``, ascending with nulls last. The last
    version and any row with a null key stay open-ended.

    Salting avoids sending all of a key's rows to one task. A row superseded on the same day gets
    its end date from its own start date, so only each day's last row needs the per-key window,
    which is bounded by the number of dates. That row is found in two stages: within each salt
    bucket, then across the buckets' last rows. Superseded rows keep their salt and stay distributed.
    """
    order = [asc_nulls_last(name) for name in (start_col, *tiebreakers)]

    def salted_window(*columns: str) -> WindowSpec:
        return Window.partitionBy(
            key, *columns, expr("if(_last, NULL, _salt)")
        ).orderBy(*order)

    df = df.withColumns({"_salt": salt(df, SALT_BUCKETS), "_last": isnotnull(key)})
    for window in (salted_window(start_col, "_salt"), salted_window(start_col)):
        df = df.withColumn("_last", col("_last") & isnull(lead("_last").over(window)))
    next_date = lead(start_col).over(salted_window())
    next_start = when(col("_last"), next_date).when(isnotnull(key), col(start_col))
    return df.withColumn(end_col, shift_days(next_start, -1)).drop("_salt", "_last")


def daily_levels(
    deltas: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute running totals from dated deltas, returning one row per calendar day.

    Every column other than ``date_col`` is a signed delta. An interval needs two deltas regardless
    of its length. Deltas before ``start_date`` are included; those with a null date are ignored.
    """
    measures = [name for name in deltas.columns if name != date_col]
    sums = [F.sum(name).alias(name) for name in measures]
    calendar = deltas.sparkSession.range(
        0, (end_date - start_date).days + 1, 1, 1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias(date_col))
    daily_deltas = (
        deltas.filter(col(date_col) <= end_date)
        .groupBy(greatest(date_col, lit(start_date)).alias(date_col))
        .agg(*sums)
    )
    # Carry each delta forward to 1 January of every later year so the window can partition by year.
    posting_dates = transform(
        sequence(F.year(date_col), lit(end_date.year)),
        lambda year: greatest(date_col, make_date(year, lit(1), lit(1))),
    )
    expanded_df = union_all(
        [daily_deltas.withColumn(date_col, explode(posting_dates)), calendar]
    )
    ytd_window = Window.partitionBy(F.year(date_col)).orderBy(date_col)
    running_totals = [
        coalesce(F.sum(m).over(ytd_window), lit(0)).alias(m) for m in measures
    ]
    return expanded_df.groupBy(date_col).agg(*sums).select(date_col, *running_totals)
