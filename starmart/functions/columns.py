"""Small helpers for naming and ordering columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nulls_last_key(*names: str) -> Column:
    """Build a composite sort key from the named columns, ascending with nulls last.

    It lets ``min_by`` and ``max_by`` pick a row by several columns without sorting its group.
    """
    return expr(f"struct({', '.join(f'{c} IS NULL, {c}' for c in map(quoted, names))})")


def switch(
    key: ColumnOrName, cases: Mapping[str, object], default: Column | None = None
) -> Column:
    """Return the case matching ``key``, or ``default``. Only the matching branch is evaluated."""
    key = as_column(key)
    (first_key, value), *remaining_cases = cases.items()
    case_expr = when(key == first_key, value)
    for case_key, value in remaining_cases:
        case_expr = case_expr.when(key == case_key, value)
    return case_expr if default is None else case_expr.otherwise(default)


def fill_default(col: ColumnOrName, default: object) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(col, lit(default))
