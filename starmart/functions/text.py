"""String column functions for trimming, substring extraction and code mapping."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    nullif,
    replace,
    substr,
    substring,
    translate,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column, quoted, switch

# Unicode whitespace plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def trim(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's built-in ``trim`` strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return nullif(text, lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace and return null if the result is empty."""
    trimmed = empty_to_null(trim(text))
    if not isinstance(text, str):
        return trimmed
    # Fast path: most values start and end in visible ASCII, and checking is 5x cheaper than trim.
    name = quoted(text)
    last_byte = f"substr(binary({name}), -1)"
    is_trimmed = f"{name} >= '!' AND {name} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return when(expr(is_trimmed), col(text)).otherwise(trimmed)


def suffix(text: ColumnOrName, length: int) -> Column:
    """Return the last ``length`` characters, or the whole string if it is shorter."""
    return substring(text, -length, length)


def prefix_code(text: ColumnOrName, length: int) -> Column:
    """Return the first ``length`` characters, replacing dashes with underscores."""
    return replace(substring(text, 1, length), lit("-"), lit("_"))


def drop_prefix(text: ColumnOrName, length: int) -> Column:
    """Remove the first ``length`` characters. Shorter strings become empty."""
    return substr(text, lit(length + 1))


def map_codes(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map codes to labels by exact, case-sensitive match. Other values and nulls pass through."""
    return switch(code, labels, default=as_column(code))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
