"""Split CSV records into fields and strictly cast them to their declared types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from starmart.functions.columns import ColumnOrName, as_column

MAX_TEXT_LENGTH = 50

# Possessive quantifiers avoid backtracking and stack growth on long fields.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',("{QUOTED_TEXT}"?+[^,]*+|[^,]*+)'
_QUOTED_FIELD_PARTS = rf'(?s)\A"({QUOTED_TEXT})"?+(.*)'


class FieldFormat(NamedTuple):
    """A field's validation regex, fast-path regex (unquoted, always castable) and error code."""

    required: str
    surely_fits: str
    problem: str


def field_format(data_type: DataType) -> FieldFormat:
    """Return a type's CSV format. Spark's casts alone would also accept ``1e3`` or ``2013``."""
    match data_type:
        case StringType():
            return FieldFormat("(?s).*", rf'[^,"]{{1,{MAX_TEXT_LENGTH}}}', "too_long")
        case IntegerType():
            return FieldFormat(r"[+-]?\d++", r"-?\d{1,9}", "bad_integer")
        case LongType():
            return FieldFormat(r"[+-]?\d++", r"-?\d{1,18}", "bad_integer")
        case DecimalType(precision=precision, scale=scale):
            fast_path_regex = rf"-?\d{{1,{precision - scale}}}(?:\.\d{{0,{scale}}})?"
            return FieldFormat(
                r"[+-]?(?:\d++\.?\d*+|\.\d++)", fast_path_regex, "bad_decimal"
            )
        case DateType():
            fast_path_regex = r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
            return FieldFormat(r"(?!0000)\d{4}-\d\d-\d\d", fast_path_regex, "bad_date")
    raise TypeError(f"no CSV format is defined for {data_type.simpleString()}")


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields.

    A field that starts with a double quote is quoted up to its closing quote, or to the end of
    the record; inside it, a doubled quote is an escaped quote. Other quotes and backslashes are
    literal. An empty record has no fields. ``from_csv`` is unsuitable as it hides the field count.
    """
    record = as_column(record)
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_FIELD))
    return (
        when(record == "", array().cast("array<string>"))
        .when(record.contains('"'), transform(raw_fields, _unquote))
        .otherwise(split(record, ","))
    )


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PARTS, group) for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def is_plain_record(record: ColumnOrName, schema: StructType) -> Column:
    """Check a whole record against ``schema`` with one fast-path regex, without splitting it.

    False only means that the fields need to be validated individually.
    """
    pattern = ",".join(
        f"(?:{field_format(field.dataType).surely_fits})?+" for field in schema
    )
    return rlike(record, lit(rf"\A(?!\z){pattern}\z"))


def try_cast_text(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed, out of range or too long.

    Numbers and yyyy-mm-dd dates may have spaces around them. Decimals round half away from zero.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return when(length(text) <= MAX_TEXT_LENGTH, text)
    is_well_formed = rlike(text, lit(rf"\A *+{field_format(data_type).required} *+\z"))
    return when(is_well_formed, text.try_cast(data_type.simpleString()))


def parse_date(text: ColumnOrName) -> Column:
    """Parse text as a yyyy-mm-dd date, returning null if it is invalid."""
    return try_cast_text(text, DateType())
