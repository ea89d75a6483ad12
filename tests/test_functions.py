"""Test column functions against plain Python reference results."""

import csv
import io
import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions import dates, fields, numbers, text
from tests.support import create_df

MONEY = DecimalType(10, 2)


def evaluate_column(spark, values, data_type, column):
    df = create_df(spark, enumerate(values), f"i int, v {data_type}").select(
        "i", column
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row[0])]


def test_trimming_matches_python_strip(spark):
    values = [f"{chr(c)}a b" for c in range(0x3100)] + [
        f"a{chr(c)}" for c in range(0x3100)
    ]
    values += ["", text.WHITESPACE, "😀"]
    assert evaluate_column(spark, values, "string", text.trim("v")) == [
        v.strip() for v in values
    ]
    for column in ("v", col("v")):
        actual = evaluate_column(spark, values, "string", text.blank_to_null(column))
        assert actual == [v.strip() or None for v in values]


def test_key_substrings_handle_multibyte_characters_and_short_keys(spark):
    values = ["CO-RF-FR-1", "é😀", "", None]
    assert evaluate_column(spark, values, "string", text.suffix("v", 5)) == [
        "-FR-1",
        "é😀",
        "",
        None,
    ]
    assert evaluate_column(spark, values, "string", text.prefix_code("v", 5)) == [
        "CO_RF",
        "é😀",
        "",
        None,
    ]
    assert evaluate_column(spark, values, "string", text.drop_prefix("v", 6)) == [
        "FR-1",
        "",
        "",
        None,
    ]


def test_map_codes_requires_exact_case_sensitive_match(spark):
    mapped = evaluate_column(
        spark, ["M", "m", " M", "MM", None], "string", text.map_codes("v", {"M": "x"})
    )
    assert mapped == ["x", "m", " M", "MM", None]


def test_date_code_parsing_matches_python_dates(spark):
    def parse_date_code(code):
        try:
            return (
                date(code // 10000, code // 100 % 100, code % 100)
                if code >= 10**7
                else None
            )
        except ValueError:
            return None

    years = [999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    codes = [
        year * 10000 + month_day for year in years for month_day in (*range(1400), 9999)
    ]
    codes += [0, 5489, -20130816, -(2**31), 2**31 - 1]
    assert evaluate_column(spark, codes, "int", dates.code_to_date("v")) == [
        parse_date_code(code) for code in codes
    ]
    assert evaluate_column(spark, [None], "int", dates.is_date_code("v")) == [False]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2001, 2, 28),
        date(2001, 3, 1),
    ]
    age = dates.age_in_years(lit(date(2000, 2, 29)), "v")
    assert evaluate_column(spark, as_of_dates, "date", age) == [None, 0, 0, 1]


def test_unit_price_rounds_half_up_and_is_null_for_zero_or_null_quantity(spark):
    price = numbers.unit_price(lit(Decimal("2.01")), "v")
    expected = [Decimal("2.01"), Decimal("1.01"), None, None]
    assert evaluate_column(spark, [1, 2, 0, None], "int", price) == expected


def test_nan_becomes_null(spark):
    values = [1.5, float("nan"), None]
    assert evaluate_column(spark, values, "double", numbers.nan_to_null("v")) == [
        1.5,
        None,
        None,
    ]


def test_split_record_matches_python_csv(spark):
    records = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    expected = [next(csv.reader(io.StringIO(record)), []) for record in records]
    assert (
        evaluate_column(spark, records, "string", fields.split_record("v")) == expected
    )


def test_split_record_handles_very_long_quoted_field(spark):
    field = 'a",\n' * 50_000
    record = '"' + field.replace('"', '""') + '",b'
    assert evaluate_column(spark, [record], "string", fields.split_record("v")) == [
        [field, "b"]
    ]


@pytest.mark.parametrize(
    "kind, accepted, refused",
    [
        (StringType(), {"😀" * 50: "😀" * 50, " ": " "}, ["x" * 51]),
        (
            IntegerType(),
            {" +07 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "\t1", "٣"],
        ),
        (
            LongType(),
            {"0" * 30 + "5": 5},
            ["9223372036854775808", "1e3", " ", "-", "1\n"],
        ),
        (
            MONEY,
            {
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.5"),
                "0" * 60 + "1." + "4" * 60: Decimal("1.44"),
                "0." + "0" * 60 + "9": Decimal(0),
                "99999999.99": Decimal("99999999.99"),
            },
            ["99999999.995", "123456789", "1e2", ".", "1.2.3", "NaN"],
        ),
        (
            DateType(),
            {" 2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "2013",
                "2024-1-1",
                "0000-01-01",
                "2024-01-01T00",
                "2024-13-01",
            ],
        ),
    ],
)
def test_conversion_is_strict(spark, kind, accepted, refused):
    converted = evaluate_column(
        spark, [*accepted, *refused], "string", fields.try_cast_text("v", kind)
    )
    assert converted == [*accepted.values(), *[None] * len(refused)]
    uses_fast_path = fields.is_plain_record(
        "v", StructType([StructField("only", kind)])
    )
    assert not any(evaluate_column(spark, [*refused, ""], "string", uses_fast_path))
