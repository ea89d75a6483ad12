"""Synthetic raw tables with frequent data quality issues: ties, duplicates, nulls and extremes."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

from starmart import schemas
from tests.support import write_source

DAYS = [
    date(2020, 2, 29),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 6, 1),
    date(2024, 1, 1),
]
BIRTH_DATES = [
    date(1, 1, 1),
    date(1988, 2, 29),
    date(2023, 3, 1),
    date(2025, 1, 1),
    date(9999, 12, 31),
]
VALID_DATE_CODES = [
    20201231,
    20220228,
    20221231,
    20230101,
    20230228,
    20230301,
    20240229,
    20240815,
]
INVALID_DATE_CODES = [
    None,
    0,
    5489,
    20230229,
    21000229,
    -20230101,
    31122023,
    20230100,
    2**31 - 1,
]
CUSTOMER_IDS = [*range(2**32, 2**32 + 30), -7, 2**62]
CUSTOMER_CODES = [f"C{number:04d}" for number in range(24)] + ["X1"]
NAMES = ["Ada", "ada", "Adá", "Adam", 'A "B", C', "Li\nNa", "王", "😀mi", "x" * 50]
PRODUCTS = ["P-1", "P-2", "p-2", "P-3", "Ä-4", "P-5"]
FIELDS = {
    "string": (
        ["a", " b ", '"c,""d"""', '"e\nf"', 'g"h', "", " ", "NaN", "é" * 50],
        ["x" * 51],
    ),
    "int": (
        ["1", " -2 ", '"3"', "+04", "", "2147483647"],
        ["1.0", "1e3", "2147483648", " "],
    ),
    "bigint": (
        ["4100000000", "-1", "", "9223372036854775807"],
        ["7.00", "<NA>", "9" * 19, "\t1"],
    ),
    "date": (
        ["2024-02-29", " 0001-01-01", "2023-01-31", ""],
        ["2023-02-29", "2013", "NaT"],
    ),
    "decimal(10,2)": (
        ["1.005", "-.5", "7.", "99999999.994", ""],
        ["99999999.995", "1,5", "."],
    ),
}


def write(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def add_noise(text):
        return maybe_null(
            choice([text] * 8 + [f" {text}"[:50], f"{text[:48]} \t", "", " "])
        )

    def make_amount():
        return maybe_null(
            Decimal(choice([0, 1, 201, 1000, 1000, 1250, -1000, 123456])) / 100
        )

    def make_date_code():
        return choice(INVALID_DATE_CODES if rng.random() < 0.3 else VALID_DATE_CODES)

    def make_rows_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_customer():
        customer_number = choice(["", "KD-"]) + choice(CUSTOMER_CODES)
        text_fields = (
            customer_number,
            choice(NAMES),
            choice(["Moss", "Ross"]),
            choice("MSmD"),
            choice("MFFx"),
        )
        return (
            maybe_null(choice(CUSTOMER_IDS)),
            *map(add_noise, text_fields),
            maybe_null(choice(DAYS)),
        )

    def make_product():
        key = choice(
            [f"{choice(['SH-TN', 'KT-FL', 'ZZ-ZZ'])}-{choice(PRODUCTS)}"] * 9 + ["SH"]
        )
        name = add_noise(choice(["Tent a", "Pot b"]))
        cost = choice([-1, 5, 9])
        line = add_noise(choice("RSMTx"))
        return (
            maybe_null(choice([1, 2, 3])),
            add_noise(key),
            name,
            maybe_null(cost),
            line,
            *map(maybe_null, make_date_pair()),
        )

    def make_date_pair():
        return choice(DAYS), choice(DAYS)

    def make_sale():
        keys = add_noise(f"SO{rng.randrange(90)}"), add_noise(
            choice([*PRODUCTS[:-1], "P-1", "NO-9"])
        )
        customer_id = maybe_null(choice([*CUSTOMER_IDS, 99]))
        quantity = maybe_null(choice([1, 1, 2, 3, 0, -2]))
        return (
            *keys,
            customer_id,
            make_date_code(),
            make_date_code(),
            make_date_code(),
            make_amount(),
            quantity,
            make_amount(),
        )

    def make_erp_id():
        return add_noise(choice(["", "ERP"]) + choice(CUSTOMER_CODES))

    files, lines = _generate_delivery(rng)
    return write_source(
        output_dir,
        crm_cust_info=make_rows_with_duplicates(110, make_customer),
        crm_prd_info=make_rows_with_duplicates(32, make_product),
        crm_sales_details=make_rows_with_duplicates(420, make_sale),
        erp_cust_az12=make_rows_with_duplicates(
            40,
            lambda: (
                make_erp_id(),
                maybe_null(choice(BIRTH_DATES)),
                add_noise(choice("MFn")),
            ),
        ),
        erp_loc_a101=make_rows_with_duplicates(
            32,
            lambda: (
                make_erp_id(),
                add_noise(choice(["US", "USA", "DE", "de", "Japan"])),
            ),
        ),
        erp_px_cat_g1v2=[
            ("SH_TN", " Shelter", "Tents ", "Yes"),
            (" KT_FL", "Kitchen", None, " "),
            ("KT_FL", "Kitchen", "Flasks", "No"),
            (None, "Unfiled", "Unfiled", None),
        ],
        order_date_fixes=[
            ("SO1", 20240815),
            ("SO2", 20220101),
            ("SO3", 20249999),
            ("X", 20240101),
        ],
        extract_files=files,
        extract_lines=lines,
    )


def _generate_delivery(rng: random.Random) -> tuple[list, list]:
    """Generate valid, reordered, ragged and invalid-value files per table, plus edge-case files."""
    files, lines = [], [(999, 2, "of,no,listed,file")]

    def add_file(
        table,
        header,
        fields,
        invalid_rate=0.0,
        extra_lines=(),
        count=6,
        target_table=None,
    ):
        file_id = len(files) + 1
        files.append(
            (
                file_id,
                target_table or table.name,
                f"{file_id}.csv",
                len(table.columns),
                header,
            )
        )
        value_pools = [FIELDS[field.dataType.simpleString()] for field in fields]
        records = [
            ",".join(
                rng.choice(pool[rng.random() < invalid_rate]) for pool in value_pools
            )
            for _ in range(count)
        ]
        lines.extend(
            (file_id, 2 + 2 * i, text)
            for i, text in enumerate([*records, *extra_lines])
        )

    for table in schemas.RAW_TABLES:
        header, fields = ",".join(table.columns), table.schema.fields
        add_file(table, header, fields, count=20)
        add_file(table, " , ".join(reversed(table.columns)).upper(), fields[::-1])
        add_file(
            table,
            header + ",remark",
            fields,
            extra_lines=["", "1", "," * 12, '"never, closed'],
        )
        add_file(table, header, fields, invalid_rate=0.4, count=20)
    table = schemas.RAW_CUSTOMERS
    add_file(table, None, table.schema.fields)
    add_file(table, "", table.schema.fields)
    add_file(table, ",".join(table.columns), [], count=0)
    add_file(table, ",".join(["cst_id", *table.columns[:-1]]), table.schema.fields)
    add_file(table, "a,b", table.schema.fields, target_table="unheard_of")
    return files, lines
