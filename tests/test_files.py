"""CSV tests that use real files and a real database. All file contents are synthetic."""

import csv
import io
import itertools
import json
import random
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.fields import split_record
from starmart.jobs import extracts
from starmart.jobs.transformation import stage_csv_folder
from starmart.operators.constraints import ConstraintViolation
from starmart.runtime.files import Folder
from starmart.sources.csv_folder import read_csv, write_csv
from starmart.sources.delivery import DELIVERY_BLOCKS
from starmart.sources.layers import raw_layer, read_table
from starmart.sources.lines import split_blocks_into_lines, read_file_lines
from starmart.sources.records import assemble_records
from starmart.sources.tables import ColumnMismatch
from tests.support import to_multiset, create_df, settings

DEMOGRAPHICS = schemas.CLEAN_DEMOGRAPHICS


def write_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(c)
        for n in (1, 2, 3)
        for c in itertools.product('a ,"\\\r\n#\0王', repeat=n)
    ]
    df = create_df(
        spark, [(text, text) for text in (*texts, None)], "first string, last string"
    )
    write_csv(df.repartition(3), str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


def test_export_overwrites_previous_output(spark, awkward_source, warehouse):
    counts = [
        extracts.export_csv(spark, awkward_source, warehouse).count() for _ in range(2)
    ]
    assert counts == [raw_layer(spark, awkward_source).customers.count()] * 2


@pytest.fixture(scope="module")
def noise():
    rng = random.Random(3)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\r\n", "\r", "\u2028"]
    quote_terminator = 'z",z'
    texts = ("".join(rng.choices(tokens, k=1500)) + quote_terminator for _ in range(3))
    well_formed_files = {
        "plain.csv": 'a,"b"\r\n\n' * 300,
        "empty.csv": "",
        "marked.csv": "\ufeffa\rb\r",
    }
    return {
        f"noise [{n}].csv": text for n, text in enumerate(texts)
    } | well_formed_files


def parse_reference_records(texts):
    """Yield each record's file ID, starting line number and fields using Python's CSV reader."""
    for file_id, text in enumerate(texts, 1):
        reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        line_no = 1
        for fields in reader:
            yield file_id, line_no, fields
            line_no = reader.line_num + 1


def assert_records(lines_df, texts):
    records_df, errors_df = assemble_records(lines_df)
    actual = records_df.select(
        "file_id", "line_no", split_record("line_text")
    ).collect()
    assert (
        sorted(map(tuple, actual)) == list(parse_reference_records(texts))
        and errors_df.isEmpty()
    )


def test_records_match_python_csv_across_input_splits(spark, tmp_path, noise):
    folder = Folder(spark, write_files(tmp_path, noise))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_records(read_file_lines(folder, list(noise)), noise.values())


def test_records_match_python_csv_across_block_boundaries(spark, noise):
    contents = [*(text.encode() for text in noise.values()), b"endless" * 100]
    blocks = [
        (file_id, 2 * start, content[start : start + 7])
        for file_id, content in enumerate(contents, 1)
        for start in range(0, len(content), 7)
    ]
    lines_df, errors_df = split_blocks_into_lines(
        create_df(spark, blocks[::-1], DELIVERY_BLOCKS.schema), 500
    )
    assert_records(lines_df, noise.values())
    assert to_multiset(errors_df) == to_multiset([(len(contents), "line too long")])


def test_staging_maps_columns_by_name_and_skips_malformed_records(tmp_path, warehouse):
    text = 'GEN,cid,BDate\n" F ",1,2000-01-02\nM,2\nM,3,not a date,extra\n,,\n'
    folder = write_files(tmp_path / "in", {"a.csv": text})
    change, skipped_count = stage_csv_folder(warehouse, DEMOGRAPHICS, folder)
    staged_df = warehouse.read_staged(change).selectExpr("cid", "string(bdate)", "gen")
    assert (to_multiset(staged_df), skipped_count) == (
        to_multiset([("1", "2000-01-02", "F"), (None, None, None)]),
        2,
    )
    expected_skipped = [("a.csv", 3, 2, "M,2"), ("a.csv", 4, 4, "M,3,not a date,extra")]
    assert to_multiset(warehouse.findings("skipped_erp_cust_az12")) == to_multiset(
        expected_skipped
    )


def test_staging_reports_blank_lines_outside_quoted_fields(tmp_path, warehouse):
    folder = write_files(
        tmp_path / "in", {"a.csv": 'cid,bdate,gen\n"1\n\n1",,F\n\n2,,M\n'}
    )
    change, skipped_count = stage_csv_folder(warehouse, DEMOGRAPHICS, folder)
    assert (warehouse.read_staged(change).count(), skipped_count) == (2, 1)
    assert to_multiset(warehouse.findings("skipped_erp_cust_az12")) == to_multiset(
        [("a.csv", 5, 0, "")]
    )


@pytest.mark.parametrize(
    "text, error",
    [
        ("cid,bdate,gen\n1,2013,F\n", ConstraintViolation),
        (f"cid,bdate,gen\n1,,{'F' * 51}\n", ConstraintViolation),
        ("cid,bdate,sex\n1,,F\n", ColumnMismatch),
        ("cid,bdate,cid\n1,,F\n", ColumnMismatch),
    ],
)
def test_staging_rejects_invalid_value_or_header(tmp_path, warehouse, text, error):
    with pytest.raises(error):
        stage_csv_folder(
            warehouse, DEMOGRAPHICS, write_files(tmp_path / "in", {"a.csv": text})
        )
