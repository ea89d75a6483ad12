"""End-to-end load tests on synthetic data small enough to derive every expected row by hand."""

import csv
import io
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart import cli, schemas
from starmart.incremental.fact import append_sales_to_fact
from starmart.jobs import provisioning, transformation
from starmart.sources.tables import ColumnMismatch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sales import stream_fact
from tests.support import assert_matches_sql_definition, to_multiset, write_source

SOURCE_FILES = {
    "cust_info.csv": """id,key,first,last,status,gender,created
1,10001," Ada ",Moss,S,F,2024-01-01
1,10001," Ada ","Moss ",M,F,2024-03-01
2,CU00010002,Bo,Lind,S,M,2024-01-02
3,10003,Cy,Oke,M,M,2024-01-03
3,10003,Cy,Oke,S,,2024-05-01
4,10004,Di,Ray,S,,2024-01-04
5,10005,El,Sun,D," F",2024-01-05
,10006,Fa,Tam,M,F,2024-01-06
""",
    "prd_info.csv": """id,key,name,cost,line,start,end
10,CO-RF-FR-1,Frame,100,"R ",2012-01-01,2011-01-01
11,CO-RF-FR-1,Frame,120,R,2013-07-01,
12,AC-HE-HL-2,Helmet,,,2012-01-01,2012-12-31
13,ZZ-ZZ-GL-3,Glove,-5," ",2012-01-01,
14,AC-HE-VS-4,Visor,7,X,2014-01-01,
""",
    "sales_details.csv": """order,product,customer,ordered,shipped,due,amount,units,price
SO1,FR-1,1,20130801,20130808,20130813,200,2,100
SO2,HL-2,2,20130802,20130809,20130814,-10,-3,
SO3,GL-3,3,20130803,20130810,20130815,,1,9
SO4,HL-2,4,20130804,20130811,20130816,30,1,30
SO5,NO-9,1,20130805,20130812,20130817,40,1,40
SO6,VS-4,5,20130806,20130813,20130818,8,1,8
SO64338,HL-2,1,0,20130823,20130828,30,1,30
SO64338,GL-3,1,20130816,20130823,20130828,5,1,5
SO64339,HL-2,2,0,20130823,20130828,30,1,30
""",
    "CUST_AZ12.csv": """CID,BDATE,GEN
XCU00010001,1980-02-03,"F "
XCU00010002,1975-06-07,M
CU00010003,2050-01-01," "
CU00010005,2025-01-01,Female
""",
    "LOC_A101.csv": """CID,CNTRY
"CU-00010001 ",US
CU-00010002," DE"
CU-00010003,USA
CU-00010004,France
CU-00010005," "
""",
    "PX_CAT_G1V2.csv": """ID,CAT,SUBCAT,MAINTENANCE
CO_RF,Components," Road Frames ",Yes
AC_HE,Accessories,Helmets," "
""",
}

EXPECTED_CUSTOMERS_AS_WRITTEN = """1,1,10001,Ada,Moss,United States,Married,Female,1980-02-03,2024-03-01
2,5,10005,El,Sun,,D,F,2025-01-01,2024-01-05
3,3,10003,Cy,Oke,United States,Married,Male,,2024-01-03
4,2,CU00010002,Bo,Lind,,Single,Male,,2024-01-02"""

EXPECTED_PRODUCTS = """1,FR-1,Frame,CO_RF,Components,Road Frames,Yes,100.00,Road,2012-01-01,2013-06-30
2,FR-1,Frame,CO_RF,Components,Road Frames,Yes,120.00,Road,2013-07-01,
3,GL-3,Glove,ZZ_ZZ,,,,0.00,,2012-01-01,
4,HL-2,Helmet,AC_HE,Accessories,Helmets,,0.00,Other,2012-01-01,
5,VS-4,Visor,AC_HE,Accessories,Helmets,,7.00,X,2014-01-01,"""

EXPECTED_FACT_CORRECTED = """SO1,2,1,2013-08-01,2013-08-08,2013-08-13,200.00,2,100.00
SO2,4,4,2013-08-02,2013-08-09,2013-08-14,10.00,3,3.33
SO3,3,3,2013-08-03,2013-08-10,2013-08-15,,1,
SO6,5,2,2013-08-06,2013-08-13,2013-08-18,8.00,1,8.00
SO64338,3,1,2013-08-16,2013-08-23,2013-08-28,5.00,1,5.00
SO64338,4,1,2013-08-16,2013-08-23,2013-08-28,30.00,1,30.00
SO64339,4,4,2013-08-22,2013-08-23,2013-08-28,30.00,1,30.00"""

EXPECTED_FACT_FAN_OUT = """SO1,1,1,2013-08-01,2013-08-08,2013-08-13,200.00,2,100.00
SO1,1,1,2013-08-01,2013-08-08,2013-08-13,200.00,2,100.00
SO1,2,1,2013-08-01,2013-08-08,2013-08-13,200.00,2,100.00"""


def assert_rows(df, *expected):
    string_rows = (
        ["" if value is None else str(value) for value in row] for row in df.collect()
    )
    assert to_multiset(string_rows) == to_multiset(
        csv.reader(io.StringIO("\n".join(expected)))
    )


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name, text in SOURCE_FILES.items():
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def refreshed(spark, delivery, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("refreshed"))
    options = [
        "--source",
        delivery,
        "--warehouse",
        location,
        "--catalog-prefix",
        "refreshed_",
    ]
    cli.main(["job", "reload-warehouse", *options, "--as-of", "2025-01-01"])
    return Warehouse(spark, location)


def test_refresh_builds_corrected_star_schema(refreshed):
    expected_customers = EXPECTED_CUSTOMERS_AS_WRITTEN.replace(
        ",,Single,Male,", ",Germany,Single,Male,1975-06-07"
    )
    assert_rows(refreshed.read(schemas.DIM_CUSTOMERS), expected_customers)
    assert_rows(refreshed.read(schemas.DIM_PRODUCTS), EXPECTED_PRODUCTS)
    assert_rows(
        refreshed.read(schemas.FACT_SALES).drop("sales_key"), EXPECTED_FACT_CORRECTED
    )
    unresolved_df = refreshed.read(schemas.UNRESOLVED_SALES)
    reasons_df = unresolved_df.select(
        "sls_ord_num", "customer_problem", "product_problem"
    )
    assert_rows(reasons_df, "SO4,dropped,", "SO5,,unknown")


def test_dry_run_preserves_refreshed_catalog_tables_and_month_partitions(
    spark, refreshed
):
    provisioning.create_warehouse_tables(spark, catalog_prefix="refreshed_")
    assert spark.table("refreshed_curated.fact_sales").count() == 7
    assert spark.table("refreshed_ingestion.erp_loc_a101").count() == 5
    assert refreshed.partitions(schemas.FACT_SALES) == [201308]


def test_cli_as_of_date_defaults_to_today():
    options = cli.build_parser().parse_args(
        ["job", "clean-demographics", "--source", "any"]
    )
    assert options.as_of == date.today()


def test_cli_runs_report_on_stored_star_schema(spark, refreshed, tmp_path):
    output_path = str(tmp_path / "top")
    options = [
        "--source",
        refreshed.location,
        "--top",
        "1",
        "--output",
        output_path,
        "--format",
        "csv",
    ]
    cli.main(["report", "top-products-per-country", *options])
    expected = (
        "United States,2013,1,FR-1,200.00",
        "Germany,2013,1,HL-2,40.00",
        ",2013,1,VS-4,8.00",
    )
    assert_rows(spark.read.csv(output_path, header=True), *expected)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for group in cli.COMMAND_MODULES:
        for arguments in (
            [group],
            *([group, name] for name in cli.get_commands(group)),
        ):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*arguments, "--help"])
    assert "warehouse-refresh" in capsys.readouterr().out


def test_cleaning_failure_keeps_completed_loads_and_leaves_failed_table_unchanged(
    spark, warehouse, tmp_path
):
    def write_product_source(name, cost):
        product = (1, "SH-TN-P-1", "Tent", cost, "R", None, None)
        return write_source(tmp_path / name, crm_prd_info=[product])

    transformation.load_cleaned_layer(spark, write_product_source("good", 5), warehouse)
    previous_folders = {
        table: warehouse.folders(table) for table in schemas.CLEAN_TABLES
    }
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        transformation.load_cleaned_layer(
            spark, write_product_source("huge", 10**8), warehouse
        )
    assert [
        t for t in previous_folders if warehouse.folders(t) != previous_folders[t]
    ] == [schemas.CLEAN_CUSTOMERS]
    assert warehouse.read(schemas.CLEAN_PRODUCTS).first().prd_cost == Decimal(5)


def test_cleaning_and_handoff_load_run_separately(spark, awkward_source, warehouse):
    transformation.clean_locations(spark, awkward_source, warehouse)
    assert warehouse.findings("countries").filter("value = 'Germany'").count() == 1
    assert transformation.load_handoffs(spark, warehouse.location).count() == 1
    assert_matches_sql_definition(
        warehouse.read(schemas.CLEAN_LOCATIONS), awkward_source, "clean_locations"
    )


def test_min_int_quantity_raises_overflow(spark, tmp_path):
    line = ("SO1", "P-1", 1, 20240101, None, None, Decimal(1), -(2**31), None)
    with pytest.raises(PySparkException, match="OVERFLOW"):
        transformation.clean_sales(
            spark, write_source(tmp_path, crm_sales_details=[line])
        )


def test_provisioning_rejects_source_schema_mismatch(spark, tmp_path, warehouse):
    for table in schemas.RAW_TABLES:
        spark.range(1).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    with pytest.raises(ColumnMismatch):
        provisioning.create_warehouse_tables(spark, str(tmp_path), warehouse, "never_")
