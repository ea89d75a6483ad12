"""Test audits, reports and join steps against hand-computed results for a synthetic dataset."""

import csv
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from starmart.cli import get_commands
from starmart.steps import joins
from tests.support import SOURCE_TABLES, to_multiset, write_source

SOURCE_CSV = {
    "crm_cust_info": """
        1,AW-00001,Ada,Moss,S,F,2022-01-01
        1,AW-00001,Ada,Moss,M,F,2024-02-01
        2,00002,Bo,Lind,S,M,2022-03-01
        2,00002,Bo,,S,M,2023-03-01
        3,00001,Ada,Mos ,M,X,2024-05-01
        4,00004,,Ray,S,F,2022-01-01""",
    "erp_cust_az12": '''
        NAS00001,1993-06-01,F
        00002,1970-01-01,Female
        00009,," "''',
    "erp_loc_a101": "AW-00001,DE\n00002,US",
    "erp_px_cat_g1v2": "SH_TN,Shelter,Tents,Yes\nCK_ST,Cooking,Stoves,No",
    "crm_prd_info": """
        1,SH-TN-TENT,Tent,40,M,2022-01-01,2024-01-01
        2,SH-TN-TENT,Tent,50,M,2024-01-01,
        3,CK-ST-STOVE,Stove,,,2022-01-01,
        4,ZZ-ZZ-MAP,Map,2,R,2024-12-01,2024-01-01""",
    "crm_sales_details": """
        A,TENT,1,20230110,20230112,20230115,200,2,100
        A,STOVE,1,0,20230120,20230115,30,1,30
        B,TENT,1,20240110,20240111,20240115,330,3,120
        C,STOVE,2,20240205,,20240210,-20,1,20
        C,STOVE,2,20240205,,20240210,-20,1,20
        D,tent,2,20240301,20240302,20240305,100,1,100
        E,STOVE,4,20240301,20240302,20240305,2000,1,
        F,STOVE,3,20240601,20240602,20240605,,1,20""",
    "order_date_fixes": "A,20230111",
    "daily_customers": """
        5,00005,El,,S,F,2025-01-01,2025-01-01
        5,00005,El,Sun,S,F,2025-01-02,2025-01-02""",
    "daily_products": "5,SH-TN-TARP,Tarp,9,M,2025-01-01,,2025-01-02",
    "daily_sales": """
        G,TARP,5,20250101,,,10,1,10,2025-01-01
        H,TENT,5,20241101,,,10,1,10,2025-01-01
        I,TARP,5,20250102,,,10,1,10,2025-01-02
        J,TENT,4,0,,,10,1,10,2025-01-02""",
    "extract_files": '1,erp_loc_a101,places.csv,2,"cid,cntry"',
    "extract_lines": '1,2,"7,"\n1,3,"8,DE"',
}

OPTIONS = {
    "product-pairs": {"min_baskets": 1},
    "frequent-product-sets": {"min_baskets": 1},
}

# Expected rows per command; a final "..." line marks a subset. Floats use four significant digits.
EXPECTED = {
    "product-key-suggestions": "tent,TENT,1,100.00",
    "check-primary-key": """
        crm_cust_info,1,,duplicate,2
        crm_cust_info,2,,duplicate,2
        crm_sales_details,C,STOVE,duplicate,2""",
    "check-foreign-key": "sales_customer,4,1\nsales_product,tent,1\nproduct_category,ZZ_ZZ,1",
    "join-fanout-audit": """
        demographics,3,1,0,0,1,3
        locations,3,1,0,0,1,3
        categories,4,1,0,0,1,4
        customers,8,1,0,0,1,8
        products,8,1,2,0,2,10""",
    "crm-erp-key-gaps": "00001,2,1,1\n00009,0,1,0",
    "approx-heavy-keys": "sls_prd_key,STOVE,5\nsls_cust_id,1,3\n...",
    "decoded-values": "gen,Female,2\ngen,,1\nprd_line,Other,1\ncst_gndr,X,1\n...",
    "column-profile": "crm_cust_info,cst_lastname,6,1,4,0,1,4\nerp_cust_az12,gen,3,0,3,1,0,6\n...",
    "delivery-drift": "erp_loc_a101,cntry,0,0.5,True\nerp_loc_a101,cid,0,0,False\n...",
    "customer-drop-audit": "1,2,0,1,current\n2,2,1,0,stale\n4,1,1,0,lost",
    "gender-conflicts": "2,Female,Male,conflict\n3,Female,X,fillable",
    "fuzzy-duplicate-customers": "1,3,1993-06-01,1",
    "customer-identity-clusters": "1,1,2\n2,2,1\n3,1,2\n4,4,1",
    "customer-merge-plan": "3,1,1,0.00",
    "product-interval-audit": "TENT,2,0,0,1,0\nMAP,1,0,1,0,0",
    "revenue-reconciliation": """
        raw,8,1,2620.00
        cleaned,8,1,2700.00
        no_customer,1,0,2000.00
        no_product,1,0,100.00
        fact_corrected,6,1,600.00
        fact_as_written,12,1,2190.00""",
    "order-date-repair-audit": "A,2,1,sibling,2023-01-10,2023-01-11,False",
    "sales-measure-audit": "TENT,0,0,0,1,1\nSTOVE,2,2,0,0,1\ntent,0,0,0,0,1",
    "duplicate-sales-lines": "C,STOVE,2,20240205,,20240210,-20.00,1,20.00,2,20.00",
    "arrival-delays": "2025-01-01,2,1,61,2,1,0\n2025-01-02,2,0,0,0,0,1",
    "price-outliers": "E,STOVE,2000.00,20.00",
    "revenue-by-country-category-year": """
        Germany,Shelter,2023,1,200.00
        Germany,Cooking,2023,1,30.00
        Germany,Shelter,2024,1,330.00
        Germany,Cooking,2024,1,0.00
        United States,Cooking,2024,2,40.00""",
    "revenue-rollup": "0,,,,6,4,3,9,600.00\n3,Cooking,Stoves,Other,4,3,3,4,70.00\n...",
    "monthly-revenue-trend": """
        Shelter,2023-01-01,200.00,200.00,,
        Shelter,2024-01-01,330.00,330.00,200.00,1.65
        Cooking,2023-01-01,30.00,30.00,,
        Cooking,2024-02-01,40.00,40.00,,
        Cooking,2024-06-01,0.00,40.00,,""",
    "revenue-bridge": """
        Shelter,2023,0.00,0.00,0.00,200.00,0.00,200.00
        Shelter,2024,200.00,100.00,30.00,0.00,0.00,330.00
        Cooking,2023,0.00,0.00,0.00,30.00,0.00,30.00
        Cooking,2024,30.00,30.00,-20.00,0.00,0.00,40.00""",
    "revenue-by-age-gender": """
        20,Female,Married,1,2,230.00
        30,Female,Married,1,1,330.00
        30,X,Married,1,1,0.00
        50,Male,Single,1,2,40.00""",
    "product-margin": """
        TENT,2023,2,200.00,80.00,120.00,0.6,0
        TENT,2024,3,330.00,150.00,180.00,0.5455,0
        STOVE,2023,1,30.00,0.00,30.00,1,1
        STOVE,2024,2,40.00,0.00,40.00,1,2""",
    "top-products-per-country": "Germany,2023,1,TENT,200.00\nGermany,2023,2,STOVE,30.00\n...",
    "product-abc-classes": """
        TENT,2,530.00,1,530.00,A
        STOVE,4,70.00,2,600.00,B
        MAP,0,0.00,3,600.00,unsold""",
    "order-summary": """
        A,2,2023-01-10,2023-01-20,2,2,3,230.00,True
        B,2,2024-01-10,2024-01-11,1,1,3,330.00,True
        C,3,2024-02-05,,2,1,2,40.00,False
        F,1,2024-06-01,2024-06-02,1,1,1,0.00,True""",
    "shipping-performance": """
        Germany,2023-01-01,2,1,6,2,10
        Germany,2024-01-01,1,0,1,1,1
        Germany,2024-06-01,1,0,1,1,1""",
    "open-backlog-daily": """
        2023-01-09,0,0.00,0
        2023-01-11,2,230.00,0
        2023-01-16,1,30.00,1
        2024-12-31,2,40.00,2
        ...""",
    "product-pairs": "STOVE,TENT,1,4,2,0.75",
    "frequent-product-sets": "STOVE|TENT,2,1",
    "customer-lifetime-summary": """
        1,2,560.00,2023-01-10,2024-01-10,365,Shelter
        2,1,40.00,2024-02-05,2024-02-05,,Cooking
        3,1,0.00,2024-06-01,2024-06-01,,Cooking""",
    "customer-rfm-scores": """
        1,357,2,560.00,1,3,3
        2,306,2,140.00,2,3,2
        3,214,1,0.00,4,1,1
        4,306,1,2000.00,2,1,4""",
    "cohort-retention": "2023-01-01,12,1,1,1,330.00\n2024-02-01,1,1,1,1,100.00\n...",
    "rolling-active-customers": "2023-01-09,0,0,0\n2024-01-09,0,0,1\n2024-03-01,2,2,3\n...",
    "customer-history": """
        1,1,AW-00001,Ada,Moss,Single,Female,2022-01-01,2024-01-31
        1,2,AW-00001,Ada,Moss,Married,Female,2024-02-01,
        2,1,00002,Bo,Lind,Single,Male,2022-03-01,
        3,1,00001,Ada,Mos,Married,X,2024-05-01,""",
    "customer-snapshot-diff": '1,changed,"cst_marital_status,cst_create_date"\n3,added,',
    "catalog-monthly-snapshot": """
        2023-12-01,Shelter,1,1,40.00
        2024-01-01,Shelter,1,1,50.00
        2024-12-01,,1,1,2.00
        ...""",
}

NULL_KEY_SOURCE_CSV = {
    "crm_cust_info": '1," ",Ada,Moss,S,F,2022-01-01\n2,00002,Bo,Lind,S,M,2022-01-01',
    "erp_cust_az12": ",1990-01-01,F",
    "erp_loc_a101": ",DE\n,US",
    "erp_px_cat_g1v2": ",Nameless,,",
    "crm_prd_info": """
        1,,Keyless,,,,
        2,SH-TN-TENT,Tent,,,2022-01-01,
        3,SH-TN-TENT,Tent,,,2023-01-01,""",
    "crm_sales_details": "A,TENT,,,,,,,\nB,,,,,,,,\nC,UNKNOWN,,,,,,,",
}
EXPECTED_JOIN_RESULTS = {
    joins.customers_with_demographics: "1,,1990-01-01,Female\n2,00002,,",
    joins.customers_with_locations: "1,,Germany\n1,,United States\n2,00002,",
    joins.products_with_categories: "1,,,Nameless,,\n2,TENT,SH_TN,,,\n3,TENT,SH_TN,,,",
    joins.sales_with_all_versions: "A,TENT,2,TENT\nA,TENT,3,TENT\nB,,1,\nC,UNKNOWN,,",
    joins.sales_with_all_product_keys: """
        A,TENT,2,TENT,1
        A,TENT,2,TENT,2
        A,TENT,3,TENT,1
        A,TENT,3,TENT,2
        B,,1,,3
        C,UNKNOWN,,,3""",
}

_PARSERS = {"long": int, "integer": int, "decimal": Decimal, "date": date.fromisoformat}


def parse_csv_rows(text):
    return list(csv.reader(line.strip() for line in text.strip().splitlines()))


def write_source_from_csv(source_dir, csv_by_table):
    def parse_table(table):
        parsers = [
            _PARSERS.get(field.dataType.typeName(), str) for field in table.schema
        ]
        rows = parse_csv_rows(csv_by_table.get(table.name, ""))
        return [
            [parse(v) if v else None for parse, v in zip(parsers, row)] for row in rows
        ]

    return write_source(
        source_dir, **{table.name: parse_table(table) for table in SOURCE_TABLES}
    )


def assert_matches_example(rows, expected_csv):
    def format_value(value):
        return (
            ""
            if value is None
            else f"{value:.4g}" if isinstance(value, float) else str(value)
        )

    actual = to_multiset(map(format_value, row) for row in rows)
    expected = parse_csv_rows(expected_csv)
    if expected[-1] == ["..."]:
        assert actual > to_multiset(expected[:-1])
    else:
        assert actual == to_multiset(expected)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source_from_csv(tmp_path_factory.mktemp("business"), SOURCE_CSV)
    commands = get_commands("audit") | get_commands("report")

    def run_command(name):
        return commands[name](spark, source, **OPTIONS.get(name, {})).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_command, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_audits_and_reports(results, name):
    assert_matches_example(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("step", EXPECTED_JOIN_RESULTS)
def test_as_written_joins_match_null_keys(spark, tmp_path, step):
    assert_matches_example(
        step(spark, write_source_from_csv(tmp_path, NULL_KEY_SOURCE_CSV)).collect(),
        EXPECTED_JOIN_RESULTS[step],
    )


def test_product_key_join_fan_out_on_sample_tables(spark, medium_source):
    assert joins.sales_with_all_product_keys(spark, medium_source).count() == 138_759
