"""Transformations from raw extracts to the cleaned layer.

Step order is part of the business rules. Most strings are trimmed last, so whitespace-padded CRM
codes are not mapped, and key substrings are extracted with the padding still in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.columns import ColumnOrName, fill_default
from starmart.functions.dates import (
    code_to_date,
    date_to_code,
    is_date_code,
    null_after,
    shift_days,
)
from starmart.functions.numbers import clamp_min, abs_as_long, unit_price
from starmart.functions.text import drop_prefix, map_codes, prefix_code, suffix, trim
from starmart.operators.cleansing import (
    drop_incomplete,
    fill_from_group,
    keep_latest,
    override_by_key,
    normalize_text,
)
from starmart.operators.intervals import close_intervals
from starmart.plans.rules import (
    AS_OF,
    CATEGORY_CODE_LENGTH,
    COUNTRIES,
    CUSTOMER_CODE_LENGTH,
    GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
    UNSTATED_PRODUCT_LINE,
    Rules,
)
from starmart.sources.layers import Layer, RawLayer

CUSTOMER_TEXT = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
VERSION_TIEBREAKERS = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)
DATE_REPAIR_COLUMNS = ("sls_ord_num", "sls_order_dt", "sls_ship_dt")


def customer_code(customer_number: ColumnOrName) -> Column:
    """Extract the customer number suffix, the only part that matches between the CRM and ERP."""
    return suffix(customer_number, CUSTOMER_CODE_LENGTH)


def product_number(product_key: ColumnOrName) -> Column:
    """Strip the category code and dash from a raw product key."""
    return drop_prefix(product_key, CATEGORY_CODE_LENGTH + 1)


def category_id(product_key: ColumnOrName) -> Column:
    """Extract the category code from a raw product key, in ERP format."""
    return prefix_code(product_key, CATEGORY_CODE_LENGTH)


def day_before_shipping() -> Column:
    """Return the ship date minus one day, the fallback for orders with no valid order date."""
    return shift_days(code_to_date("sls_ship_dt"), -1)


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """Drop incomplete raw records, then keep the latest remaining record for each customer."""
    return keep_latest(
        drop_incomplete(raw), ["cst_id"], "cst_create_date", CUSTOMER_TEXT
    )


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Map marital status and gender codes to labels, then trim all string columns."""
    updates = {
        "cst_marital_status": map_codes("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": map_codes("cst_gndr", GENDERS),
    }
    return normalize_text(customers.withColumns(updates))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return one standardised row for each customer with a complete record."""
    return standardise_customers(latest_customer_records(raw))


def close_product_versions(raw: DataFrame, more_ties: Sequence[str] = ()) -> DataFrame:
    """Add ``valid_to``, the day before the product's next version, to raw product rows."""
    products = raw.withColumn("_number", product_number("prd_key"))
    tiebreakers = (*VERSION_TIEBREAKERS, *more_ties)
    return close_intervals(
        products, "_number", "prd_start_dt", tiebreakers, "valid_to"
    ).drop("_number")


def standardise_products(versions: DataFrame) -> DataFrame:
    """Split the key, clean cost and product line, and replace the end date with ``valid_to``."""
    product_line = map_codes(trim("prd_line"), PRODUCT_LINES)
    updates = {
        "prd_key": product_number("prd_key"),
        "prd_subcategory": category_id("prd_key"),
        "prd_cost": clamp_min("prd_cost"),
        "prd_line": fill_default(product_line, UNSTATED_PRODUCT_LINE),
        "prd_end_dt": col("valid_to"),
    }
    return normalize_text(versions.withColumns(updates).drop("valid_to"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardise all product versions and rebuild validity intervals from their start dates."""
    return schemas.CLEAN_PRODUCTS.conform(
        standardise_products(close_product_versions(raw))
    )


def standardise_sales(raw: DataFrame) -> DataFrame:
    """Trim keys, take absolute values of measures and recompute the price. Dates are unchanged.

    The job fails if a measure overflows its column type.
    """
    with_abs_measures = raw.withColumns(
        {"sls_sales": F.abs("sls_sales"), "sls_quantity": abs_as_long("sls_quantity")}
    )
    with_price = with_abs_measures.withColumn(
        "sls_price", unit_price("sls_sales", "sls_quantity")
    )
    return normalize_text(with_price).to(raw.schema.toNullable())


def apply_order_date_fixes(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Override the order date on every line whose untrimmed order number is in ``fixes``."""
    overrides = fixes.select("sls_ord_num", "new_order_dt")
    return override_by_key(raw, "sls_ord_num", "sls_order_dt", overrides)


def clean_sales(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Standardise sales lines, correcting order dates only for orders listed in ``fixes``."""
    return standardise_sales(apply_order_date_fixes(raw, fixes))


def repair_order_dates(sales: DataFrame) -> DataFrame:
    """Impute invalid order dates with the order's earliest valid one, or the day before shipping."""
    return fill_from_group(
        sales,
        key="sls_ord_num",
        column="sls_order_dt",
        is_sound=is_date_code("sls_order_dt"),
        fallback=date_to_code(day_before_shipping()),
    )


def clean_sales_corrected(raw: DataFrame) -> DataFrame:
    """Standardise sales lines and impute invalid order dates."""
    return repair_order_dates(standardise_sales(raw))


def clean_demographics(raw: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Key ERP demographics by customer code, map genders and null birth dates after ``as_of``."""
    updates = {
        "cid": customer_code("cid"),
        "bdate": null_after("bdate", as_of),
        "gen": map_codes(trim("gen"), GENDERS),
    }
    return normalize_text(raw.withColumns(updates))


def clean_locations(raw: DataFrame) -> DataFrame:
    """Key ERP locations by customer code and map known country codes to canonical names."""
    updates = {
        "cid": customer_code(trim("cid")),
        "cntry": map_codes(trim("cntry"), COUNTRIES),
    }
    return normalize_text(raw.withColumns(updates))


def clean_categories(raw: DataFrame) -> DataFrame:
    """Trim the string columns of the category table."""
    return normalize_text(raw)


def cleaned_layer(
    raw: RawLayer, rules: Rules = Rules.CORRECTED, as_of: date = AS_OF
) -> Layer:
    """Build the six cleaned tables from the raw layer."""

    def apply_sales_rules(df: DataFrame) -> DataFrame:
        if rules == Rules.AS_WRITTEN:
            return clean_sales(df, raw.order_date_fixes)
        return clean_sales_corrected(df)

    cleaners = {
        schemas.CLEAN_CUSTOMERS.name: clean_customers,
        schemas.CLEAN_PRODUCTS.name: clean_products,
        schemas.CLEAN_SALES.name: apply_sales_rules,
        schemas.CLEAN_DEMOGRAPHICS.name: lambda df: clean_demographics(df, as_of),
        schemas.CLEAN_LOCATIONS.name: clean_locations,
        schemas.CLEAN_CATEGORIES.name: clean_categories,
    }
    return Layer(lambda name: cleaners[name](raw[name]))
