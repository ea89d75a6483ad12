"""Summaries of column transformations: each distinct input, its ``result`` and its row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size
from pyspark.sql.types import LongType

from starmart import schemas
from starmart.functions import dates, fields, numbers, text
from starmart.functions.columns import fill_default
from starmart.operators.frames import with_column_once
from starmart.plans import cleaning, rules
from starmart.sources.delivery import open_delivery
from starmart.sources.layers import raw_layer
from starmart.sources.tables import Table


def _summarise_transform(
    df: DataFrame, input_cols: list[str], **result_exprs: Column
) -> DataFrame:
    value_counts = df.groupBy(*input_cols).agg(count("*").alias("row_count"))
    return value_counts.withColumns(result_exprs).select(
        *input_cols, *result_exprs, "row_count"
    )


def _read_raw_delivery_column(
    spark: SparkSession, source: str, table: Table, column: str
) -> DataFrame:
    """Read a column's raw strings by position, skipping records with the wrong field count."""
    delivery = open_delivery(spark, source).only(table)
    records = delivery.records.join(delivery.files, "file_id", "left_semi")
    split_records = with_column_once(
        records, "fields", fields.split_record("line_text")
    )
    valid_records = split_records.filter(size("fields") == len(table.columns))
    return valid_records.select(
        get("fields", table.columns.index(column)).alias(column)
    )


def empty_countries(spark: SparkSession, source: str) -> DataFrame:
    """Convert empty country strings to null, leaving whitespace-only values unchanged."""
    df = raw_layer(spark, source).locations
    return _summarise_transform(df, ["cntry"], result=text.empty_to_null("cntry"))


def blank_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Trim product names and convert blank values to null."""
    df = raw_layer(spark, source).products
    return _summarise_transform(df, ["prd_nm"], result=text.blank_to_null("prd_nm"))


def trimmed_first_names(spark: SparkSession, source: str) -> DataFrame:
    """Trim leading and trailing whitespace of any kind from first names."""
    df = raw_layer(spark, source).customers
    return _summarise_transform(
        df, ["cst_firstname"], result=text.trim("cst_firstname")
    )


def customer_codes(spark: SparkSession, source: str) -> DataFrame:
    """Extract the customer code from each ERP customer ID."""
    df = raw_layer(spark, source).demographics
    return _summarise_transform(df, ["cid"], result=cleaning.customer_code("cid"))


def category_ids(spark: SparkSession, source: str) -> DataFrame:
    """Extract the category ID from each product key."""
    df = raw_layer(spark, source).products
    return _summarise_transform(df, ["prd_key"], result=cleaning.category_id("prd_key"))


def product_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Extract the product number from each product key."""
    df = raw_layer(spark, source).products
    return _summarise_transform(
        df, ["prd_key"], result=cleaning.product_number("prd_key")
    )


def marital_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Map marital status codes to labels. Codes padded with whitespace are not mapped."""
    label = text.map_codes("cst_marital_status", rules.MARITAL_STATUSES)
    return _summarise_transform(
        raw_layer(spark, source).customers, ["cst_marital_status"], result=label
    )


def genders(spark: SparkSession, source: str) -> DataFrame:
    """Trim ERP gender codes and map them to labels."""
    label = text.map_codes(text.trim("gen"), rules.GENDERS)
    return _summarise_transform(
        raw_layer(spark, source).demographics, ["gen"], result=label
    )


def countries(spark: SparkSession, source: str) -> DataFrame:
    """Trim country codes and map them to country names."""
    label = text.map_codes(text.trim("cntry"), rules.COUNTRIES)
    return _summarise_transform(
        raw_layer(spark, source).locations, ["cntry"], result=label
    )


def product_lines(spark: SparkSession, source: str) -> DataFrame:
    """Trim product line codes and map them to labels."""
    label = text.map_codes(text.trim("prd_line"), rules.PRODUCT_LINES)
    return _summarise_transform(
        raw_layer(spark, source).products, ["prd_line"], result=label
    )


def unstated_product_lines(spark: SparkSession, source: str) -> DataFrame:
    """Fill null product lines with the default value."""
    filled = fill_default("prd_line", rules.UNSTATED_PRODUCT_LINE)
    return _summarise_transform(
        raw_layer(spark, source).products, ["prd_line"], result=filled
    )


def costs(spark: SparkSession, source: str) -> DataFrame:
    """Replace null and negative costs with 0."""
    df = raw_layer(spark, source).products
    return _summarise_transform(df, ["prd_cost"], result=numbers.clamp_min("prd_cost"))


def positive_measures(spark: SparkSession, source: str) -> DataFrame:
    """Take the absolute value of sales amounts and quantities."""
    return _summarise_transform(
        raw_layer(spark, source).sales,
        ["sls_sales", "sls_quantity"],
        amount=F.abs("sls_sales"),
        quantity=numbers.abs_as_long("sls_quantity"),
    )


def unit_prices(spark: SparkSession, source: str) -> DataFrame:
    """Recompute unit prices from the absolute amount and quantity."""
    price = numbers.unit_price(F.abs("sls_sales"), numbers.abs_as_long("sls_quantity"))
    df = raw_layer(spark, source).sales
    price_type = df.schema["sls_price"].dataType
    return _summarise_transform(
        df, ["sls_sales", "sls_quantity"], result=price.cast(price_type)
    )


def order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Convert order date codes to dates, returning null for invalid codes."""
    df = raw_layer(spark, source).sales
    return _summarise_transform(
        df, ["sls_order_dt"], result=dates.code_to_date("sls_order_dt")
    )


def previous_version_end_dates(spark: SparkSession, source: str) -> DataFrame:
    """Derive the previous version's end date as the day before each version's start date."""
    df = raw_layer(spark, source).products
    return _summarise_transform(
        df, ["prd_start_dt"], result=dates.shift_days("prd_start_dt", -1)
    )


def birth_dates(spark: SparkSession, source: str) -> DataFrame:
    """Replace future birth dates with null."""
    df = raw_layer(spark, source).demographics
    return _summarise_transform(
        df, ["bdate"], result=dates.null_after("bdate", rules.AS_OF)
    )


def delivered_birth_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse a delivery's birth dates, returning null for invalid dates."""
    df = _read_raw_delivery_column(spark, source, schemas.RAW_DEMOGRAPHICS, "bdate")
    return _summarise_transform(df, ["bdate"], result=fields.parse_date("bdate"))


def delivered_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Parse a delivery's customer IDs as integers, including those formatted as floats."""
    df = _read_raw_delivery_column(spark, source, schemas.RAW_CUSTOMERS, "cst_id")
    normalised_ids = _summarise_transform(
        df, ["cst_id"], result=numbers.normalize_integer_text("cst_id")
    )
    return normalised_ids.withColumn(
        "result", fields.try_cast_text("result", LongType())
    )


def delivered_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Parse a delivery's sales amounts as doubles, replacing NaN with null."""
    df = _read_raw_delivery_column(spark, source, schemas.RAW_SALES, "sls_sales")
    amount = numbers.nan_to_null(col("sls_sales").try_cast("double"))
    return _summarise_transform(df, ["sls_sales"], result=amount)
