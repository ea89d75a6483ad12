"""The customer and product dimensions, built from the cleaned layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from starmart import schemas
from starmart.operators.cleansing import project
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_safe_left_join, join_on
from starmart.operators.ordering import number_rows
from starmart.plans.cleaning import customer_code
from starmart.plans.rules import Rules
from starmart.runtime.scratch import materialize
from starmart.sources.layers import Layer

# Map business column names to source columns, in dimension schema order.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "prd_subcategory",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
    "end_date": "prd_end_dt",
}

# A total ordering keeps product surrogate keys independent of the input partitioning.
PRODUCT_ORDER = tuple(
    dict.fromkeys(
        ("product_number", "start_date", "version_id", "end_date", *PRODUCT_COLUMNS)
    )
)


def customer_rows(cleaned: Layer) -> DataFrame:
    """Return one row per customer, with the minimum ERP birth date and country for their code."""
    erp_attributes = (
        union_all([cleaned.demographics.select("cid", "bdate"), cleaned.locations])
        .groupBy("cid")
        .agg(F.min("bdate").alias("bdate"), F.min("cntry").alias("cntry"))
    )
    joined = join_on(cleaned.customers, erp_attributes, customer_code("cst_key"), "cid")
    return project(joined, CUSTOMER_COLUMNS)


def customer_rows_as_written(cleaned: Layer) -> DataFrame:
    """Left-join customers to ERP tables on the full customer number. Multiple matches fan out."""
    joined = skew_safe_left_join(
        cleaned.customers, cleaned.demographics, "cst_key", "cid", nulls_match=True
    )
    joined = skew_safe_left_join(
        materialize(joined), cleaned.locations, "cst_key", "cid", nulls_match=True
    )
    return project(joined, CUSTOMER_COLUMNS)


def dim_customers(cleaned: Layer, rules: Rules = Rules.CORRECTED) -> DataFrame:
    """Build the customer dimension with surrogate keys from 1, newest customers first."""
    order_by = [desc_nulls_last("create_date"), "customer_id"]
    if rules == Rules.AS_WRITTEN:
        customers = customer_rows_as_written(cleaned)
        return number_rows(
            customers, "customer_key", [*order_by, "country", "birthdate"]
        )
    return number_rows(customer_rows(cleaned), "customer_key", order_by)


def product_rows(cleaned: Layer) -> DataFrame:
    """Return one row per product version and matching category, with the source ``version_id``."""
    joined = join_on(
        cleaned.products, cleaned.categories, "prd_subcategory", "id", nulls_match=True
    )
    return project(joined, {"version_id": "prd_id", **PRODUCT_COLUMNS})


def dim_products(cleaned: Layer) -> DataFrame:
    """Build the product dimension with surrogate keys from 1, by product number then version."""
    products = number_rows(product_rows(cleaned), "product_key", PRODUCT_ORDER)
    return project(products, schemas.DIM_PRODUCTS.columns)
