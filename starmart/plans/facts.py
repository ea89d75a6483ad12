"""Build the sales fact table by joining cleaned sales lines to customers and products."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from starmart import schemas
from starmart.functions.dates import code_to_date, month_of_code
from starmart.operators.cleansing import is_complete, project
from starmart.operators.joins import (
    Lookup,
    VersionIndex,
    skew_safe_left_join,
    index_versions,
    join_sparse,
    join_on,
    lookup_as_of,
    prepare_lookup,
    split_by_hot_keys,
    with_key_usage,
)
from starmart.operators.ordering import number_by_group
from starmart.runtime.scratch import materialize
from starmart.runtime.session import concurrently

# Maps star schema column names to their source columns in the cleaned sales table.
LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_number": "sls_prd_key",
    "customer_id": "sls_cust_id",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
_DATES = ("order_date", "shipping_date", "due_date")


def line_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map column names to source expressions, parsing date codes. Unmapped names pass through."""
    sources = {name: LINE_COLUMNS.get(name, name) for name in names}
    return {
        name: (code_to_date if name in _DATES else col)(c)
        for name, c in sources.items()
    }


def is_resolved() -> Column:
    """Return a predicate that is true when a line has both dimension keys."""
    return is_complete(["customer_key", "product_key"])


def customer_keys(dim_customers: DataFrame) -> Lookup:
    """Build a lookup from each ``sls_cust_id`` to its ``customer_key`` values."""
    keys = dim_customers.selectExpr("customer_id AS sls_cust_id", "customer_key")
    return prepare_lookup(keys, "sls_cust_id")


def product_keys(dim_products: DataFrame) -> VersionIndex:
    """Build an index for as-of lookups of ``product_key`` by product number and date."""
    return index_versions(
        dim_products,
        "product_number",
        "start_date",
        rank="product_key",
        columns=["product_key"],
    )


@dataclass(frozen=True)
class KeyResolver:
    """Reusable surrogate key lookups for the customer and product dimensions."""

    customers: Lookup
    products: VersionIndex

    @staticmethod
    def of(dim_customers: DataFrame, dim_products: DataFrame) -> KeyResolver:
        return KeyResolver(
            *concurrently(
                dim_customers.sparkSession,
                lambda: customer_keys(dim_customers),
                lambda: product_keys(dim_products),
            )
        )

    def for_lines(self, sales: DataFrame) -> KeyResolver:
        """Return a resolver that is valid only for the given sales lines.

        If a dimension is too large to broadcast, the sales keys are joined to it once here. The
        result is reused for both the fact table and the rejected lines.
        """

        def scope_lookup(lookup: Lookup, sales_col: str, lookup_key: str) -> Lookup:
            return (
                lookup
                if lookup.is_small
                else with_key_usage(lookup, sales, sales_col, lookup_key)
            )

        customers, ranges = concurrently(
            sales.sparkSession,
            lambda: scope_lookup(self.customers, "sls_cust_id", "sls_cust_id"),
            lambda: scope_lookup(self.products.ranges, "sls_prd_key", "_key"),
        )
        return KeyResolver(customers, replace(self.products, ranges=ranges))

    def with_product(self, sales: DataFrame) -> DataFrame:
        """Add the ``product_key`` as of each line's order date, or null if unmatched."""
        return lookup_as_of(
            sales, self.products, "sls_prd_key", code_to_date("sls_order_dt")
        )

    def resolve(self, sales: DataFrame) -> DataFrame:
        """Add ``customer_key`` and ``product_key`` to each line. Unmatched keys are null."""
        return self.with_product(sales.join(self.customers.rows, "sls_cust_id", "left"))

    def left_out(self, sales: DataFrame) -> DataFrame:
        """Return lines missing either key, with ``has_customer`` and ``has_product`` flags."""
        flagged = _flag_key_exists(
            sales, "sls_cust_id", self.customers, "sls_cust_id", "has_customer"
        )
        flagged = _flag_key_exists(
            flagged, "sls_prd_key", self.products.ranges, "_key", "has_product"
        )
        return flagged.filter("NOT (has_customer AND has_product)")


def _flag_key_exists(
    sales: DataFrame, sales_col: str, lookup: Lookup, lookup_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``sales_col`` has a match in the lookup.

    If the lookup is too large to broadcast, only the distinct sales keys are shuffled to join it.
    The lines are then joined to the unmatched keys, so lines with a valid key are not shuffled,
    regardless of how many keys are unmatched.
    """
    if lookup.is_small:
        keys = replace(
            lookup,
            unhinted=lookup.unhinted.selectExpr(lookup_key, "true AS _met").distinct(),
        )
        key_exists = isnotnull("_met")
    else:
        unmatched = with_key_usage(lookup, sales, sales_col, lookup_key).uses.filter(
            "_matches = 0"
        )
        keys = prepare_lookup(
            unmatched.selectExpr(lookup_key, "true AS _met"), lookup_key
        )
        key_exists = isnotnull(sales_col) & isnull("_met")
    return (
        join_sparse(sales, keys, sales_col, lookup_key)
        .withColumn(flag_col, key_exists)
        .drop("_met")
    )


def fact_sales(
    sales: DataFrame, resolver: KeyResolver, first_key: int = 1
) -> DataFrame:
    """Build the fact table with one row per sales line that matches both dimensions.

    If the product dimension is too large to broadcast, its hot keys are still broadcast and only
    the remaining lines are shuffled for the join. The join result does not need to be materialized,
    because the row counts used to assign surrogate keys only require a product existence check.
    """

    def join_product_key(lines: DataFrame, products: VersionIndex) -> DataFrame:
        joined = replace(resolver, products=products).with_product(lines)
        return joined.filter("product_key IS NOT NULL")

    if resolver.products.ranges.is_small:
        return _build_fact_rows(
            join_product_key(sales, resolver.products), resolver.customers, first_key
        )
    ranges = with_key_usage(resolver.products.ranges, sales, "sls_prd_key", "_key")
    hot_products, remaining_sales = split_by_hot_keys(
        sales, ranges, "sls_prd_key", "_key"
    )
    lines = join_product_key(remaining_sales, resolver.products)
    if hot_products:
        lines = lines.unionByName(
            join_product_key(sales, resolver.products.narrowed_to(hot_products))
        )
    matched_sales = _flag_key_exists(
        sales, "sls_prd_key", ranges, "_key", "has_product"
    ).filter("has_product")
    return _build_fact_rows(
        lines, resolver.customers, first_key, count_from=matched_sales
    )


def _build_fact_rows(
    lines: DataFrame,
    customers: Lookup,
    first_key: int = 1,
    count_from: DataFrame | None = None,
) -> DataFrame:
    """Convert lines that have a product key to fact rows, one per matching customer key.

    Rows are assigned a ``sales_key`` and clustered by order month so they can be written in one
    pass. Lines with the same customer and order date stay adjacent to improve compression.
    """
    numbered = number_by_group(
        lines.drop("sls_prd_key"),
        "sales_key",
        group=month_of_code("sls_order_dt"),
        deal_by=["sls_order_dt", "sls_cust_id"],
        first=first_key,
        joined_to=customers,
        count_from=count_from,
    )
    return project(numbered, line_columns(schemas.FACT_SALES.columns))


def fact_sales_as_written(
    sales: DataFrame,
    products: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Build the fact table under the ``AS_WRITTEN`` rules, preserving the product join fan-out.

    Each line joins to every cleaned version and every dimension row of its product, so n versions
    yield n * n rows. Lines with an unknown product match dimension rows with a null product number.
    The first join adds no columns, so it is carried as a count and exploded after the last join.
    """
    version_counts = products.groupBy("prd_key").agg(count("*").alias("versions"))
    key_mapping = dim_products.select("product_number", "product_key")
    customers, versions, keys = concurrently(
        sales.sparkSession,
        lambda: customer_keys(dim_customers),
        lambda: prepare_lookup(version_counts, "prd_key"),
        lambda: prepare_lookup(key_mapping, "product_number"),
    )
    if versions.is_small and keys.is_small:
        lines = join_on(sales, versions, "sls_prd_key", "prd_key", nulls_match=True)
        lines = _join_keys_on_matched_number(lines, keys)
    else:
        lines = _join_large_product_lookup(sales, versions, keys)
    copy_index = expr("explode(sequence(1, coalesce(versions, 1)))")
    return _build_fact_rows(
        lines.withColumn("_copy", copy_index).drop("_copy", "versions"), customers
    )


def _join_keys_on_matched_number(lines: DataFrame, keys: Lookup) -> DataFrame:
    matched_number = when(isnotnull("versions"), col("sls_prd_key"))
    return join_on(
        lines, keys, matched_number, "product_number", "inner", nulls_match=True
    )


def _join_large_product_lookup(
    sales: DataFrame, versions: Lookup, keys: Lookup
) -> DataFrame:
    """Apply both product lookups in a single join, without shuffling lines that have hot keys.

    The remaining lines are shuffled once and materialized, so reading the result needs no shuffle.
    """
    combined = skew_safe_left_join(
        versions.unhinted, keys, "prd_key", "product_number", nulls_match=True
    )
    products = prepare_lookup(combined, "prd_key")
    hot_products, remaining_sales = split_by_hot_keys(
        sales, products, "sls_prd_key", "prd_key"
    )
    joined = materialize(
        join_on(remaining_sales, products, "sls_prd_key", "prd_key", nulls_match=True)
    )
    unmatched = _join_keys_on_matched_number(
        joined.filter("versions IS NULL").drop("product_key"), keys
    )
    lines = joined.filter("product_key IS NOT NULL").unionByName(materialize(unmatched))
    if hot_products:
        lines = lines.unionByName(
            join_on(sales, hot_products, "sls_prd_key", "prd_key", "inner")
        )
    return lines


def explain_unresolved(
    lines: DataFrame,
    raw_customers: DataFrame,
    has_customer: Column,
    has_product: Column,
) -> DataFrame:
    """Add customer and product rejection reasons to lines excluded from the fact table.

    The reason is 'missing' for a null customer ID or product number, and 'unknown' for an unmatched
    one. A customer that exists in the CRM but has no complete record is reported as 'dropped'.
    """
    crm_ids = raw_customers.select("cst_id").distinct().withColumn("_listed", lit(True))
    customer_problem = expr("""CASE WHEN sls_cust_id IS NULL THEN 'missing'
                WHEN _listed THEN 'dropped' ELSE 'unknown' END""")
    product_problem = expr("if(sls_prd_key IS NULL, 'missing', 'unknown')")
    return join_on(lines, crm_ids, "sls_cust_id", "cst_id").select(
        *schemas.CLEAN_SALES.columns,
        when(~has_customer, customer_problem).alias("customer_problem"),
        when(~has_product, product_problem).alias("product_problem"),
    )


def explain_resolver_rejects(
    rejected: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Apply ``explain_unresolved`` to lines rejected by a ``KeyResolver``.

    The CRM is filtered to the unmatched IDs first, so a batch does not shuffle all customers.
    """
    unmatched_ids = prepare_lookup(
        rejected.filter("NOT has_customer").select("sls_cust_id").distinct()
    )
    crm_ids = join_sparse(
        raw_customers.select("cst_id"),
        unmatched_ids,
        "cst_id",
        "sls_cust_id",
        "left_semi",
    )
    dropped_ids = materialize(crm_ids.distinct())
    return explain_unresolved(
        rejected, dropped_ids, col("has_customer"), col("has_product")
    )


@dataclass(frozen=True)
class KnownKeys:
    """Cleaned customer IDs and product numbers, used to check whether a line would resolve."""

    customer_ids: Lookup
    product_numbers: Lookup

    @staticmethod
    def of(customers: DataFrame, products: DataFrame) -> KnownKeys:
        return KnownKeys(
            *concurrently(
                customers.sparkSession,
                lambda: prepare_lookup(customers.select("cst_id")),
                lambda: prepare_lookup(products.select("prd_key").distinct()),
            )
        )

    def mark(self, sales: DataFrame) -> DataFrame:
        """Add ``has_customer`` and ``has_product`` flags without building the dimensions."""
        return (
            sales.join(self.customer_ids.rows, expr("sls_cust_id = cst_id"), "left")
            .join(self.product_numbers.rows, expr("sls_prd_key = prd_key"), "left")
            .selectExpr(
                *sales.columns,
                "cst_id IS NOT NULL AS has_customer",
                "prd_key IS NOT NULL AS has_product",
            )
        )
