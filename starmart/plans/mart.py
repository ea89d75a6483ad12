"""Data access for reports and models: sales lines with only the requested attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart import schemas
from starmart.functions.columns import nulls_last_key
from starmart.operators.cleansing import drop_incomplete
from starmart.operators.frames import select_once
from starmart.operators.joins import (
    Lookup,
    VersionIndex,
    index_versions,
    join_on,
    lookup_as_of,
    prepare_lookup,
)
from starmart.plans import cleaning, dimensions, facts
from starmart.plans.rules import Rules
from starmart.runtime.session import concurrently
from starmart.sources.layers import raw_layer
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse


class Mart:
    """Read access to the star schema at ``source``.

    A star schema published under the ``CORRECTED`` rules is read directly. One published under
    ``AS_WRITTEN`` is rejected because join fan-out inflates its revenue. For raw tables, the star
    schema is derived on demand, skipping steps that the requested columns do not depend on, such as
    surrogate key assignment or date repair.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self._warehouse = Warehouse(spark, source)
        self._warehouse.require_rules(Rules.CORRECTED, schemas.FACT_SALES)
        self._stored: dict[Table, DataFrame] = {}
        if (
            fact_entry := self._warehouse.entry(schemas.FACT_SALES)
        ).rules or fact_entry.folders:
            star_dfs = self._warehouse.read_together(*schemas.STAR_TABLES)
            self._stored = dict(zip(schemas.STAR_TABLES, star_dfs))
        self._raw = raw_layer(spark, source)
        self._cleaned = cleaning.cleaned_layer(self._raw)

    def customers(self, *columns: str) -> DataFrame:
        """Select columns from the customer dimension."""
        if self._stored:
            return self._stored[schemas.DIM_CUSTOMERS].select(*columns)
        build = (
            dimensions.dim_customers
            if "customer_key" in columns
            else dimensions.customer_rows
        )
        return build(self._cleaned).select(*columns)

    def products(self, *columns: str) -> DataFrame:
        """Select columns from the product dimension, with one row per version."""
        if self._stored:
            return self._stored[schemas.DIM_PRODUCTS].select(*columns)
        build = (
            dimensions.dim_products
            if "product_key" in columns
            else dimensions.product_rows
        )
        return build(self._cleaned).select(*columns)

    def lines(self, *columns: str) -> DataFrame:
        """Select fact columns (except ``sales_key``) or dimension columns for each fact row."""
        return (
            self._read_lines(columns) if self._stored else self._derive_lines(columns)
        )

    def most_lines(self) -> int:
        """Return an upper bound on the row count of ``lines``, read from Parquet footers."""
        return (
            self._stored[schemas.FACT_SALES] if self._stored else self._raw.sales
        ).count()

    def cleaned_sales(self, *columns: str) -> DataFrame:
        """Select columns from all cleaned sales lines, including those not in the fact table."""
        if self._warehouse.entry(schemas.CLEAN_SALES).rules == Rules.CORRECTED:
            return self._warehouse.read(schemas.CLEAN_SALES).select(*columns)
        sales = cleaning.standardise_sales(self._raw.sales)
        if "sls_order_dt" in columns:
            required_cols = dict.fromkeys((*cleaning.DATE_REPAIR_COLUMNS, *columns))
            sales = cleaning.repair_order_dates(sales.select(*required_cols))
        return sales.select(*columns)

    def purchases(self, *columns: str) -> DataFrame:
        """Return cleaned lines with a ``customer_id`` and an ``order_date``, even if unresolved.

        ``columns`` lists additional sales columns by their star schema names.
        """
        lines = self._own_columns(["customer_id", "order_date", *columns])
        return drop_incomplete(lines, ["customer_id", "order_date"])

    def _own_columns(self, columns: Sequence[str]) -> DataFrame:
        sales = self.cleaned_sales(*(facts.LINE_COLUMNS[name] for name in columns))
        return select_once(sales, facts.line_columns(columns))

    def _read_lines(self, columns: Sequence[str]) -> DataFrame:
        lines = self._stored[schemas.FACT_SALES]
        for dimension in schemas.FACT_SALES.parents:
            (key,) = dimension.primary_key
            if dim_cols := _existing_columns(dimension, columns, but=key):
                attributes = prepare_lookup(
                    self._stored[dimension].select(key, *dim_cols), key
                )
                lines = join_on(lines, attributes, key, key, "inner")
        return lines.select(*columns)

    def _derive_lines(self, columns: Sequence[str]) -> DataFrame:
        customer_cols = _existing_columns(
            schemas.DIM_CUSTOMERS, columns, but="customer_id"
        )
        product_cols = _existing_columns(
            schemas.DIM_PRODUCTS, columns, but="product_number"
        )
        required_cols = {*columns, "customer_id", "product_number"}
        if product_cols:
            required_cols.add("order_date")
        lines, customers, products = concurrently(
            self._spark,
            lambda: self._own_columns(
                [name for name in facts.LINE_COLUMNS if name in required_cols]
            ),
            lambda: prepare_lookup(
                self.customers("customer_id", *customer_cols), "customer_id"
            ),
            lambda: (
                self._index_versions(product_cols)
                if product_cols
                else self._product_numbers()
            ),
        )
        lines = join_on(lines, customers, "customer_id", "customer_id", "inner")
        if product_cols:
            lines = lookup_as_of(
                lines, products, "product_number", "order_date"
            ).filter("_known")
        else:
            lines = join_on(lines, products, "product_number", "prd_key", "inner")
        return lines.select(*columns)

    def _product_numbers(self) -> Lookup:
        return prepare_lookup(
            self._cleaned.products.select("prd_key").distinct(), "prd_key"
        )

    def _index_versions(self, columns: Sequence[str]) -> VersionIndex:
        if "product_key" in columns:
            versions = dimensions.dim_products(self._cleaned)
            rank = "product_key"
        else:
            versions = dimensions.product_rows(self._cleaned)
            rank = nulls_last_key(*dimensions.PRODUCT_ORDER)
        versions = versions.withColumn("_known", lit(True))
        return index_versions(
            versions, "product_number", "start_date", rank, ["_known", *columns]
        )


def _existing_columns(table: Table, columns: Sequence[str], but: str) -> list[str]:
    return [name for name in columns if name in table.columns and name != but]
