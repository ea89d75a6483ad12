"""Load a layer's six source-system tables from a Parquet directory or a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.frames import constant_frame
from starmart.runtime.files import Folder
from starmart.sources.ledger import LEDGER_FOLDER
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

# Manually maintained order date corrections, used when the source does not provide its own.
DEFAULT_ORDER_DATE_FIXES = {
    "SO64338": 20130816,
    "SO64339": 20130822,
    "SO64340": 20130816,
    "SO64377": 20130817,
    "SO64379": 20130817,
    "SO64381": 20130817,
    "SO64623": 20130820,
    "SO64624": 20130820,
    "SO64625": 20130820,
    "SO64743": 20130822,
    "SO64744": 20130822,
    "SO65337": 20130829,
    "SO65338": 20130829,
    "SO65340": 20130904,
    "SO69215": 20131026,
}


class Layer:
    """A layer's tables, accessed by name or entity and loaded lazily on first use."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def rows_of(self, table: Table) -> DataFrame:
        return self[table.name]

    @property
    def customers(self) -> DataFrame:
        return self[schemas.RAW_CUSTOMERS.name]

    @property
    def products(self) -> DataFrame:
        return self[schemas.RAW_PRODUCTS.name]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.RAW_SALES.name]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.RAW_DEMOGRAPHICS.name]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.RAW_LOCATIONS.name]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.RAW_CATEGORIES.name]


class RawLayer(Layer):
    """The raw extracts and their order date corrections."""

    @property
    def order_date_fixes(self) -> DataFrame:
        return self[schemas.ORDER_DATE_FIXES.name]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def raw_layer(spark: SparkSession, source: str) -> RawLayer:
    """Return the raw layer at ``source``: a ``read_table`` directory or a loaded warehouse."""
    folder = Folder(spark, source)
    warehouse = Warehouse(spark, source) if folder.has(LEDGER_FOLDER) else None
    tables_by_name = {
        table.name: table for table in (*schemas.RAW_TABLES, schemas.ORDER_DATE_FIXES)
    }

    def load_table(name: str) -> DataFrame:
        table = tables_by_name[name]
        if warehouse and warehouse.has(table):
            return warehouse.read(table)
        if table is schemas.ORDER_DATE_FIXES and not folder.has(f"{name}.parquet"):
            fixes = DEFAULT_ORDER_DATE_FIXES.items()
            return constant_frame(spark, fixes, table.schema.simpleString())
        if warehouse and not folder.has(f"{name}.parquet"):
            warehouse.require(table)
        return read_table(spark, source, table)

    return RawLayer(load_table)


def stored_layer(warehouse: Warehouse, tables: Iterable[Table]) -> Layer:
    """Return a layer of published tables. Accessing one that was never loaded raises an error."""
    tables_by_name = {table.name: table for table in tables}

    def load_table(name: str) -> DataFrame:
        warehouse.require(tables_by_name[name])
        return warehouse.read(tables_by_name[name])

    return Layer(load_table)
