"""Table definitions: schemas, keys and storage layout."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "money": DecimalType(10, 2),
    "money_total": DecimalType(20, 2),
    "string": StringType(),
}


def schema_of(*fields: StructField, **columns: str) -> StructType:
    """Build a schema from the given fields followed by nullable columns, e.g. ``cost="money"``."""
    return StructType(
        [*fields, *(StructField(c, _TYPES[t]) for c, t in columns.items())]
    )


def nested(name: str, table: Table, columns: Iterable[str]) -> StructField:
    """Build a struct field from the given columns of another table."""
    return StructField(name, StructType([table.schema[column] for column in columns]))


class ColumnMismatch(ValueError):
    """Raised when data has missing, duplicate or unexpected columns for its target table."""


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    ``parents`` are the tables this one references, through foreign keys with the same names as
    their primary keys. ``partition_by`` is a non-null integer column or SQL expression; each
    partition can be read and rewritten independently. ``sort_by`` sorts rows within a partition's
    files to enable data skipping. ``file_format`` is ``parquet`` or ``csv``.
    """

    layer: str
    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def in_layer(self, layer: str, file_format: str = "parquet") -> Table:
        """Return a copy of this table definition for another layer."""
        return replace(self, layer=layer, file_format=file_format)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).select().to(self.schema).limit(0)

    def check_columns(self, names: list[str]) -> None:
        """Raise unless ``names`` matches this table's columns exactly, in any order."""
        if sorted(names) != sorted(self.columns):
            missing = [name for name in self.columns if name not in names]
            unexpected = [
                n for n in names if n not in self.columns or names.count(n) > 1
            ]
            raise ColumnMismatch(
                f"{self.full_name}: missing columns {missing}, unknown or repeated {unexpected}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Match columns by name and cast them to their declared types.

        Numeric overflow fails the job, regardless of the session's ANSI mode.
        """
        self.check_columns(df.columns)
        return df.to(self.schema)
