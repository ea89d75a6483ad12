"""Helpers for building small test tables and comparing results with their SQL definitions."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starmart import schemas
from starmart.definitions import build_definition_sql
from starmart.sources.delivery import EXTRACT_FILES, EXTRACT_LINES

SOURCE_TABLES = (
    *schemas.RAW_TABLES,
    *schemas.DAILY_TABLES.values(),
    schemas.ORDER_DATE_FIXES,
    EXTRACT_FILES,
    EXTRACT_LINES,
)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_source(source_dir: Path, **tables) -> str:
    """Write source tables to Parquet from rows keyed by table name. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        rows = tables.pop(table.name, [])
        pq.write_table(
            _to_arrow_table(rows, table.schema), source_dir / f"{table.name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(source_dir)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(source_dir: str, sql: str):
    """Query the source tables with DuckDB and return the rows and Spark-style dtypes."""
    with duckdb.connect() as conn:
        for table in SOURCE_TABLES:
            conn.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return result.fetchall(), list(zip(result.columns, types))


def run_sql_definition(source_dir: str, definition: str) -> list[tuple]:
    return run_sql(source_dir, build_definition_sql(definition))[0]


def assert_equals_sql(df, source_dir: str, sql: str) -> None:
    rows, dtypes = run_sql(source_dir, sql)
    assert df.dtypes == dtypes
    actual = to_multiset(df)
    expected = to_multiset(rows)
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"


def assert_matches_sql_definition(df, source_dir: str, definition: str) -> None:
    assert_equals_sql(df, source_dir, build_definition_sql(definition))


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def measured(spark):
    """Yield a Counter that is populated on exit with metrics for the block's Spark jobs.

    ``read``, ``shuffled`` and ``written`` are record counts. ``shuffled_bytes`` is the shuffle
    write size, ``memory`` is the sum of per-task peak execution memory, and ``widest`` is the
    maximum number of tasks in any stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            memory=stage.peakExecutionMemory(),
        )
        metrics["widest"] = max(metrics["widest"], stage.numTasks())
