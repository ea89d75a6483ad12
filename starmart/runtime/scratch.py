"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_SCAN_AMPLIFICATION = 4

# Spark treats these expressions as deterministic, but their values can change between queries.
_NONDETERMINISTIC_PATTERNS = (
    "CURRENT_LIKE",
    "PLAN_EXPRESSION",
    "PYTHON_UDF",
    "SCALA_UDF",
)

_CLEANUP_WORKSPACE: ContextVar[Workspace | None] = ContextVar("releasing", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).create_temporary_subfolder("starmart")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the session's scratch directory, which is deleted on exit."""
    return f"{_session_folder(spark, shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    Each task writes one file, or one per value of ``partition_by``, which enables partition
    pruning on that column. The files are kept until the application or the enclosing
    ``releasing_scratch`` block exits.
    """
    if workspace := _CLEANUP_WORKSPACE.get():
        return workspace.materialize(df, partition_by)
    return _stored(df, scratch_path(df.sparkSession, "rows"), partition_by)


def ensure_repeatable(df: DataFrame) -> DataFrame:
    """Return ``df`` in a form that is cheap to re-read and yields the same rows each time.

    A deterministic projection or filter over Parquet is returned as is, since Spark lists the files
    only once, unless the filter is highly selective. Anything else is materialized.
    """
    source_row_count = _source_parquet_row_count(df)
    if (
        source_row_count is not None
        and source_row_count <= MAX_SCAN_AMPLIFICATION * df.count()
    ):
        return df
    return materialize(df)


def _source_parquet_row_count(df: DataFrame) -> int | None:
    """Return the unfiltered row count if ``df`` is a deterministic Parquet scan, else None."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    sql = spark._jvm.org.apache.spark.sql
    nondeterministic_patterns = map(
        sql.catalyst.trees.TreePattern.withName, _NONDETERMINISTIC_PATTERNS
    )
    if not plan.deterministic() or any(
        map(plan.containsPattern, nondeterministic_patterns)
    ):
        return None
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    return sql.classic.Dataset.ofRows(spark._jsparkSession, plan).count()


class Workspace:
    """A context manager that stores one step's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_path(spark, "step"))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        return _stored(df, f"{self._folder.path}/{uuid.uuid4().hex}", partition_by)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all data materialized in the block. Results must be persisted elsewhere."""
    with Workspace(spark) as workspace:
        token = _CLEANUP_WORKSPACE.set(workspace)
        try:
            yield
        finally:
            _CLEANUP_WORKSPACE.reset(token)


def _stored(df: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    writer = df.write.option("maxRecordsPerFile", 0)
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
