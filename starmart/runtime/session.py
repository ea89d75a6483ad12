"""Spark session defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the dimension side is small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Also the minimum split size. The default holds about 500,000 sales rows in Parquet.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A load plans dozens of queries. These avoid repeated codegen and call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def bytes_setting(spark: SparkSession, key: str) -> int:
    """Parse a size from the session config, such as ``10MB`` or ``-1``, into bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set.

    Concurrent steps share the session config, so the setting must not affect query results.
    """
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def results_in_order(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> Iterator[Any]:
    """Run steps in a thread pool and yield results in input order, raising at the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(step)) for step in steps
        ]
        for future in futures:
            yield future.result()


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small jobs can use cores a large job leaves idle."""
    return list(results_in_order(spark, steps))
