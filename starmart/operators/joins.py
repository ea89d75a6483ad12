"""Join operators that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only if its shuffles are not shared. If it
shares one with an upstream or downstream aggregation on the same key, the hot key ends up in a
single task. These operators produce join plans that AQE can split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starmart.functions.columns import ColumnOrName, as_column, quoted
from starmart.operators.frames import union_all
from starmart.runtime.scratch import materialize
from starmart.runtime.session import bytes_setting

# Spark applies its broadcast threshold to compressed file sizes. Lookups are measured by their
# in-memory hash table size, which is larger by roughly this factor.
HASHED_BYTES_PER_FILE_BYTE = 10
LARGEST_BROADCAST_BYTES = 2**30
LARGEST_HASHED_SHARE_BYTES = 2**27

VERSIONS_PER_INDEX_PAGE = 64
TILE_ROWS = 512
BLOOM_FILTER_WORDS = 2**22

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_FIRST_DAY, _END_OF_DAYS = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class Lookup:
    """A materialized table of known size. ``with_key_usage`` adds key usage statistics."""

    unhinted: DataFrame
    row_count: int
    is_small: bool
    has_small_shares: bool = False
    uses: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The table with its join hint applied, e.g. broadcast if it is small enough."""
        return self.no_larger(self.unhinted)

    def no_larger(self, df: DataFrame) -> DataFrame:
        """Apply this table's join hint to a DataFrame known to be no larger than it."""
        if self.is_small:
            return broadcast(df)
        return df.hint("shuffle_hash") if self.has_small_shares else df


def prepare_lookup(df: DataFrame, key: str | None = None) -> Lookup:
    """Materialize the smaller side of a join and measure its size in the same pass.

    If it fits the session's broadcast threshold, it is broadcast and the large side is never
    shuffled. Otherwise a regular shuffle join is used, and AQE splits any skewed partitions.
    Given the join ``key``, shuffle partition sizes are measured too. If all are small, a shuffled
    hash join is used, which streams the large side without sorting it, regardless of skew.
    """
    observation = Observation()
    totals = expr("count(*) AS rows"), expr(
        f"coalesce(sum({_row_bytes_sql(df)}), 0) AS bytes"
    )
    materialized_df = materialize(df.observe(observation, *totals))
    metrics = observation.get
    lookup = Lookup(
        materialized_df,
        metrics["rows"],
        is_small=metrics["bytes"] <= _broadcast_limit_bytes(df),
    )
    if lookup.is_small or key is None:
        return lookup
    partitions_fit = (
        _largest_partition_bytes(materialized_df, key) <= LARGEST_HASHED_SHARE_BYTES
    )
    return replace(lookup, has_small_shares=partitions_fit)


def _broadcast_limit_bytes(df: DataFrame) -> int:
    threshold = bytes_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return min(threshold * HASHED_BYTES_PER_FILE_BYTE, LARGEST_BROADCAST_BYTES)


def _largest_partition_bytes(df: DataFrame, key: str) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(pmod(F.hash(key), num_partitions)).agg(
        expr(f"sum({_row_bytes_sql(df)}) AS n")
    )
    return sizes.agg(F.max("n")).first()[0] or 0


def _row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for field in df.schema:
        length_sql = f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(length_sql)
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"{_FIELD_BYTES}L * {length_sql}")
    return " + ".join(size_exprs)


def join_on(
    left: DataFrame,
    right: DataFrame | Lookup,
    left_on: ColumnOrName,
    right_on: str,
    how: str = "left",
    nulls_match: bool = False,
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join, dropping the right key and adding ``suffix`` to conflicting right column names.

    Unless the right side is broadcast, the join uses null-safe equality, filtering null keys from
    the right side if they should not match. Spark plans dedicated shuffles for such a join, so AQE
    can split it even next to an aggregation on the same key.
    """
    is_broadcast = isinstance(right, Lookup) and right.is_small
    right = right.rows if isinstance(right, Lookup) else right
    renames = {name: name + suffix for name in right.columns if name in left.columns}
    right = right.withColumnsRenamed({**renames, right_on: "_right_key"})
    if nulls_match:
        condition = equal_null(left_on, "_right_key")
    elif is_broadcast:
        condition = as_column(left_on) == col("_right_key")
    else:
        right, condition = right.filter("_right_key IS NOT NULL"), equal_null(
            left_on, "_right_key"
        )
    return left.join(right, condition, how).drop("_right_key")


def split_by_keys(
    df: DataFrame, lookup: Lookup, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` on the ``on`` columns and rows that cannot.

    ``df`` is not shuffled, so a large table can be cheaply prefiltered to a few keys. Uses a
    blocked Bloom filter of at most ``BLOOM_FILTER_WORDS`` words, with each key's bits in one word.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = expr(
        f"pmod({hash_sql} >> 24, {min(lookup.row_count + 1, BLOOM_FILTER_WORDS)})"
    )
    mask = expr(
        " | ".join(f"shiftleft(1L, int({hash_sql} >> {6 * n} & 63))" for n in range(4))
    )
    bloom_df = lookup.unhinted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        probed_df.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )


def join_sparse(
    df: DataFrame,
    lookup: Lookup,
    left_on: ColumnOrName,
    right_on: str,
    how: str = "left",
) -> DataFrame:
    """Run an inner, left, semi or anti ``join_on`` against a lookup that few rows match.

    If the lookup is too large to broadcast, only rows that may match it are shuffled. In that case
    ``df`` may be read twice.
    """
    if lookup.is_small:
        return join_on(df, lookup, left_on, right_on, how)
    # Equal values only produce the same hash if they have the same data type.
    probe_key = as_column(left_on).try_cast(lookup.unhinted.schema[right_on].dataType)
    keys = replace(
        lookup, unhinted=lookup.unhinted.select(col(right_on).alias("_probe"))
    )
    splits = split_by_keys(df.withColumn("_probe", probe_key), keys, ["_probe"])
    candidates, unmatched_df = (split.drop("_probe") for split in splits)
    joined_df = join_on(candidates, lookup, left_on, right_on, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_all([joined_df, unmatched_df])
    )


def with_key_usage(
    lookup: Lookup, df: DataFrame, left_on: str, right_on: str
) -> Lookup:
    """Return the lookup with ``uses`` set to the entries ``df`` references, materialized for reuse.

    Each entry has its key's ``_uses``, ``_matches`` and ``_bytes``. A key missing from the lookup
    appears once with zero matches, and null keys are excluded. Existing ``uses`` are not
    recomputed, so the returned lookup is only valid for ``df`` or a subset of it.
    """
    if lookup.uses is not None:
        return lookup
    grouped = df.filter(isnotnull(left_on)).groupBy(col(left_on).alias(right_on))
    sized_df = lookup.unhinted.withColumn(
        "_size", expr(_row_bytes_sql(lookup.unhinted))
    )
    usage_df = grouped.agg(count("*").alias("_uses")).join(
        lookup.no_larger(sized_df), right_on, "left"
    )
    window = Window.partitionBy(right_on)
    totals = {
        "_matches": count("_size").over(window),
        "_bytes": F.sum("_size").over(window),
    }
    return replace(lookup, uses=materialize(usage_df.withColumns(totals).drop("_size")))


def split_by_hot_keys(
    df: DataFrame, lookup: Lookup, left_on: str, right_on: str
) -> tuple[Lookup | None, DataFrame]:
    """Return a broadcastable lookup of the hottest keys, if any, and the rows it does not match.

    The hot-key lookup contains every entry for each of its keys, and no null keys. Matching rows
    can use a broadcast join, so only the remaining rows need a shuffle join with the full lookup.
    """
    entries = lookup.unhinted
    usage_df = with_key_usage(lookup, df, left_on, right_on).uses.filter("_matches > 0")
    total_bytes = F.sum(expr(_row_bytes_sql(entries)))
    # Bucket by uses per byte, eight buckets per doubling, giving at most a few hundred buckets.
    scored_df = usage_df.select(
        *entries.columns, expr("floor(8 * log2(_uses / _bytes)) AS _worth")
    )
    buckets = scored_df.groupBy("_worth").agg(count("*"), total_bytes).collect()
    free_bytes = _broadcast_limit_bytes(df)
    row_count = 0
    min_score = None
    for score, bucket_rows, bucket_bytes in sorted(buckets, reverse=True):
        if bucket_bytes > free_bytes:
            break
        free_bytes = free_bytes - bucket_bytes
        row_count = row_count + bucket_rows
        min_score = score
    if not row_count:
        return None, df
    hot_lookup = Lookup(
        scored_df.filter(col("_worth") >= min_score).drop("_worth"),
        row_count,
        is_small=True,
    )
    return hot_lookup, join_on(df, hot_lookup, left_on, right_on, "left_anti")


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame | Lookup,
    left_on: ColumnOrName,
    right_on: str,
    nulls_match: bool = False,
    suffix: str = "_right",
) -> DataFrame:
    """Run a left join that tolerates any number of duplicate keys on the right side.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner
    join, which can be split on both sides, with the unmatched left rows. ``left`` is read twice, so
    materialize it first if it is the output of another such join.
    """
    matched_df = join_on(left, right, left_on, right_on, "inner", nulls_match, suffix)
    if isinstance(right, Lookup):
        keys = replace(right, unhinted=right.unhinted.select(right_on).distinct())
    else:
        keys = right.select(right_on).distinct()
    return union_all(
        [matched_df, join_on(left, keys, left_on, right_on, "left_anti", nulls_match)]
    )


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_size: str,
    right_size: str,
) -> DataFrame:
    """Inner-join groups that may be large on both sides, splitting them into tiles of bounded size.

    Both DataFrames must have the per-group row count columns ``left_size`` and ``right_size``,
    which must be included in ``on``. A group that fits in one tile is joined without replication.
    """

    def assign_tiles(
        df: DataFrame,
        tile_col: str,
        size_col: str,
        other_tile_col: str,
        other_size_col: str,
    ) -> DataFrame:
        num_tiles, num_other_tiles = (
            ceil(col(c) / TILE_ROWS) for c in (size_col, other_size_col)
        )
        tiled_df = df.withColumn(tile_col, pmod(xxhash64(*df.columns), num_tiles) + 1)
        return tiled_df.withColumn(
            other_tile_col, explode(sequence(lit(1), num_other_tiles))
        )

    return (
        assign_tiles(left, "_tile_row", left_size, "_tile_column", right_size)
        .join(
            assign_tiles(
                right, "_tile_column", right_size, "_tile_row", left_size
            ).hint("merge"),
            [*on, "_tile_row", "_tile_column"],
        )
        .drop("_tile_row", "_tile_column")
    )


@dataclass(frozen=True)
class VersionIndex:
    """An index of each key's versions as contiguous, non-overlapping date ranges."""

    ranges: Lookup
    pages: Lookup | None

    def narrowed_to(self, ranges: Lookup) -> VersionIndex:
        """Return the index for a subset of keys. ``ranges`` must contain all of their ranges."""
        return VersionIndex(ranges, self.pages and _build_page_index(ranges))


def index_versions(
    versions: DataFrame,
    key: str,
    start: str,
    rank: ColumnOrName,
    columns: Sequence[str],
) -> VersionIndex:
    """Build the index ``lookup_as_of`` uses to find ``columns`` of the version effective on a date.

    The effective version has the latest start on or before that date, with ties broken by highest
    ``rank``. A null date, or one before the earliest start, resolves to the first version: earliest
    start (nulls last), then lowest rank.
    """
    values = struct(*columns)
    # Aggregate to one row per key and start date, so the number of dates bounds the window size.
    daily_versions = (
        versions.filter(isnotnull(key))
        .groupBy(col(key).alias("_key"), unix_date(start).alias("_day"))
        .agg(
            min_by(values, rank).alias("_lowest"),
            max_by(values, rank).alias("_highest"),
        )
    )
    # Each date's highest-ranked version is valid until the next start date. The first date's
    # lowest-ranked version covers all earlier dates, in a separate range only if the two differ.
    window = Window.partitionBy("_key").orderBy(asc_nulls_last("_day"))
    ranked_df = daily_versions.withColumns(
        {"_place": row_number().over(window), "_next": lead("_day").over(window)}
    ).selectExpr(
        "*",
        f"if(_place = 1 AND _lowest = _highest, {_FIRST_DAY}, coalesce(_day, {_END_OF_DAYS})) "
        "AS _start",
    )
    ranges = (
        ranked_df.selectExpr(
            "_key",
            f"int(_place DIV {VERSIONS_PER_INDEX_PAGE}) AS _page",
            f"""stack(2,
                if(_place = 1, {_FIRST_DAY}, _start), _start, _lowest,
                _start, coalesce(_next, {_END_OF_DAYS}), _highest) AS (_from, _until, _values)""",
        )
        .filter("_from < _until")
        .select("_key", "_page", "_from", "_until", "_values.*")
    )
    observation = Observation()
    lookup = prepare_lookup(
        ranges.observe(observation, F.max("_page").alias("last_page")), "_key"
    )
    return VersionIndex(
        lookup, _build_page_index(lookup) if observation.get["last_page"] else None
    )


def _build_page_index(ranges: Lookup) -> Lookup:
    pages = ranges.unhinted.groupBy("_key", col("_page").alias("_wanted_page")).agg(
        F.min("_from").alias("_from"), F.max("_until").alias("_until")
    )
    return prepare_lookup(pages, "_key")


def lookup_as_of(
    df: DataFrame, index: VersionIndex, key: str, date_col: ColumnOrName
) -> DataFrame:
    """Add the indexed columns of each key's version as of ``date_col``, or nulls for unknown keys.

    No rows are dropped or duplicated. If any key has a long history, a preliminary join finds the
    relevant index page, so a row is not compared with every version of its key.
    """
    probe_df = df.withColumn(
        "_at", coalesce(unix_date(as_column(date_col)), lit(_FIRST_DAY))
    )
    # The index has no null keys. Null-safe equality gives a shuffle join dedicated shuffles.
    equality_op = "=" if index.ranges.is_small else "<=>"
    in_range: Column = expr(
        f"{quoted(key)} {equality_op} _key AND _at >= _from AND _at < _until"
    )
    if index.pages:
        probe_df = probe_df.join(index.pages.rows, in_range, "left").drop(
            "_key", "_from", "_until"
        )
        in_range &= expr("_page = _wanted_page")
    joined_df = probe_df.join(index.ranges.rows, in_range, "left")
    return joined_df.drop("_at", "_key", "_from", "_until", "_page", "_wanted_page")
