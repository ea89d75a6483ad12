"""Split CSV files into numbered records, in parallel even within a single file.

A quoted field may contain line breaks, so a reader that starts mid-file cannot tell whether it is
inside quotes; Spark's multi-line reader therefore assigns each whole file to one task. This module
computes each line's ending quote state for both possible starting states, then composes those
transitions, first within each block of a file and then across blocks. Only the text of multi-line
records is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
)

from starmart.functions.fields import QUOTED_TEXT
from starmart.functions.numbers import sum_preceding
from starmart.operators.joins import Lookup, prepare_lookup, split_by_keys
from starmart.runtime.scratch import materialize

MAX_RECORD_BYTES = 16 * 2**20

_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_BLOCK_KEY = ["file_id", "block"]
_LINE_KEY = ["file_id", "line_no"]


class Records(NamedTuple):
    """The records of the readable files, and a ``read_problem`` for each unreadable file."""

    rows: DataFrame
    problems: DataFrame


def assemble_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> Records:
    """Assemble ``sources.lines`` output into records of ``file_id``, ``line_no`` and ``line_text``.

    A record takes the 1-based line number and the ``block`` of its first line. A file is unreadable
    if it is not UTF-8, has an unclosed quote, or has a record over ``max_record_bytes``. These
    errors are detected before any record is assembled, and do not affect other files.
    """
    transitions = materialize(_with_quote_transitions(lines))
    blocks, has_multiline_records = _summarise_blocks(transitions)
    numbered = transitions.join(blocks.rows, _BLOCK_KEY).withColumn(
        "line_no", expr("row + shift")
    )
    errors = blocks.unhinted.filter("garbled_row IS NOT NULL").selectExpr(
        "file_id", "garbled_row + shift AS line_no", "'not UTF-8' AS fault"
    )
    if has_multiline_records:
        fragments = materialize(
            _multiline_record_fragments(numbered.filter("file_has_break"))
        )
        errors = errors.union(_find_malformed_records(fragments, max_record_bytes))
    first_error = expr(
        "concat('line ', min(line_no), ': ', min(struct(line_no, fault)).fault)"
    )
    problems = prepare_lookup(
        errors.groupBy("file_id").agg(first_error.alias("read_problem"))
    )

    records = numbered.join(problems.rows, "file_id", "left_anti")
    if has_multiline_records:
        valid_fragments = fragments.join(problems.rows, "file_id", "left_anti").select(
            *_LINE_KEY, "record"
        )
        records = _merge_fragments(records, prepare_lookup(valid_fragments))
    return Records(
        records.selectExpr(*_LINE_KEY, "text AS line_text", "block"), problems.unhinted
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes, for both possible starting quote states."""
    has_quote = col("text").contains('"')
    quote_prefixed = concat(lit('"'), "text")
    return lines.withColumns(
        {
            "open_if_outside": has_quote & col("text").rlike(_ENDS_INSIDE_QUOTES),
            "open_if_inside": ~has_quote | quote_prefixed.rlike(_ENDS_INSIDE_QUOTES),
        }
    )


def _summarise_blocks(lines: DataFrame) -> tuple[Lookup, bool]:
    """Return each block's row-to-line-number ``shift``, and whether any record is multi-line."""
    file_window = Window.partitionBy("file_id")
    observation = Observation()
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"),
        F.min("row").alias("first_row"),
        expr("min(if(is_utf8, NULL, row)) AS garbled_row"),
        bool_or("open_if_outside").alias("has_break"),
    )
    blocks = block_stats.select(
        *_BLOCK_KEY,
        "garbled_row",
        (
            sum_preceding("lines", file_window.orderBy("block")) - col("first_row") + 1
        ).alias("shift"),
        bool_or("has_break").over(file_window).alias("file_has_break"),
    )
    lookup = prepare_lookup(
        blocks.observe(observation, bool_or("file_has_break").alias("any"))
    )
    return lookup, bool(observation.get["any"])


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over an ordered window.

    A transition either preserves the quote state, toggles it, or resets it to a fixed value. The
    current state is therefore the value of the last reset, inverted once for every toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = count_if(expr("open_if_outside AND NOT open_if_inside")).over(
        running_window
    )
    reset_state = expr(
        "if(open_if_outside = open_if_inside, open_if_outside != flipped, NULL)"
    )
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("base", last(reset_state, ignorenulls=True).over(running_window))
        .withColumns(
            {
                "open_if_outside": expr("coalesce(base, false) != flipped"),
                "open_if_inside": expr("coalesce(base, true) != flipped"),
            }
        )
        .drop("flipped", "base")
    )


def _multiline_record_fragments(lines: DataFrame) -> DataFrame:
    """Return lines that start or end inside quotes, with their ``record`` index but no text."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file_id").orderBy("block")
    state_columns = "open_if_outside", "open_if_inside"
    line_stats = lines.selectExpr(
        *_BLOCK_KEY, "line_no", *state_columns, "octet_length(text) + 1 AS bytes"
    )
    line_states = materialize(_compose_quote_transitions(line_stats, block_window))
    blocks = line_states.groupBy(*_BLOCK_KEY).agg(
        *(max_by(column, "line_no").alias(column) for column in state_columns),
        expr("count_if(NOT open_if_outside) AS ends_if_outside"),
        expr("count_if(NOT open_if_inside) AS ends_if_inside"),
    )
    record_count = expr("if(starts_inside, ends_if_inside, ends_if_outside)")
    block_starts = (
        _compose_quote_transitions(blocks, file_window)
        .withColumn("starts_inside", lag("open_if_outside", 1, False).over(file_window))
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            sum_preceding(record_count, file_window).alias("records_before"),
        )
    )
    return (
        line_states.join(prepare_lookup(block_starts).rows, _BLOCK_KEY)
        .withColumn(
            "is_open", expr("if(starts_inside, open_if_inside, open_if_outside)")
        )
        .withColumns(
            {
                "record": col("records_before")
                + sum_preceding(expr("int(!is_open)"), block_window),
                "was_open": coalesce(
                    lag("is_open").over(block_window), "starts_inside"
                ),
            }
        )
        .filter("was_open OR is_open")
        .select(*_LINE_KEY, "record", "bytes", "is_open")
    )


def _find_malformed_records(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    validated_df = fragments.groupBy("file_id", "record").agg(
        F.min("line_no").alias("line_no"),
        expr(
            f"""CASE WHEN every(is_open) THEN 'a quote is never closed'
                     WHEN sum(bytes) > {max_record_bytes} THEN 'record too long' END AS fault"""
        ),
    )
    return validated_df.filter("fault IS NOT NULL").drop("record")


def _merge_fragments(lines: DataFrame, fragments: Lookup) -> DataFrame:
    candidate_lines, single_line_records = split_by_keys(lines, fragments, _LINE_KEY)
    sorted_parts_sql = "sort_array(collect_list(struct(line_no, text, ending)))"
    merged_df = (
        candidate_lines.join(fragments.rows, _LINE_KEY, "left")
        .groupBy("file_id", coalesce("record", -col("line_no")))
        .agg(F.min("block").alias("block"), expr(f"{sorted_parts_sql} AS parts"))
        .selectExpr(
            *_BLOCK_KEY,
            "parts[0].line_no AS line_no",
            """concat_ws('', transform(parts, (part, i) ->
                part.text || if(i + 1 < size(parts), part.ending, ''))) AS text""",
        )
    )
    return single_line_records.select(*merged_df.columns).union(materialize(merged_df))
