"""Read lines from files stored in a directory or as binary blocks in a table.

In both cases, each line has a ``file_id``, a ``block`` within the file (starting at 0), a ``row``
that increases within the block, its ``text`` and ``ending`` (LF, CRLF or CR), and ``is_utf8``.
A leading byte order mark (BOM) is stripped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    is_valid_utf8,
    monotonically_increasing_id,
    size,
)

from starmart.functions.numbers import sum_preceding
from starmart.operators.frames import constant_frame
from starmart.operators.joins import join_on, prepare_lookup
from starmart.operators.ordering import running_total
from starmart.runtime.files import Folder
from starmart.runtime.scratch import materialize

CHUNKS_PER_BLOCK = 64

# Decode as Latin-1 for splitting, since it maps every byte to exactly one character.
_BYTE_CHARSET_SQL = "'ISO-8859-1'"
_LINE_REGEX_SQL = r"r'[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++'"


def read_file_lines(folder: Folder, file_names: Sequence[str]) -> DataFrame:
    """Read the given files as lines, with 1-based file IDs. Input splits align to line feeds."""
    escaped_paths = {
        re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{folder.path}/{name}")
        for name in file_names
    }
    raw_df = folder.spark.read.text(sorted(escaped_paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        r"value || '\n' AS fed",
    )
    has_bare_cr = r"instr(fed, '\r') != instr(fed, '\r\n')"
    lines_df = raw_df.selectExpr(
        "uri",
        "block",
        "is_valid_utf8(fed) AS is_utf8",
        f"explode(if({has_bare_cr}, regexp_extract_all(fed, {_LINE_REGEX_SQL}, 0), array(fed))) AS line",
    ).withColumn("row", monotonically_increasing_id())
    indexed_uris = enumerate(map(folder.uri_of, file_names), 1)
    file_ids_df = constant_frame(
        folder.spark, indexed_uris, "file_id bigint, uri string"
    )
    return _split_endings(lines_df.join(broadcast(file_ids_df), "uri"))


def split_blocks_into_lines(
    blocks_df: DataFrame, max_line_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Reassemble lines from ``content`` blocks, ordered by ``block_no`` and split at any offset.

    The bytes up to each block's first line ending are appended to the preceding data, forming
    chunks of complete lines. A file with a chunk over ``max_line_bytes`` yields no lines and is
    reported in the second DataFrame with its ``read_problem``.
    """
    # A carriage return at the end of a block may be the first half of a CRLF.
    decoded_df = blocks_df.selectExpr(
        "file_id", "block_no", f"decode(content, {_BYTE_CHARSET_SQL}) AS text"
    ).selectExpr(
        "*", r"length(regexp_extract(text, r'\A[^\r\n]*+(\r?\n|\r(?!\z))', 0)) AS head"
    )
    block_stats_df = decoded_df.selectExpr(
        "* EXCEPT (text)", "length(text) AS size", "int(head > 0) AS cuts"
    )
    block_index_df = materialize(
        running_total(block_stats_df, "cuts", ["file_id", "block_no"], "place", "seen")
    )
    stack_template = "stack(2, seen - cuts, {}, seen, {}) AS (stretch, part)"
    file_lookup = prepare_lookup(
        block_index_df.selectExpr(
            "file_id", stack_template.format("head", "size - head")
        )
        .groupBy("file_id", "stretch")
        .agg(F.sum("part").alias("bytes"))
        .groupBy("file_id")
        .agg(
            F.min("stretch").alias("first"),
            (F.max("bytes") <= max_line_bytes).alias("fits"),
        )
    )

    indexed_blocks_df = decoded_df.join(
        block_index_df.drop("head"), ["file_id", "block_no"]
    )
    chunks_df = (
        join_on(indexed_blocks_df, file_lookup, "file_id", "file_id", "inner")
        .filter("fits")
        .selectExpr(
            "*", stack_template.format("left(text, head)", "substr(text, head + 1)")
        )
        .withColumn("block", expr(f"(stretch - first) DIV {CHUNKS_PER_BLOCK}"))
        .repartition("file_id", "block")
        .groupBy("file_id", "block", "stretch", "first")
        .agg(
            expr(
                "array_join(sort_array(collect_list((block_no, part))).part, '') AS text"
            )
        )
    )
    strip_bom_sql = (
        r"if(stretch = first, regexp_replace(text, r'\A\xEF\xBB\xBF', ''), text)"
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("stretch")
    lines_df = (
        chunks_df.withColumn(
            "text", expr(f"regexp_extract_all({strip_bom_sql}, {_LINE_REGEX_SQL}, 0)")
        )
        .withColumn("before", sum_preceding(size("text"), block_window))
        .selectExpr("file_id", "block", "before", "posexplode(text)")
        .selectExpr(
            "*",
            "before + pos AS row",
            f"string(encode(col, {_BYTE_CHARSET_SQL})) AS line",
        )
        .withColumn("is_utf8", is_valid_utf8("line"))
    )
    rejected_files_df = file_lookup.unhinted.filter("NOT fits")
    return _split_endings(lines_df), rejected_files_df.selectExpr(
        "file_id", "'line too long' AS read_problem"
    )


def _split_endings(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "file_id",
        "block",
        "row",
        "is_utf8",
        r"trim(TRAILING '\r\n' FROM make_valid_utf8(line)) AS text",
        r"if(endswith(line, '\r\n'), '\r\n', if(endswith(line, '\r'), '\r', '\n')) AS ending",
    )
