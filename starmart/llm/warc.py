"""Read WARC web archives (ISO 28500) and resolve "not modified" revisit records to their content.

When a server reports that a page has not changed, the crawler stores only the response headers.
The payload is in the most recent earlier full response for the same URL.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import takewhile

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    expr,
    get,
    instr,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    when,
)

from starmart.llm.batches import map_rows
from starmart.operators.frames import with_column_once
from starmart.operators.joins import join_on
from starmart.operators.ordering import running_total
from starmart.runtime.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 response must not update in a stored response (RFC 9111, section 3.2):
# hop-by-hop headers, and those that describe how to decode the stored payload.
CONNECTION_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_FIELDS = ("content-encoding", "content-length", "content-range", "content-type")

_BLANK_LINE = b"\r\n\r\n"
_FIELDS = (
    "record_id",
    "target_uri",
    "warc_date",
    "http_status",
    "http_headers",
    "payload_digest",
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per raw ``record``, with its source ``file``.

    Each task streams its files record by record. A malformed or truncated record fails the job.
    """

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in files:
            file_system, file_path = pyarrow.fs.FileSystem.from_uri(uri)
            with io.BufferedReader(file_system.open_input_stream(file_path)) as stream:
                yield from ((uri, record) for record in _iter_records(stream, uri))

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return map_rows(files, read_files, "file string, record binary")


def _iter_records(stream: io.BufferedReader, uri: str) -> Iterator[bytes]:
    for line in filter(bytes.strip, stream):
        header = b"".join([line, *takewhile(bytes.strip, stream), b"\r\n"])
        length_match = re.search(rb"(?im)^content-length: *(\d+)", header)
        if not line.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{uri} holds no WARC record at {line[:40]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{uri} ends within a record")
        yield header + block


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse raw records, one per row, into the columns that ``resolve_revisits`` expects.

    ``http_headers`` holds each lowercased ``name`` and its ``value``, in their original order.
    Missing or malformed fields are null.
    """
    raw_records = records.select(col(column).cast("binary").alias("rest"))
    warc = _split_message_head(raw_records, "warc")
    content_length = _get_header("warc", "content-length").try_cast("int")
    block = substring("rest", 1, coalesce(content_length, length("rest")))
    http = _split_message_head(warc.withColumn("rest", block), "http_headers", b"HTTP/")
    return http.select(
        _get_header("warc", "warc-record-id").alias("record_id"),
        lower(_get_header("warc", "warc-type")).alias("warc_type"),
        btrim(_get_header("warc", "warc-target-uri"), lit("<>")).alias("target_uri"),
        try_to_timestamp(_get_header("warc", "warc-date")).alias("warc_date"),
        _get_header("warc", "warc-profile").alias("profile"),
        _get_header("warc", "warc-payload-digest").alias("payload_digest"),
        regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        "http_headers",
        col("rest").alias("payload"),
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is blank.

    Strips the scheme, user info, ``www.``, default port, fragment, trailing slash and tracking
    parameters, lowercases the host and sorts the remaining query parameters.
    """
    url_pattern = (
        r"^\s*(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#\s]*)([^?#\s]*)\??([^#\s]*)"
    )
    host, path, query = (regexp_extract(url, url_pattern, group) for group in (1, 2, 3))
    parameters = F.filter(
        split(query, "&"), lambda p: ~p.rlike("^(utm_|gclid=|fbclid=|$)")
    )
    location = concat(
        regexp_replace(lower(host), r"^www\.|\.?(:80|:443)?$", ""),
        rtrim(path, lit("/")),
    )
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return nullif(concat_ws("?", location, sorted_query), lit(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, with its ``outcome`` and reconstructed response.

    A revisit's original is the latest strictly earlier response for the same canonical URL with
    status 200 and a payload. Ties are broken by the greatest record id. If there is no original,
    or the URL or date is null, the outcome is ``no_original``. Otherwise the first validator
    present on both sides is compared: ETag (weak comparison), then Last-Modified, then payload
    digest. The outcome is ``validator_mismatch`` if the values differ, ``unverifiable`` if the
    revisit has validators but the original has none of them, and ``resolved`` otherwise.

    Only resolved revisits get the original's status, payload and headers, with the revisit's own
    headers merged in. Payloads are never truncated, and empty ones are preserved. Duplicate
    revisits each produce a row, while duplicate responses cause no fan-out. Other records and
    columns are ignored, and empty input gives an empty result.
    """
    is_original = expr(
        "warc_type = 'response' AND http_status = 200 AND payload IS NOT NULL"
    )
    is_revisit = (col("warc_type") == "revisit") & (
        col("profile").endswith(NOT_MODIFIED_PROFILE) | (col("http_status") == 304)
    )
    # Materialize once to avoid reparsing and to keep the generated row ids stable.
    captures = materialize(
        records.select(
            *_FIELDS,
            monotonically_increasing_id().alias("number"),
            canonicalize_url(col("target_uri")).alias("canonical_url"),
            when(is_original, 1).when(is_revisit, 0).alias("is_original"),
            when(is_original, col("payload")).alias("payload"),
        )
    )
    revisits = captures.filter("is_original = 0").drop("payload")
    originals = captures.filter("is_original = 1").select(
        "number", struct(*_FIELDS, "payload").alias("original")
    )
    keyed_revisits = revisits.join(_match_latest_originals(captures), "number", "left")
    joined = join_on(keyed_revisits, originals, "original_number", "number")

    def if_resolved(value: Column, otherwise: Column | None = None) -> Column:
        return when(col("outcome") == "resolved", value).otherwise(otherwise)

    return joined.withColumn("outcome", _classify_revisit()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        if_resolved(col("original.http_status"), col("http_status")).alias(
            "http_status"
        ),
        if_resolved(_merge_headers(), col("http_headers")).alias("http_headers"),
        if_resolved(col("original.payload")).alias("payload"),
    )


def _match_latest_originals(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``number`` to its ``original_number`` with a key-only as-of join.

    Captures are sorted by URL and time and given a running count of originals, so a revisit has
    the same count as the last original before it. Range partition boundaries can fall anywhere in
    that order, so a skewed URL is split across tasks.
    """
    timeline = captures.filter("is_original IS NOT NULL").dropna(
        subset=["canonical_url", "warc_date"]
    )
    sort_keys = ["canonical_url", "warc_date", "is_original", "record_id", "number"]
    counted = running_total(
        timeline.select(*sort_keys), "is_original", sort_keys, "position", "seen"
    )
    keyed = counted.selectExpr(
        "struct(canonical_url, seen) AS key", "is_original", "number"
    )
    originals = keyed.filter("is_original = 1").selectExpr(
        "key", "number AS original_number"
    )
    matched = join_on(keyed.filter("is_original = 0"), originals, "key", "key", "inner")
    return matched.select("number", "original_number")


def _classify_revisit() -> Column:
    def get_validators(prefix: str) -> list[Column]:
        return [
            regexp_replace(_get_header(f"{prefix}http_headers", "etag"), "^W/", ""),
            _get_header(f"{prefix}http_headers", "last-modified"),
            lower(f"{prefix}payload_digest"),
        ]

    revisit_validators = get_validators("")
    original_validators = get_validators("original.")
    is_match = coalesce(
        *(a == b for a, b in zip(revisit_validators, original_validators))
    )
    return (
        when(isnull("original"), "no_original")
        .when(~is_match, "validator_mismatch")
        .when(
            isnull(is_match) & coalesce(*revisit_validators).isNotNull(), "unverifiable"
        )
        .otherwise("resolved")
    )


def _merge_headers() -> Column:
    """Merge the revisit's permitted headers into the original's, overwriting by header name."""
    connection = lower(coalesce(_get_header("http_headers", "connection"), lit("")))
    excluded = concat(
        lit([*CONNECTION_FIELDS, *PAYLOAD_FIELDS]), split(connection, r"\s*,\s*")
    )
    updates = _drop_headers(col("http_headers"), excluded)
    updated_names = transform(updates, lambda header: lower(header["name"]))
    return concat(_drop_headers(col("original.http_headers"), updated_names), updates)


def _drop_headers(headers: Column, names: Column) -> Column:
    """Drop the headers listed in ``names``, evaluating ``names`` once instead of per header."""
    return transform(
        array(names),
        lambda excluded: F.filter(
            coalesce(headers, array()),
            lambda header: ~array_contains(excluded, lower(header["name"])),
        ),
    )[0]


def _get_header(headers_col: str, name: str) -> Column:
    return get(F.filter(headers_col, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _split_message_head(
    df: DataFrame, headers_col: str, prefix: bytes = b"WARC/"
) -> DataFrame:
    """Move the header block, if any, from ``rest`` to ``head``; parse it into ``headers_col``."""
    # Latin-1 decodes every byte to one character, so character offsets equal byte offsets.
    end = instr(decode("rest", "ISO-8859-1"), _BLANK_LINE.decode())
    end = when(substring("rest", 1, len(prefix)) == prefix, nullif(end, lit(0)))
    split_df = with_column_once(df, "end", end).withColumns(
        {
            "head": make_valid_utf8(
                substring("rest", 1, col("end") - 1).cast("string")
            ),
            "rest": substr("rest", coalesce(col("end") + len(_BLANK_LINE), lit(1))),
        }
    )
    lines = regexp_extract_all(
        regexp_replace("head", r"\r\n[ \t]+", " "), lit(r"\r\n([^:\r\n]+:[^\r\n]*)"), 1
    )

    def parse_header(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        header_name = lower(substring_index(line, ":", 1))
        return struct(header_name.alias("name"), value.alias("value"))

    return with_column_once(
        split_df.drop("end"), headers_col, transform(lines, parse_header)
    )
