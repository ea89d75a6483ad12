"""All WARC records in these tests are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from starmart.llm.warc import (
    canonicalize_url,
    parse_records,
    read_archives,
    resolve_revisits,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, create_df, settings

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(record_id, url, minute, http_headers="", payload=None, status=200, more=""):
    """Build a WARC response record, or a revisit record if ``payload`` is None."""
    warc_type, status = ("revisit", 304) if payload is None else ("response", status)
    header_lines = "".join(f"{line}\r\n" for line in http_headers.split("|") if line)
    http_message = f"HTTP/1.1 {status} Whatever\r\n{header_lines}\r\n".encode() + (
        payload or b""
    )
    timestamp = (
        minute is not None
        and (datetime(2024, 1, 1) + timedelta(minutes=minute)).isoformat()
    )
    warc_header = (
        f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {timestamp}Z\r\nWARC-Profile: {REVISIT_PROFILE}\r\n{more}"
        f"Content-Length: {len(http_message)}\r\n\r\n"
    )
    return (warc_header.encode() + http_message + b"\r\n\r\n",)


def resolve(spark, records):
    parsed_df = parse_records(create_df(spark, records, "record binary").repartition(3))
    return resolve_revisits(
        with_conflicting_columns(parsed_df).withColumn("original", lit(1))
    )


def test_revisits_are_validated_against_latest_prior_full_response(spark):
    large_payload = b"\xff\r\n\r\n" * 300_000
    record_with_digest = record(
        "tie 2", "http://b.example", 1, "", b"", more="WARC-Payload-Digest: A\r\n"
    )
    records = [
        record("old", "http://a.example/x", 1, 'ETag: "1"', b"old"),
        record(
            "new",
            "https://www.A.example:443/x/",
            5,
            'ETag: "2"|Last-Modified: Mon',
            large_payload,
        ),
        record("error", "http://a.example/x", 6, 'ETag: "3"', b"gone", status=404),
        record("too early", "http://a.example/x", 1, 'ETag: "1"'),
        record("between", "http://a.example/x#top", 5, 'ETag: W/"1"'),
        record(
            "by tag",
            "<http://a.example/x?utm_source=z>",
            9,
            'ETag: "2"|Last-Modified: Tue',
        ),
        record("by date", "http://a.example/x", 9, "Last-Modified: Mon"),
        record("by date", "http://a.example/x", 9, "Last-Modified: Mon"),
        record("stale", "http://a.example/x", 9, 'ETag: "1"'),
        record("undated", "http://a.example/x", None, 'ETag: "2"'),
        record("no url", "", 9),
        record("no url either", "", 1, payload=b"x"),
        record("tie 1", "http://b.example", 1, payload=b"one"),
        record_with_digest,
        record_with_digest,
        record("bare", "http://b.example", 2),
        record("by digest", "http://b.example", 2, more="WARC-Payload-Digest: b\r\n"),
        record("tagged", "http://b.example", 2, 'ETag: "1"'),
        (None,),
        (b"",),
        (b"WARC/1.0\r\nWARC-Type: revi",),
    ]
    actual_df = resolve(spark, records).select(
        "record_id", "outcome", "original_id", "payload"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            ("too early", "no_original", None, None),
            ("between", "resolved", "old", b"old"),
            ("by tag", "resolved", "new", large_payload),
            ("by date", "resolved", "new", large_payload),
            ("by date", "resolved", "new", large_payload),
            ("stale", "validator_mismatch", "new", None),
            ("undated", "no_original", None, None),
            ("no url", "no_original", None, None),
            ("bare", "resolved", "tie 2", b""),
            ("by digest", "validator_mismatch", "tie 2", None),
            ("tagged", "unverifiable", "tie 2", None),
        ]
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = "Content-Length: 4|Set-Cookie: a|Set-Cookie: b|Server: one| two|Content-Type: text/x"
    revisit_headers = "Content-Length: 0|SET-COOKIE: c|Connection: close, X-Hop|X-Hop: 1|Expires: a: b"
    records = [
        record("full", "u", 1, original_headers, b"page"),
        record("again", "u", 2, revisit_headers),
    ]
    (row,) = resolve(spark, records).collect()
    assert row.http_status == 200
    assert [tuple(header) for header in row.http_headers] == [
        ("content-length", "4"),
        ("server", "one two"),
        ("content-type", "text/x"),
        ("set-cookie", "c"),
        ("expires", "a: b"),
    ]


def test_resolves_skewed_url_across_partitions(spark):
    rng = random.Random(1)
    urls = rng.choices(["hot", *"abcdefghi"], [27, *[1] * 9], k=600)
    captures = [
        (f"{n:03d}", url, rng.randrange(200), n % 12 == 0) for n, url in enumerate(urls)
    ]
    records = [
        record(*capture, "", b"x" if is_full else None)
        for *capture, is_full in captures
    ]

    def find_original_id(url, minute):
        prior_responses = [
            (t, record_id)
            for record_id, u, t, is_full in captures
            if is_full and u == url and t < minute
        ]
        return max(prior_responses)[1] if prior_responses else None

    expected = [
        (record_id, find_original_id(*lookup_key))
        for record_id, *lookup_key, is_full in captures
        if not is_full
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(
            resolve(spark, records).select("record_id", "original_id")
        ) == to_multiset(expected)


def test_plain_and_gzipped_files_are_read_record_by_record(spark, tmp_path):
    payload = b"\r\n\r\nWARC/1.1\r\n\x00"
    (response,), (revisit,) = record("full", "u", 1, "", payload), record(
        "again", "u", 2
    )
    (tmp_path / "day 1.warc.gz").write_bytes(
        gzip.compress(revisit) + gzip.compress(response)
    )
    (tmp_path / "day 2.warc").write_bytes(revisit * 2)
    actual_df = resolve_revisits(parse_records(read_archives(spark, str(tmp_path))))
    assert to_multiset(actual_df.select("record_id", "payload")) == to_multiset(
        [("again", payload)] * 3
    )

    (tmp_path / "day 3.warc").write_bytes(response[:-9])
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).count() == 0


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user@WWW.Example.COM.:80/A/?b=2&utm_x=1&a=1#f": "example.com/A?a=1&b=2",
        "https://example.com:8080": "example.com:8080",
        "https://example.com/?": "example.com",
        " ": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases
