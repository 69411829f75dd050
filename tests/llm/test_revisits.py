"""Test WARC reading and revisit resolution on synthetic crawls."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support.model import assert_rows
from weirhouse.llm.revisits import canonical_url, resolve_revisits
from weirhouse.llm.warc import WARC_RECORD_SCHEMA, read_warc
from weirhouse.runtime import create_local_dataframe

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    name,
    url,
    second,
    headers,
    kind="response",
    profile=None,
    truncated=None,
    status=200,
):
    fetched_at = (
        None
        if second is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=second)
    )
    header_pairs = None if headers is None else list(headers.items())
    return (
        name,
        kind,
        url,
        fetched_at,
        profile,
        truncated,
        status,
        header_pairs,
        f"body of {name}".encode(),
    )


def revisit(name, url, second, headers):
    return record(name, url, second, headers, "revisit", PROFILE, status=None)


def resolve(spark, workspace, records):
    return resolve_revisits(
        with_conflicting_columns(
            create_local_dataframe(spark, records, WARC_RECORD_SCHEMA)
        ),
        workspace,
    )


def test_canonicalizes_url_variants(spark):
    cases = [
        ("HTTPS://me@WWW.Example.org.:443?utm_source=x#top", "example.org/"),
        ("http://example.org:8080/A/?b=2&&a=1&gclid=3", "example.org:8080/A/?a=1&b=2"),
        ("http://example.org/a@b?utmost=1", "example.org/a@b?utmost=1"),
        ("", None),
        (None, None),
    ]
    df = create_local_dataframe(spark, cases, "url string, canonical string")
    assert_rows(df.select("url", canonical_url(F.col("url"))), cases)


def test_resolves_by_cache_validators_and_merges_only_allowed_headers(spark, workspace):
    url = "http://example.org/"
    etag_header = {"ETag": '"1"'}
    stored_headers = {
        "Content-Type": "text/html",
        "Date": "old",
        **etag_header,
        "Last-Modified": "Monday",
    }
    revisit_headers = {
        "ETAG": 'W/"1"',
        "date": "new",
        "Content-Type": "none",
        "Set-Cookie": "a=b",
    }
    records = [
        *[record("full", url, 10, stored_headers)] * 2,
        record("error", url, 11, etag_header, status=500),
        record("cut", url, 12, etag_header, truncated=True),
        record("request", url, 13, None, kind="request", status=None),
        (None,) * 9,
        *[revisit("by tag", "https://www.example.org", 20, revisit_headers)] * 2,
        record("by date", url, 21, {"last-modified": "Monday"}, status=304),
        revisit("tag wins", url, 22, {"etag": '"2"', "last-modified": "Monday"}),
        revisit("bare", url, 23, None),
        revisit("same instant", url, 10, etag_header),
        revisit("no url", None, 24, etag_header),
        revisit(None, url, None, etag_header),
    ]
    resolved_df = resolve(spark, workspace, records)
    assert_rows(
        resolved_df.select(
            "record_id", "outcome", "response_id", F.col("body").cast("string")
        ),
        [
            (name, "resolved", "full", "body of full")
            for name in ("by tag", "by tag", "by date")
        ]
        + [("tag wins", "changed", "full", None), ("bare", "unverified", "full", None)]
        + [
            (name, "no_response", None, None)
            for name in ("same instant", "no url", None)
        ],
    )
    assert resolved_df.filter("record_id = 'by tag'").first().headers == [
        ("content-type", "text/html"),
        ("last-modified", "Monday"),
        ("etag", 'W/"1"'),
        ("date", "new"),
    ]


@pytest.mark.usefixtures("without_broadcast")
def test_skewed_urls_with_timestamp_ties_match_brute_force(
    spark, workspace, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)

    def generate_visits(prefix, count, duration_seconds):
        return [
            (
                f"{prefix}{n}",
                f"http://example.org/{rng.choice('aaaabcde')}",
                rng.randrange(duration_seconds),
            )
            for n in range(count)
        ]

    responses = generate_visits("r", 60, 20)
    revisits = generate_visits("v", 900, 100)
    headers = {"etag": "same"}
    expected = []
    for name, url, second in revisits:
        earlier = [
            (ts, resp_id)
            for resp_id, resp_url, ts in responses
            if resp_url == url and ts < second
        ]
        expected.append((name, f"body of {max(earlier)[1]}" if earlier else None))
    records = [record(*row, headers) for row in responses] + [
        revisit(*row, headers) for row in revisits
    ]
    resolved_df = resolve(spark, workspace, records)
    assert_rows(resolved_df.selectExpr("record_id", "string(body)"), expected)
    # One shuffle for the revisits and one for the response bodies.
    assert (
        resolved_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_empty_input_produces_no_rows(spark, workspace):
    assert resolve(spark, workspace, []).count() == 0


def test_reads_plain_and_gzipped_warc_with_malformed_records(spark, tmp_path):
    def encode_record(name, block, length=None, date="2024-01-01T00:00:09Z"):
        fields = f"WARC-Record-ID: {name}\r\nWARC-Target-URI: <http://example.org/>"
        fields += f"\r\nWARC-Date: {date}"
        header = (
            f"WARC/1.1\r\n{fields}\r\nContent-Length: {length or len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    body = b"\xff\r\n\r\nWARC/1.1\r\n"
    records = [
        encode_record("http", b"HTTP/1.1 200 OK\r\nVary: a,\r\n b\r\n\r\n" + body),
        encode_record("no length", b"skipped", length="x", date="never"),
        encode_record("cut", b"short", length=99),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b c.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, str(tmp_path)).filter("url = 'http://example.org/'")
    columns = (
        "record_id",
        "second(fetched_at)",
        "truncated",
        "status",
        "headers.value",
        "body",
    )
    expected = [
        ("http", 9, False, 200, ["a, b"], body),
        ("no length", None, True, None, [], b""),
        ("cut", 9, True, None, [], b"short\r\n\r\n"),
    ]
    assert_rows(records_df.selectExpr(*columns), expected * 2)
