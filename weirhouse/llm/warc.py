"""Read WARC files (ISO 28500) into a DataFrame. Each task streams whole files record by record."""

import gzip
import io
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.llm.corpus import resolve_arrow_path

WARC_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, fetched_at timestamp, profile string, "
    "truncated boolean, status int, headers array<struct<name: string, value: string>>, body binary"
)

_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield a dict of ``WARC_RECORD_SCHEMA`` fields per record, leaving the date as a string.

    Header names are lowercased. A block that is not an HTTP response is returned whole as ``body``.
    A record that ends early or lacks a valid length is marked ``truncated``, and parsing resumes at
    the next WARC version line.
    """
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        warc_headers = dict(_parse_header_fields(stream))
        raw_length = warc_headers.get("content-length", "")
        content_length = (
            int(raw_length) if raw_length.isdecimal() and len(raw_length) < 11 else None
        )
        block = stream.read(content_length or 0)
        status, http_headers, body = _parse_http_response(block)
        yield {
            "record_id": warc_headers.get("warc-record-id"),
            "record_type": warc_headers.get("warc-type"),
            "url": warc_headers.get("warc-target-uri", "").strip("<>") or None,
            "fetched_at": warc_headers.get("warc-date"),
            "profile": warc_headers.get("warc-profile"),
            "truncated": "warc-truncated" in warc_headers
            or len(block) != content_length,
            "status": status,
            "headers": http_headers,
            "body": body,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into a DataFrame with ``WARC_RECORD_SCHEMA``.

    Bodies are kept exactly as the server sent them. Unparseable dates become null.
    """
    schema = StructType.fromDDL(WARC_RECORD_SCHEMA.replace("timestamp", "string"))
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_file_records, uris)):
            buffer.append(record)
            buffered_bytes += len(record["body"])
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    records_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, schema)
    )
    return records_df.withColumn(
        "fetched_at", F.col("fetched_at").try_cast("timestamp")
    )


def _read_file_records(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_arrow_path(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        yield from parse_records(
            io.BufferedReader(gzip.open(stream), 1 << 16) if is_gzipped else stream
        )


def _parse_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse name-value pairs up to the first empty line, unfolding indented continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    if not block.startswith(b"HTTP/"):
        return None, [], block
    stream = io.BytesIO(block)
    status = stream.readline().partition(b" ")[2][:3]
    return (
        int(status) if status.isdigit() else None,
        _parse_header_fields(stream),
        stream.read(),
    )
