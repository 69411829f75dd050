"""Tests for column functions, ingest settings and runtime helpers."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import model
from tests.support.model import collect_rows
from tests.support.odd_tables import EDGE_CASE_TIMES
from weirhouse.functions import times
from weirhouse.functions.text import parse_unsigned_long
from weirhouse.functions.types import (
    IncompatibleTypesError,
    as_struct,
    conform_to_schema,
    merge_types,
)
from weirhouse.runtime import collect_bounded, in_parallel, create_local_dataframe
from weirhouse.settings import IngestSettings


def test_minute_buckets_restart_every_hour(spark):
    widths = (1, 7, 15, 30, 60, 90)
    timestamps = [(datetime(2024, 1, 1, 10, minute, 59),) for minute in range(60)]
    labels = [times.minute_label("time", width) for width in widths]
    assert collect_rows(
        create_local_dataframe(spark, timestamps, "time timestamp").select(labels)
    ) == [
        tuple(f"{minute // width * width:02d}" for width in widths)
        for minute in range(60)
    ]


@pytest.mark.parametrize("width", [0, -5, 7.5, "30", True, None])
def test_bucket_width_must_be_positive_integer(spark, width):
    with pytest.raises(ValueError, match="positive whole number"):
        times.minute_label("time", width)


def test_partition_labels_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 29),
        None,
    ]
    df = create_local_dataframe(spark, zip(timestamps), "time timestamp")
    assert collect_rows(df.select(*times.time_partitions("time").values())) == [
        ("1969-12-31", "23", "30"),
        ("2024-02-29", "00", "00"),
        (None, None, None),
    ]


def test_client_time_parsing_requires_exact_format(spark):
    df = create_local_dataframe(spark, zip(EDGE_CASE_TIMES), "text string")
    expected = [(model.parse_client_time(text),) for text in EDGE_CASE_TIMES]
    assert collect_rows(df.select(times.client_time("text"))) == expected


def test_parse_unsigned_long_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "1\n": None,
        "-1": None,
        "٣": None,
    }
    df = create_local_dataframe(spark, zip(cases), "text string")
    assert collect_rows(df.select(parse_unsigned_long(F.col("text")))) == list(
        zip(cases.values())
    )


def test_merge_types_adds_fields_and_widens_types(spark):
    old_schema = as_struct(
        "a int, gone string, items array<struct<x: float>>, price decimal(5,2)"
    )
    new_schema = as_struct(
        "price decimal(6,1), A bigint, items array<struct<y: date, x: double>>, b int"
    )
    assert merge_types(old_schema, new_schema) == as_struct(
        "a bigint, gone string, items array<struct<x: double, y: date>>, price decimal(7,2), b int"
    )
    with pytest.raises(IncompatibleTypesError, match="items.x"):
        merge_types(old_schema, as_struct("items array<struct<x: string>>"))


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, array(named_struct('x', 1, 'y', 2), NULL) AS items"
    )
    target_schema = (
        "missing date, items array<struct<y: bigint, z: string>>, `a.b` bigint"
    )
    assert collect_rows(conform_to_schema(df, target_schema)) == [
        (None, ((2, None), None), 1)
    ]


def test_default_batch_cap_scales_with_trigger_interval():
    assert IngestSettings().batch_cap == 54_000_000
    assert IngestSettings(trigger_seconds=60).batch_cap == 1_800_000
    assert IngestSettings(max_batch_messages=10).batch_cap == 10


@pytest.mark.parametrize(
    "wrong",
    [
        {"decode_mode": "lenient"},
        {"starting_position": "middle"},
        {"max_files": 0},
        {"max_batch_messages": 0},
        {"trigger_seconds": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        IngestSettings(**wrong)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), "numbers", limit=3)


def test_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        in_parallel(spark, lambda n: 1 / n, [1, 0])
