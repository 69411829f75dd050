"""Tests for partner message formats and schema migration."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import plain_avro
from tests.support.model import (
    ReferenceModel,
    assert_rows,
    client_columns,
    coordinates,
    distinct,
    fields,
    labels,
    collect_rows,
)
from tests.support.odd_tables import array, decimal, enum, logical, optional, record
from tests.test_ingest import TOPIC, make_catalog, make_messages_df
from weirhouse.operators.migration import convert_to_latest_schema
from weirhouse.plans import partners

WALLET_FIELDS = (
    "move_id device_id to_account from_account points move_kind memo rate "
    "extract_client_timestamp channel"
)


@pytest.fixture
def broker(tables):
    return ReferenceModel(tables.folder, "partner_messages", "partner_schemas")


def with_field_attributes(schema, **attributes):
    """Return a copy of a record schema with extra field attributes, such as aliases or defaults."""
    return {
        **schema,
        "fields": [
            {**field, **attributes.get(field["name"], {})} for field in schema["fields"]
        ],
    }


def migrated(spark, old_schema, new_schema, *payloads):
    messages_df = make_messages_df(
        spark,
        *((1, plain_avro.encode(old_schema, payload)) for payload in payloads),
        (1, b""),
    )
    result_df = convert_to_latest_schema(
        messages_df, make_catalog(old_schema, new_schema), TOPIC
    ).orderBy("msg_offset")
    *converted_rows, truncated_row = collect_rows(result_df.select("status", "payload"))
    assert truncated_row == ("undecodable", None)
    return [payload or status for status, payload in converted_rows]


def test_resolves_nested_values_by_field_name_enum_symbol_and_union_branch(spark):
    old_line = record("Line", kind=enum("Kind", "A", "B"), size=["null", "int", "long"])
    new_line = record("Line", amount="int", kind=enum("Kind", "C", "A"))
    old_schema = record(lines=array(old_line), price="float", tag="string", gone="int")
    new_schema = record(
        tag=["null", "long", "bytes"],
        price=optional("double"),
        lines=array(with_field_attributes(new_line, amount={"aliases": ["size"]})),
    )
    items = ("A", 3), ("B", 3), ("A", None)
    line_arrays = [], *([{"kind": kind, "size": size}] for kind, size in items)
    payloads = (
        {"lines": lines, "price": 0.5, "tag": "7", "gone": 1} for lines in line_arrays
    )
    assert migrated(spark, old_schema, new_schema, *payloads) == [
        ((None, b"7"), 0.5, ()),
        ((None, b"7"), 0.5, ((3, "A"),)),
        "incompatible",
        "incompatible",
    ]


@pytest.mark.parametrize("new", [record(a="int"), record(a="string"), record(A="long")])
def test_narrowing_and_type_or_name_mismatches_are_incompatible(spark, new):
    assert migrated(spark, record(a="long"), new, {"a": 1}) == ["incompatible"]


def test_messages_are_undecodable_with_empty_catalog(spark):
    result_df = convert_to_latest_schema(
        make_messages_df(spark, (1, b"\2")), make_catalog(), TOPIC
    )
    assert_rows(result_df.select("status"), [("undecodable",)])


def test_added_fields_use_default_values(spark):
    added_fields = {
        "price": (decimal(5, 2), "\u00ff", Decimal("-0.01")),
        "day": (logical("int", "date"), 1, date(1970, 1, 2)),
        "at": (
            logical("long", "timestamp-millis"),
            2000,
            datetime(1970, 1, 1, 0, 0, 2),
        ),
        "wall": (logical("long", "local-timestamp-micros"), 0, datetime(1970, 1, 1)),
        "list": (array("long"), [1, 2], (1, 2)),
        "map": ({"type": "map", "values": "int"}, {"k": 1}, (("k", 1),)),
        "none": ({"type": "map", "values": "int"}, {}, ()),
        "inner": (record("Inner", b="bytes"), {"b": "x"}, (b"x",)),
        "either": (["int", "string"], 4, (4, None)),
        "maybe": (optional("string"), None, None),
    }
    new_schema = record(
        a="long",
        **{name: avro_type for name, (avro_type, _, _) in added_fields.items()},
    )
    new_schema = with_field_attributes(
        new_schema,
        **{name: {"default": value} for name, (_, value, _) in added_fields.items()},
    )
    expected = 1, *(value for _, _, value in added_fields.values())
    assert migrated(spark, record(a="int"), new_schema, {"a": 1}) == [expected]


def test_wallet_moves_are_migrated_or_flagged_with_failure_status(run, broker):
    def matches_type(value, avro_type):
        if isinstance(avro_type, list):
            return any(matches_type(value, branch) for branch in avro_type)
        if isinstance(avro_type, dict):
            return value in avro_type["symbols"]
        python_types = {
            "null": type(None),
            "long": int,
            "double": int | float,
            "string": str,
        }
        return isinstance(value, python_types[avro_type])

    def unwrap_union(value):
        branches = value.values() if isinstance(value, dict) else [value]
        return next((branch for branch in branches if branch is not None), None)

    def migrate_payload(old_payload):
        if old_payload is None:
            return "undecodable", None
        new_payload = {}
        for field in broker.latest_schema("wallet-moves").record["fields"]:
            names = field["name"], *field.get("aliases", ())
            values = [
                unwrap_union(old_payload[name]) for name in names if name in old_payload
            ]
            if not (
                matches_type(values[0], field["type"]) if values else "default" in field
            ):
                return "incompatible", None
            new_payload[field["name"]] = values[0] if values else field["default"]
        return "migrated", {**new_payload, "rate": float(new_payload["rate"])}

    expected = [
        (
            message.partition_no,
            message.msg_offset,
            status,
            *fields(payload, WALLET_FIELDS),
        )
        for message in distinct(broker.of_topic("wallet-moves"))
        for status, payload in [migrate_payload(broker.written(message))]
    ]
    assert_rows(run(partners.migrate_to_latest_schema), expected)


def test_ingests_kiosk_scans_with_custom_header_and_timestamp_format(run, broker):
    schema = broker.latest_schema("kiosk-scans").record

    def build_row(message):
        payload = plain_avro.decode(schema, (message.msg_value or b"")[9:])
        ts = message.msg_timestamp
        payload_values = fields(
            payload, "scan_id device_id outcome gate extract_client_timestamp"
        )
        ts_match = re.fullmatch(r"(..)\.(..)\.(....) (.*)", payload_values[-1] or "")
        normalized = {
            "extract_client_timestamp": ts_match and ts_match.expand(r"\3-\2-\1T\4")
        }
        return (
            *coordinates(message),
            *payload_values,
            ts,
            *labels(ts),
            *client_columns(normalized),
        )

    assert_rows(
        run(partners.ingest_foreign_format),
        map(build_row, broker.of_topic("kiosk-scans")),
    )


def test_counts_valid_messages_that_latest_partner_schemas_cannot_decode(run, broker):
    decodable = (message for message, _ in broker.records(distinct(broker.messages)))
    lost_counts = Counter(
        message.topic for message in decodable if broker.latest(message) is None
    )
    lost_df = run(partners.partner_schema_misreads).filter("outcome = 'lost'")
    assert_rows(lost_df.groupBy("topic").sum("n_messages"), lost_counts.items())
