"""Small edge-case tables with many ties, nulls, duplicates, boundary timestamps and malformed values.

All data, including the corrupted messages, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import plain_avro
from weirhouse.sources.tables import SCHEMAS

LEAP_DAY = datetime(2024, 2, 29)
TICK = timedelta(microseconds=1)


def record(name="Row", /, **field_types):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field, "type": avro_type}
            for field, avro_type in field_types.items()
        ],
    }


def optional(avro_type):
    return ["null", avro_type]


def array(items):
    return {"type": "array", "items": items}


def enum(name, *symbols):
    return {"type": "enum", "name": name, "symbols": list(symbols)}


def logical(base_type, name, **attributes):
    return {"type": base_type, "logicalType": name, **attributes}


def decimal(precision, scale):
    return logical("bytes", "decimal", precision=precision, scale=scale)


_CLIENT_TIME_FIELDS = {"extract_client_timestamp": optional("string")}
_EVENT_FIELDS = dict(
    event_id=optional("long"),
    device_id="long",
    account_id=optional("long"),
    event_type="string",
    screen=optional("string"),
    duration_ms=optional("int"),
    **_CLIENT_TIME_FIELDS,
)
_APP_SCHEMA = record(
    "App", platform=enum("Platform", "PHONE", "WEB"), app_version=optional("string")
)
_ADDED_EVENT_FIELDS = dict(
    parent_event_id=optional("long"),
    app=optional(_APP_SCHEMA),
    experiments=optional(array("string")),
    network=optional("string"),
    props=optional({"type": "map", "values": "string"}),
)
_PAYMENT_FIELDS = dict(
    payment_id=optional("long"),
    device_id="long",
    event_id=optional("long"),
    amount=decimal(12, 2),
    currency="string",
    status=enum("Status", "AUTHORIZED", "CAPTURED"),
    **_CLIENT_TIME_FIELDS,
)
_BASKET_SCHEMA = optional(
    array(record("Line", sku="string", quantity="int", unit_price=decimal(12, 2)))
)
_PROFILE_FIELDS = dict(
    device_id="long",
    account_id=optional("long"),
    country=optional("string"),
    tier="string",
)
CRASH_SCHEMA = record(
    report_id=logical("string", "uuid"),
    device_id="long",
    fatal="boolean",
    severity=enum("Severity", "LOW", "HIGH"),
    battery=optional("float"),
    uptime_s=["float", "double"],
    free_bytes=["int", "long"],
    exit_code=["null", "int", "string"],
    cpu_load=decimal(6, 3),
    build_hash={"type": "fixed", "name": "Hash", "size": 2},
    minidump=optional("bytes"),
    build_date=logical("int", "date"),
    crashed_at=logical("long", "timestamp-millis"),
    booted_at=logical("long", "timestamp-micros"),
    wall_clock=logical("long", "local-timestamp-micros"),
    alarm_ms=logical("int", "time-millis"),
    frames=array(record("Frame", unit="string", line_no=optional("int"))),
    counters={"type": "map", "values": "long"},
    log_tail="string",
    **_CLIENT_TIME_FIELDS,
)

OLD_EVENT, NEW_EVENT = 1, 2**31 + 5
SCHEMAS_BY_ID = {
    OLD_EVENT: record(**_EVENT_FIELDS),
    NEW_EVENT: record(**_EVENT_FIELDS, **_ADDED_EVENT_FIELDS),
    3: record(**_PAYMENT_FIELDS),
    4: record(**_PAYMENT_FIELDS, basket=_BASKET_SCHEMA),
    5: record(**_PROFILE_FIELDS, storage_bytes="int", **_CLIENT_TIME_FIELDS),
    6: record(**_PROFILE_FIELDS, storage_bytes="long", **_CLIENT_TIME_FIELDS),
    7: CRASH_SCHEMA,
}
SCHEMA_IDS_BY_TOPIC = {
    "app-events": (OLD_EVENT, NEW_EVENT, NEW_EVENT),
    "stg-app-events": (OLD_EVENT,),
    "payment-events": (3, 4),
    "device-profiles": (5, 6),
    "crash-reports": (7,),
}
EDGE_CASE_SCHEMAS = {
    "app-events-key": ['"long"'],
    "silent-value": [json.dumps(record(device_id="long", **_CLIENT_TIME_FIELDS))],
    "upper-VALUE": [json.dumps(record(a="int"))],
    "twice-value-value": ['{"type": "record", "name": "R", "fields": []}'],
    "not-json-value": [json.dumps(record(a="int")), "message Ping {}"],
    "two-docs-value": [
        json.dumps(record(a="int")),
        '{"doc": "one", "doc": "two", "type": "record", "fields": [{"name": "b", "type": "int"}]}',
    ],
    "trailing-value": [json.dumps(record(**_CLIENT_TIME_FIELDS)) + " junk"],
    "no-list-value": [
        '{"type": "record", "fields": {"name": "dt"}}',
        '["record"]',
        "null",
    ],
    "clashing-value": [
        json.dumps(
            record(
                Hour="int",
                inner=record("I", dt="int"),
                OFFSET="long",
                **_CLIENT_TIME_FIELDS,
            )
        )
    ],
    "numeric-time-value": [
        json.dumps(record(extract_client_timestamp=["null", "string", "long"]))
    ],
    "evolving-value": [
        '{"type": "record", "fields": [{"name": "a", "type": {"type": "array", "items": "int"}},'
        ' {"name": "b", "type": ["null", "int"], "default": null}, {"name": "c", "type": "int"}]}',
        '{"fields":[{"type":["int","null"],"name":"b"},{"name":"b","type":"long","default":1},'
        '{"name":"a","doc":"moved","type":{"items":"int","type":"array"}},'
        '{"name":"C","type":"int","default":0}],"type":"record"}',
        '"string"',
        json.dumps(record(extract_client_timestamp=["string", "null"])),
    ],
}
EDGE_CASE_TIMES = (
    None,
    "",
    "junk",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:59",
    "2036-02-29T10:00:00",
    "2023-02-29T10:00:00",
    "2024-02-20T24:00:00",
    "2024-02-20T10:00:60",
    "2024-02-20T10:00:00\n",
    "  2024-02-20T10:00:00 ",
    "\t2024-02-20T10:00:00",
    "2024-2-3 4:5:6",
    "2024-02-20  10:00:00",
    "1969-12-31T23:59:59.9999999999Z",
    "2024-02-20T10:00:00.",
    "2024-02-20T10:00:00+18:00",
    "2024-02-20T10:00:00+18:01",
    "2024-02-20T10:00:00-03:30",
    "2024-02-20T10:00:00+05:60",
    "1899-12-31 23:59:59",
    "1708423200999",
    "170842320099",
    "２０２４-02-20T10:00:00",
)


def encode_message(schema_id, **payload):
    """Encode a message value in the Confluent wire format using a schema from ``SCHEMAS_BY_ID``."""
    return (
        b"\0"
        + schema_id.to_bytes(4)
        + plain_avro.encode(SCHEMAS_BY_ID[schema_id], payload)
    )


def event_message(
    offset, time=LEAP_DAY, schema_id=NEW_EVENT, topic="app-events", **payload
):
    """Build a Kafka envelope row for an event in partition 0. ``event_id`` defaults to the offset."""
    event = {"event_id": offset, "device_id": 1, "event_type": "tap", **payload}
    return b"1", encode_message(schema_id, **event), topic, 0, offset, time, 0


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(folder, seed=0, **overrides):
    """Write all tables; those named in ``overrides`` use the given rows instead of generated ones."""
    rng = random.Random(seed)
    messages = _messages(rng)
    commits, audit_records = _make_commits_and_audit(rng)
    tables = {
        "kafka_messages": messages,
        "schema_versions": schema_versions(),
        "topic_assignments": [
            ("production", "app-events", [0, None, 1, 1]),
            ("production", "payment-events", [0, 1, 2, 9]),
            ("production", "silent", [0]),
            ("staging", "stg-app-events", [0, 1]),
            ("staging", "schemaless", [0]),
            ("staging", "crash-reports", []),
        ],
        "consumer_offsets": _make_consumer_offsets(messages),
        "landed_events": _make_landed_events(rng),
        "device_snapshot": [
            (
                device_id,
                rng.choice([None, 1, 50]),
                rng.choice([None, " de"]),
                "free",
                1,
                _random_boundary_timestamp(rng),
            )
            for device_id in (*range(1, 30, 2), 500)
        ],
        "table_commits": commits,
        "audit_records": audit_records,
        "stored_messages": [
            message[2:6] for message in rng.choices(messages, k=len(messages))
        ],
        **_make_partner_tables(rng),
    }
    for name, rows in {**tables, **overrides}.items():
        write_table(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))
    return folder


def schema_versions():
    registration_times = (
        datetime(2024, 1, 1),
        LEAP_DAY + timedelta(hours=8),
        LEAP_DAY + timedelta(1),
    )
    topic_versions = [
        (
            f"{topic}-value",
            version,
            schema_id,
            json.dumps(SCHEMAS_BY_ID[schema_id]),
            registered_at,
        )
        for topic, schema_ids in SCHEMA_IDS_BY_TOPIC.items()
        for version, schema_id, registered_at in zip(
            (2, 9, 10), schema_ids, registration_times
        )
    ]
    edge_case_versions = [
        (subject, 3 * index + 1, 100 + index, schema_text, registration_times[0])
        for subject, schema_texts in EDGE_CASE_SCHEMAS.items()
        for index, schema_text in enumerate(schema_texts)
    ]
    return topic_versions + edge_case_versions


def _random_boundary_timestamp(rng):
    """Return a timestamp at or near a batch, partition or range boundary."""
    minutes = rng.choice([370, 480, 510, 720, 960, 1185, 1570])
    jitter_micros = rng.choice([-59e6, -1, 0, 0, 1, 999_999])
    return LEAP_DAY + timedelta(minutes=minutes) + jitter_micros * TICK


def _random_client_time(rng, received_at):
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMES)
    delay = timedelta(
        seconds=rng.choice([-86400, -301, -300, 0, 1, 61, 1800, 1801, 7 * 86400])
    )
    return (received_at - delay).isoformat(timespec="seconds")


def _random_payload(rng, received_at):
    """Return a random payload covering the fields of every schema in ``SCHEMAS_BY_ID``."""
    line_item = {
        "sku": "é",
        "quantity": rng.choice([-2, 2**31 - 1]),
        "unit_price": Decimal("9999.99"),
    }
    choices = dict(
        event_id=[None, *range(25), 1000],
        payment_id=[None, *range(12)],
        device_id=[1, 1, 1, *range(8)],
        account_id=[None, 1],
        event_type=["checkout", "checkout", "tap", "Checkout", "", "tap\n"],
        screen=[None, "", " ", "設定", "x" * 200],
        duration_ms=[None, -1, 0, 2**31 - 1],
        parent_event_id=[None, -(2**63), 2**63 - 1],
        app=[None, {"platform": "WEB"}, {"platform": "PHONE", "app_version": "1"}],
        experiments=[None, [], ["b", "a", "b"]],
        network=[None, "wifi"],
        props=[None, {}, {"\U0001f600": "", "\uff5e": "1", "a": "2"}],
        amount=[Decimal("-1.28"), Decimal("0.00"), Decimal("9999999999.99")],
        currency=["EUR", ""],
        status=["AUTHORIZED", "AUTHORIZED", "CAPTURED"],
        basket=[None, [], [line_item, line_item]],
        country=[None, "DE", "DE", "DE"],
        tier=["free"],
        storage_bytes=[0, 2**31 - 1],
        report_id=["00000000-0000-0000-0000-000000000001"],
        fatal=[False, True],
        severity=["LOW", "HIGH"],
        battery=[None, 0.5],
        uptime_s=[0.1],
        free_bytes=[-1, 2**40],
        exit_code=[None, 0, "", "SIGKILL"],
        cpu_load=[Decimal("-999.999"), Decimal("0.128")],
        build_hash=[b"\x00\xff"],
        minidump=[None, b"", b"\xab" * 300],
        build_date=[-1, 19782],
        crashed_at=[-1, 1709164800123],
        booted_at=[-1, 1709164800123456],
        wall_clock=[1711848600000001],
        alarm_ms=[0, 86399999],
        frames=[[], [{"unit": "b"}, {"unit": "a", "line_no": 3}]],
        counters=[{}, {"z": 1, "a": -1}],
        log_tail=["", "long " * 500],
    )
    payload = {name: rng.choice(values) for name, values in choices.items()}
    return {
        **payload,
        "extract_client_timestamp": _random_client_time(rng, received_at),
    }


def _corrupt_value(rng, value):
    return rng.choice(
        [
            None,
            None,
            b"",
            value[:3],
            value[:5],
            value[:-1],
            value + b"trailing",
            b"\x01" + value[1:],
            b"\0\0\0\0\x64" + value[5:],
            value[:5] + b"\xfe" * 9 + b"\x01" + value[5:],
        ]
    )


def _messages(rng):
    rows = []
    message_counts = dict(
        zip(SCHEMA_IDS_BY_TOPIC, (160, 12, 120, 90, 20)), schemaless=6
    )
    for topic, count in message_counts.items():
        offsets = [2**32 - 9, 65530, 0]
        key = None
        value = None
        for _ in range(count):
            timestamp = _random_boundary_timestamp(rng)
            partition = rng.choice([0, 0, 1, 2])
            if value is None or rng.random() < 0.85:
                key = rng.choice(
                    [None, b"", b"\xff", b"-1", b"1\n", b"007", b"7", b"1" * 19]
                )
                key = rng.choice([key, b"1", str(rng.randrange(12)).encode()])
                value = encode_message(
                    rng.choice(SCHEMA_IDS_BY_TOPIC.get(topic, [7])),
                    **_random_payload(rng, timestamp),
                )
                if rng.random() < 0.25:
                    value = (
                        None
                        if topic == "stg-app-events"
                        else _corrupt_value(rng, value)
                    )
            offsets[partition] += rng.choice([1] * 8 + [2, 200_000])
            row = (
                key,
                value,
                topic,
                partition,
                offsets[partition],
                timestamp,
                rng.randrange(2),
            )
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


def _make_consumer_offsets(messages):
    offsets = [row[4] for row in messages if row[2:4] == ("app-events", 0)]
    min_offset = min(offsets)
    max_offset = max(offsets)
    positions_by_consumer = {
        "from the/start": [
            ("app-events", 0, min_offset),
            ("silent", 0, 5),
            ("app-events", 7, 0),
        ],
        "midway": [("app-events", 0, (min_offset + max_offset) // 2)],
        "caught-up": [("app-events", 0, max_offset + 1)],
        "expired": [("app-events", 0, min_offset - 1), ("payment-events", 0, 2**32)],
        "ahead": [("app-events", 0, max_offset + 2)],
    }
    return [
        (
            consumer,
            epoch,
            topic,
            partition,
            offset if epoch == 10 else max_offset + 7,
            LEAP_DAY,
        )
        for consumer, positions in positions_by_consumer.items()
        for topic, partition, offset in positions
        for epoch in (9, 10)
    ]


def _make_landed_events(rng):
    days_and_hours = (15, 0), (20, 14), (22, 0), (25, 0), (25, 14), (27, 0), (28, 0)
    base_times = [datetime(2024, 2, day, hour) for day, hour in days_and_hours]
    rows = []
    for index in range(400):
        ingest_time = (
            rng.choice(base_times) + rng.choice([-1, 0, 0, 1800e6, 3600e6 + 1]) * TICK
        )
        event_id = rng.choice([None] + [index // 2 + 15] * 9)
        base_id = index // 2 + 15
        device_id = rng.choice([None, 1, 1, index // 8])
        values = {
            **_random_payload(rng, ingest_time),
            "topic": "app-events",
            "partition_no": rng.randrange(2),
            "msg_offset": 65000 + index // 3,
            "event_id": event_id,
            "device_id": device_id,
            "account_id": rng.choice([None, device_id, device_id and device_id + 1]),
            "parent_event_id": rng.choice(
                [None] + [base_id - 1] * 20 + [base_id, base_id + 2, 9999]
            ),
            "kafka_ingest_time": ingest_time,
        }
        if rng.random() < 0.1:
            invalid_fields = [
                ("event_type", None),
                ("app", {"platform": "web"}),
                ("experiments", [None]),
            ]
            values.update([rng.choice([*invalid_fields, ("app", {})])])
        row = tuple(
            values[name] for name in StructType.fromDDL(SCHEMAS["landed_events"]).names
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _make_commits_and_audit(rng):
    commits, audit_records = [], []
    for tag, num_batches in (
        ("busy", 150),
        ("odd/name", 30),
        ("steady", 8),
        ("once", 1),
    ):
        start = datetime(2024, 2, 24, 22)
        for version in range(num_batches):
            start += timedelta(
                seconds=rng.choice([0, 1800, 1800, 1800, 2700, 2701, 40000])
            )
            end = start + rng.choice([-5e6, 0, 1.5e6, 1800e6, 1800e6 + 1]) * TICK
            row_count = (
                rng.choice([None, 0, 10, 30, 30, 90, 91, 2**31 - 1])
                if tag != "steady"
                else 7
            )
            row_count_text = rng.choice(
                [str(row_count)] * 5 + [None, " 1", "1\n", "-1", "0" * 19, "5000000000"]
            )
            metrics = {
                "numOutputRows": row_count_text,
                "numFiles": "2",
                "numOutputBytes": "0099",
            }
            metrics = rng.choice([metrics] * 5 + [None, {}, {"numDeletedRows": "40"}])
            commits.append(
                (tag, version * 2, end, rng.choice(["WRITE"] * 5 + ["write"]), metrics)
            )
            audit_records += [(tag, row_count, start, end)] * rng.choice(
                [1] * 8 + [0, 2]
            )
    return commits, audit_records


def _make_partner_tables(rng):
    """Build partner tables for wallet-moves (two schema versions) and kiosk-scans (nine-byte header)."""
    schemas = {
        1: (
            "wallet-moves",
            record(move_id="int", points=["int", "string"], rate="int"),
        ),
        2: ("wallet-moves", record(points="long", move_id="long", rate="double")),
        3: ("kiosk-scans", record(scan_id="long", **_CLIENT_TIME_FIELDS)),
    }
    client_times = "29.02.2024 23:59:59", "30.02.2024 00:00:00", "1.03.2024 00:00:00"
    messages = []
    for offset in range(120):
        schema_id, (topic, schema) = rng.choice(list(schemas.items()))
        payload = {
            "move_id": offset,
            "scan_id": offset,
            "rate": 2 if schema_id == 1 else 0.5,
        }
        payload["points"] = rng.choice([5, "five"] if schema_id == 1 else [2**40])
        payload["extract_client_timestamp"] = rng.choice(
            [None, LEAP_DAY.isoformat(), *client_times]
        )
        header = schema_id.to_bytes(9 if topic == "kiosk-scans" else 5)
        value = header + plain_avro.encode(schema, payload)
        value = _corrupt_value(rng, value) if rng.random() < 0.25 else value
        messages += [
            (None, value, topic, offset % 2, offset, _random_boundary_timestamp(rng), 0)
        ] * rng.choice([1, 2])
    versions = [
        (f"{topic}-value", schema_id, schema_id, json.dumps(schema), LEAP_DAY)
        for schema_id, (topic, schema) in schemas.items()
    ]
    return {"partner_messages": messages, "partner_schemas": versions}
