"""Check the remaining built-in decoding and encoding jobs against brute-force reference results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.support import plain_avro
from tests.support.model import (
    assert_rows,
    client_columns,
    coordinates,
    distinct,
    fields,
    group_by,
    labels,
    lag,
    send_order,
    get_client_time,
)
from weirhouse.plans import decoding, registry, streams, upkeep

EVENT_FIELDS = (
    "event_id device_id account_id event_type screen duration_ms extract_client_timestamp "
    "parent_event_id app experiments network"
)
MILLISECOND = timedelta(milliseconds=1)
HALF_HOUR = timedelta(minutes=30)
slow = pytest.mark.slow


def sorted_map_entries(mapping):
    return None if mapping is None else sorted(mapping.items())


def records_in_send_order(tables, topic):
    return tables.records(sorted(distinct(tables.of_topic(topic)), key=send_order))


def profile_changes(tables):
    """Return each device's ordered (timestamp, payload) changes. A None payload is a tombstone."""
    changes = [
        message
        for message in sorted(
            distinct(tables.of_topic("device-profiles")), key=send_order
        )
        if message.msg_key and message.msg_key.isdigit() and len(message.msg_key) <= 18
        if message.msg_value is None or tables.written(message)
    ]
    return {
        device_id: [
            (message.msg_timestamp, tables.written(message)) for message in messages
        ]
        for device_id, messages in group_by(
            changes, lambda message: int(message.msg_key)
        ).items()
    }


def test_transforms_event_messages_into_table_rows(run, tables):
    def expected_row(message):
        payload = tables.latest(message)
        timestamp = message.msg_timestamp
        values = *fields(payload, EVENT_FIELDS), sorted_map_entries(
            *fields(payload, "props")
        )
        return (
            *coordinates(message),
            *values,
            timestamp,
            *labels(timestamp),
            *client_columns(payload),
        )

    assert_rows(
        run(decoding.transform_app_events),
        map(expected_row, tables.of_topic("app-events")),
    )


def test_dry_run_counts_rows_per_partition(run, tables):
    partitions = group_by(
        tables.consumed(), lambda m: (m.topic, *labels(m.msg_timestamp))
    )

    def expected_row(key):
        payloads = [tables.latest(message) for message in partitions[key]]
        with_client_time = [payload for payload in payloads if get_client_time(payload)]
        return (
            *key,
            len(payloads),
            len(payloads) - payloads.count(None),
            len(with_client_time),
        )

    assert_rows(run(decoding.preview_table_partitions), map(expected_row, partitions))


def test_crash_reports_decode_into_typed_columns(run, tables):
    result_df = run(decoding.decode_all_avro_types)

    def normalize_value(name, value):
        if name == "counters":
            return sorted_map_entries(value)
        return value.hex() if isinstance(value, bytes) else value

    def expected_row(message):
        payload = tables.latest(message) or {}
        values = (
            normalize_value(name, payload.get(name)) for name in result_df.columns[2:]
        )
        return message.partition_no, message.msg_offset, *values

    assert_rows(
        result_df, map(expected_row, distinct(tables.of_topic("crash-reports")))
    )


def test_decodes_messages_by_header_schema_id(run, tables):
    def expected_row(message):
        schema = tables.writer_schema(message)
        payload = tables.written(message)
        decode_info = (
            tables.header_id(message),
            schema and schema.schema_version,
            payload is not None,
        )
        return *coordinates(message)[1:], *decode_info, *fields(payload, EVENT_FIELDS)

    messages = distinct(tables.of_topic("app-events"))
    assert_rows(run(decoding.decode_by_schema_id), map(expected_row, messages))


def test_misread_report_compares_latest_and_writer_schemas(run, tables):
    def lacks_latest_schema_id(message):
        latest_schema = tables.latest_schema(message.topic)
        return (
            latest_schema is None
            or tables.header_id(message) != latest_schema.schema_id
        )

    def classify_message(message):
        latest = tables.latest(message)
        written = tables.written(message)
        if written is None:
            outcome = "undecodable" if latest is None else "unverified"
        elif latest is None:
            outcome = "lost"
        else:
            fields_match = all(
                latest.get(name) == written.get(name) for name in {*latest, *written}
            )
            outcome = "intact" if fields_match else "misread"
        schema = tables.writer_schema(message)
        return message.topic, schema and schema.schema_version, outcome

    non_tombstones = [
        message
        for message in distinct(tables.consumed())
        if message.msg_value is not None
    ]
    expected = [
        (*key, len(messages), max(message.msg_timestamp for message in messages))
        for key, messages in group_by(
            filter(lacks_latest_schema_id, non_tombstones), classify_message
        ).items()
    ]
    assert_rows(run(decoding.latest_schema_misreads), expected)


def test_quality_metrics_count_five_outcomes_per_hour(run, tables):
    def get_outcome_code(message):
        payload = tables.latest(message)
        raw_time, client_time = *fields(
            payload, "extract_client_timestamp"
        ), get_client_time(payload)
        return [message.msg_value, payload, raw_time, client_time, None].index(None)

    def expected_row(key, messages):
        counts = Counter(map(get_outcome_code, messages))
        valid_messages = [
            message for message in messages if get_outcome_code(message) == 4
        ]
        lags = [
            lag(m.msg_timestamp, get_client_time(tables.latest(m)))
            for m in valid_messages
        ]
        lag_stats = (
            (min(lags), max(lags), sum(lags) / len(lags)) if lags else [None] * 3
        )
        return *key, len(messages), *(counts[code] for code in range(5)), *lag_stats

    by_topic_hour = group_by(
        distinct(tables.messages),
        lambda m: (m.topic, m.msg_timestamp.replace(minute=0, second=0, microsecond=0)),
    )
    assert_rows(
        run(decoding.topic_quality_metrics),
        [expected_row(*group) for group in by_topic_hour.items()],
    )


def test_explodes_baskets_into_payment_lines(run, tables):
    expected = []
    for message, payment in records_in_send_order(tables, "payment-events"):
        for line_no, line in list(enumerate(payment.get("basket") or [], 1)) or [
            (0, None)
        ]:
            prefix = (
                *coordinates(message)[1:],
                line_no,
                *fields(payment, "payment_id status currency"),
            )
            line_total = line and line["quantity"] * line["unit_price"] + 0
            expected.append(
                (*prefix, *fields(line, "sku quantity unit_price"), line_total)
            )
    assert_rows(run(decoding.unnest_payment_lines), expected)


def test_encodes_landed_rows_with_latest_schema(run, tables):
    schema = tables.latest_schema("app-events")

    def expected_row(event):
        try:
            body = plain_avro.encode(schema.record, vars(event))
            value = (b"\0" + schema.schema_id.to_bytes(4) + body).hex()
        except plain_avro.MalformedAvroError:
            value = None
        return (
            *coordinates(event),
            None if event.device_id is None else str(event.device_id),
            value,
        )

    assert_rows(
        run(decoding.republish_as_avro),
        map(expected_row, tables.table("landed_events")),
    )


def test_schema_merge_leaves_new_columns_null_in_existing_rows(run, tables):
    def expected_row(source, payload, timestamp):
        event_id, event_type, app, network, props = fields(
            payload, "event_id event_type app network props"
        )
        added_values = network, None if props is None else len(props)
        return (
            *coordinates(source),
            event_id,
            event_type,
            *fields(app, "platform"),
            *added_values,
            timestamp,
        )

    existing = [
        expected_row(e, vars(e), e.kafka_ingest_time)
        for e in tables.table("landed_events")
    ]
    appended = [
        expected_row(m, tables.latest(m), m.msg_timestamp)
        for m in tables.of_topic("app-events")
    ]
    assert_rows(run(upkeep.append_with_schema_merge), existing + appended)


@slow
def test_null_payloads_are_repaired_with_writer_schemas(run, tables):
    def expected_row(message):
        payload = tables.written(message)
        repaired = (
            payload is not None,
            *fields(payload, "device_id"),
            get_client_time(payload),
        )
        return *coordinates(message), *repaired

    undecoded = [m for m in distinct(tables.consumed()) if tables.latest(m) is None]
    assert_rows(run(upkeep.repair_null_payloads), map(expected_row, undecoded))


def test_upserts_profile_changes_into_snapshot(run, tables):
    snapshot = {row.device_id: row for row in tables.table("device_snapshot")}
    merged = {
        device_id: (*vars(row).values(), "kept") for device_id, row in snapshot.items()
    }
    for device_id, (*_, (timestamp, payload)) in profile_changes(tables).items():
        if device_id not in snapshot or timestamp > snapshot[device_id].updated_at:
            values = fields(payload, "account_id country tier storage_bytes")
            action = "updated" if device_id in snapshot else "inserted"
            merged[device_id] = payload and (device_id, *values, timestamp, action)
    assert_rows(run(upkeep.upsert_device_profiles), filter(None, merged.values()))


def test_builds_scd2_history_from_profile_changes(run, tables):
    def get_tracked_values(change):
        return change[1] and fields(change[1], "account_id country tier")

    expected = []
    for device_id, changes in profile_changes(tables).items():
        runs = [
            (values, [ts for ts, _ in group])
            for values, group in groupby(changes, get_tracked_values)
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        periods = [
            (values, times, end)
            for (values, times), end in zip(runs, end_times)
            if values
        ]
        for version, (values, times, end) in enumerate(periods, 1):
            expected.append((device_id, version, *values, times[0], end, len(times)))
    assert_rows(run(upkeep.device_profile_history), expected)


@slow
def test_merge_inserts_only_new_events(run, tables):
    landed = group_by(tables.table("landed_events"), lambda event: event.event_id)
    incoming = group_by(
        records_in_send_order(tables, "app-events"), lambda pair: pair[1]["event_id"]
    )

    def expected_row(event_id):
        existing = [
            (e.kafka_ingest_time, e.partition_no, e.msg_offset)
            for e in landed[event_id]
        ]
        timestamp, *position = (
            min(existing) if existing else send_order(incoming[event_id][0][0])
        )
        return (
            event_id,
            *position,
            timestamp,
            not existing,
            len(incoming[event_id]) - (not existing),
        )

    assert_rows(
        run(upkeep.merge_new_events), map(expected_row, {*landed, *incoming} - {None})
    )


def test_time_range_read_matches_filtered_full_scan(run, tables):
    def expected_row(message):
        values = fields(tables.latest(message), "payment_id amount status")
        timestamp = message.msg_timestamp
        return *coordinates(message)[1:], *values, timestamp, *labels(timestamp)

    start = datetime(2024, 2, 29, 19, 45)
    end = datetime(2024, 3, 1, 2, 10)
    in_range = [
        m for m in tables.of_topic("payment-events") if start <= m.msg_timestamp < end
    ]
    assert_rows(run(upkeep.read_ingest_time_range), map(expected_row, in_range))


def test_decode_alerts_flag_windows_with_high_failure_rate(run, tables):
    non_tombstones = [
        message for message in tables.messages if message.msg_value is not None
    ]
    expected = []
    for key, messages in group_by(
        non_tombstones, lambda m: (m.topic, *labels(m.msg_timestamp))
    ).items():
        failures = [m.msg_timestamp for m in messages if tables.written(m) is None]
        if len(failures) >= 3 and len(failures) * 10 > len(messages):
            window_start = datetime.fromisoformat("{} {}:{}".format(*key[1:]))
            metrics = len(messages), len(failures), len(failures) / len(messages)
            expected.append((key[0], window_start, *metrics, min(failures)))
    assert_rows(run(streams.stream_decode_alerts), expected)


@slow
def test_stream_deduplication_keeps_first_message_per_event(run, tables):
    by_event_id = group_by(
        records_in_send_order(tables, "app-events"), lambda pair: pair[1]["event_id"]
    )
    expected = [
        (
            event_id,
            *coordinates(m)[1:],
            m.msg_timestamp,
            *fields(payload, "device_id event_type"),
        )
        for event_id, ((m, payload), *_) in by_event_id.items()
        if event_id is not None
    ]
    assert_rows(run(streams.stream_dedupe_events), expected)


@slow
def test_stream_upsert_keeps_latest_payment_state(run, tables):
    history = group_by(
        records_in_send_order(tables, "payment-events"),
        lambda pair: pair[1]["payment_id"],
    )

    def expected_row(payment_id):
        (first, _), (last, payload) = history[payment_id][0], history[payment_id][-1]
        state = fields(payload, "payment_id device_id status amount currency")
        return *state, first.msg_timestamp, last.msg_timestamp

    assert_rows(
        run(streams.stream_upsert_payments), map(expected_row, history.keys() - {None})
    )


@slow
def test_left_joins_checkouts_to_payments_in_next_half_hour(run, tables):
    payments = group_by(
        records_in_send_order(tables, "payment-events"),
        lambda pair: pair[1]["event_id"],
    )
    expected = []
    for checkout, event in records_in_send_order(tables, "app-events"):
        if event["event_type"] != "checkout":
            continue
        matches = [
            (
                *coordinates(m)[1:],
                *fields(p, "event_id payment_id amount"),
                delay // MILLISECOND,
            )
            for m, p in payments[event["event_id"]]
            if p["event_id"] is not None and p["status"] == "AUTHORIZED"
            if timedelta(0)
            <= (delay := m.msg_timestamp - checkout.msg_timestamp)
            <= HALF_HOUR
        ]
        for match in matches or [(None, None, event["event_id"], None, None, None)]:
            expected.append((*coordinates(checkout)[1:], *match))
    assert_rows(run(streams.stream_checkout_payments), expected)


def test_enriches_events_with_device_attributes(run, tables):
    devices = {row.device_id: vars(row) for row in tables.table("device_snapshot")}

    def expected_row(message, event):
        device = devices.get(event["device_id"])
        enrichment = device is not None, *fields(device, "country tier")
        return (
            *coordinates(message)[1:],
            *fields(event, "event_id device_id"),
            *enrichment,
        )

    expected = [
        expected_row(*pair) for pair in tables.records(tables.of_topic("app-events"))
    ]
    assert_rows(run(streams.stream_enrich_events), expected)


def test_as_of_join_uses_device_profile_at_message_timestamp(run, tables):
    history = defaultdict(list, profile_changes(tables))
    for snapshot_row in tables.table("device_snapshot"):
        history[snapshot_row.device_id].append(
            (snapshot_row.updated_at, vars(snapshot_row))
        )

    def expected_row(message, event):
        prior = [
            change
            for change in history[event["device_id"]]
            if change[0] <= message.msg_timestamp
        ]
        profile = sorted(prior, key=lambda change: change[0])[-1][1] if prior else None
        enrichment = profile is not None, *fields(profile, "country tier")
        return (
            *coordinates(message)[1:],
            *fields(event, "event_id device_id"),
            *enrichment,
        )

    events = tables.records(tables.of_topic("app-events"))
    assert_rows(
        run(upkeep.enrich_events_as_of), [expected_row(*event) for event in events]
    )
