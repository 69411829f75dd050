"""Tests that compare the predefined ingestion jobs with a brute-force reference model."""

import math
from collections import Counter
from datetime import datetime

import pytest

from tests.support.model import (
    assert_rows,
    batch_no,
    client_columns,
    coordinates,
    distinct,
    fields,
    group_by,
    labels,
    collect_rows,
    get_client_time,
)
from tests.support.odd_tables import (
    LEAP_DAY,
    event_message,
    schema_versions,
    write_edge_case_tables,
    write_table,
)
from weirhouse.columns import MESSAGE_ID_SCHEMA
from weirhouse.plans import ingestion, recovery
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Location

slow = pytest.mark.slow


def count_decoded(tables, messages):
    return sum(tables.latest(message) is not None for message in messages)


def test_writes_all_assigned_messages_to_their_topic_tables(run, tables):
    def build_row(message):
        payload = tables.latest(message)
        ts = message.msg_timestamp
        payload_values = fields(payload, "device_id extract_client_timestamp")
        return (
            *coordinates(message),
            *payload_values,
            ts,
            *labels(ts),
            *client_columns(payload),
        )

    assert_rows(run(ingestion.ingest_topics_stream), map(build_row, tables.consumed()))


@slow
def test_environments_ingest_their_topics_under_shared_root(run, tables, tmp_path):
    expected = [
        (
            env,
            topic,
            *partition_values,
            f"{env}/data/{topic}",
            len(rows),
            sum(map(bool, client_times)),
        )
        for env in ("staging", "production")
        for (topic, partition_values), rows in group_by(
            tables.consumed(env), lambda m: (m.topic, labels(m.msg_timestamp))
        ).items()
        for client_times in [
            [get_client_time(tables.latest(message)) for message in rows]
        ]
    ]
    assert_rows(run(ingestion.ingest_by_environment, root=str(tmp_path)), expected)
    for environment in ("staging", "production"):
        subdirs = {path.name for path in (tmp_path / environment).iterdir()}
        assert subdirs == {"data", "monitoring", "checkpoint"}


@slow
def test_rejects_unknown_environment_before_writing(run, tmp_path):
    environments = ["staging", "nowhere"]
    with pytest.raises(LookupError, match="nowhere"):
        run(
            ingestion.ingest_by_environment,
            root=str(tmp_path),
            environments=environments,
        )
    assert not list(tmp_path.iterdir())


@slow
def test_continuous_job_writes_and_audits_first_trigger(run, tables):
    by_topic = group_by(tables.consumed(), lambda message: message.topic)
    expected = [
        (
            topic,
            len(by_topic[topic]),
            len(distinct(by_topic[topic])),
            1,
            len(by_topic[topic]),
        )
        for topic in tables.assigned()
    ]
    assert_rows(run(ingestion.ingest_live_broker), expected)


@slow
def test_continuous_job_drains_multi_batch_archive(spark, tmp_path, monkeypatch):
    write_table(
        tmp_path / "schema_versions.parquet", "schema_versions", schema_versions()
    )
    assignments = [("production", "app-events", [0])]
    write_table(
        tmp_path / "topic_assignments.parquet", "topic_assignments", assignments
    )
    (archive_dir := tmp_path / "kafka_messages.parquet").mkdir()
    for offset in range(3):
        write_table(
            archive_dir / f"{offset}.parquet", "kafka_messages", [event_message(offset)]
        )
    monkeypatch.setattr("weirhouse.sources.archive.BATCH_BYTES_PER_CORE", 1)
    assert_rows(
        ingestion.ingest_live_broker(spark, str(tmp_path)), [("app-events", 3, 3, 3, 3)]
    )


@slow
def test_backfills_added_partitions_and_resumes_existing_ones(run, tables):
    by_partition = group_by(tables.messages, lambda m: (m.topic, m.partition_no))
    assigned = {
        (topic, n)
        for topic, partitions in tables.assigned().items()
        for n in partitions
    }

    def build_row(partition):
        messages = by_partition[partition]
        offsets = [m.msg_offset for m in by_partition[partition]]
        was_consumed = partition in assigned and partition[0] != "payment-events"
        initial_count = sum(
            was_consumed and m.msg_timestamp < datetime(2024, 2, 29, 12)
            for m in messages
        )
        offset_range = min(offsets, default=None), max(offsets, default=None)
        return (
            *partition,
            initial_count,
            len(messages),
            count_decoded(tables, messages),
            *offset_range,
        )

    assert_rows(
        run(ingestion.ingest_widened_assignment),
        map(build_row, assigned | {("app-events", 7)}),
    )


@slow
def test_restart_does_not_lose_or_duplicate_rows(run, tables):
    by_partition = group_by(tables.consumed(), lambda m: (m.topic, m.partition_no))
    expected = []
    for topic, partitions in tables.assigned().items():
        for partition in partitions:
            final = by_partition[topic, partition]
            initial = [m for m in final if m.msg_timestamp < datetime(2024, 2, 29, 12)]
            for run_no, before, after in (
                (1, [], initial),
                (2, initial, final),
                (3, final, final),
            ):
                max_offset = max((m.msg_offset for m in after), default=None)
                counts = (
                    len(after) - len(before),
                    len(after),
                    count_decoded(tables, after),
                )
                expected.append((run_no, topic, partition, *counts, max_offset))
    assert_rows(run(ingestion.ingest_resume_after_stop), expected)


@slow
def test_starting_from_latest_skips_only_initial_backlog(run, tables):
    expected = [
        (*coordinates(m), *fields(tables.latest(m), "device_id"), m.msg_timestamp)
        for m in tables.consumed()
        if batch_no(m) > 0
    ]
    assert_rows(run(ingestion.ingest_from_latest), expected)


@slow
def test_processes_backlog_in_offset_order_within_rate_limit(run, tables):
    messages = sorted(distinct(tables.consumed()), key=coordinates)
    rows = sorted(collect_rows(run(ingestion.ingest_rate_capped)))
    assert [row[:4] for row in rows] == [
        (*coordinates(m), *fields(tables.latest(m), "device_id")) for m in messages
    ]
    max_batch_size = math.ceil(len(messages) / 4) or 1
    batch_sizes = Counter(row[4] for row in rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values(), default=0) <= max_batch_size
    assert len(batch_sizes) <= math.ceil(len(messages) / max_batch_size) + 1
    for partition_rows in group_by(rows, lambda row: row[:2]).values():
        assert [row[4] for row in partition_rows] == sorted(
            row[4] for row in partition_rows
        )


@slow
def test_each_batch_decodes_with_latest_schema_as_of_batch_end(run, tables):
    batch_ends = datetime(2024, 2, 29, 8), datetime(2024, 2, 29, 16), datetime.max

    def build_row(message):
        schema = tables.latest_schema(message.topic, batch_ends[batch_no(message)])
        payload_values = fields(
            tables.decode(message, schema), "event_id event_type network"
        )
        return *coordinates(message), schema and schema.schema_version, *payload_values

    events = [message for message in tables.consumed() if message.topic == "app-events"]
    assert_rows(run(ingestion.ingest_schema_refresh), map(build_row, events))


@slow
def test_undecodable_messages_are_quarantined_with_a_reason(
    spark, run, tables, tmp_path
):
    def get_reason(message):
        if message.msg_value is None:
            return "null_value"
        if len(message.msg_value) < 5:
            return "too_short"
        if message.msg_value[0] != 0:
            return "bad_magic"
        return "bad_body" if tables.writer_schema(message) else "unknown_schema"

    def to_hex(data):
        return None if data is None else data.hex()

    expected = [
        (
            *coordinates(m),
            m.msg_timestamp,
            get_reason(m),
            to_hex(m.msg_key),
            to_hex(m.msg_value),
        )
        for m in tables.consumed()
        if tables.written(m) is None
    ]
    assert_rows(run(ingestion.ingest_with_dead_letters, root=str(tmp_path)), expected)

    lake = Lake(Location(spark, str(tmp_path)), "production")
    ingested_df = lake.read(tables.assigned(), f"{MESSAGE_ID_SCHEMA}, device_id bigint")
    valid_records = tables.records(tables.consumed())
    assert_rows(
        ingested_df,
        [(*coordinates(m), payload["device_id"]) for m, payload in valid_records],
    )


@slow
def test_redrive_loads_messages_decodable_only_with_writer_schema(run, tables):
    def get_group_key(message):
        if tables.latest(message) is not None:
            return (
                message.topic,
                tables.latest_schema(message.topic).schema_version,
                False,
            )
        if tables.written(message) is not None:
            return message.topic, tables.writer_schema(message).schema_version, True
        return None

    streamed = [m for m in tables.consumed() if tables.latest(m) is not None]
    quarantined = distinct(m for m in tables.consumed() if tables.latest(m) is None)
    counts = Counter(filter(None, map(get_group_key, streamed + quarantined)))
    assert_rows(
        run(recovery.redrive_dead_letters), [(*key, n) for key, n in counts.items()]
    )


@slow
def test_rollback_removes_one_batch_from_every_table(run, tables):
    by_topic = group_by(tables.consumed(), lambda message: message.topic)

    def build_row(topic):
        before = by_topic[topic]
        after = [message for message in before if batch_no(message) != 1]
        removed_count = len(before) - len(after)
        return (
            topic,
            len(before),
            removed_count,
            len(after),
            count_decoded(tables, after),
        )

    assert_rows(run(recovery.rollback_bad_batch), map(build_row, tables.assigned()))


@slow
def test_consumers_resume_from_saved_offsets_or_fail_independently(
    spark, run, tables, tmp_path
):
    by_partition = group_by(
        distinct(tables.messages), lambda m: (m.topic, m.partition_no)
    )
    saved_offsets = sorted(
        tables.table("consumer_offsets"), key=lambda row: row.epoch_id
    )
    start_offsets = {
        (row.consumer, row.topic, row.partition_no): row.next_offset
        for row in saved_offsets
    }

    def is_out_of_range(key):
        offsets = [message.msg_offset for message in by_partition[key[1:]]]
        return (
            bool(offsets) and not min(offsets) <= start_offsets[key] <= max(offsets) + 1
        )

    failed = {key[0] for key in start_offsets if is_out_of_range(key)}

    def build_row(key):
        ingested = [
            m
            for m in by_partition[key[1:]]
            if m.msg_offset >= start_offsets[key] and key[0] not in failed
        ]
        return (
            *key,
            start_offsets[key],
            is_out_of_range(key),
            len(ingested),
            count_decoded(tables, ingested),
        )

    assert_rows(
        run(recovery.ingest_from_saved_offsets, root=str(tmp_path)),
        map(build_row, start_offsets),
    )

    def build_rerun_row(key):
        next_offsets = [
            m.msg_offset + 1 for m in by_partition[key[1:]] if key[0] not in failed
        ]
        return *key, max(next_offsets, default=start_offsets[key]), *build_row(key)[4:]

    rerun_df = run(recovery.ingest_from_saved_offsets, root=str(tmp_path))
    assert_rows(rerun_df, map(build_rerun_row, start_offsets))
    for consumer, rows in group_by(
        map(build_row, start_offsets), lambda row: row[0]
    ).items():
        audit_rows = collect_rows(
            Lake(Location(spark, str(tmp_path)), consumer).audit.read()
        )
        assert sum(entry[1] for entry in audit_rows) == sum(row[5] for row in rows)


@slow
def test_consumers_share_partition_with_offset_gaps_duplicates_and_nulls(
    spark, tmp_path
):
    null_message = (None, None, "app-events", 0, 8, LEAP_DAY, 0)
    messages = [*map(event_message, (2, 3, 6, 6, 7, 9)), null_message]
    expected = [
        ("in-a-gap", "app-events", 0, 5, False, 4, 3),
        ("in-a-gap", "app-events", 1, 4, False, 0, 0),
        ("further", "app-events", 0, 8, False, 2, 1),
        ("done", "app-events", 0, 10, False, 0, 0),
        ("beyond", "app-events", 0, 11, True, 0, 0),
    ]
    offsets = [(consumer, 1, *rest[:3], LEAP_DAY) for consumer, *rest in expected]
    write_edge_case_tables(tmp_path, kafka_messages=messages, consumer_offsets=offsets)
    assert_rows(recovery.ingest_from_saved_offsets(spark, str(tmp_path)), expected)


def test_reports_no_consumers_without_saved_offsets(spark, tmp_path):
    write_edge_case_tables(tmp_path, consumer_offsets=[])
    assert_rows(recovery.ingest_from_saved_offsets(spark, str(tmp_path)), [])


@slow
def test_strict_load_writes_only_topics_without_decode_errors(run, tables):
    def build_row(assignment):
        messages = [
            m
            for m in tables.consumed(assignment.env_name)
            if m.topic == assignment.topic
        ]
        undecodable = [
            m for m in messages if m.msg_value is not None and tables.latest(m) is None
        ]
        outcome = ("loaded", len(distinct(messages)), None, None)
        if undecodable:
            outcome = ("failed", 0, *min(map(coordinates, undecodable))[1:])
        return assignment.env_name, assignment.topic, *outcome

    assert_rows(run(ingestion.decode_failfast_load), map(build_row, tables.assignments))
