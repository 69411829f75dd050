"""Tests for the ingest job: layout, file limits, schema evolution and exactly-once replays."""

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.files import Inbox, data_files
from tests.support.model import assert_rows, collect_rows
from tests.support.odd_tables import (
    SCHEMAS_BY_ID,
    LEAP_DAY,
    NEW_EVENT,
    OLD_EVENT,
    event_message,
    record,
)
from tests.support.plain_avro import encode_varint
from weirhouse.columns import MESSAGE_ID_SCHEMA, ENVELOPE_SCHEMA
from weirhouse.functions.avro import has_connector
from weirhouse.functions.types import FieldClash
from weirhouse.operators.completeness import reconcile_with_source, check_latest_schema
from weirhouse.operators.landing import Loader, UndecodableMessage
from weirhouse.operators.maintenance import roll_back_batch
from weirhouse.operators.positions import (
    DataLoss,
    Position,
    check_positions,
    resume_consumer,
)
from weirhouse.operators.transform import transform_topic
from weirhouse.runtime import create_local_dataframe
from weirhouse.settings import IngestSettings
from weirhouse.sinks.audit import AuditTrail
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.table import RemovalNeeded, Table
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.registry import SchemaCatalog, SchemaVersion, UnusableSchema
from weirhouse.sources.replay import Backlog, Replay
from weirhouse.sources.tables import SCHEMAS
from weirhouse.streaming.ingest import IngestJob

TOPIC = "app-events"
LATER = LEAP_DAY + timedelta(hours=1)


def truncated_message(offset):
    """Build a message whose value is too short to decode."""
    return None, b"\0", TOPIC, 0, offset, LEAP_DAY, 0


def make_catalog(*schemas):
    """Build a catalog for the topic, with versions and schema IDs both numbered from 1."""
    numbered_schemas = enumerate(map(json.dumps, schemas), start=1)
    return SchemaCatalog(
        SchemaVersion(TOPIC, version, version, text)
        for version, text in numbered_schemas
    )


def make_messages_df(spark, *ids_and_bodies):
    values = [
        b"\0" + schema_id.to_bytes(4) + body for schema_id, body in ids_and_bodies
    ]
    rows = [
        (None, value, TOPIC, 0, offset, LATER, 0) for offset, value in enumerate(values)
    ]
    return create_local_dataframe(spark, rows, ENVELOPE_SCHEMA)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


@pytest.fixture
def job(workspace, inbox, catalog):
    return IngestJob(
        ArchiveSource(str(inbox.path)),
        lambda topics: catalog,
        Assignment.of({TOPIC: [0], "silent": [0]}),
        Lake(workspace.root, "production"),
        IngestSettings(starting_position="earliest", trigger_seconds=0),
    )


def with_settings(job, **overrides):
    return replace(job, settings=replace(job.settings, **overrides))


def test_writes_tables_and_audit_rows_in_expected_layout(job, inbox):
    inbox.add([event_message(1, LEAP_DAY + timedelta(hours=8, minutes=31))])
    run_start = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    job.catch_up()

    env_dir = Path(job.lake.root.uri, "production")
    assert (env_dir / "data/app-events/dt=2024-02-29/hour=08/minute=30").is_dir()
    assert job.lake.table(TOPIC).read().columns == [
        *("topic", "partition_no", "msg_offset"),
        *(field["name"] for field in SCHEMAS_BY_ID[NEW_EVENT]["fields"]),
        *("kafka_ingest_time", "dt", "hour", "minute", "client_timestamp", "client_dt"),
        *("_schema_version", "_decoded", "_batch_no"),
    ]
    assert "device_id" in job.lake.table("silent").read().columns

    audit_rows = sorted(collect_rows(job.lake.audit.read()))
    assert [row[:2] for row in audit_rows] == [(TOPIC, 1), ("silent", 0)]
    for topic, _, started_at, committed_at, _ in audit_rows:
        assert run_start <= started_at <= committed_at and started_at.microsecond == 0
        assert (
            env_dir / f"monitoring/spark/dt={started_at.date()}/topic={topic}"
        ).is_dir()


@pytest.mark.parametrize(("file_bytes", "files"), [(1, 5), (10**9, 1)])
def test_file_count_scales_with_batch_size_up_to_limit(job, inbox, file_bytes, files):
    inbox.add(
        [event_message(n, LEAP_DAY + timedelta(minutes=n % 90)) for n in range(600)]
    )
    with_settings(job, target_file_bytes=file_bytes).catch_up()
    files_per_partition = Counter(
        Path(file).parent for file in data_files(job.lake.table(TOPIC))
    )
    assert list(files_per_partition.values()) == [files] * 3


def test_late_rows_in_skewed_batch_are_written_to_one_file(job, inbox):
    inbox.add([event_message(n, LEAP_DAY if n < 20 else LATER) for n in range(600)])
    with_settings(job, target_file_bytes=1000).catch_up()
    files_per_hour = Counter(
        Path(file).parts[-3] for file in data_files(job.lake.table(TOPIC))
    )
    assert files_per_hour == {"hour=00": 1, "hour=01": 5}


def test_running_stream_refreshes_schemas_from_initially_empty_registry(job, inbox):
    registered_schemas, files = [], set()
    query = replace(
        job, registry=lambda topics: make_catalog(*registered_schemas)
    ).start()
    for offset, schema_id in enumerate([None, OLD_EVENT, NEW_EVENT]):
        registered_schemas += [SCHEMAS_BY_ID[schema_id]] if schema_id else []
        inbox.add([event_message(offset, network="wifi")])
        query.processAllAvailable()
        query.processAllAvailable()
        assert files < (files := data_files(job.lake.table(TOPIC)))
    query.stop()
    assert_rows(
        job.read("_schema_version int, event_id bigint, network string"),
        [(None, None, None), (1, 1, None), (2, 2, "wifi")],
    )


@pytest.mark.parametrize(
    "crash",
    ["halfway through the commit", "in the commit of copies", "before the audit row"],
)
def test_replayed_batch_writes_rows_exactly_once(job, inbox, monkeypatch, crash):
    job = with_settings(job, decode_mode="quarantine", schema_choice="writer")
    duplicate = event_message(1)
    malformed = truncated_message(3)
    inbox.add([duplicate])
    job.catch_up()
    inbox.add([duplicate, duplicate, event_message(2, LATER), malformed, malformed])
    original_append = Table.append
    original_record = AuditTrail.record

    def append_partially_then_fail(table, df, **options):
        if "hour" not in df.columns:
            return original_append(table, df, **options)
        partial_df = df.filter("hour = '00'")
        original_append(
            table, partial_df.limit(1) if "copies" in crash else partial_df, **options
        )
        raise OSError(crash)

    def fail_audit_for_topic(audit_trail, topic, *args):
        if topic == TOPIC:
            raise OSError(crash)
        original_record(audit_trail, topic, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=crash
    ):
        if "commit" in crash:
            patch.setattr(Table, "append", append_partially_then_fail)
        else:
            patch.setattr(AuditTrail, "record", fail_audit_for_topic)
        job.catch_up()

    job.catch_up()
    assert_rows(
        job.read("event_id bigint, _batch_no bigint"), [(1, 0), (1, 1), (1, 1), (2, 1)]
    )
    assert job.lake.quarantine("ingest", TOPIC).read().count() == 2
    assert_rows(job.reconcile(), [(TOPIC, 4, 2, 2, 4), ("silent", 0, 0, 2, 0)])


def test_strict_stream_fails_on_malformed_message_without_writing(job, inbox):
    inbox.add([event_message(1), truncated_message(7), truncated_message(5)])
    with pytest.raises(StreamingQueryException, match="offset 5 does not decode"):
        with_settings(job, decode_mode="strict").catch_up()
    assert not data_files(job.lake.table(TOPIC))


def test_backfill_handles_malformed_messages_like_streaming(spark, job):
    archive_df = create_local_dataframe(
        spark, [event_message(1), *[truncated_message(2)] * 2], ENVELOPE_SCHEMA
    )
    assignment = job.assignment.only(TOPIC)
    with pytest.raises(UndecodableMessage):
        with_settings(job, decode_mode="strict").loader().backfill(
            archive_df, assignment
        )
    assert not job.lake.home.exists()

    loader = with_settings(job, decode_mode="quarantine").loader()
    for _ in range(2):
        assert loader.backfill(archive_df, assignment) == {TOPIC: 1}
    quarantine = job.lake.quarantine("ingest", TOPIC)
    assert_rows(
        quarantine.read("msg_value binary, reason string"), [(b"\0", "too_short")]
    )


def test_restart_from_latest_before_first_batch_skips_no_messages(job, inbox):
    job = with_settings(job, starting_position="latest")
    job.catch_up()
    inbox.add([event_message(1)])
    job.catch_up()
    assert_rows(job.read("event_id bigint"), [(1,)])


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_backlog_is_batched_in_offset_order_with_one_payload_shuffle(
    spark, workspace, session_setting, broadcast_bytes
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    messages_df = create_local_dataframe(
        spark, [event_message(n * 30_000) for n in range(14)] * 2, ENVELOPE_SCHEMA
    )
    batched_df = Backlog(messages_df, workspace).in_portions(6)
    assert_rows(
        batched_df.select("msg_offset", "period"),
        [(n * 30_000, n // 6) for n in range(14)],
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        batched_df._jdf.queryExecution(), "formatted"
    )
    assert (
        sum(") Exchange" in node and "msg_value" in node for node in plan.split("\n\n"))
        == 1
    )


def test_archive_source_enforces_or_rejects_max_batch_messages(spark, job, inbox):
    for first_offset in (0, 2, 4):
        inbox.add([event_message(first_offset), event_message(first_offset + 1)])
    capped_job = with_settings(job, max_batch_messages=4)
    with pytest.raises(ValueError, match="rows_per_file"):
        capped_job.catch_up()
    source = replace(job.source, rows_per_file=2)
    replace(capped_job, source=source).catch_up()
    assert_rows(job.read("_batch_no bigint"), [(0,)] * 4 + [(1,)] * 2)
    with pytest.raises(ValueError, match="more messages than a batch"):
        source.options(spark, IngestSettings(max_batch_messages=1))


def test_archive_batch_size_scales_with_core_count(job):
    def get_batch_bytes(cores):
        fake_spark = SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=cores)
        )
        return job.source.options(fake_spark, job.settings)["maxBytesPerTrigger"]

    assert get_batch_bytes(8000) == 1000 * get_batch_bytes(8)


def test_added_partition_is_backfilled_exactly_once_after_crash(
    job, inbox, monkeypatch
):
    def add_messages(offset):
        key, value, topic, _, *rest = event_message(offset)
        inbox.add([(key, value, topic, partition, *rest) for partition in (0, 1, 1)])

    def fail_audit(*_):
        raise OSError("before the audit row")

    add_messages(1)
    job.catch_up()
    initial_files = data_files(job.lake.table(TOPIC))
    expanded_assignment = Assignment.of({TOPIC: [0, 1]})
    job = replace(job, assignment=expanded_assignment)
    add_messages(2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AuditTrail, "record", fail_audit)
        job.catch_up()
    add_messages(3)
    for _ in range(2):
        job.catch_up()
    expected = [(partition, offset) for partition in (0, 1, 1) for offset in (1, 2, 3)]
    assert_rows(job.read("partition_no int, msg_offset bigint"), expected)
    assert_rows(job.reconcile().select("audited_records"), [(9,)])
    assert initial_files < data_files(job.lake.table(TOPIC))


@pytest.mark.parametrize("choice", ["latest", "writer"])
def test_unusable_schema_fails_batch_until_fixed(job, inbox, choice):
    job = with_settings(job, schema_choice=choice)
    schema_json = json.dumps(record(app="other.subject.App"))
    unusable_catalog = SchemaCatalog([SchemaVersion(TOPIC, 1, NEW_EVENT, schema_json)])
    inbox.add([event_message(1)])
    with pytest.raises(StreamingQueryException, match=UnusableSchema.__name__):
        replace(job, registry=lambda topics: unusable_catalog).catch_up()
    assert not job.lake.table(TOPIC).exists()
    job.catch_up()
    assert_rows(job.read("event_id bigint, _batch_no bigint"), [(1, 0)])


def test_fields_differing_only_in_case_are_merged_or_rejected(spark):
    schemas = (
        record(**{name: "int", nested_name: ["null", record("Inner", **{name: "int"})]})
        for name, nested_name in (("userId", "More"), ("userid", "more"))
    )
    messages_df = make_messages_df(spark, (1, b"\x02\x02\x04"), (2, b"\x06\x02\x08"))
    settings = IngestSettings(schema_choice="writer")
    result_df = transform_topic(messages_df, make_catalog(*schemas), TOPIC, settings)
    assert_rows(result_df.select("userid", "more"), [(1, (2,)), (3, (4,))])
    with pytest.raises(FieldClash, match="only in case"):
        transform_topic(messages_df, make_catalog(record(id="int", ID="int")), TOPIC)


def test_uses_avro_connector_when_available_and_settings_allow(spark, monkeypatch):
    def fake_from_avro(body, schema, options):
        """Return the body length in a struct, with null fields on failure like the connector."""
        return F.struct(F.nullif(F.octet_length(body), F.lit(0)).alias("size"))

    def decode_rows(**settings):
        messages_df = make_messages_df(spark, (1, encode_varint(7)), (1, b""))
        catalog = make_catalog(record(size="int"))
        result_df = transform_topic(
            messages_df, catalog, TOPIC, IngestSettings(**settings)
        )
        return collect_rows(result_df.select("size", "_decoded"))

    assert not has_connector(spark.sparkContext) and decode_rows() == [
        (7, True),
        (None, False),
    ]
    monkeypatch.setattr(
        "weirhouse.operators.decode.has_connector", lambda context: True
    )
    monkeypatch.setattr("weirhouse.functions.avro.from_avro", fake_from_avro)
    assert decode_rows() == [(1, True), (None, False)]
    for overrides in (
        {"use_avro_connector": False},
        {"decode_mode": "strict"},
        {"schema_choice": "writer"},
    ):
        assert decode_rows(**overrides) == [(7, True), (None, False)]


def test_header_length_and_timestamp_format_are_configurable(spark, job):
    settings = IngestSettings(
        header_bytes=9,
        client_time_format="dd/MM/yyyy 'at' HH.mm.ss,SS",
        schema_choice="writer",
        decode_mode="quarantine",
    )
    timestamps = (
        b"29/02/2024 at 00.00.00,25",
        b"29/02/2024 at 00:00:00,25",
        b"2024-02-29T00:00:00",
    )
    messages = [(0, b"\0\0\0\1" + encode_varint(len(ts)) + ts) for ts in timestamps]
    catalog = make_catalog(record(extract_client_timestamp="string"))
    Loader(job.lake, catalog, settings).append(
        make_messages_df(spark, *messages, (1, b"\0")), TOPIC
    )
    assert_rows(job.read("client_timestamp timestamp"), [(LEAP_DAY,), (None,), (None,)])
    assert_rows(
        job.lake.quarantine("ingest", TOPIC).read("reason string"), [("too_short",)]
    )
    with pytest.raises(ValueError, match="just the fields"):
        transform_topic(
            make_messages_df(spark),
            catalog,
            TOPIC,
            IngestSettings(client_time_format="d.M.yy"),
        )


def test_rollback_leaves_table_unchanged_if_partition_cannot_be_dropped(job, inbox):
    for batch in ([event_message(1)], [event_message(2), event_message(3, LATER)]):
        inbox.add(batch)
        job.catch_up()
    table = job.lake.table(TOPIC)
    files_before = data_files(table)
    with pytest.raises(RemovalNeeded, match="hour=01"):
        roll_back_batch(
            replace(table, location=replace(table.location, remover=None)), 1
        )
    assert data_files(table) == files_before


def test_empty_replay_period_triggers_no_batch(spark, job, workspace):
    messages_df = create_local_dataframe(
        spark, [event_message(1, LATER)], ENVELOPE_SCHEMA
    )
    replay = Replay(
        messages_df,
        "msg_timestamp",
        [LATER.replace(tzinfo=UTC)],
        workspace.root / "feed",
    )
    replay.play(replace(job, source=replay.source).start())
    assert [replay.batch_of(period) for period in (0, 1)] == [None, 0]
    assert_rows(
        job.lake.audit.read().select(replay.period_of("batch_no")), [(1,), (1,)]
    )


def test_transform_output_matches_for_streaming_and_batch(
    spark, inbox, catalog, tmp_path
):
    inbox.add([event_message(1), event_message(2, topic="other"), truncated_message(3)])
    output_path = str(tmp_path / "out")
    checkpoint_path = str(tmp_path / "checkpoint")
    writer = transform_topic(inbox.stream(), catalog, TOPIC).writeStream.trigger(
        availableNow=True
    )
    writer.start(output_path, checkpointLocation=checkpoint_path).awaitTermination()
    batch_rows = collect_rows(
        transform_topic(spark.read.parquet(str(inbox.path)), catalog, TOPIC)
    )
    assert len(batch_rows) == 2
    assert_rows(spark.read.parquet(output_path), batch_rows)


def test_field_conflicting_with_table_column_requires_prefix(spark):
    messages_df = make_messages_df(spark, (1, encode_varint(7)))
    catalog = make_catalog(record(Hour="int"))
    with pytest.raises(FieldClash, match="Hour"):
        transform_topic(messages_df, catalog, TOPIC)
    result_df = transform_topic(
        messages_df, catalog, TOPIC, IngestSettings(clash_prefix="own_")
    )
    assert_rows(
        result_df.select("own_Hour", "hour", "client_timestamp"), [(7, "01", None)]
    )


def test_offsets_are_committed_only_after_successful_write(spark, job, catalog):
    log_df = create_local_dataframe(
        spark,
        [event_message(5), event_message(6), truncated_message(9)],
        ENVELOPE_SCHEMA,
    )
    offsets_table = Table(job.lake.home / "offsets")

    def resume(next_offset, settings):
        offsets_df = create_local_dataframe(
            spark,
            [("me", 3, TOPIC, 0, next_offset, LEAP_DAY)],
            SCHEMAS["consumer_offsets"],
        )
        positions = [
            Position(*row) for row in check_positions(offsets_df, log_df).collect()
        ]
        resume_consumer(
            positions, log_df, Loader(job.lake, catalog, settings), offsets_table
        )

    with pytest.raises(DataLoss, match="app-events/0 is at 4, the log holds 5 to 9"):
        resume(4, IngestSettings())
    with pytest.raises(ValueError, match="does not decode"):
        resume(6, IngestSettings(decode_mode="strict"))
    assert not job.lake.home.exists()

    resume(6, IngestSettings())
    assert_rows(job.read("msg_offset bigint"), [(6,), (9,)])
    assert_rows(offsets_table.read().select("epoch_id", "next_offset"), [(4, 10)])


def test_retry_after_lost_offset_commit_writes_no_duplicates(spark, job, catalog):
    log_df = create_local_dataframe(
        spark, [event_message(n) for n in (5, 6, 7)], ENVELOPE_SCHEMA
    )
    for max_offset in (6, 7):
        position = Position("me", TOPIC, 0, 3, 5, 5, max_offset, False)
        resume_consumer(
            [position],
            log_df,
            job.loader(),
            Table(job.lake.home / f"lost-{max_offset}"),
        )
    assert_rows(job.read("msg_offset bigint"), [(5,), (6,), (7,)])
    assert job.lake.audit.totals(4) == {TOPIC: 3}


def test_incompatible_type_change_adds_versioned_column(spark):
    catalog = make_catalog(
        record(size="string", id="int"), record(size="int", id="long")
    )
    messages_df = make_messages_df(
        spark, (1, b"\x06big\x02"), (2, encode_varint(9) + encode_varint(2**40))
    )
    result_df = transform_topic(
        messages_df, catalog, TOPIC, IngestSettings(schema_choice="writer")
    )
    assert_rows(
        result_df.select("size", "size_v1", "id"), [(None, "big", 1), (9, None, 2**40)]
    )


def test_latest_schema_check_classifies_decode_outcomes(spark):
    catalog = make_catalog(
        record(a="int"), record(a="int", b="int"), record(b="int", a="int")
    )
    equal = encode_varint(4) + encode_varint(4)
    unequal = encode_varint(4) + encode_varint(5)
    messages = (
        (1, encode_varint(4)),
        (2, equal),
        (2, unequal),
        (3, unequal),
        (9, equal),
        (9, b""),
    )
    outcomes_df = check_latest_schema(
        make_messages_df(spark, *messages), catalog, TOPIC
    )
    assert_rows(
        outcomes_df.select("schema_version", "outcome"),
        [
            (1, "lost"),
            (2, "intact"),
            (2, "misread"),
            (None, "unverified"),
            (None, "undecodable"),
        ],
    )


def test_redrive_loads_quarantined_messages_once_after_schema_registration(job, inbox):
    job = with_settings(job, decode_mode="quarantine", schema_choice="writer")
    v2_message = event_message(2)
    inbox.add(
        [
            event_message(1, schema_id=OLD_EVENT),
            v2_message,
            v2_message,
            truncated_message(3),
        ]
    )
    replace(
        job, registry=lambda topics: make_catalog(SCHEMAS_BY_ID[OLD_EVENT])
    ).catch_up()
    assert_rows(job.read("event_id bigint"), [(1,)])

    assert [job.loader().redrive(topic) for topic in (TOPIC, TOPIC, "silent")] == [
        1,
        0,
        0,
    ]
    assert_rows(job.read("event_id bigint"), [(1,), (2,)])
    assert_rows(
        job.reconcile().select("table_rows", "audited_records"), [(2, 2), (0, 0)]
    )


def test_reconciles_table_with_source_by_message_id(spark):
    def make_ids_df(*offsets):
        return create_local_dataframe(
            spark, [(TOPIC, 0, offset) for offset in offsets], MESSAGE_ID_SCHEMA
        )

    report_df = reconcile_with_source(
        make_ids_df(1, 2, 2, 3, 4, 5), make_ids_df(0, 0, 1, 1, 1, 2, 2, 4)
    )
    assert_rows(report_df, [(TOPIC, 0, 5, 2, 2, 1, 3)])
