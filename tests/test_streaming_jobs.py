"""Tests that arrival order, batch boundaries, restarts and replays don't affect stream output."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.files import Inbox, data_files, unreadable
from tests.support.model import assert_rows, batch_no, collect_rows
from tests.support.odd_tables import LEAP_DAY, SCHEMA_IDS_BY_TOPIC, event_message
from weirhouse.columns import ENVELOPE_SCHEMA
from weirhouse.plans import streams
from weirhouse.plans.inputs import InputTables
from weirhouse.runtime import create_local_dataframe
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import SchemaCatalog
from weirhouse.streaming.events import EventEnricher, EventDeduplicator
from weirhouse.streaming.late_routing import LateEventRouter
from weirhouse.streaming.monitors import DecodeMonitor, TrafficMonitor
from weirhouse.streaming.payments import CheckoutPaymentMatcher, PaymentStateTracker
from weirhouse.streaming.sessions import DeviceSessionizer

pytestmark = pytest.mark.slow


@pytest.fixture
def inputs(spark, tables):
    return InputTables(spark, tables.folder)


@pytest.fixture
def feed_roughly(spark, tables, tmp_path, monkeypatch):
    """Stream a table in three batches. The second fails after a write and is replayed."""

    def run_batches(job, table_name="kafka_messages", batch_of=None):
        inbox = Inbox(spark, tmp_path, table_name)
        batches = ([], [], [])
        for index, row in enumerate(tables.table(table_name)):
            batches[batch_of(row) if batch_of else index % 3].append(
                tuple(vars(row).values())
            )

        def inject_failure_after(write):
            def write_and_fail(*args, **kwargs):
                write(*args, **kwargs)
                raise OSError("lost after writing")

            return write_and_fail

        inbox.feed(job, batches[0])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            for method in ("append", "replace_partitions"):
                patch.setattr(
                    Table, method, inject_failure_after(getattr(Table, method))
                )
            inbox.feed(job, batches[1])
        inbox.feed(job, batches[2])
        return job

    return run_batches


def test_sliding_window_counts(feed_roughly, workspace, duck):
    monitor = feed_roughly(TrafficMonitor(workspace.root))
    assert_rows(monitor.read(), duck.sql(streams.SLIDING_TRAFFIC_SQL).fetchall())


def test_late_messages_update_only_their_date_partition(spark, workspace, tmp_path):
    monitor = TrafficMonitor(workspace.root)
    inbox = Inbox(spark, tmp_path)
    noon = LEAP_DAY.replace(hour=12)
    late_timestamp = noon - timedelta(days=400)
    inbox.feed(monitor, [event_message(0, late_timestamp), event_message(1, noon)])
    files = data_files(monitor.own_table("counts", "dt"))
    with unreadable(file for file in files if f"dt={noon:%Y-%m-%d}" in file):
        inbox.feed(monitor, [event_message(2, late_timestamp)])
    assert_rows(monitor.read().select("n_rows"), [(1,), (2,)] * 3)
    assert "state" not in monitor.checkpoint.names()


def test_decode_alerts(feed_roughly, workspace, inputs, run):
    monitor = feed_roughly(DecodeMonitor(workspace.root, inputs.registry))
    assert_rows(monitor.read(), collect_rows(run(streams.stream_decode_alerts)))


def test_newly_registered_schema_raises_no_alert(spark, workspace, catalog, tmp_path):
    catalogs = [SchemaCatalog([])]
    inbox = Inbox(spark, tmp_path)
    monitor = DecodeMonitor(workspace.root, lambda topics: catalogs[-1])
    query = monitor.start(inbox.stream(), trigger_seconds=0)
    for hour in (0, 1):
        inbox.add([event_message(n, LEAP_DAY.replace(hour=hour)) for n in range(3)])
        query.processAllAvailable()
        query.processAllAvailable()
        catalogs.append(catalog)
    query.stop()
    assert_rows(monitor.read().select("slot_start", "n_failed"), [(LEAP_DAY, 3)])


def test_event_deduplication(feed_roughly, workspace, inputs, run):
    job = feed_roughly(
        EventDeduplicator(workspace.root, inputs.registry), batch_of=batch_no
    )
    expected = run(streams.stream_dedupe_events, cuts=[])
    assert_rows(job.table.read(expected.schema), collect_rows(expected))


def test_event_enrichment(feed_roughly, workspace, inputs, run):
    job = EventEnricher(
        workspace.root, inputs.registry, lambda: inputs["device_snapshot"]
    )
    expected = run(streams.stream_enrich_events)
    assert_rows(feed_roughly(job).table.read(expected.schema), collect_rows(expected))


def test_payment_states(feed_roughly, workspace, inputs, run):
    job = feed_roughly(PaymentStateTracker(workspace.root, inputs.registry))
    assert_rows(job.read(), collect_rows(run(streams.stream_upsert_payments)))


@pytest.mark.parametrize("job_type", [EventDeduplicator, PaymentStateTracker])
def test_old_id_lookup_skips_unrelated_files(spark, workspace, catalog, job_type):
    job = job_type(workspace.root, lambda topics: catalog)
    payment = {"amount": Decimal("1.00"), "currency": "EUR", "status": "AUTHORIZED"}

    def process_batch(batch_no, *ids):
        day = LEAP_DAY + timedelta(days=batch_no)
        schema_id = SCHEMA_IDS_BY_TOPIC[job.topic][0]
        messages = [
            event_message(n, day, schema_id, job.topic, payment_id=n, **payment)
            for n in ids
        ]
        job.process(create_local_dataframe(spark, messages, ENVELOPE_SCHEMA), batch_no)
        return data_files(Table(job.home))

    first_batch_files = process_batch(0, 1)
    with unreadable(process_batch(1, 50_000_000) - first_batch_files):
        process_batch(2, 1, 99_000_000)
    assert (
        job.read() if job_type is PaymentStateTracker else job.table.read()
    ).count() == 3


def test_checkout_matches(feed_roughly, workspace, inputs, run):
    job = feed_roughly(CheckoutPaymentMatcher(workspace.root, inputs.registry))
    assert_rows(job.read(), collect_rows(run(streams.stream_checkout_payments)))


def test_sessionization(feed_roughly, workspace, duck):
    job = feed_roughly(DeviceSessionizer(workspace.root), "landed_events")
    assert_rows(job.read(), duck.sql(streams.DEVICE_SESSIONS_SQL).fetchall())


def test_late_event_merges_closed_sessions_without_batch_reading_them(spark, workspace):
    job = DeviceSessionizer(workspace.root, open_batches=1)

    def process_batch(batch_no, *times):
        events = [(7, f"2024-02-20T{time}:00", "checkout") for time in times]
        schema = "device_id bigint, extract_client_timestamp string, event_type string"
        job.process(create_local_dataframe(spark, events, schema), batch_no)

    process_batch(0, "10:00", "11:00")
    process_batch(1)
    with unreadable(Path(job.home.uri).glob("sessions/stage=settled/*/*.parquet")):
        process_batch(2, "10:30")
    assert_rows(
        job.read(), [(7, datetime(2024, 2, 20, 10), datetime(2024, 2, 20, 11), 3, 3)]
    )
    assert len(list(Path(job.home.uri).glob("sessions/stage=open/*"))) == 1


def test_late_event_routing(feed_roughly, workspace, inputs, duck):
    def batch_by_ingest_time(row):
        return sum(
            row.kafka_ingest_time >= datetime(2024, 2, day, 14) for day in (20, 25)
        )

    job = feed_roughly(
        LateEventRouter(workspace.root), "landed_events", batch_by_ingest_time
    )
    expected = duck.sql(streams.LATE_EVENTS_SQL)
    late_events = job.late.read().withColumnRenamed("_batch_no", "batch_no")
    assert_rows(late_events.select(expected.columns), expected.fetchall())

    events = inputs["landed_events"]
    routed_events = job.timely.read(events.schema).union(job.late.read(events.schema))
    assert_rows(routed_events, collect_rows(events))
