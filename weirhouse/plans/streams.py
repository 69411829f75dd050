"""Run the streaming jobs against stored tables and return their final output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.columns import BATCH_NO, MESSAGE_ID_SCHEMA, MESSAGE_ID_COLUMNS
from weirhouse.operators.decode import filter_by_topic
from weirhouse.plans.inputs import (
    BATCH_CUTOFFS,
    InputTables,
    resolve_output_folder,
    parse_utc,
)
from weirhouse.plans.sql_terms import EVENTS_SQL, MESSAGE_ROWS_SQL
from weirhouse.streaming.events import EventEnricher, EventDeduplicator
from weirhouse.streaming.late_routing import LateEventRouter
from weirhouse.streaming.monitors import DecodeMonitor, TrafficMonitor
from weirhouse.streaming.payments import CheckoutPaymentMatcher, PaymentStateTracker
from weirhouse.streaming.sessions import DeviceSessionizer
from weirhouse.topics import EVENT_TOPIC, PAYMENT_TOPIC

LANDED_CUTOFFS = (parse_utc("2024-02-20 14:00"), parse_utc("2024-02-25 14:00"))


def stream_sliding_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count messages and bytes per topic in 30-minute windows that slide every 10 minutes."""
    monitor = TrafficMonitor(resolve_output_folder(spark, "traffic", root))
    monitor.start(
        InputTables(spark, data_dir).stream("kafka_messages")
    ).awaitTermination()
    return monitor.read()


SLIDING_TRAFFIC_SQL = f"""
SELECT topic, window_start, window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS n_rows,
    count(*) - count(msg_value) AS n_null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, msg_timestamp) - to_minutes(unnest([0, 10, 20]))
        AS window_start
    FROM {MESSAGE_ROWS_SQL}
) GROUP BY topic, window_start
"""


def stream_decode_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the 30-minute windows in which a topic's decode failure rate spiked."""
    inputs = InputTables(spark, data_dir)
    monitor = DecodeMonitor(
        resolve_output_folder(spark, "decode_alerts", root), inputs.registry
    )
    monitor.start(inputs.stream("kafka_messages")).awaitTermination()
    return monitor.read()


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Replay and deduplicate archived events, restarting before the last micro-batch."""
    inputs = InputTables(spark, data_dir)
    job = EventDeduplicator(
        resolve_output_folder(spark, "unique_events"), inputs.registry
    )
    with inputs.replay(
        cuts, filter_by_topic(inputs["kafka_messages"], EVENT_TOPIC)
    ) as replay:
        replay.play(job.start(replay.stream(), trigger_seconds=0), periods=len(cuts))
        replay.deliver()
        job.start(replay.stream()).awaitTermination()
    return job.table.read(
        "event_id bigint, partition_no int, msg_offset bigint, kafka_ingest_time timestamp, "
        "device_id bigint, event_type string"
    )


def stream_upsert_payments(
    spark: SparkSession, data_dir: str, stopped_at: datetime = BATCH_CUTOFFS[1]
) -> DataFrame:
    """Upsert each payment's latest state, stopping and resuming the stream once."""
    inputs = InputTables(spark, data_dir)
    job = PaymentStateTracker(
        resolve_output_folder(spark, "payment_states"), inputs.registry
    )
    payments_df = filter_by_topic(inputs["kafka_messages"], PAYMENT_TOPIC)
    with inputs.replay([stopped_at], payments_df) as replay:
        replay.deliver()
        job.start(replay.stream()).awaitTermination()
        # Deliver the remaining messages while the job is stopped.
        replay.deliver()
        job.start(replay.stream()).awaitTermination()
    return job.read()


def stream_checkout_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join checkouts to payments authorized within 30 minutes, keeping unmatched checkouts."""
    inputs = InputTables(spark, data_dir)
    job = CheckoutPaymentMatcher(
        resolve_output_folder(spark, "checkout_matches", root), inputs.registry
    )
    job.start(inputs.stream("kafka_messages")).awaitTermination()
    return job.read()


def stream_enrich_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich events with the country and tier from the device snapshot."""
    inputs = InputTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, "enriched_events", root)
    job = EventEnricher(output_dir, inputs.registry, lambda: inputs["device_snapshot"])
    job.start(inputs.stream("kafka_messages")).awaitTermination()
    return job.table.read(
        "partition_no int, msg_offset bigint, event_id bigint, device_id bigint, "
        "known_device boolean, country string, tier string"
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the landed events and sessionize them per device by client timestamp."""
    job = DeviceSessionizer(resolve_output_folder(spark, "device_sessions", root))
    job.start(InputTables(spark, data_dir).stream("landed_events")).awaitTermination()
    return job.read()


DEVICE_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY device_id ORDER BY sent) + INTERVAL 30 MINUTES
        AS opens
    FROM {EVENTS_SQL} WHERE device_id IS NOT NULL AND sent IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY sent) AS session_no
    FROM pauses
)
SELECT device_id, min(sent) AS session_start, max(sent) AS session_end, count(*) AS n_rows,
    count(*) FILTER (event_type = 'checkout') AS n_checkouts
FROM numbered GROUP BY device_id, session_no
"""


def stream_route_late_events(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LANDED_CUTOFFS
) -> DataFrame:
    """Replay the landed events in micro-batches and return the late-arriving events."""
    inputs = InputTables(spark, data_dir)
    job = LateEventRouter(resolve_output_folder(spark, "routed_events"))
    with inputs.replay(cuts, inputs["landed_events"], "kafka_ingest_time") as replay:
        replay.play(job.start(replay.stream(), trigger_seconds=0))
    late_df = job.late.read(
        f"{MESSAGE_ID_SCHEMA}, event_id bigint, client_timestamp timestamp, {BATCH_NO} bigint, "
        "cutoff timestamp"
    )
    period = replay.period_of(BATCH_NO).alias("batch_no")
    return late_df.select(
        *MESSAGE_ID_COLUMNS, "event_id", "client_timestamp", period, "cutoff"
    )


LATE_EVENTS_SQL = f"""
WITH batches AS (
    SELECT *, (ingested >= '2024-02-20 14:00')::INT + (ingested >= '2024-02-25 14:00')::INT
        AS batch_no
    FROM {EVENTS_SQL}
), cutoffs AS (
    SELECT batch_no, max(max(sent) FILTER (sent <= ingested)) OVER (ORDER BY batch_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS cutoff
    FROM batches GROUP BY batch_no
)
SELECT topic, partition_no, msg_offset, event_id, sent AS client_timestamp, batch_no, cutoff
FROM batches JOIN cutoffs USING (batch_no) WHERE sent < cutoff
"""
