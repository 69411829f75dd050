"""Batch jobs that decode messages into rows, or encode rows into messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ID_SCHEMA, MESSAGE_ID_COLUMNS
from weirhouse.functions.framing import header_id
from weirhouse.functions.text import lower_hex, sorted_entries
from weirhouse.functions.types import conform_to_schema
from weirhouse.operators.archives import with_encoded_message
from weirhouse.operators.completeness import (
    check_latest_schema_by_topic,
    preview_partitions,
)
from weirhouse.operators.decode import decode_topic, decode_records, filter_by_topic
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.nested import unnest
from weirhouse.operators.quality import compute_hourly_quality
from weirhouse.operators.transform import transform_topic
from weirhouse.plans.inputs import InputTables, create_table
from weirhouse.sinks.location import Workspace
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import list_topics
from weirhouse.topics import CRASH_TOPIC, EVENT_TOPIC, PAYMENT_TOPIC

_EVENT_FIELDS = (
    "event_id bigint, device_id bigint, account_id bigint, event_type string, screen string, "
    "duration_ms int, extract_client_timestamp string, parent_event_id bigint, "
    "app struct<platform: string, app_version: string>, experiments array<string>, network string"
)
_CRASH_FIELDS = (
    "report_id string, device_id bigint, fatal boolean, severity string, battery float, "
    "uptime_s double, free_bytes bigint, exit_code struct<member0: int, member1: string>, "
    "cpu_load decimal(6,3), build_hash binary, minidump binary, build_date date, "
    "crashed_at timestamp, booted_at timestamp, wall_clock timestamp_ntz, alarm_ms int, "
    "frames array<struct<unit: string, line_no: int>>, counters map<string, bigint>, "
    "log_tail string, extract_client_timestamp string"
)
_BASKET_FIELDS = (
    "payment_id bigint, status string, currency string, "
    "basket array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>"
)


def transform_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table row of every archived message of the event topic, decodable or not."""
    inputs = InputTables(spark, data_dir)
    df = transform_topic(
        inputs["kafka_messages"], inputs.registry([EVENT_TOPIC]), EVENT_TOPIC
    )
    conformed = conform_to_schema(
        df,
        f"{MESSAGE_ID_SCHEMA}, {_EVENT_FIELDS}, props map<string, string>, "
        "kafka_ingest_time timestamp, dt string, hour string, minute string, "
        "client_timestamp timestamp, client_dt string",
    )
    return conformed.withColumn("props", sorted_entries("props"))


def preview_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run production ingestion and summarize the table partitions it would write."""
    inputs = InputTables(spark, data_dir)
    assignment = inputs.assignment()
    messages = inputs["kafka_messages"].filter(assignment.covers())
    return preview_partitions(messages, inputs.registry(assignment.topics))


def latest_schema_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production messages lost or decoded incorrectly by ignoring the header schema ID."""
    inputs = InputTables(spark, data_dir)
    assignment = inputs.assignment()
    messages = inputs["kafka_messages"].filter(assignment.covers())
    return check_latest_schema_by_topic(
        messages, inputs.registry(assignment.topics), assignment.topics
    )


def decode_all_avro_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode deduplicated crash reports with typed union, decimal, time and collection columns."""
    inputs = InputTables(spark, data_dir)
    reports = _read_distinct_messages(inputs, CRASH_TOPIC)
    df = transform_topic(reports, inputs.registry([CRASH_TOPIC]), CRASH_TOPIC)
    formatted_cols = {
        "build_hash": lower_hex("build_hash"),
        "minidump": lower_hex("minidump"),
        "counters": sorted_entries("counters"),
    }
    conformed = conform_to_schema(
        df, f"partition_no int, msg_offset bigint, {_CRASH_FIELDS}"
    )
    return conformed.withColumns(formatted_cols)


def decode_by_schema_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode deduplicated event messages using the writer schema ID in each header."""
    inputs = InputTables(spark, data_dir)
    messages = _read_distinct_messages(inputs, EVENT_TOPIC)
    catalog = inputs.registry([EVENT_TOPIC])
    return decode_topic(messages, catalog, EVENT_TOPIC, "writer", _EVENT_FIELDS).select(
        "partition_no",
        "msg_offset",
        header_id().alias("schema_id"),
        "schema_version",
        F.col("payload").isNotNull().alias("decoded"),
        "payload.*",
    )


def topic_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decode failures, missing or invalid client timestamps and lag per topic and hour."""
    inputs = InputTables(spark, data_dir)
    messages = inputs["kafka_messages"]
    return compute_hourly_quality(messages, inputs.registry(list_topics(messages)))


def unnest_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode payment baskets into line items, write them to a child table and return it."""
    inputs = InputTables(spark, data_dir)
    messages = _read_distinct_messages(inputs, PAYMENT_TOPIC)
    catalog = inputs.registry([PAYMENT_TOPIC])
    payments = decode_records(messages, catalog, PAYMENT_TOPIC, _BASKET_FIELDS)
    line_items = unnest(payments, "basket", "line_no").select(
        *("partition_no", "msg_offset", "line_no", "payment_id", "status", "currency"),
        *("sku", "quantity", "unit_price"),
        (F.col("quantity") * F.col("unit_price")).alias("line_total"),
    )
    return create_table("payment_lines", line_items).read()


def republish_as_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode landed events with the latest schema and write them out for republishing.

    Every row is returned with its encoded message, which is null if the row does not match the
    schema.
    """
    inputs = InputTables(spark, data_dir)
    schema = inputs.registry([EVENT_TOPIC]).latest(EVENT_TOPIC)
    workspace = Workspace(spark, "republish")
    encoded = with_encoded_message(inputs["landed_events"], schema, "device_id")
    messages = workspace.materialize(
        encoded.select(*MESSAGE_ID_COLUMNS, "key", "value")
    )
    outbound = messages.filter("value IS NOT NULL").select("key", "value", "topic")
    Table(workspace.root / "outbound").append(outbound)
    key_text = F.col("key").cast("string").alias("key_text")
    return messages.select(
        *MESSAGE_ID_COLUMNS, key_text, lower_hex("value").alias("value_hex")
    )


def _read_distinct_messages(inputs: InputTables, topic: str) -> DataFrame:
    messages = filter_by_topic(inputs["kafka_messages"], topic)
    return deduplicate_messages(messages, "msg_timestamp", "msg_value")
