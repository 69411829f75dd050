"""Platform tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.columns import ENVELOPE_SCHEMA

_REGISTRY_SCHEMA = (
    "subject string, schema_version int, schema_id bigint, schema_json string, "
    "registered_at timestamp"
)

SCHEMAS = {
    "kafka_messages": ENVELOPE_SCHEMA,
    "schema_versions": _REGISTRY_SCHEMA,
    "topic_assignments": "env_name string, topic string, partition_list array<int>",
    "consumer_offsets": (
        "consumer string, epoch_id bigint, topic string, partition_no int, next_offset bigint, "
        "saved_at timestamp"
    ),
    "landed_events": (
        "topic string, partition_no int, msg_offset bigint, event_id bigint, device_id bigint, "
        "account_id bigint, event_type string, screen string, duration_ms int, "
        "extract_client_timestamp string, parent_event_id bigint, "
        "app struct<platform: string, app_version: string>, experiments array<string>, "
        "kafka_ingest_time timestamp"
    ),
    "device_snapshot": (
        "device_id bigint, account_id bigint, country string, tier string, storage_bytes bigint, "
        "updated_at timestamp"
    ),
    "table_commits": (
        "data_tag string, commit_version bigint, commit_time timestamp, operation_name string, "
        "operation_metrics map<string, string>"
    ),
    "audit_records": (
        "data_tag string, num_records int, process_start_time timestamp, delta_time timestamp"
    ),
    "stored_messages": (
        "topic string, partition_no int, msg_offset bigint, kafka_ingest_time timestamp"
    ),
    "partner_messages": ENVELOPE_SCHEMA,
    "partner_schemas": _REGISTRY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
