"""Jobs for the partner broker, which has other message formats and no schema compatibility rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ID_SCHEMA
from weirhouse.operators.completeness import check_latest_schema_by_topic
from weirhouse.operators.decode import filter_by_topic
from weirhouse.operators.migration import MIGRATED, migrate_topic
from weirhouse.plans.ingestion import EARLIEST_OFFSET_SETTINGS
from weirhouse.plans.inputs import InputTables, resolve_output_folder
from weirhouse.runtime import collect_bounded
from weirhouse.sinks.lake import Lake, union_tables
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.registry import list_topics
from weirhouse.sources.tables import table_path
from weirhouse.streaming.ingest import IngestJob
from weirhouse.topics import KIOSK_TOPIC, WALLET_TOPIC

PARTNERS = "partners"
KIOSK_SETTINGS = replace(
    EARLIEST_OFFSET_SETTINGS, header_bytes=9, client_time_format="dd.MM.yyyy HH:mm:ss"
)


def ingest_foreign_format(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the kiosk topic, handling its longer header and timestamp format via settings only."""
    inputs = InputTables(spark, data_dir)
    partitions_df = (
        filter_by_topic(inputs["partner_messages"], KIOSK_TOPIC)
        .select("partition_no")
        .distinct()
    )
    partitions = [
        partition_no
        for (partition_no,) in collect_bounded(partitions_df, "broker partitions")
    ]
    job = IngestJob(
        source=ArchiveSource(table_path(data_dir, "partner_messages")),
        registry=inputs.partner_registry,
        assignment=Assignment.of({KIOSK_TOPIC: partitions}),
        lake=Lake(resolve_output_folder(spark, "lake", root), PARTNERS),
        settings=KIOSK_SETTINGS,
    )
    job.catch_up()
    return job.read(
        f"{MESSAGE_ID_SCHEMA}, scan_id bigint, device_id bigint, outcome string, gate string, "
        "extract_client_timestamp string, kafka_ingest_time timestamp, dt string, hour string, "
        "minute string, client_timestamp timestamp, client_dt string"
    )


def migrate_to_latest_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the wallet table with its latest schema and return migrated and quarantined rows."""
    inputs = InputTables(spark, data_dir)
    lake = Lake(resolve_output_folder(spark, "lake", root), PARTNERS)
    tables = lake.table(WALLET_TOPIC), lake.quarantine("migration", WALLET_TOPIC)
    catalog = inputs.partner_registry([WALLET_TOPIC])
    migrate_topic(inputs["partner_messages"], catalog, WALLET_TOPIC, *tables)
    combined_df = union_tables(
        spark,
        tables,
        "partition_no int, msg_offset bigint, status string, move_id bigint, device_id bigint, "
        "to_account bigint, from_account bigint, points bigint, move_kind string, memo string, "
        "rate double, extract_client_timestamp string, channel string",
    )
    return combined_df.withColumn("status", F.coalesce("status", F.lit(MIGRATED)))


def partner_schema_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partner topics needing migration because the latest schema loses or misreads data."""
    inputs = InputTables(spark, data_dir)
    topics = list_topics(inputs["partner_messages"])
    return check_latest_schema_by_topic(
        inputs["partner_messages"], inputs.partner_registry(topics), topics
    )
