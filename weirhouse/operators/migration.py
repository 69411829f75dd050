"""Migrate a topic's table from any earlier schema version to the latest one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.columns import ENVELOPE_COLUMNS
from weirhouse.functions.avro import decode_avro_by, record_type
from weirhouse.functions.avro_resolution import resolvable, resolve
from weirhouse.functions.avro_schema import AvroType
from weirhouse.functions.framing import header_id, strip_header
from weirhouse.functions.times import date_label
from weirhouse.operators.decode import decode_topic, filter_by_topic
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.transform import table_rows
from weirhouse.runtime import cached, run_jobs_in_parallel
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import SchemaCatalog, UnusableSchema

MIGRATED = "migrated"
INCOMPATIBLE = "incompatible"
UNDECODABLE = "undecodable"


def convert_to_latest_schema(
    messages_df: DataFrame,
    catalog: SchemaCatalog,
    topic: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a topic's messages with a ``status`` and, if migrated, a latest-schema ``payload``.

    All versions are decoded in one pass, each into a separate field, and converted in the JVM.
    """
    latest_schema = catalog.latest(topic)
    if latest_schema is None:
        undecoded_df = decode_topic(messages_df, catalog, topic, "writer")
        return undecoded_df.withColumn("status", F.lit(UNDECODABLE))
    if latest_schema.record is None:
        raise UnusableSchema(f"{topic} has no usable newest schema to migrate to")
    writer_schemas = {
        schema.schema_id: schema.record
        for schema in catalog.candidates(topic, "writer")
    }
    wrapped_schemas = {
        schema_id: AvroType("record", (str(schema_id),), (resolvable(record),))
        for schema_id, record in writer_schemas.items()
        if record
    }
    combined_schema = StructType(
        [record_type(record)[0] for record in wrapped_schemas.values()]
    )
    framing_args = "msg_value", settings.header_bytes
    decoded = decode_avro_by(
        header_id(*framing_args),
        strip_header(*framing_args),
        wrapped_schemas,
        combined_schema,
    )

    payloads = []
    for schema_id in wrapped_schemas:
        writer_payload = F.col("written")[str(schema_id)]
        resolved_payload, is_compatible = resolve(
            writer_payload, writer_schemas[schema_id], latest_schema.record
        )
        payloads.append(
            F.when(writer_payload.isNotNull() & is_compatible, resolved_payload)
        )
    failure_status = F.when(F.isnull("written"), UNDECODABLE).when(
        F.isnull("payload"), INCOMPATIBLE
    )
    return (
        filter_by_topic(messages_df, topic)
        .withColumn("written", decoded)
        .withColumn("payload", F.coalesce(*payloads))
        .withColumns(
            {
                "status": failure_status.otherwise(MIGRATED),
                "schema_version": F.lit(latest_schema.version),
            }
        )
        .drop("written")
    )


def migrate_topic(
    archive_df: DataFrame,
    catalog: SchemaCatalog,
    topic: str,
    table: Table,
    quarantine: Table,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> None:
    """Deduplicate a topic's messages and write them to ``table`` in the latest schema.

    Messages that fail to migrate go to ``quarantine`` with their raw bytes and status. The
    partitions that the archive covers are overwritten, so a migration is idempotent.
    """
    messages_df = deduplicate_messages(filter_by_topic(archive_df, topic))
    with cached(
        convert_to_latest_schema(messages_df, catalog, topic, settings)
    ) as converted_df:
        migrated_df = table_rows(
            converted_df.filter(F.col("status") == MIGRATED), settings
        )
        rejected_df = converted_df.filter(F.col("status") != MIGRATED).select(
            *ENVELOPE_COLUMNS, "status", date_label("msg_timestamp").alias("dt")
        )
        run_jobs_in_parallel(
            table.spark,
            lambda: table.replace_partitions(migrated_df),
            lambda: quarantine.replace_partitions(rejected_df),
        )
