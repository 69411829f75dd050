"""Transform a topic's messages into table rows without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import (
    BATCH_NO,
    MESSAGE_ID_COLUMNS,
    DECODED,
    RESERVED_FIELDS,
    SCHEMA_VERSION,
)
from weirhouse.functions.times import client_time, date_label, time_partitions
from weirhouse.functions.types import FieldClash, quoted
from weirhouse.operators.decode import decode_topic
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sources.registry import SchemaCatalog

_RESERVED_COLUMNS = {*RESERVED_FIELDS, SCHEMA_VERSION, DECODED, BATCH_NO}


def transform_topic(
    messages: DataFrame,
    catalog: SchemaCatalog,
    topic: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one table row per message in the topic, including undecodable messages."""
    return table_rows(decode_for_table(messages, catalog, topic, settings), settings)


def decode_for_table(
    messages: DataFrame, catalog: SchemaCatalog, topic: str, settings: IngestSettings
) -> DataFrame:
    """Decode all of the topic's registered fields using the options in ``settings``."""
    return decode_topic(
        messages,
        catalog,
        topic,
        settings.schema_choice,
        use_connector=settings.use_avro_connector
        and settings.decode_mode == "permissive",
        header_bytes=settings.header_bytes,
    )


def table_rows(
    decoded: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten the payload by one level and add the ingest and client time columns.

    Deeper nesting is preserved. The message key and raw value are dropped.
    """
    fields = decoded.schema["payload"].dataType.names
    conflicts = [name for name in fields if name.lower() in _RESERVED_COLUMNS]
    if conflicts and not settings.clash_prefix:
        raise FieldClash(
            f"payload fields {conflicts} clash with table columns; set clash_prefix"
        )
    aliases = {
        name: settings.clash_prefix + name if name in conflicts else name
        for name in fields
    }

    raw_client_time = F.lit(None)
    if settings.client_time_field in fields:
        raw_client_time = F.col("payload")[settings.client_time_field]
    time_cols = {
        "kafka_ingest_time": F.col("msg_timestamp"),
        **time_partitions("msg_timestamp", settings.bucket_minutes),
        "client_timestamp": client_time(
            raw_client_time.cast("string"), settings.client_time_format
        ),
    }
    enriched = decoded.withColumns(time_cols).withColumn(
        "client_dt", date_label("client_timestamp")
    )
    return enriched.selectExpr(
        *MESSAGE_ID_COLUMNS,
        *(
            f"payload.{quoted(name)} AS {quoted(alias)}"
            for name, alias in aliases.items()
        ),
        *time_cols,
        "client_dt",
        f"schema_version AS {SCHEMA_VERSION}",
        f"payload IS NOT NULL AS {DECODED}",
    )
