"""Decode message values using a schema registry. Supports both batch and streaming input."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from weirhouse.columns import CLIENT_TIME_FIELD, HEADER_BYTES
from weirhouse.functions.avro import (
    decode_avro_by,
    decode_with_connector,
    has_connector,
    record_type,
)
from weirhouse.functions.avro_schema import AvroType
from weirhouse.functions.framing import header_id, strip_header
from weirhouse.functions.types import FieldClash, as_struct, can_merge, merge_types
from weirhouse.runtime import create_local_dataframe
from weirhouse.settings import SchemaChoice
from weirhouse.sources.registry import SchemaCatalog, SchemaVersion

_FALLBACK_SCHEMA = StructType([StructField(CLIENT_TIME_FIELD, StringType())])


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Return the messages for the given topic."""
    return messages.filter(F.col("topic") == topic)


def merge_schema_versions(
    schemas: Sequence[SchemaVersion],
) -> tuple[dict[int, AvroType], StructType]:
    """Return the usable Avro types by version and a merged struct in the latest field order.

    A field whose type conflicts with newer versions is renamed to ``<name>_v<version>``, so an
    old, incompatible version neither fails the load nor loses data.
    """
    avro_types, merged_schema = {}, StructType()
    for schema in reversed(schemas):
        if schema.record:
            names = tuple(
                (
                    field.name
                    if can_merge(merged_schema, field)
                    else f"{field.name}_v{schema.version}"
                )
                for field in record_type(schema.record)
            )
            avro_types[schema.version] = replace(schema.record, names=names)
            merged_schema = merge_types(
                merged_schema, record_type(avro_types[schema.version])
            )
    return avro_types, merged_schema or _FALLBACK_SCHEMA


def spelled_like(avro: AvroType, column: DataType) -> AvroType:
    """Recursively match the case of an Avro type's field names to the target column type.

    Columns resolve case-insensitively, so a case-only rename maps to the same column. Fields in
    one record that differ only in case would collide and raise ``FieldClash``.
    """
    if avro.kind == "record":
        if len({name.lower() for name in avro.names}) < len(avro.names):
            raise FieldClash(
                f"some of the fields {list(avro.names)} differ only in case"
            )
        fields_by_name = {field.name.lower(): field for field in column}
        fields = [fields_by_name[name.lower()] for name in avro.names]
        avro = replace(avro, names=tuple(field.name for field in fields))
        child_types = [field.dataType for field in fields]
    elif avro.is_tagged_union():
        branches = iter(column)
        child_types = [
            None if member.kind == "null" else next(branches).dataType
            for member in avro.members
        ]
    elif avro.kind in ("array", "map"):
        child_types = [column.elementType if avro.kind == "array" else column.valueType]
    else:
        child_types = [column] * len(avro.members)
    return replace(avro, members=tuple(map(spelled_like, avro.members, child_types)))


def decode_topic(
    messages: DataFrame,
    catalog: SchemaCatalog,
    topic: str,
    schema_choice: SchemaChoice,
    fields: StructType | str | None = None,
    use_connector: bool = False,
    header_bytes: int = HEADER_BYTES,
) -> DataFrame:
    """Decode one topic's messages, adding ``schema_version`` and a ``payload`` struct.

    The payload is null if the value is null, has no schema or fails to decode. It contains all
    registered fields, or only ``fields`` if given. With the ``latest`` schema the header is
    ignored, and ``use_connector`` decodes all fields in the JVM if Spark's Avro connector is
    available.
    """
    schemas = catalog.candidates(topic, schema_choice)
    if schema_choice == "writer" and schemas:
        pairs = ", ".join(
            f"{schema.schema_id}L, {schema.version}" for schema in schemas
        )
        version = F.try_element_at(
            F.expr(f"map({pairs})"), header_id(header_bytes=header_bytes)
        )
    else:
        version = F.lit(schemas[-1].version if schemas else None).cast("int")

    avro_types, merged_schema = merge_schema_versions(schemas)
    if fields is None:
        avro_types = {
            v: spelled_like(avro, merged_schema) for v, avro in avro_types.items()
        }
    body = strip_header(header_bytes=header_bytes)
    connector_eligible = schema_choice == "latest" and avro_types and fields is None
    if (
        use_connector
        and connector_eligible
        and has_connector(messages.sparkSession.sparkContext)
    ):
        payload = decode_with_connector(body, schemas[-1].text)
    else:
        output_schema = merged_schema if fields is None else as_struct(fields)
        payload = decode_avro_by(
            F.col("schema_version"), body, avro_types, output_schema
        )
    versioned = filter_by_topic(messages, topic).withColumn("schema_version", version)
    return versioned.withColumn("payload", payload)


def decode_records(
    messages: DataFrame, catalog: SchemaCatalog, topic: str, fields: str | None = None
) -> DataFrame:
    """Return the ID columns, timestamp and payload fields of messages a writer schema decodes."""
    decoded = decode_topic(messages, catalog, topic, "writer", fields)
    output_cols = ("topic", "partition_no", "msg_offset", "msg_timestamp", "payload.*")
    return decoded.filter(F.col("payload").isNotNull()).select(*output_cols)


def apply_decoder(
    messages: DataFrame,
    catalog: SchemaCatalog,
    schema_choice: SchemaChoice,
    output_col: str,
    decoder: Callable[[Column, Column, Mapping[int, AvroType]], Column],
    header_bytes: int = HEADER_BYTES,
) -> DataFrame:
    """Apply ``decoder`` to all topics' messages in one pass, storing the result in ``output_col``.

    Also adds ``schema_version``. The lookup table is broadcast because the catalog size is bounded.
    """
    schemas = [
        schema
        for topic in catalog
        for schema in catalog.candidates(topic, schema_choice)
    ]
    schema_lookup = create_local_dataframe(
        messages.sparkSession,
        [
            (schema.topic, schema.schema_id, schema.version, key)
            for key, schema in enumerate(schemas)
        ],
        "topic string, _schema_id bigint, schema_version int, _schema_key int",
    )
    join_keys = ["topic"]
    if schema_choice == "writer":
        messages = messages.withColumn(
            "_schema_id", header_id(header_bytes=header_bytes)
        )
        join_keys.append("_schema_id")
    avro_types = {
        key: schema.record for key, schema in enumerate(schemas) if schema.record
    }
    result = decoder(
        F.col("_schema_key"), strip_header(header_bytes=header_bytes), avro_types
    )
    joined = messages.join(F.broadcast(schema_lookup), join_keys, "left")
    return joined.withColumn(output_col, result).drop("_schema_id", "_schema_key")


def rejection_reason(header_bytes: int = HEADER_BYTES) -> Column:
    """Return the reason a row from ``decode_topic`` has no payload, or null if it has one."""
    return (
        F.when(F.col("payload").isNotNull(), None)
        .when(F.col("msg_value").isNull(), "null_value")
        .when(F.octet_length("msg_value") < header_bytes, "too_short")
        .when(header_id(header_bytes=header_bytes).isNull(), "bad_magic")
        .when(F.col("schema_version").isNull(), "unknown_schema")
        .otherwise("bad_body")
    )
