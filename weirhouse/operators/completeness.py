"""Checks of topic tables against the messages that they were, or will be, made from."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import (
    TOPIC_PARTITION_COLUMNS,
    MESSAGE_ID_COLUMNS,
    TIME_PARTITION_COLUMNS,
)
from weirhouse.functions.avro import decode_avro_by
from weirhouse.functions.framing import header_id
from weirhouse.functions.times import client_time, time_partitions
from weirhouse.functions.types import as_struct, quoted
from weirhouse.operators.decode import (
    decode_topic,
    apply_decoder,
    merge_schema_versions,
)
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.runtime import cached
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.location import Workspace
from weirhouse.sources.registry import SchemaCatalog

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def preview_partitions(
    messages: DataFrame,
    catalog: SchemaCatalog,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The table partitions that a load would write, with their decodable and timed rows.

    All topics are tried in one scan, and only the client time comes back from the decoder.
    """
    field = settings.client_time_field
    read = partial(decode_avro_by, fields=as_struct(f"{quoted(field)} string"))
    tried = apply_decoder(
        messages,
        catalog,
        settings.schema_choice,
        "payload",
        read,
        settings.header_bytes,
    )
    sent = client_time(F.col("payload")[field], settings.client_time_format)
    labelled = tried.withColumns(
        time_partitions("msg_timestamp", settings.bucket_minutes)
    )
    return labelled.groupBy("topic", *TIME_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count("payload").alias("n_decoded"),
        F.count(sent).alias("n_client_time"),
    )


def reconcile_with_source(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per broker partition, the messages that are missing from the tables or stored too often.

    ``n_surplus`` counts rows beyond the copies that the source itself has. ``n_unknown`` counts
    stored messages that the source lacks, as those it has expired. The two sides are stacked and
    counted rather than joined, so copies of a message never multiply.
    """
    sides = messages.selectExpr(*MESSAGE_ID_COLUMNS, "1 AS sent", "0 AS stored").union(
        landed.selectExpr(*MESSAGE_ID_COLUMNS, "0", "1")
    )
    copies = sides.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.sum("sent").alias("sent"), F.sum("stored").alias("stored")
    )
    sent, stored = F.col("sent"), F.col("stored")
    surplus = F.when((sent > 0) & (stored > sent), stored - sent).otherwise(0)
    return copies.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.count_if(sent > 0).alias("n_messages"),
        F.count_if(stored == 0).alias("n_missing"),
        F.sum(surplus).alias("n_surplus"),
        F.count_if(sent == 0).alias("n_unknown"),
        F.min(F.when(stored == 0, F.col("msg_offset"))).alias("first_missing"),
    )


def check_latest_schema_by_topic(
    messages: DataFrame, catalog: SchemaCatalog, topics: Sequence[str]
) -> DataFrame:
    """``latest_schema_outcomes`` of several topics, from one scan of ``messages``."""
    with cached(
        messages.select(*MESSAGE_ID_COLUMNS, "msg_timestamp", "msg_value")
    ) as values:
        # Without topics, one that cannot exist still gives the columns.
        outcomes = (
            check_latest_schema(values, catalog, topic) for topic in topics or [""]
        )
        workspace = Workspace(messages.sparkSession, "outcomes")
        return workspace.materialize(reduce(DataFrame.union, outcomes))


def check_latest_schema(
    messages: DataFrame, catalog: SchemaCatalog, topic: str
) -> DataFrame:
    """What the topic's latest schema makes of distinct messages whose header does not name it.

    Against their writer schema they are ``intact``, ``misread`` into other values, or ``lost``
    as null payloads. Those that no writer schema reads are ``unverified`` if the latest one
    does, else ``undecodable``. Misread rows look sound in a table, so nothing else finds them.
    """
    latest = catalog.latest(topic)
    names_latest = header_id().eqNullSafe(latest.schema_id) if latest else F.lit(False)
    others = messages.filter(F.col("msg_value").isNotNull() & ~names_latest)
    _, fields = merge_schema_versions(catalog.candidates(topic, "writer"))
    tried = decode_topic(others, catalog, topic, "latest", fields)
    both = decode_topic(
        tried.withColumnRenamed("payload", "assumed"), catalog, topic, "writer"
    )

    assumed = F.col("assumed")
    written = F.col("payload")
    outcome = (
        F.when(written.isNull() & assumed.isNull(), "undecodable")
        .when(written.isNull(), "unverified")
        .when(assumed.isNull(), "lost")
        # Records that hold a map can only be compared as text.
        .when(
            F.to_json(assumed, _MICROSECOND_TIMESTAMP_OPTIONS)
            == F.to_json(written, _MICROSECOND_TIMESTAMP_OPTIONS),
            "intact",
        )
        .otherwise("misread")
    )
    judged = deduplicate_messages(
        both, "msg_timestamp", "schema_version", outcome.alias("outcome")
    )
    return judged.groupBy("topic", "schema_version", "outcome").agg(
        F.count("*").alias("n_messages"), F.max("msg_timestamp").alias("last_seen")
    )
