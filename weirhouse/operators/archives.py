"""Jobs that output Kafka messages: log compaction, key sampling and re-encoding of table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import TOPIC_PARTITION_COLUMNS
from weirhouse.functions.avro_writer import encode_avro
from weirhouse.functions.framing import add_header
from weirhouse.operators.dedupe import deduplicate_messages, last_per_key
from weirhouse.sources.registry import SchemaVersion

COMPACTION_KEY = (*TOPIC_PARTITION_COLUMNS, "msg_key")


def compact_log(messages_df: DataFrame) -> DataFrame:
    """Apply log compaction: keep the highest-offset message per key, unless it is a tombstone."""
    keyed_df = messages_df.filter(F.col("msg_key").isNotNull())
    return last_per_key(keyed_df, COMPACTION_KEY, ["msg_offset"]).filter(
        "msg_value IS NOT NULL"
    )


def key_is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that samples by key hash, so it is consistent across runs and topics."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be from 0 to 1")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "msg_key"), 32)
    return F.col("msg_key").isNotNull() & (key_hash < int(fraction * 2**32))


def sample_by_key(messages_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all their messages, deduplicated."""
    return deduplicate_messages(messages_df.filter(key_is_sampled(fraction, seed)))


def with_encoded_message(
    df: DataFrame, schema: SchemaVersion | None, key_column: str
) -> DataFrame:
    """Add the binary ``key`` and framed ``value`` columns expected by Spark's Kafka sink.

    ``value`` is null for rows that do not match the schema, or for all rows if no usable schema is
    provided.
    """
    value = F.lit(None).cast("binary")
    if schema is not None and schema.record is not None:
        value = add_header(encode_avro(df.schema, schema.record), schema.schema_id)
    key = F.col(key_column).cast("string").cast("binary")
    return df.withColumns({"key": key, "value": value})
