"""Kafka message source. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from weirhouse.columns import ENVELOPE_COLUMNS
from weirhouse.settings import IngestSettings
from weirhouse.sources.assignment import Assignment

# The connector's names for the envelope columns, in the same order.
CONNECTOR_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


def to_envelope(kafka_df: DataFrame) -> DataFrame:
    """Rename the connector's columns to the envelope names used throughout the library."""
    return kafka_df.select(*CONNECTOR_COLUMNS).toDF(*ENVELOPE_COLUMNS)


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka source that connects over TLS unless ``security_protocol`` is overridden.

    Attributes:
        min_partitions: Minimum tasks per batch, so that a busy partition is read in parallel.
        fetch_min_bytes: With ``fetch_max_wait_ms``, trades latency for larger fetches.
        extra_options: Additional connector options, which take precedence over the others.
    """

    brokers: str
    security_protocol: str = "SSL"
    truststore: str | None = None
    group_prefix: str = "weirhouse"
    min_partitions: int = 200
    fetch_min_bytes: int = 1_048_576
    fetch_max_wait_ms: int = 10_000
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(
        self, assignment: Assignment, settings: IngestSettings
    ) -> dict[str, str]:
        """Return the connector options. The stream fails if the broker deleted unread messages."""
        source_options = {
            "assign": assignment.as_json(),
            "startingOffsets": settings.starting_position,
            "maxOffsetsPerTrigger": settings.batch_cap,
            "minPartitions": self.min_partitions,
            "groupIdPrefix": self.group_prefix,
            "failOnDataLoss": "true",
        }
        consumer_options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.ssl.truststore.location": self.truststore,
            "kafka.fetch.min.bytes": self.fetch_min_bytes,
            "kafka.fetch.max.wait.ms": self.fetch_max_wait_ms,
        }
        merged = {**source_options, **consumer_options, **self.extra_options}
        return {name: str(value) for name, value in merged.items() if value is not None}

    def stream(
        self, spark: SparkSession, assignment: Assignment, settings: IngestSettings
    ) -> DataFrame:
        """Read the assigned partitions as a stream of message envelopes."""
        options = self.options(assignment, settings)
        return to_envelope(spark.readStream.load(format="kafka", **options))
