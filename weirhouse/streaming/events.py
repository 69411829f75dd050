"""Streaming jobs that deduplicate decoded events or enrich them with device attributes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import BATCH_NO, MESSAGE_ID_COLUMNS, LANDED_ORDER
from weirhouse.functions.times import date_label
from weirhouse.operators.decode import decode_records
from weirhouse.operators.dedupe import deduplicate_messages, first_per_key
from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import KeyedTable
from weirhouse.runtime import cached
from weirhouse.sinks.location import Workspace
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import Registry
from weirhouse.streaming.runner import MicroBatchJob
from weirhouse.topics import EVENT_TOPIC


def append_new_events(
    table: Table, events: DataFrame, existing_df: DataFrame | None = None
) -> int:
    """Append the earliest row of each new event to a table partitioned by ``dt``.

    Existing events are looked up in the table unless the caller passes them as ``existing_df``.
    """
    renamed_df = events.withColumnRenamed("msg_timestamp", "kafka_ingest_time")
    earliest_df = first_per_key(
        renamed_df.filter("event_id IS NOT NULL"), ["event_id"], LANDED_ORDER
    )
    output_df = earliest_df.withColumn("dt", date_label("kafka_ingest_time"))
    return KeyedTable(table, "event_id").insert_unseen(output_df, existing_df)


def find_duplicate_events(
    table: Table, events: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return events that are already ``stored`` or were resent, with their message ``count``.

    New events that arrived only once are omitted.
    """
    messages = deduplicate_messages(events.filter("event_id IS NOT NULL"), "event_id")
    # Sort once here to avoid sorting in each of the following joins.
    with cached(
        messages.groupBy("event_id").count().sortWithinPartitions("event_id")
    ) as counts_df:
        existing_df = KeyedTable(table, "event_id").stored(counts_df)
        flagged_df = counts_df.join(
            existing_df.selectExpr("event_id", "true AS stored"), "event_id", "left"
        )
        return workspace.materialize(flagged_df.filter("stored OR count > 1"))


@dataclass(frozen=True)
class EventDeduplicator(MicroBatchJob):
    """Writes each event exactly once, no matter how late a duplicate arrives.

    The output table serves as the deduplication state. This state never expires, survives
    restarts, and makes batch replays idempotent.
    """

    registry: Registry
    topic: str = EVENT_TOPIC

    @property
    def table(self) -> Table:
        """The output table, with one row per event and all payload fields."""
        return self.own_table("events", "dt", spread_by=MESSAGE_ID_COLUMNS)

    def process(self, df: DataFrame, batch_no: int) -> None:
        append_new_events(
            self.table, decode_records(df, self.registry([self.topic]), self.topic)
        )


@dataclass(frozen=True)
class EventEnricher(MicroBatchJob):
    """Writes events enriched with a ``known_device`` flag and their device's ``attributes``.

    ``devices`` is called in every batch, so a refreshed snapshot takes effect without a restart.
    """

    registry: Registry
    devices: Callable[[], DataFrame]
    attributes: tuple[str, ...] = ("country", "tier")
    topic: str = EVENT_TOPIC

    @property
    def table(self) -> Table:
        """The enriched events. Each batch has its own partitions, which a replay overwrites."""
        return self.own_table("events", "dt", BATCH_NO)

    def process(self, df: DataFrame, batch_no: int) -> None:
        devices = self.devices().select(
            "device_id", F.lit(True).alias("found"), *self.attributes
        )
        new_columns = {
            "known_device": F.col("found").isNotNull(),
            "dt": date_label("msg_timestamp"),
            BATCH_NO: F.lit(batch_no).cast("long"),
        }
        with cached(
            decode_records(df, self.registry([self.topic]), self.topic)
        ) as events:
            enriched_df = skew_join(
                events, devices, ["device_id"], "left", MESSAGE_ID_COLUMNS
            )
            self.table.replace_partitions(
                enriched_df.withColumns(new_columns).drop("found"), arranged=True
            )
