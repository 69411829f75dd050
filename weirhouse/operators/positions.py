"""Offset tracking for consumers that store their read positions in an offsets table."""

from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from weirhouse.columns import TOPIC_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from weirhouse.functions.text import byte_length
from weirhouse.functions.times import HALF_HOUR, slot_start
from weirhouse.operators.dedupe import deduplicate_messages, last_per_key
from weirhouse.operators.joins import skew_join
from weirhouse.operators.landing import BatchContext, Loader
from weirhouse.runtime import create_local_dataframe
from weirhouse.sinks.location import Workspace
from weirhouse.sinks.table import Table
from weirhouse.sources.tables import SCHEMAS

POSITION_KEY = ("consumer", *TOPIC_PARTITION_COLUMNS)


class Position(NamedTuple):
    """A row returned by ``check_positions``. Offset bounds are null for an empty partition."""

    consumer: str
    topic: str
    partition_no: int
    epoch_id: int
    next_offset: int
    lowest_offset: int | None
    highest_offset: int | None
    data_loss: bool

    @property
    def is_behind(self) -> bool:
        """Whether the partition has unread messages."""
        return (
            self.highest_offset is not None and self.next_offset <= self.highest_offset
        )

    @property
    def end_offset(self) -> int:
        """The next offset to read after consuming all available messages."""
        return self.highest_offset + 1 if self.is_behind else self.next_offset


class DataLoss(RuntimeError):
    """Raised when a consumer's next offset is outside the range available on the broker."""

    def __init__(self, positions: list[Position]):
        details = "; ".join(
            f"{position.topic}/{position.partition_no} is at {position.next_offset}, "
            f"the log holds {position.lowest_offset} to {position.highest_offset}"
            for position in positions
        )
        super().__init__(f"{positions[0].consumer} cannot resume: {details}")
        self.positions = positions


def get_current_positions(consumer_offsets: DataFrame) -> DataFrame:
    """Return the latest committed position for each consumer and topic partition."""
    committed = consumer_offsets.select(*POSITION_KEY, "epoch_id", "next_offset")
    return last_per_key(committed, POSITION_KEY, ["epoch_id"])


def strip_consumed_content(messages: DataFrame, positions: list[Row]) -> DataFrame:
    """Filter messages to the partitions in ``positions`` and null out consumed content.

    Messages that every consumer has read keep only their ID columns, which is enough to validate
    the current positions. The lookup table is broadcast, as it has one row per partition.
    """
    offsets_by_partition = defaultdict(list)
    for position in positions:
        offsets_by_partition[position.topic, position.partition_no].append(
            position.next_offset
        )
    start_offsets = create_local_dataframe(
        messages.sparkSession,
        [
            (*partition, min(offsets))
            for partition, offsets in offsets_by_partition.items()
        ],
        "topic string, partition_no int, _start bigint",
    )
    is_unread = F.col("msg_offset") >= F.col("_start")
    content_cols = [name for name in messages.columns if name not in MESSAGE_ID_COLUMNS]
    return messages.join(
        F.broadcast(start_offsets), list(TOPIC_PARTITION_COLUMNS)
    ).select(
        *MESSAGE_ID_COLUMNS,
        *(F.when(is_unread, F.col(name)).alias(name) for name in content_cols),
    )


def check_positions(consumer_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Flag out-of-range current positions as data loss. Gaps within the log do not count."""
    bounds = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("lowest_offset"),
        F.max("msg_offset").alias("highest_offset"),
    )
    out_of_range = F.expr(
        "next_offset < lowest_offset OR next_offset - 1 > highest_offset"
    )
    joined = get_current_positions(consumer_offsets).join(
        bounds, list(TOPIC_PARTITION_COLUMNS), "left"
    )
    return joined.withColumn("data_loss", out_of_range.eqNullSafe(True)).select(
        *Position._fields
    )


def resume_consumer(
    positions: list[Position], messages: DataFrame, loader: Loader, offsets_table: Table
) -> None:
    """Load one consumer's deduplicated unread messages, then commit its new offsets.

    Raises ``DataLoss`` before writing anything if any position is out of range. A run that
    fails later commits no offsets, and the retry appends and audits only the missing rows.
    """
    if out_of_range := [position for position in positions if position.data_loss]:
        raise DataLoss(out_of_range)
    epoch = max(position.epoch_id for position in positions) + 1
    audit_totals = loader.lake.audit.totals(epoch)
    loader = replace(
        loader, batch=BatchContext(epoch, may_be_replay=True, audited=audit_totals)
    )

    def load_topic(topic: str) -> int:
        unread_filters = [
            (F.col("partition_no") == position.partition_no)
            & F.col("msg_offset").between(position.next_offset, position.highest_offset)
            for position in positions
            if position.topic == topic and position.is_behind
        ]
        if not unread_filters:
            return loader.append_nothing(topic)
        return loader.append(
            messages.filter(reduce(or_, unread_filters)), topic, distinct=True
        )

    loader.each_topic(load_topic, {position.topic for position in positions})

    now = datetime.now(UTC)
    new_offsets = [
        (
            position.consumer,
            epoch,
            position.topic,
            position.partition_no,
            position.end_offset,
            now,
        )
        for position in positions
    ]
    offsets_df = create_local_dataframe(
        messages.sparkSession, new_offsets, SCHEMAS["consumer_offsets"]
    )
    # Write a single file so the offsets of all partitions are committed atomically.
    offsets_table.append(offsets_df.coalesce(1))


def compute_lag_by_partition(
    consumer_offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compute each position's lag (distinct messages, bytes, offsets) and oldest unread time."""
    positions = get_current_positions(consumer_offsets).drop("epoch_id")
    message_sizes = deduplicate_messages(
        messages, "msg_timestamp", byte_length("msg_value").alias("bytes")
    )
    joined = skew_join(
        message_sizes, positions, TOPIC_PARTITION_COLUMNS, "inner", ["msg_offset"]
    )
    lag_metrics = (
        joined.filter(F.col("msg_offset") >= F.col("next_offset"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.count("*").alias("unread_messages"),
            F.sum("bytes").alias("unread_bytes"),
            F.max(F.col("msg_offset") - F.col("next_offset") + 1).alias("offset_lag"),
            F.min("msg_timestamp").alias("oldest_unread"),
        )
    )
    report = positions.join(lag_metrics, list(POSITION_KEY), "left")
    return report.fillna(0, ["unread_messages", "unread_bytes", "offset_lag"])


def compute_progress_by_slot(
    consumer_offsets: DataFrame,
    messages: DataFrame,
    workspace: Workspace,
    slot_seconds: int = HALF_HOUR,
) -> DataFrame:
    """Count distinct read and unread messages per consumer, topic and time slot.

    A slot is ``ready`` for downstream jobs if neither it nor an earlier one has unread messages.
    All messages in a partition count as unread if the consumer's position is missing or out of
    range. Lost messages could belong to any slot, so no slot is ready in a topic with data loss.
    """
    slot = slot_start("msg_timestamp", slot_seconds).alias("slot_start")
    positions = check_positions(consumer_offsets, messages)
    topics = positions.groupBy("consumer", "topic").agg(
        F.bool_or("data_loss").alias("has_lost")
    )
    valid_offsets = positions.filter("NOT data_loss").select(
        *POSITION_KEY, "next_offset"
    )
    partitions = topics.join(
        messages.select(*TOPIC_PARTITION_COLUMNS).distinct(), "topic"
    )
    partition_offsets = workspace.materialize(
        partitions.join(valid_offsets, list(POSITION_KEY), "left")
    )

    is_read = (F.col("msg_offset") < F.col("next_offset")).eqNullSafe(True)
    message_slots = deduplicate_messages(messages, slot)
    slot_counts = (
        skew_join(
            message_slots,
            partition_offsets,
            TOPIC_PARTITION_COLUMNS,
            "inner",
            ["msg_offset"],
        )
        .groupBy("consumer", "topic", "slot_start", "has_lost")
        .agg(
            F.count_if(is_read).alias("n_read"), F.count_if(~is_read).alias("n_unread")
        )
    )
    cumulative_window = Window.partitionBy("consumer", "topic").orderBy("slot_start")
    is_ready = ~F.col("has_lost") & (F.sum("n_unread").over(cumulative_window) == 0)
    return slot_counts.withColumn("ready", is_ready).drop("has_lost")
