"""Sessionization of an event stream by client timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.columns import BATCH_NO
from weirhouse.functions.times import (
    HALF_HOUR,
    client_time,
    seconds_between,
    time_bucket_index,
)
from weirhouse.sinks.table import Table
from weirhouse.streaming.runner import MicroBatchJob

_STORED_COLUMNS = (
    "device_id bigint, session_start timestamp, session_end timestamp, n_rows bigint, "
    f"n_checkouts bigint, changed_in bigint, {BATCH_NO} bigint"
)


@dataclass(frozen=True)
class DeviceSessionizer(MicroBatchJob):
    """Groups each device's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Each batch merges its events into the previous batch's open sessions. A session unchanged for
    ``open_batches`` batches is marked ``settled`` and no longer carried forward, so the cost of a
    batch does not grow with history. Late events are never dropped: those that belong to a
    settled session, or bridge two, are merged with them at read time.
    """

    gap_seconds: int = HALF_HOUR
    open_batches: int = 2

    @property
    def _sessions(self) -> Table:
        """The sessions table: one settled partition per batch and two alternating open ones."""
        return self.own_table("sessions", "stage", "folder")

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        stored = self._sessions.read(f"{_STORED_COLUMNS}, stage string")
        latest_batch_no = stored.agg(F.max(BATCH_NO)).first()[0]
        current = stored.filter(
            (F.col("stage") == "settled") | (F.col(BATCH_NO) == latest_batch_no)
        )
        return self._merge(current).drop("changed_in")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_no_col = F.lit(batch_no).cast("long")
        stored = self._sessions.read(
            _STORED_COLUMNS, [("open", str((batch_no - 1) % 2))]
        )
        open_sessions = stored.filter(F.col(BATCH_NO) == batch_no - 1).drop(BATCH_NO)
        partial_sessions = self._pieces(batch_df).withColumn("changed_in", batch_no_col)
        is_open = F.col("changed_in") > batch_no - self.open_batches
        metadata = {
            BATCH_NO: batch_no_col,
            "stage": F.when(is_open, "open").otherwise("settled"),
            "folder": F.when(is_open, batch_no_col % 2).otherwise(batch_no_col),
        }
        sessions = self._merge(partial_sessions.unionByName(open_sessions)).withColumns(
            metadata
        )
        self._sessions.replace_partitions(sessions, arranged=True)

    def _pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions using time buckets of ``gap_seconds``.

        A device's events in one bucket always belong to the same session. The result has at most
        one row per device and bucket, regardless of event volume.
        """
        valid_events = events.withColumn("sent", client_time()).dropna(
            subset=["device_id", "sent"]
        )
        bucket = time_bucket_index("sent", self.gap_seconds).alias("slot")
        partial_sessions = valid_events.groupBy("device_id", bucket).agg(
            F.min("sent").alias("session_start"),
            F.max("sent").alias("session_end"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("event_type") == "checkout").alias("n_checkouts"),
        )
        return partial_sessions.drop("slot")

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each device's partial sessions that overlap or are within ``gap_seconds``."""
        window = Window.partitionBy("device_id").orderBy("session_start")
        max_prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = max_prev_end.isNull() | (
            seconds_between(max_prev_end, "session_start") > self.gap_seconds
        )
        with_session_ids = partial_sessions.withColumn(
            "opens", is_new_session
        ).withColumn("session", F.count_if("opens").over(window))
        sessions = with_session_ids.groupBy("device_id", "session").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_checkouts").alias("n_checkouts"),
            F.max("changed_in").alias("changed_in"),
        )
        return sessions.drop("session")
