"""Running aggregations over the message stream. Late-arriving rows are never dropped."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import BATCH_NO
from weirhouse.functions.avro import decodes_by
from weirhouse.functions.text import byte_length
from weirhouse.functions.times import HALF_HOUR, date_label, slot_start
from weirhouse.operators.decode import apply_decoder
from weirhouse.runtime import cached
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import Registry, list_topics
from weirhouse.streaming.runner import MicroBatchJob

_SLOT_KEY = ["topic", "dt", "slot_start"]
_WINDOW_KEY = ["topic", "dt", "window_start", "window_end"]


@dataclass(frozen=True)
class TrafficMonitor(MicroBatchJob):
    """Counts rows, null values and bytes per topic over sliding windows.

    Rows can arrive arbitrarily late, so windows are never finalized. The counts are therefore
    stored in a date-partitioned table instead of streaming state, and each batch reads and writes
    only the partitions it affects.
    """

    window: str = "30 minutes"
    slide: str = "10 minutes"

    @property
    def _counts(self) -> Table:
        return self.own_table("counts", "dt")

    def read(self) -> DataFrame:
        """Return the current counts, including those of open windows."""
        return self._counts.read(
            "topic string, window_start timestamp, window_end timestamp, n_rows bigint, "
            "n_null_values bigint, value_bytes bigint"
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(self._count(batch_df)) as counts:
            agg_exprs = _sum_columns("n_rows", "n_null_values", "value_bytes")
            totals = _merge_with_stored_counts(
                self._counts, counts, batch_no, _WINDOW_KEY, agg_exprs
            )
            self._counts.replace_partitions(totals)

    def _count(self, messages: DataFrame) -> DataFrame:
        window = F.window("msg_timestamp", self.window, self.slide)
        counts = messages.groupBy("topic", window).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("msg_value").isNull()).alias("n_null_values"),
            F.sum(byte_length("msg_value")).alias("value_bytes"),
        )
        start = F.col("window.start")
        end = F.col("window.end")
        window_columns = {
            "dt": date_label(start),
            "window_start": start,
            "window_end": end,
        }
        return counts.withColumns(window_columns).drop("window")


@dataclass(frozen=True)
class DecodeMonitor(MicroBatchJob):
    """Alerts on high rates of writer-schema decode failures per topic and 30-minute bucket.

    An alert requires at least ``min_failures`` failures and a failure rate above ``1 / one_in``.
    Later rows can trigger or clear it. Each batch fetches its topics' schemas from ``registry``,
    so rolling out a new schema version does not trigger an alert.
    """

    registry: Registry
    min_failures: int = 3
    one_in: int = 10

    @property
    def _slots(self) -> Table:
        return self.own_table("slots", "dt")

    def read(self) -> DataFrame:
        """Return the active alerts."""
        bucket_stats = self._slots.read(
            "topic string, slot_start timestamp, n_rows bigint, n_failed bigint, "
            "failed_share double, first_failure timestamp, alerting boolean"
        )
        return bucket_stats.filter("alerting").drop("alerting")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(self._count(batch_df)) as counts:
            agg_exprs = [
                *_sum_columns("n_rows", "n_failed"),
                F.min("first_failure").alias("first_failure"),
            ]
            totals = _merge_with_stored_counts(
                self._slots, counts, batch_no, _SLOT_KEY, agg_exprs
            )
            n_failed = F.col("n_failed")
            n_rows = F.col("n_rows")
            alerting = (n_failed >= self.min_failures) & (
                n_failed * self.one_in > n_rows
            )
            bucket_stats = totals.withColumns(
                {"failed_share": n_failed / n_rows, "alerting": alerting}
            )
            self._slots.replace_partitions(bucket_stats)

    def _count(self, messages: DataFrame) -> DataFrame:
        non_null_messages = messages.filter("msg_value IS NOT NULL")
        catalog = self.registry(list_topics(messages))
        decode_results = apply_decoder(
            non_null_messages, catalog, "writer", "decodes", decodes_by
        )
        timestamp = F.col("msg_timestamp")
        failed = ~F.col("decodes")
        bucket_columns = {
            "dt": date_label(timestamp),
            "slot_start": slot_start(timestamp, HALF_HOUR),
        }
        return (
            decode_results.withColumns(bucket_columns)
            .groupBy(_SLOT_KEY)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(failed).alias("n_failed"),
                F.min(F.when(failed, timestamp)).alias("first_failure"),
            )
        )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _merge_with_stored_counts(
    table: Table,
    counts: DataFrame,
    batch_no: int,
    keys: list[str],
    agg_exprs: list[Column],
) -> DataFrame:
    """Merge a batch's ``counts`` by ``keys`` with the stored rows of the affected date partitions.

    Each row records the last batch merged into it, which makes replays idempotent.
    """
    counts = counts.withColumn(BATCH_NO, F.lit(batch_no).cast("long"))
    stored = table.read(counts.schema, table.partitions_of(counts))
    new_counts = counts.join(
        stored.filter(F.col(BATCH_NO) == batch_no), keys, "left_anti"
    )
    return (
        stored.unionByName(new_counts)
        .groupBy(keys)
        .agg(*agg_exprs, F.max(BATCH_NO).alias(BATCH_NO))
    )
