"""Streaming jobs that track payment state and match checkouts to payments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ID_COLUMNS
from weirhouse.functions import times
from weirhouse.functions.types import conform_to_schema
from weirhouse.operators.decode import decode_records
from weirhouse.operators.dedupe import deduplicate_messages, last_per_key
from weirhouse.operators.joins import skew_join
from weirhouse.operators.merge import KeyedTable
from weirhouse.runtime import cached
from weirhouse.sinks.table import Partition, Table
from weirhouse.sources.registry import Registry
from weirhouse.streaming.runner import MicroBatchJob
from weirhouse.topics import EVENT_TOPIC, PAYMENT_TOPIC

_STATE_FIELDS = "payment_id bigint, device_id bigint, status string, amount decimal(12,2), currency string"
_SEEN_COLUMNS = (
    "topic string, partition_no int, msg_offset bigint, msg_timestamp timestamp, "
    "event_id bigint, payment_id bigint, amount decimal(12,2), period bigint"
)
_MATCH_COLUMNS = (
    "checkout_partition int, checkout_offset bigint, payment_partition int, "
    "payment_offset bigint, event_id bigint, payment_id bigint, amount decimal(12,2), "
    "wait_ms bigint"
)


@dataclass(frozen=True)
class PaymentStateTracker(MicroBatchJob):
    """Maintains one row per payment with its latest state, regardless of message arrival order.

    A payment stays in the date partition assigned when it was first processed. Most payments
    settle quickly, so a batch rewrites only recent partitions rather than the whole table.
    """

    registry: Registry
    topic: str = PAYMENT_TOPIC

    @property
    def _table(self) -> Table:
        return self.own_table("payments", "opened_dt", spread_by=("payment_id",))

    def read(self) -> DataFrame:
        """Return the current state of each payment."""
        return self._table.read(
            f"{_STATE_FIELDS}, first_seen timestamp, updated_at timestamp"
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        updates = (
            decode_records(
                batch_df, self.registry([self.topic]), self.topic, _STATE_FIELDS
            )
            .filter("payment_id IS NOT NULL")
            .withColumnRenamed("msg_timestamp", "updated_at")
            .selectExpr("*", "updated_at AS first_seen", "string(NULL) AS opened_dt")
        )
        payments = KeyedTable(self._table, "payment_id")
        with cached(_merge_latest_states(updates)) as latest:
            payments.upsert(
                _merge_latest_states(latest.drop("opened_dt"), payments.stored(latest))
            )


def _merge_latest_states(
    updates: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    if stored is not None:
        updates = stored.unionByName(updates, allowMissingColumns=True)
    latest = last_per_key(
        updates,
        ["payment_id"],
        ["updated_at", "partition_no", "msg_offset"],
        F.min("first_seen").alias("earliest"),
        F.max("opened_dt").alias("stored_in"),
    )
    opened_dt = F.coalesce("stored_in", times.date_label("earliest"))
    states = latest.withColumns(
        {"first_seen": F.col("earliest"), "opened_dt": opened_dt}
    )
    return states.drop("earliest", "stored_in")


@dataclass(frozen=True)
class CheckoutPaymentMatcher(MicroBatchJob):
    """Matches checkouts to the payments authorized for them within ``max_wait_seconds``.

    A stream-stream outer join would require a watermark, which drops late rows and delays the
    most recent unpaid checkouts. Instead, both sides are stored partitioned by time period, and
    each batch recomputes matches only for the periods it can affect.
    """

    registry: Registry
    max_wait_seconds: int = times.HALF_HOUR
    event_topic: str = EVENT_TOPIC
    payment_topic: str = PAYMENT_TOPIC

    @property
    def _period_seconds(self) -> int:
        return 4 * self.max_wait_seconds

    @property
    def _seen(self) -> Table:
        return self.own_table("seen", "period")

    @property
    def _matches(self) -> Table:
        return self.own_table("matches", "period")

    def read(self) -> DataFrame:
        """Return all checkout-payment matches so far, plus unmatched checkouts."""
        return self._matches.read(_MATCH_COLUMNS)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(self._both_sides(batch_df)) as incoming:
            batch_periods = self._seen.partitions_of(incoming)
            stored = self._seen.read(_SEEN_COLUMNS, batch_periods)
            self._seen.append(
                incoming.join(stored, list(MESSAGE_ID_COLUMNS), "left_anti")
            )
        # A payment may match a checkout from the previous period.
        affected_periods = _with_adjacent_periods(batch_periods, -1)
        checkouts = self._seen.read(_SEEN_COLUMNS, affected_periods)
        payments = self._seen.read(
            _SEEN_COLUMNS, _with_adjacent_periods(affected_periods, 1)
        )
        self._matches.replace_partitions(
            self._pair(
                checkouts.filter(F.col("topic") == self.event_topic),
                payments.filter(F.col("topic") == self.payment_topic),
            )
        )

    def _both_sides(self, messages: DataFrame) -> DataFrame:
        catalog = self.registry([self.event_topic, self.payment_topic])
        checkouts = decode_records(
            messages, catalog, self.event_topic, "event_id bigint, event_type string"
        ).filter("event_type = 'checkout'")
        payments = decode_records(
            messages, catalog, self.payment_topic, f"event_id bigint, {_STATE_FIELDS}"
        ).filter("status = 'AUTHORIZED' AND event_id IS NOT NULL")
        combined = checkouts.unionByName(payments, allowMissingColumns=True)
        period = times.time_bucket_index("msg_timestamp", self._period_seconds)
        return deduplicate_messages(
            conform_to_schema(combined.withColumn("period", period), _SEEN_COLUMNS)
        )

    def _pair(self, checkouts: DataFrame, payments: DataFrame) -> DataFrame:
        """Join on event ID and time bucket to limit fan-out from frequently resent events."""
        bucket = times.time_bucket_index("msg_timestamp", self.max_wait_seconds)
        left = checkouts.withColumn("slot", bucket).selectExpr(
            "event_id",
            "slot",
            "period",
            "partition_no AS checkout_partition",
            "msg_offset AS checkout_offset",
            "msg_timestamp AS checked_out_at",
        )
        right = payments.withColumn(
            "slot", F.explode(F.array(bucket - 1, bucket))
        ).selectExpr(
            "event_id",
            "slot",
            "payment_id",
            "amount",
            "partition_no AS payment_partition",
            "msg_offset AS payment_offset",
            "msg_timestamp AS paid_at",
        )
        checkout_keys = ["checkout_partition", "checkout_offset"]
        wait_micros = times.micros_between("checked_out_at", "paid_at")
        paid = (
            skew_join(left, right, ["event_id", "slot"], "inner", checkout_keys)
            .filter(wait_micros.between(0, self.max_wait_seconds * 10**6))
            .withColumn("wait_ms", times.millis_between("checked_out_at", "paid_at"))
        )
        unpaid = left.join(
            paid.select(checkout_keys).distinct(), checkout_keys, "left_anti"
        )
        matches = paid.unionByName(unpaid, allowMissingColumns=True)
        return conform_to_schema(matches, f"{_MATCH_COLUMNS}, period bigint")


def _with_adjacent_periods(periods: list[Partition], step: int) -> list[Partition]:
    return sorted({*periods, *((str(int(period) + step),) for (period,) in periods)})
