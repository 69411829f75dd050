"""Current state and history of device profiles, built from a keyed changelog topic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ORDER
from weirhouse.functions.text import parse_unsigned_long
from weirhouse.functions.types import as_struct, conform_to_schema
from weirhouse.operators.decode import decode_topic
from weirhouse.operators.dedupe import last_per_key
from weirhouse.operators.joins import as_of_join
from weirhouse.operators.ordered import (
    assign_balanced_blocks,
    highest,
    lowest,
    sum_aggregate,
)
from weirhouse.sinks.location import Location, Workspace
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import SchemaCatalog
from weirhouse.topics import PROFILE_TOPIC

PROFILE_FIELDS = "account_id bigint, country string, tier string, storage_bytes bigint"
_STORED_COLUMNS = (
    "device_id bigint, msg_timestamp timestamp, partition_no int, msg_offset bigint, "
    f"payload struct<{PROFILE_FIELDS}>, in_snapshot boolean"
)


def extract_profile_changes(
    messages: DataFrame, catalog: SchemaCatalog, topic: str = PROFILE_TOPIC
) -> DataFrame:
    """Decode messages into changes keyed by device ID. A null ``payload`` is a tombstone.

    Messages with an invalid device ID key or an undecodable value are dropped.
    """
    keyed = messages.withColumn("device_id", parse_unsigned_long(F.col("msg_key")))
    keyed = keyed.filter("device_id IS NOT NULL")
    decoded = decode_topic(keyed, catalog, topic, "writer", PROFILE_FIELDS)
    changes = decoded.filter("msg_value IS NULL OR payload IS NOT NULL")
    return changes.select("device_id", *MESSAGE_ORDER, "payload")


def find_deleted_devices(messages: DataFrame, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Return the distinct IDs of devices with at least one tombstone."""
    tombstones = messages.filter(
        (F.col("topic") == topic) & F.col("msg_value").isNull()
    )
    return (
        tombstones.select(parse_unsigned_long(F.col("msg_key")).alias("device_id"))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class ProfileTable:
    """A merge-on-read table of device profiles, hash-bucketed by device ID.

    A merge only appends its changes, including tombstones, so its cost is independent of table
    size. Reads select the latest row per device, and ``compact`` removes superseded rows.
    """

    location: Location
    buckets: int = 8

    @property
    def _table(self) -> Table:
        return Table(self.location, ("bucket",))

    def read(self) -> DataFrame:
        """Return the current profiles, each with its ``merge_action`` relative to the snapshot."""
        return (
            self._newest()
            .filter("payload IS NOT NULL")
            .selectExpr(
                "device_id",
                "payload.*",
                "msg_timestamp AS updated_at",
                "CASE WHEN msg_offset IS NULL THEN 'kept' WHEN in_snapshot THEN 'updated' "
                "ELSE 'inserted' END AS merge_action",
            )
        )

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot."""
        self._append(
            _snapshot_to_changes(snapshot).withColumn("in_snapshot", F.lit(True))
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply each device's latest change, unless the stored profile is at least as recent."""
        self._append(last_per_key(changes, ["device_id"], MESSAGE_ORDER))

    def compact(self) -> None:
        """Keep one row per device, retaining tombstones so older changes cannot undo a delete."""
        self._table.replace_partitions(self._bucketed(self._newest()))

    def _append(self, df: DataFrame) -> None:
        self._table.append(self._bucketed(conform_to_schema(df, _STORED_COLUMNS)))

    def _newest(self) -> DataFrame:
        order_by = [
            "msg_timestamp",
            F.isnull("msg_offset"),
            "partition_no",
            "msg_offset",
        ]
        in_snapshot = F.bool_or("in_snapshot").alias("ever")
        latest = last_per_key(
            self._table.read(_STORED_COLUMNS), ["device_id"], order_by, in_snapshot
        )
        return latest.withColumn("in_snapshot", F.col("ever")).drop("ever")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64("device_id"), self.buckets))


def build_scd2_history(
    changes: DataFrame, tracked_fields: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Build SCD Type 2 history with one row and validity interval per profile version.

    A device's consecutive changes with equal ``tracked_fields`` form one version. A tombstone
    closes the current version without producing a row.
    """

    def sortable_struct(*columns: str) -> Column:
        return F.struct(*MESSAGE_ORDER, *columns)

    state = F.when(
        F.col("payload").isNotNull(),
        F.struct(*(f"payload.{name}" for name in tracked_fields)),
    )
    deduplicated = changes.select(
        "device_id", *MESSAGE_ORDER, state.alias("state")
    ).distinct()
    states, timeline = assign_balanced_blocks(
        deduplicated, ["device_id"], MESSAGE_ORDER, workspace
    )
    with_previous = timeline.scan(
        states,
        earlier={"previous": highest(sortable_struct("state"))},
        later={"n_later": sum_aggregate(F.lit(1))},
    )
    transitions = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).select(
        *states.columns, (F.coalesce("n_later", F.lit(0)) + 1).alias("n_from_here")
    )
    versions = timeline.scan(
        workspace.materialize(transitions),
        earlier={"n_states": sum_aggregate(F.col("state").isNotNull().cast("int"))},
        later={"next": lowest(sortable_struct("n_from_here"))},
    )
    return versions.filter("state IS NOT NULL").selectExpr(
        "device_id",
        "coalesce(n_states, 0) + 1 AS state_no",
        "state.*",
        "msg_timestamp AS valid_from",
        "next.msg_timestamp AS valid_to",
        "n_from_here - coalesce(next.n_from_here, 0) AS n_changes",
    )


def with_profile_as_of_event(
    events: DataFrame, snapshot: DataFrame, changes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the device's ``profile`` as of each event's ``msg_timestamp``.

    The profile is null if the device was unknown or deleted at that time. As in a merge, a
    snapshot row takes precedence over a change with the same timestamp.
    """
    snapshot_changes = _snapshot_to_changes(snapshot).withColumn(
        "is_stored", F.lit(True)
    )
    states = last_per_key(
        snapshot_changes.unionByName(changes, allowMissingColumns=True),
        ["device_id", "msg_timestamp"],
        ["is_stored", "partition_no", "msg_offset"],
    )
    versions = states.selectExpr("device_id", "msg_timestamp", "payload AS profile")
    return as_of_join(events, versions, "device_id", "msg_timestamp", workspace)


def _snapshot_to_changes(snapshot: DataFrame) -> DataFrame:
    payload = F.struct(*as_struct(PROFILE_FIELDS).names).alias("payload")
    return snapshot.select(
        "device_id", F.col("updated_at").alias("msg_timestamp"), payload
    )
