"""The audit trail: one row for every write to a topic table."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import date_label
from weirhouse.functions.types import conform_to_schema
from weirhouse.runtime import collect_bounded, create_local_dataframe
from weirhouse.sinks.location import Location, encode_path_segment
from weirhouse.sinks.table import parquet_writer

AUDIT_COLUMNS = (
    "data_tag string, num_records bigint, process_start_time timestamp, delta_time timestamp, "
    "batch_no bigint"
)


def current_process_time() -> datetime:
    """Now, in the whole UTC seconds that ``process_start_time`` is kept in."""
    return datetime.now(UTC).replace(microsecond=0)


@dataclass(frozen=True)
class AuditTrail:
    """Audit table partitioned as ``dt=<UTC processing date>/topic=<topic>``."""

    location: Location

    def record(
        self,
        topic: str,
        num_records: int,
        started_at: datetime,
        batch_no: int | None,
        committed_at: datetime | None = None,
    ) -> None:
        """Append an audit row for one write. ``committed_at`` defaults to the current time."""
        entry = (
            topic,
            num_records,
            started_at,
            committed_at or datetime.now(UTC),
            batch_no,
        )
        # Write directly to the partition folder so that topics can be audited concurrently.
        partition_dir = (
            self.location / f"dt={started_at.date()}/topic={encode_path_segment(topic)}"
        )
        writer = parquet_writer(
            create_local_dataframe(self.location.spark, [entry], AUDIT_COLUMNS)
        )
        writer.mode("append").save(partition_dir.uri)

    def record_all(self, entries_df: DataFrame) -> None:
        """Append audit rows for multiple topics in a single write."""
        audit_df = conform_to_schema(entries_df, AUDIT_COLUMNS).withColumns(
            {"dt": date_label("process_start_time"), "topic": F.col("data_tag")}
        )
        # Per-file overhead dominates the write cost, so distribute the topics across all cores.
        num_partitions = self.location.spark.sparkContext.defaultParallelism
        writer = parquet_writer(audit_df.repartition(num_partitions, "dt", "topic"))
        writer.mode("append").partitionBy("dt", "topic").save(self.location.uri)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the audit rows, optionally only for writes that started at or after ``since``."""
        min_partition = f"dt={since.astimezone(UTC).date()}" if since else "dt="
        partition_uris = [
            (self.location / name).uri
            for name in self.location.names()
            if name.startswith("dt=") and name >= min_partition
        ]
        reader = self.location.spark.read.schema(AUDIT_COLUMNS)
        audit_df = reader.parquet(*partition_uris, recursiveFileLookup=True)
        return (
            audit_df.filter(F.col("process_start_time") >= since) if since else audit_df
        )

    def totals(self, batch_no: int, since: datetime | None = None) -> dict[str, int]:
        """Return the record count so far for each topic with an audit row for this batch."""
        audit_df = self.read(since).filter(F.col("batch_no") == batch_no)
        return dict(
            collect_bounded(
                audit_df.groupBy("data_tag").sum("num_records"), "audited topics"
            )
        )
