"""The ingest job, which writes a multi-topic stream to one table per topic."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.columns import MESSAGE_ID_SCHEMA
from weirhouse.operators.completeness import reconcile_with_source
from weirhouse.operators.landing import NO_BATCH, BatchContext, Loader
from weirhouse.runtime import create_local_dataframe
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.audit import current_process_time
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Location
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.registry import Registry, SchemaCatalog
from weirhouse.streaming.runner import start_foreach_batch
from weirhouse.streaming.widening import (
    SOURCE_FILE_COLUMN,
    record_assignment,
    with_source_file,
)


class MessageSource(Protocol):
    """A streaming source of messages, such as a broker or an archive."""

    def stream(
        self, spark: SparkSession, assignment: Assignment, settings: IngestSettings
    ) -> DataFrame:
        """Read the assigned partitions as a stream of message envelopes."""


@dataclass(frozen=True)
class IngestJob:
    """Streams the assigned topics into a lake.

    Each batch refreshes schemas from the registry, appends each topic to its table and audits
    the write, even for topics with no messages. When Spark replays an incomplete batch, topics
    that were already audited are skipped and only missing rows are appended for the rest, so
    rows and audit entries are stored exactly once.

    The assignment may grow between runs. New partitions are read from their earliest offset.
    """

    source: MessageSource
    registry: Registry
    assignment: Assignment
    lake: Lake
    settings: IngestSettings = DEFAULT_SETTINGS

    @property
    def checkpoint(self) -> Location:
        """The job's checkpoint location."""
        return self.lake.checkpoint(self.settings.job_name)

    def start(self) -> StreamingQuery:
        """Run a batch every trigger interval until the returned query is stopped or fails."""
        return self._start(self.settings.trigger_seconds)

    def catch_up(self) -> None:
        """Ingest all currently available messages and stop. Raises if the stream fails."""
        self._start(None).awaitTermination()

    def read(self, schema: str) -> DataFrame:
        """Read the current rows of all the job's topic tables with a common ``schema``."""
        return self.lake.read(self.assignment.topics, schema)

    def reconcile(self) -> DataFrame:
        """Return each topic's row and distinct message counts alongside its audit totals."""
        stored_by_topic = self.read(MESSAGE_ID_SCHEMA).groupBy("topic")
        audit_by_topic = self.lake.audit.read().groupBy(
            F.col("data_tag").alias("topic")
        )
        table_counts = stored_by_topic.agg(
            F.count("*").alias("table_rows"),
            F.count_distinct("partition_no", "msg_offset").alias("n_messages"),
        )
        audit_counts = audit_by_topic.agg(
            F.count("*").alias("audit_rows"),
            F.sum("num_records").alias("audited_records"),
        )
        topics = create_local_dataframe(
            self.lake.spark, zip(self.assignment.topics), "topic string"
        )
        return (
            topics.join(table_counts, "topic", "left")
            .join(audit_counts, "topic", "left")
            .fillna(0)
        )

    def verify(self, archive_df: DataFrame) -> DataFrame:
        """Reconcile the tables with their topics' archive, including unassigned partitions."""
        source_df = archive_df.filter(F.col("topic").isin(self.assignment.topics))
        return reconcile_with_source(source_df, self.read(MESSAGE_ID_SCHEMA))

    def schemas(self) -> SchemaCatalog:
        """Fetch the schemas currently registered for the job's topics."""
        return self.registry(self.assignment.topics)

    def loader(self, batch: BatchContext = NO_BATCH) -> Loader:
        """Create a batch loader for the job's tables."""
        return Loader(self.lake, self.schemas(), self.settings, batch)

    def messages(self) -> DataFrame:
        """Read the assigned partitions as a stream."""
        return self.source.stream(self.lake.spark, self.assignment, self.settings)

    def load_batch(
        self, messages: DataFrame, batch: BatchContext, topics: list[str]
    ) -> None:
        """Append one batch's messages for ``topics`` to their tables."""
        self.loader(batch).append_topics(messages, topics)

    def _start(self, trigger_seconds: int | None) -> StreamingQuery:
        stream = self.messages()
        # The Kafka source handles starting offsets and newly assigned partitions natively.
        if isinstance(self.source, ArchiveSource):
            self._take_starting_position(stream)
            stream = self._take_added_partitions(stream)
        if self.settings.decode_mode != "quarantine":
            stream = stream.drop("msg_key", "timestamp_type")

        def process_batch(messages: DataFrame, batch_no: int) -> None:
            self._load_once(
                messages, batch_no, self.assignment.topics, self.checkpoint / "attempt"
            )

        return start_foreach_batch(
            stream, process_batch, self.checkpoint, trigger_seconds
        )

    def _take_starting_position(self, stream: DataFrame) -> None:
        """On a first run from ``latest``, checkpoint past the backlog without reading it."""
        marker_file = self.checkpoint / "starting_position"
        if marker_file.exists():
            return
        if self.settings.starting_position == "latest":
            start_foreach_batch(
                stream, lambda *_: None, self.checkpoint
            ).awaitTermination()
        marker_file.write_text(self.settings.starting_position)

    def _take_added_partitions(self, stream: DataFrame) -> DataFrame:
        """Backfill newly assigned partitions and return the stream without the backfilled rows."""
        stream = with_source_file(stream)
        for change in record_assignment(
            self.checkpoint / "assignments", self.assignment, self.source
        ):
            if not (done_marker := change.home / "done").exists():
                backlog = change.backlog(self.source)
                self._load_once(
                    backlog,
                    change.batch_no,
                    change.added.topics,
                    change.home / "attempt",
                )
                done_marker.write_text("")
            stream = change.without_backlog(stream)
        return stream.drop(SOURCE_FILE_COLUMN)

    def _load_once(
        self,
        messages: DataFrame,
        batch_no: int,
        topics: list[str],
        attempt_file: Location,
    ) -> None:
        """Load a batch idempotently.

        To detect replays, ``attempt_file`` records the batch number and start time before any
        data is written.
        """
        last_batch_no, _, started_at = (
            attempt_file.read_text() if attempt_file.exists() else ""
        ).partition(" ")
        batch = BatchContext(batch_no, may_be_replay=last_batch_no == str(batch_no))
        if batch.may_be_replay:
            audited_topics = self.lake.audit.totals(
                batch_no, datetime.fromisoformat(started_at)
            )
            topics = [topic for topic in topics if topic not in audited_topics]
        else:
            attempt_file.update_text(f"{batch_no} {current_process_time().isoformat()}")
        self.load_batch(messages, batch, topics)
