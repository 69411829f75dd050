"""Write a batch of messages to topic tables, recording an audit row for every write."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import (
    BATCH_NO,
    MESSAGE_ID_SCHEMA,
    MESSAGE_ID_COLUMNS,
    DECODED,
    ENVELOPE_SCHEMA,
    ENVELOPE_COLUMNS,
)
from weirhouse.functions.avro import decodes_by
from weirhouse.functions.framing import header_id
from weirhouse.functions.times import date_label
from weirhouse.operators.decode import apply_decoder, rejection_reason, filter_by_topic
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.file_layout import (
    TopicVolume,
    repartition_for_write,
    measure_topic_volumes,
)
from weirhouse.operators.joins import skew_join
from weirhouse.operators.transform import decode_for_table, table_rows, transform_topic
from weirhouse.runtime import (
    cached,
    in_parallel,
    create_local_dataframe,
    run_jobs_in_parallel,
)
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.audit import current_process_time
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.table import Table
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.registry import SchemaCatalog, UnusableSchema

_log = logging.getLogger(__name__)


class UndecodableMessage(ValueError):
    """A strict load met a value that does not decode."""

    def __init__(self, topic: str, partition_no: int, msg_offset: int):
        super().__init__(
            f"{topic}, partition {partition_no}, offset {msg_offset} does not decode"
        )
        self.topic = topic
        self.partition_no = partition_no
        self.msg_offset = msg_offset


@dataclass(frozen=True)
class BatchContext:
    """The batch number, if any, and replay state of a load.

    If ``may_be_replay`` is set, the load first checks for rows written by a previous attempt.
    ``audited`` holds that attempt's audited row counts per topic, which are not reported again.
    """

    number: int | None = None
    may_be_replay: bool = False
    audited: Mapping[str, int] = field(default_factory=dict)


NO_BATCH = BatchContext()


@dataclass(frozen=True)
class Loader:
    """Loads one batch's topics into a lake. Every write is audited and returns its row count."""

    lake: Lake
    catalog: SchemaCatalog
    settings: IngestSettings = DEFAULT_SETTINGS
    batch: BatchContext = NO_BATCH

    def append_topics(
        self, messages_df: DataFrame, topics: Collection[str]
    ) -> dict[str, int]:
        """Append several topics concurrently, reading the messages only once."""
        with cached(messages_df):
            volumes = measure_topic_volumes(messages_df, self.settings)

            def append_topic(topic: str) -> int:
                if topic not in volumes:
                    return self.append_nothing(topic)
                return self.append(messages_df, topic, volumes[topic])

            return self.each_topic(append_topic, topics)

    def append(
        self,
        messages_df: DataFrame,
        topic: str,
        volume: TopicVolume | None = None,
        distinct: bool = False,
    ) -> int:
        """Append one topic's messages to its table, deduplicating them if ``distinct`` is set.

        Passing ``volume`` limits the files per partition; otherwise Spark sizes the files.
        """
        table = self.lake.table(topic)

        def write_rows(df: DataFrame) -> int:
            df, existing_count = self._still_missing(table, df)
            if volume is not None:
                df = repartition_for_write(df, volume, self.settings)
            return existing_count + table.append(
                self._tagged(df), arranged=volume is not None
            )

        return self._load(messages_df, topic, write_rows, distinct)

    def append_nothing(self, topic: str) -> int:
        """Audit a topic with no messages, creating its table if needed so readers can query it.

        A table with a commit history gets an empty commit, so every audit row references a commit.
        """
        start_time = current_process_time()
        table = self.lake.table(topic)
        if not table.exists() or table.last_commit_time():
            empty_df = create_local_dataframe(self.lake.spark, [], ENVELOPE_SCHEMA)
            table.create(
                transform_topic(empty_df, self.catalog, topic, self.settings).schema
            )
        return self._audited(topic, 0, start_time)

    def backfill(self, archive_df: DataFrame, assignment: Assignment) -> dict[str, int]:
        """Rebuild every table partition that the archive has messages for.

        Each distinct message is stored once regardless of previous loads, so a backfill is
        idempotent. The archive must contain all messages for the affected partitions.
        """
        with cached(archive_df.filter(assignment.covers())) as assigned_df:
            return self.each_topic(
                partial(self.rebuild, assigned_df), assignment.topics
            )

    def rebuild(self, messages_df: DataFrame, topic: str) -> int:
        """Backfill a single topic from ``messages_df``; see ``backfill``."""

        def write_rows(df: DataFrame) -> int:
            return self.lake.table(topic).replace_partitions(self._tagged(df))

        return self._load(messages_df, topic, write_rows, distinct=True)

    def redrive(self, topic: str) -> int:
        """Deduplicate and load quarantined messages that now decode with their writer schema.

        The quarantine is left unchanged and messages already in the table are skipped, so this is
        safe to rerun whenever a missing schema has been registered.
        """
        start_time = current_process_time()
        table = self.lake.table(topic)
        quarantined_df = self.lake.quarantine(self.settings.job_name, topic).read(
            ENVELOPE_SCHEMA
        )
        writer_schema_settings = replace(self.settings, schema_choice="writer")
        retried_df = transform_topic(
            deduplicate_messages(quarantined_df),
            self.catalog,
            topic,
            writer_schema_settings,
        )
        with cached(retried_df.filter(DECODED)) as decoded_df:
            written_count = table.append(
                self._tagged(_exclude_existing_rows(table, decoded_df))
            )
        return self._audited(topic, written_count, start_time)

    def each_topic(
        self, load_topic: Callable[[str], int], topics: Collection[str]
    ) -> dict[str, int]:
        """Run ``load_topic`` for every topic, up to the configured concurrency limit."""
        counts = in_parallel(
            self.lake.spark, load_topic, topics, self.settings.concurrent_topics
        )
        return dict(zip(topics, counts))

    def _load(
        self,
        messages_df: DataFrame,
        topic: str,
        write_rows: Callable[[DataFrame], int],
        distinct: bool,
    ) -> int:
        """Decode a topic as configured, pass its rows to ``write_rows`` and audit the write."""
        start_time = current_process_time()
        messages_df = filter_by_topic(messages_df, topic)
        self._require_usable_schemas(messages_df, topic)
        if self.settings.decode_mode == "strict":
            self._require_decodable(messages_df)
        if distinct:
            messages_df = deduplicate_messages(messages_df)
        decoded_df = decode_for_table(messages_df, self.catalog, topic, self.settings)
        if self.settings.decode_mode != "quarantine":
            return self._audited(
                topic, write_rows(table_rows(decoded_df, self.settings)), start_time
            )

        # Only rejected messages still need their raw bytes, so null out the rest before caching.
        raw_if_rejected = F.when(F.col("payload").isNull(), F.col("msg_value"))
        reason = rejection_reason(self.settings.header_bytes)
        classified_df = decoded_df.withColumns(
            {"reason": reason, "msg_value": raw_if_rejected}
        )
        with cached(classified_df):
            written_count, _ = run_jobs_in_parallel(
                self.lake.spark,
                lambda: write_rows(
                    table_rows(classified_df.filter("reason IS NULL"), self.settings)
                ),
                lambda: self._set_aside(
                    classified_df.filter("reason IS NOT NULL"), topic, distinct
                ),
            )
        return self._audited(topic, written_count, start_time)

    def _require_usable_schemas(self, messages_df: DataFrame, topic: str) -> None:
        """Raise if any message needs an unparseable schema, to avoid writing null payloads.

        Skipped for writer schemas in quarantine mode, where those messages are quarantined with
        their raw bytes.
        """
        uses_writer_schema = self.settings.schema_choice == "writer"
        if uses_writer_schema and self.settings.decode_mode == "quarantine":
            return
        for schema in self.catalog.candidates(topic, self.settings.schema_choice):
            if schema.record is None:
                matches_schema_id = (
                    header_id(header_bytes=self.settings.header_bytes)
                    == schema.schema_id
                )
                if not (
                    messages_df.filter(matches_schema_id)
                    if uses_writer_schema
                    else messages_df
                ).isEmpty():
                    raise UnusableSchema(
                        f"version {schema.version} of {topic} cannot be parsed"
                    )

    def _require_decodable(self, messages_df: DataFrame) -> None:
        """Raise for the first undecodable value, in one pass that shuffles and caches no payloads."""
        non_null_df = messages_df.filter("msg_value IS NOT NULL")
        schema_choice = self.settings.schema_choice
        header_bytes = self.settings.header_bytes
        checked_df = apply_decoder(
            non_null_df, self.catalog, schema_choice, "ok", decodes_by, header_bytes
        )
        first_failure = (
            checked_df.filter("NOT ok")
            .agg(F.min(F.struct(*MESSAGE_ID_COLUMNS)))
            .first()[0]
        )
        if first_failure is not None:
            raise UndecodableMessage(*first_failure)

    def _set_aside(self, rejected_df: DataFrame, topic: str, distinct: bool) -> None:
        quarantine = self.lake.quarantine(self.settings.job_name, topic)
        df = rejected_df.select(
            *ENVELOPE_COLUMNS, "reason", date_label("msg_timestamp").alias("dt")
        )
        df = (
            _exclude_existing_rows(quarantine, df)
            if distinct
            else self._still_missing(quarantine, df)[0]
        )
        quarantine.append(self._tagged(df))

    def _still_missing(self, table: Table, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the rows left to write and the count a previous attempt at this batch wrote.

        That attempt may have written only some copies of a duplicated message, so the comparison
        is a multiset difference.
        """
        if not self.batch.may_be_replay or not table.exists():
            return df, 0
        candidates_df = table.read(
            f"{MESSAGE_ID_SCHEMA}, {BATCH_NO} bigint", table.partitions_of(df)
        )
        existing_ids_df = candidates_df.filter(
            F.col(BATCH_NO) == self.batch.number
        ).drop(BATCH_NO)
        existing_count = existing_ids_df.count()
        if existing_count:
            missing_ids_df = df.select(*MESSAGE_ID_COLUMNS).exceptAll(existing_ids_df)
            df = missing_ids_df.join(
                df.dropDuplicates(list(MESSAGE_ID_COLUMNS)), list(MESSAGE_ID_COLUMNS)
            )
        return df, existing_count

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BATCH_NO, F.lit(self.batch.number).cast("long"))

    def _audited(self, topic: str, written_count: int, start_time: datetime) -> int:
        unaudited_count = written_count - self.batch.audited.get(topic, 0)
        commit_time = self.lake.table(topic).last_commit_time()
        self.lake.audit.record(
            topic, unaudited_count, start_time, self.batch.number, commit_time
        )
        _log.info(
            "wrote %d rows of %s in batch %s", written_count, topic, self.batch.number
        )
        return written_count


def _exclude_existing_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose message ID is not already in the table."""
    if not table.exists():
        return df
    existing_ids_df = table.read(MESSAGE_ID_SCHEMA, table.partitions_of(df)).distinct()
    return skew_join(df, existing_ids_df, MESSAGE_ID_COLUMNS, "left_anti")
