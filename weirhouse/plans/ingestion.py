"""Ingest job runs over the message archive, each returning a report read back from storage."""

import math
import time
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse.columns import (
    BATCH_NO,
    TOPIC_PARTITION_COLUMNS,
    MESSAGE_ID_SCHEMA,
    DECODED,
    SCHEMA_VERSION,
    TIME_PARTITION_COLUMNS,
)
from weirhouse.functions.text import lower_hex
from weirhouse.operators.decode import filter_by_topic
from weirhouse.operators.landing import Loader, UndecodableMessage
from weirhouse.plans.inputs import (
    BATCH_CUTOFFS,
    PRODUCTION,
    STAGING,
    InputTables,
    resolve_output_folder,
    parse_utc,
)
from weirhouse.plans.sql_terms import MESSAGE_ROWS_SQL, PRODUCTION_PARTITIONS_SQL
from weirhouse.runtime import (
    cached,
    collect_bounded,
    in_parallel,
    create_local_dataframe,
)
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.lake import Lake, union_tables
from weirhouse.sinks.location import Workspace
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.kafka import KafkaSource
from weirhouse.sources.registry import Registry, SchemaCatalog
from weirhouse.sources.replay import Backlog
from weirhouse.streaming.ingest import IngestJob, MessageSource
from weirhouse.topics import EVENT_TOPIC, PAYMENT_TOPIC

EARLIEST_OFFSET_SETTINGS = IngestSettings(starting_position="earliest")
# Replays need no trigger delay, and batches are allowed to be large enough to use every core.
REPLAY_SETTINGS = replace(EARLIEST_OFFSET_SETTINGS, trigger_seconds=0, max_files=None)

_TIME_COLUMNS = "dt string, hour string, minute string"
_COMMON_COLUMNS = (
    f"{MESSAGE_ID_SCHEMA}, device_id bigint, extract_client_timestamp string, "
    f"kafka_ingest_time timestamp, {_TIME_COLUMNS}, client_timestamp timestamp, client_dt string"
)


def create_ingest_job(
    inputs: InputTables,
    environment: str,
    source: MessageSource,
    settings: IngestSettings,
    root: str | None = None,
) -> IngestJob:
    """Create the ingest job for an environment. An unknown environment fails before any write."""
    assignment = inputs.assignment(environment)
    lake = Lake(resolve_output_folder(inputs.spark, "lake", root), environment)
    return IngestJob(source, inputs.registry, assignment, lake, settings)


def ingest_topics_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: IngestSettings = EARLIEST_OFFSET_SETTINGS,
) -> DataFrame:
    """Stream all production topics into their tables and return their common columns."""
    inputs = InputTables(spark, data_dir)
    job = create_ingest_job(inputs, PRODUCTION, inputs.archive, settings, root)
    job.catch_up()
    return job.read(_COMMON_COLUMNS)


def ingest_by_environment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    environments: Sequence[str] = (STAGING, PRODUCTION),
) -> DataFrame:
    """Ingest several environments under one root and return row counts per table partition."""
    inputs = InputTables(spark, data_dir)
    shared_root = resolve_output_folder(spark, "lake", root).uri.rstrip("/")
    jobs = [
        create_ingest_job(
            inputs, environment, inputs.archive, REPLAY_SETTINGS, shared_root
        )
        for environment in environments
    ]

    def run_job(job: IngestJob) -> DataFrame:
        job.catch_up()
        path_prefix = (job.lake.home / "data/").uri.removeprefix(f"{shared_root}/")
        df = job.read(f"topic string, {_TIME_COLUMNS}, client_timestamp timestamp")
        path = F.concat(F.lit(path_prefix), "topic")
        return df.withColumns(
            {"env_name": F.lit(job.lake.environment), "table_path": path}
        )

    return (
        reduce(DataFrame.union, in_parallel(spark, run_job, jobs))
        .groupBy("env_name", "topic", *TIME_PARTITION_COLUMNS, "table_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("client_timestamp").alias("n_client_time"),
        )
    )


def ingest_live_broker(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: KafkaSource | None = None,
    registry: Registry | None = None,
    table_format: str = "parquet",
    triggers: int = 1,
) -> DataFrame:
    """Run production for a number of 30-minute ``triggers``, then drain the source.

    This is a deployment smoke test. Pass a ``broker``, a ``registry`` and the ``delta`` format to
    run against live infrastructure. They default to the message archive, the registry table and
    Parquet, respectively. Returns the stored and audited row counts for each topic.
    """
    inputs = InputTables(spark, data_dir)
    job = create_ingest_job(
        inputs, PRODUCTION, broker or inputs.archive, EARLIEST_OFFSET_SETTINGS, root
    )
    lake = replace(job.lake, table_format=table_format)
    job = replace(job, lake=lake, registry=registry or job.registry)

    query = job.start()
    try:
        while query.isActive and len(query.recentProgress) < triggers:
            time.sleep(0.1)
    finally:
        query.stop()
    query.awaitTermination()
    job.catch_up()
    return job.reconcile()


def ingest_audit_trail(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Replay the archive in batches and return the audited row count per topic and batch."""
    inputs = InputTables(spark, data_dir)
    with inputs.replay(cuts) as replay:
        job = create_ingest_job(inputs, PRODUCTION, replay.source, REPLAY_SETTINGS)
        replay.play(job.start())
    period = replay.period_of("batch_no").alias("batch_no")
    return job.lake.audit.read().select("data_tag", period, "num_records")


AUDITED_ROWS_PER_BATCH_SQL = f"""
WITH batches AS (
    SELECT *, (msg_timestamp >= '2024-02-29 08:00')::INT
        + (msg_timestamp >= '2024-02-29 16:00')::INT AS batch_no
    FROM {MESSAGE_ROWS_SQL}
), landed AS (
    SELECT * FROM batches SEMI JOIN {PRODUCTION_PARTITIONS_SQL} USING (topic, partition_no)
), audited AS (
    SELECT topic, unnest((SELECT list(DISTINCT batch_no) FROM batches)) AS batch_no
    FROM topic_assignments WHERE env_name = 'production'
)
SELECT topic AS data_tag, batch_no, count(msg_offset) AS num_records
FROM audited LEFT JOIN landed USING (topic, batch_no) GROUP BY ALL
"""


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = parse_utc("2024-02-29 12:00"),
) -> DataFrame:
    """Run the job three times on one checkpoint: before a stop, after it, and with no new data.

    Returns row counts and the maximum offset for every assigned partition after each run.
    """
    inputs = InputTables(spark, data_dir)
    run_numbers, snapshots = (1, 2, 3), []
    with inputs.replay([stopped_at]) as replay:
        job = create_ingest_job(inputs, PRODUCTION, replay.source, REPLAY_SETTINGS)
        for run_no in run_numbers:
            replay.deliver()
            job.catch_up()
            stored_df = job.read(f"{MESSAGE_ID_SCHEMA}, {DECODED} boolean")
            snapshots.append(stored_df.withColumn("run_no", F.lit(run_no)))

    assigned_partitions_df = create_local_dataframe(
        spark,
        [
            (run_no, *partition)
            for run_no in run_numbers
            for partition in job.assignment.pairs()
        ],
        "run_no int, topic string, partition_no int",
    )
    totals_df = (
        reduce(DataFrame.union, snapshots)
        .unionByName(assigned_partitions_df, allowMissingColumns=True)
        .groupBy("run_no", *TOPIC_PARTITION_COLUMNS)
        .agg(
            F.count("msg_offset").alias("table_rows"),
            F.count_if(DECODED).alias("n_decoded"),
            F.max("msg_offset").alias("max_offset"),
        )
    )
    previous_count = F.lag("table_rows", 1, 0).over(
        Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy("run_no")
    )
    rows_added = (F.col("table_rows") - previous_count).alias("rows_added")
    return totals_df.select(
        "run_no",
        *TOPIC_PARTITION_COLUMNS,
        rows_added,
        "table_rows",
        "n_decoded",
        "max_offset",
    )


def ingest_widened_assignment(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = parse_utc("2024-02-29 12:00"),
    added_topic: str = PAYMENT_TOPIC,
    added_event_partition: int = 7,
) -> DataFrame:
    """Restart the job with an added topic and partition, which backfill while the others resume.

    Returns row counts for every assigned partition before and after the restart.
    """
    inputs = InputTables(spark, data_dir)
    base_assignment = inputs.assignment()
    event_partitions = (
        *base_assignment.partitions.get(EVENT_TOPIC, ()),
        added_event_partition,
    )
    initial_assignment = base_assignment.only(
        *set(base_assignment.topics) - {added_topic}
    )
    expanded_assignment = Assignment.of(
        {**base_assignment.partitions, EVENT_TOPIC: event_partitions}
    )

    combined_df = create_local_dataframe(
        spark, expanded_assignment.pairs(), "topic string, partition_no int"
    )
    with inputs.replay([stopped_at]) as replay:
        job = create_ingest_job(inputs, PRODUCTION, replay.source, REPLAY_SETTINGS)
        for assignment in (initial_assignment, expanded_assignment):
            replay.deliver()
            job = replace(job, assignment=assignment)
            job.catch_up()
            stored_df = job.read(f"{MESSAGE_ID_SCHEMA}, {DECODED} boolean")
            snapshot_df = stored_df.withColumn(
                "final", F.lit(assignment is expanded_assignment)
            )
            combined_df = combined_df.unionByName(snapshot_df, allowMissingColumns=True)

    is_final = F.col("final")
    return combined_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.count_if(~is_final).alias("rows_before"),
        F.count_if(is_final).alias("rows_after"),
        F.count_if(is_final & F.col(DECODED)).alias("n_decoded"),
        F.min(F.when(is_final, F.col("msg_offset"))).alias("min_offset"),
        F.max(F.when(is_final, F.col("msg_offset"))).alias("max_offset"),
    )


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = BATCH_CUTOFFS[0],
    stopped_at: datetime = BATCH_CUTOFFS[1],
) -> DataFrame:
    """Start a new job from the latest offsets, stop and restart it, and return all ingested rows.

    The backlog at the first start is skipped. Messages that arrive during downtime are ingested.
    """
    inputs = InputTables(spark, data_dir)
    settings = replace(REPLAY_SETTINGS, starting_position="latest")
    with inputs.replay([started_at, stopped_at]) as replay:
        job = create_ingest_job(inputs, PRODUCTION, replay.source, settings)
        replay.deliver()
        replay.play(job.start(), periods=1)
        replay.deliver()
        job.catch_up()
    return job.read(
        f"{MESSAGE_ID_SCHEMA}, device_id bigint, kafka_ingest_time timestamp"
    )


def ingest_rate_capped(
    spark: SparkSession, data_dir: str, min_batches: int = 4
) -> DataFrame:
    """Ingest all production messages in size-limited batches; return each with its batch number.

    The default limit is lowered if the backlog would take fewer than ``min_batches`` batches.
    """
    inputs = InputTables(spark, data_dir)
    with Workspace(spark, "backlog") as workspace:
        backlog = Backlog(inputs.production_messages(), workspace)
        batch_limit = min(
            DEFAULT_SETTINGS.batch_cap, max(1, math.ceil(backlog.size / min_batches))
        )
        settings = replace(REPLAY_SETTINGS, max_batch_messages=batch_limit)
        feed = backlog.feed(settings.batch_cap)
        job = create_ingest_job(inputs, PRODUCTION, feed.source, settings)
        for _ in range(feed.periods):
            feed.deliver()
            job.catch_up()
    ingested_df = job.read(f"{MESSAGE_ID_SCHEMA}, device_id bigint, {BATCH_NO} int")
    return ingested_df.withColumnRenamed(BATCH_NO, "batch_no")


def ingest_schema_refresh(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Replay the event topic against the schema registry as of the end of each batch.

    The running stream picks up newly registered versions and adds their fields to the table.
    """
    inputs = InputTables(spark, data_dir)
    with inputs.replay(
        cuts, filter_by_topic(inputs["kafka_messages"], EVENT_TOPIC)
    ) as replay:

        def load_catalog_at_replay_time(topics: Collection[str]) -> SchemaCatalog:
            versions_df = inputs["schema_versions"]
            if replay.clock is not None:
                versions_df = versions_df.filter(F.col("registered_at") < replay.clock)
            return SchemaCatalog.from_table(versions_df, topics)

        job = create_ingest_job(inputs, PRODUCTION, replay.source, REPLAY_SETTINGS)
        job = replace(
            job,
            registry=load_catalog_at_replay_time,
            assignment=job.assignment.only(EVENT_TOPIC),
        )
        replay.play(job.start())
    ingested_df = job.read(
        f"{MESSAGE_ID_SCHEMA}, {SCHEMA_VERSION} int, event_id bigint, event_type string, "
        "network string"
    )
    return ingested_df.withColumnRenamed(SCHEMA_VERSION, "schema_version")


def ingest_with_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest with writer schemas and return the undecodable messages that were quarantined."""
    inputs = InputTables(spark, data_dir)
    settings = replace(
        REPLAY_SETTINGS, schema_choice="writer", decode_mode="quarantine"
    )
    job = create_ingest_job(inputs, PRODUCTION, inputs.archive, settings, root)
    job.catch_up()
    quarantine_tables = [
        job.lake.quarantine(settings.job_name, topic) for topic in job.assignment.topics
    ]
    quarantined_df = union_tables(
        spark,
        quarantine_tables,
        f"{MESSAGE_ID_SCHEMA}, msg_timestamp timestamp, reason string, msg_key binary, "
        "msg_value binary",
    )
    hex_columns = {"key_hex": lower_hex("msg_key"), "value_hex": lower_hex("msg_value")}
    return quarantined_df.withColumns(hex_columns).drop("msg_key", "msg_value")


def decode_failfast_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load assigned topics in strict mode; a topic with any undecodable value publishes no rows."""
    inputs = InputTables(spark, data_dir)
    assignment_rows = collect_bounded(inputs["topic_assignments"], "assigned topics")
    catalog = inputs.registry({row.topic for row in assignment_rows})
    output_root = resolve_output_folder(spark, "lake", root)
    strict_settings = IngestSettings(decode_mode="strict")
    messages_df = inputs["kafka_messages"].filter(
        F.col("topic").isin([row.topic for row in assignment_rows])
    )

    def load_topic(row: Row) -> tuple:
        lake = Lake(output_root, row.env_name)
        assignment = Assignment.of({row.topic: row.partition_list})
        topic_df = messages_df.filter(assignment.covers())
        status, failed_position = "loaded", (None, None)
        try:
            Loader(lake, catalog, strict_settings).append(
                topic_df, row.topic, distinct=True
            )
        except UndecodableMessage as exc:
            status, failed_position = "failed", (exc.partition_no, exc.msg_offset)
        published_count = lake.table(row.topic).read(MESSAGE_ID_SCHEMA).count()
        return row.env_name, row.topic, status, published_count, *failed_position

    with cached(messages_df):
        results = in_parallel(spark, load_topic, assignment_rows)
    return create_local_dataframe(
        spark,
        results,
        "env_name string, topic string, status string, rows_published bigint, bad_partition int, "
        "bad_offset bigint",
    )
