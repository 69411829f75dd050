"""Recovery jobs that detect and backfill missing messages or roll back bad batches."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import BATCH_NO, MESSAGE_ID_SCHEMA, DECODED, SCHEMA_VERSION
from weirhouse.operators.completeness import reconcile_with_source
from weirhouse.operators.landing import Loader
from weirhouse.operators.maintenance import roll_back_batch
from weirhouse.operators.positions import (
    POSITION_KEY,
    DataLoss,
    Position,
    check_positions,
    get_current_positions,
    resume_consumer,
    strip_consumed_content,
)
from weirhouse.plans.ingestion import REPLAY_SETTINGS, create_ingest_job
from weirhouse.plans.inputs import (
    BATCH_CUTOFFS,
    PRODUCTION,
    InputTables,
    resolve_output_folder,
)
from weirhouse.plans.sql_terms import DISTINCT_MESSAGES_SQL, PRODUCTION_PARTITIONS_SQL
from weirhouse.runtime import (
    cached,
    collect_bounded,
    in_parallel,
    create_local_dataframe,
)
from weirhouse.sinks.lake import Lake, union_tables
from weirhouse.sinks.table import Table
from weirhouse.sources.tables import SCHEMAS

_log = logging.getLogger(__name__)


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine messages the latest schemas cannot decode, then redrive them with writer schemas.

    Returns row counts by topic, schema version and whether the rows were redriven.
    """
    inputs = InputTables(spark, data_dir)
    settings = replace(REPLAY_SETTINGS, decode_mode="quarantine")
    job = create_ingest_job(inputs, PRODUCTION, inputs.archive, settings, root)
    job.catch_up()
    in_parallel(spark, job.loader().redrive, job.assignment.topics)
    ingested_df = job.read(
        f"topic string, {SCHEMA_VERSION} int, {BATCH_NO} bigint"
    ).select(
        "topic",
        F.col(SCHEMA_VERSION).alias("schema_version"),
        F.col(BATCH_NO).isNull().alias("redriven"),
    )
    return ingested_df.groupBy(*ingested_df.columns).agg(F.count("*").alias("n_rows"))


def verify_landed_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the production backlog, then reconcile each table with its topic at message level.

    A partition that was added to a topic but never assigned is reported as entirely missing.
    """
    inputs = InputTables(spark, data_dir)
    job = create_ingest_job(inputs, PRODUCTION, inputs.archive, REPLAY_SETTINGS, root)
    job.catch_up()
    return job.verify(inputs["kafka_messages"])


UNLANDED_MESSAGES_SQL = f"""
SELECT topic, partition_no, count(*) AS n_messages, count(*) FILTER (NOT landed) AS n_missing,
    0::BIGINT AS n_surplus, 0::BIGINT AS n_unknown,
    min(msg_offset) FILTER (NOT landed) AS first_missing
FROM (
    SELECT *, EXISTS (FROM {PRODUCTION_PARTITIONS_SQL} p
        WHERE p.topic = m.topic AND p.partition_no = m.partition_no) AS landed
    FROM {DISTINCT_MESSAGES_SQL} m
    WHERE topic IN (SELECT topic FROM topic_assignments WHERE env_name = 'production')
) GROUP BY topic, partition_no
"""


def verify_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows stored by a running deployment with the production messages."""
    inputs = InputTables(spark, data_dir)
    return reconcile_with_source(
        inputs.production_messages(), inputs["stored_messages"]
    )


STORED_MESSAGE_MISMATCHES_SQL = f"""
WITH sent AS (
    SELECT topic, partition_no, msg_offset, count(*) AS n_sent
    FROM kafka_messages SEMI JOIN {PRODUCTION_PARTITIONS_SQL} USING (topic, partition_no) GROUP BY ALL
), held AS (
    SELECT topic, partition_no, msg_offset, count(*) AS n_held FROM stored_messages GROUP BY ALL
)
SELECT topic, partition_no, count(n_sent) AS n_messages, count(*) - count(n_held) AS n_missing,
    sum(greatest(n_held - n_sent, 0))::BIGINT AS n_surplus, count(*) - count(n_sent) AS n_unknown,
    min(msg_offset) FILTER (n_held IS NULL) AS first_missing
FROM sent FULL JOIN held USING (topic, partition_no, msg_offset) GROUP BY topic, partition_no
"""


def rollback_bad_batch(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
    bad_period: int = 1,
) -> DataFrame:
    """Replay the archive, roll back one batch and return table row counts before and after."""
    inputs = InputTables(spark, data_dir)
    with inputs.replay(cuts) as replay:
        job = create_ingest_job(inputs, PRODUCTION, replay.source, REPLAY_SETTINGS)
        replay.play(job.start())

    def read_grouped_by_topic() -> DataFrame:
        return job.read(f"topic string, {DECODED} boolean").groupBy("topic")

    row_counts = dict(collect_bounded(read_grouped_by_topic().count(), "topics"))
    topics = job.assignment.topics
    if (bad_batch := replay.batch_of(bad_period)) is not None:
        in_parallel(
            spark,
            lambda topic: roll_back_batch(job.lake.table(topic), bad_batch),
            topics,
        )

    before_df = create_local_dataframe(
        spark,
        [(topic, row_counts.get(topic, 0)) for topic in topics],
        "topic string, before bigint",
    )
    after_df = read_grouped_by_topic().agg(
        F.count("*").alias("after"), F.count_if(DECODED).alias("n_decoded")
    )
    return (
        before_df.join(after_df, "topic", "left")
        .fillna(0)
        .selectExpr(
            "topic",
            "before AS rows_before",
            "before - after AS rows_removed",
            "after AS rows_after",
            "n_decoded",
        )
    )


def ingest_from_saved_offsets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resume each consumer from its saved offsets, writing to per-consumer tables.

    A consumer with an out-of-range offset ingests nothing, and the report flags that offset. A
    later run with the same ``root`` resumes from the offsets that this run saves there.
    """
    inputs = InputTables(spark, data_dir)
    output_root = resolve_output_folder(spark, "consumers", root)
    offset_tables = [
        Table(output_root / consumer / "offsets") for consumer in output_root.names()
    ]
    offsets_df = union_tables(spark, offset_tables, SCHEMAS["consumer_offsets"]).union(
        inputs["consumer_offsets"]
    )
    positions_df = get_current_positions(offsets_df)
    position_rows = collect_bounded(positions_df, "saved positions")
    topics = {position.topic for position in position_rows}
    catalog = inputs.registry(topics)
    messages_df = inputs["kafka_messages"].filter(F.col("topic").isin(topics))
    log_df = strip_consumed_content(messages_df, position_rows)

    def run_consumer(consumer: str) -> DataFrame:
        consumer_positions = [
            position for position in positions if position.consumer == consumer
        ]
        lake = Lake(output_root, consumer)
        try:
            resume_consumer(
                consumer_positions,
                log_df,
                Loader(lake, catalog),
                Table(lake.home / "offsets"),
            )
        except DataLoss as exc:
            _log.warning("%s", exc)
        ingested_df = lake.read(
            {p.topic for p in consumer_positions},
            f"{MESSAGE_ID_SCHEMA}, {DECODED} boolean",
        )
        return ingested_df.withColumn("consumer", F.lit(consumer))

    with cached(log_df):
        # The position check populates the cache, so the consumers don't rescan the source.
        checked_df = check_positions(
            create_local_dataframe(spark, position_rows, positions_df.schema.toDDL()),
            log_df,
        )
        positions = [
            Position(*row) for row in collect_bounded(checked_df, "saved positions")
        ]
        ingested_dfs = in_parallel(
            spark, run_consumer, {position.consumer for position in positions}
        )
    start_offsets_df = create_local_dataframe(
        spark,
        [
            (p.consumer, p.topic, p.partition_no, p.next_offset, p.data_loss)
            for p in positions
        ],
        "consumer string, topic string, partition_no int, start_offset bigint, data_loss boolean",
    )
    empty_df = create_local_dataframe(
        spark, [], f"{MESSAGE_ID_SCHEMA}, {DECODED} boolean, consumer string"
    )
    counts_df = (
        reduce(DataFrame.union, ingested_dfs, empty_df)
        .groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("rows_landed"), F.count_if(DECODED).alias("n_decoded"))
    )
    return start_offsets_df.join(counts_df, list(POSITION_KEY), "left").fillna(
        0, ["rows_landed", "n_decoded"]
    )
