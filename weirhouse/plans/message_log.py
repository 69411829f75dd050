"""Reporting, compaction and sampling jobs for the raw message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import TOPIC_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from weirhouse.functions.text import byte_length, lower_hex
from weirhouse.operators import broker
from weirhouse.operators.archives import (
    COMPACTION_KEY,
    compact_log,
    key_is_sampled,
    sample_by_key,
)
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.positions import (
    compute_lag_by_partition,
    compute_progress_by_slot,
)
from weirhouse.plans.inputs import InputTables, create_table
from weirhouse.plans.sql_terms import (
    DISTINCT_MESSAGES_SQL,
    MESSAGE_ROWS_SQL,
    PRODUCTION_PARTITIONS_SQL,
)
from weirhouse.sinks.location import Workspace

_POSITIONS_SQL = """(
    SELECT consumer, topic, partition_no, arg_max(next_offset, epoch_id) AS next_offset
    FROM consumer_offsets GROUP BY ALL
)"""


def minute_bucket_widths(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (7, 15, 30, 90)
) -> DataFrame:
    """Compute the table partitions and sizes that each bucket width would produce."""
    return broker.compute_partition_sizes(
        InputTables(spark, data_dir)["kafka_messages"], widths
    )


MINUTE_BUCKET_WIDTHS_SQL = f"""
SELECT width_minutes, topic, strftime(msg_timestamp, '%Y-%m-%d') AS dt,
    strftime(msg_timestamp, '%H') AS hour,
    printf('%02d', minute(msg_timestamp) // width_minutes * width_minutes) AS minute,
    count(*) AS n_rows, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, unnest([7, 15, 30, 90]) AS width_minutes FROM {MESSAGE_ROWS_SQL}) GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost messages: offset ranges that are neither ingested nor retained by the broker."""
    inputs = InputTables(spark, data_dir)
    retained_df = inputs["kafka_messages"].select(*MESSAGE_ID_COLUMNS)
    return broker.find_offset_gaps(
        retained_df.union(inputs["landed_events"].select(*MESSAGE_ID_COLUMNS))
    )


OFFSET_GAPS_SQL = """
SELECT topic, partition_no,
    lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) + 1 AS gap_start,
    msg_offset - 1 AS gap_end, gap_end - gap_start + 1 AS n_missing
FROM (SELECT topic, partition_no, msg_offset FROM kafka_messages
    UNION SELECT topic, partition_no, msg_offset FROM landed_events)
QUALIFY n_missing > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition in offsets, messages, bytes and time."""
    inputs = InputTables(spark, data_dir)
    return compute_lag_by_partition(
        inputs["consumer_offsets"], inputs["kafka_messages"]
    )


CONSUMER_LAG_SQL = f"""
SELECT consumer, p.topic, p.partition_no, next_offset, count(msg_offset) AS unread_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS unread_bytes,
    coalesce(max(msg_offset + 1 - next_offset), 0) AS offset_lag,
    min(msg_timestamp) AS oldest_unread
FROM {_POSITIONS_SQL} p
LEFT JOIN {DISTINCT_MESSAGES_SQL} m
    ON m.topic = p.topic AND m.partition_no = p.partition_no AND msg_offset >= next_offset
GROUP BY ALL
"""


def partition_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which 30-minute slots each consumer has fully read, so downstream jobs can start."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, "readiness")
    return compute_progress_by_slot(
        inputs["consumer_offsets"], inputs["kafka_messages"], workspace
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broker partition skew, the hot keys causing it, and unassigned partitions."""
    inputs = InputTables(spark, data_dir)
    return broker.measure_partition_skew(
        inputs["kafka_messages"], inputs["topic_assignments"]
    )


PARTITION_SKEW_SQL = f"""
WITH keys AS (
    SELECT topic, partition_no, lower(hex(msg_key)) AS key_hex, count(*) AS n
    FROM {DISTINCT_MESSAGES_SQL} GROUP BY ALL
), partitions AS (
    SELECT topic, partition_no, sum(n)::BIGINT AS n_messages,
        sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share,
        coalesce(max(n) FILTER (key_hex IS NULL), 0) AS n_null_keys, count(key_hex) AS n_keys,
        first(key_hex ORDER BY n DESC, key_hex) FILTER (key_hex IS NOT NULL) AS top_key_hex,
        coalesce(max(n) FILTER (key_hex IS NOT NULL), 0) AS top_key_messages
    FROM keys GROUP BY topic, partition_no
)
SELECT *, EXISTS (SELECT 1 FROM topic_assignments a
    WHERE a.topic = p.topic AND list_contains(partition_list, p.partition_no)) AS assigned
FROM partitions p
"""


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys produced to multiple partitions, which breaks per-key ordering."""
    return broker.find_multi_partition_keys(
        InputTables(spark, data_dir)["kafka_messages"]
    )


MULTI_PARTITION_KEYS_SQL = f"""
SELECT topic, key_hex, count(*) AS n_partitions,
    first(partition_no ORDER BY n DESC, partition_no) AS main_partition,
    sum(n)::BIGINT AS n_messages, (sum(n) - max(n))::BIGINT AS n_strays
FROM (
    SELECT topic, lower(hex(msg_key)) AS key_hex, partition_no, count(*) AS n
    FROM {DISTINCT_MESSAGES_SQL} WHERE msg_key IS NOT NULL GROUP BY ALL
) GROUP BY ALL HAVING count(*) > 1
"""


def rewind_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the starting offsets needed to reprocess from each 30-minute slot onward."""
    return broker.compute_rewind_offsets(InputTables(spark, data_dir)["kafka_messages"])


def peak_intake_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production volume and peak rates per trigger interval against the ingest limit."""
    return broker.compute_peak_ingest_rates(
        InputTables(spark, data_dir).production_messages()
    )


PEAK_INGEST_RATE_SQL = f"""
WITH seconds AS (
    SELECT date_trunc('second', msg_timestamp) AS instant, count(*) AS n
    FROM {DISTINCT_MESSAGES_SQL} SEMI JOIN {PRODUCTION_PARTITIONS_SQL} USING (topic, partition_no)
    GROUP BY ALL
), bursts AS (
    SELECT *, sum(n) OVER (ORDER BY instant RANGE INTERVAL 59 SECONDS PRECEDING) AS burst
    FROM seconds
)
SELECT time_bucket(INTERVAL 30 MINUTES, instant) AS slot_start, sum(n)::BIGINT AS n_messages,
    sum(n) / 54000000 AS cap_share, max(n) AS peak_per_second,
    first(instant ORDER BY n DESC, instant) AS peak_second, max(burst)::BIGINT AS peak_per_60s
FROM bursts GROUP BY ALL
"""


def timestamp_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure timestamp lateness in offset order, showing how long a partition gets late rows."""
    return broker.measure_timestamp_disorder(
        InputTables(spark, data_dir)["kafka_messages"]
    )


TIMESTAMP_DISORDER_SQL = f"""
SELECT topic, partition_no, count(*) AS n_messages,
    count(*) FILTER (msg_timestamp < mark) AS n_out_of_order,
    count(*) FILTER (msg_timestamp < time_bucket(INTERVAL 30 MINUTES, mark)) AS n_earlier_slot,
    max(greatest(epoch_us(mark) - epoch_us(msg_timestamp), 0)) // 1000 AS max_behind_ms
FROM (
    SELECT *, max(msg_timestamp) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {DISTINCT_MESSAGES_SQL}
) GROUP BY ALL
"""


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that producers resent at new offsets and match each to its original."""
    messages_df = InputTables(spark, data_dir)["kafka_messages"]
    with Workspace(spark, "digests") as workspace:
        return create_table(
            "resends", broker.find_resent_messages(messages_df, workspace)
        ).read()


PRODUCER_RESENDS_SQL = f"""
SELECT topic, partition_no, msg_offset, first(partition_no) OVER sent AS first_partition,
    first(msg_offset) OVER sent AS first_offset,
    (epoch_us(msg_timestamp) - epoch_us(first(msg_timestamp) OVER sent)) // 1000 AS delay_ms
FROM {DISTINCT_MESSAGES_SQL} WHERE msg_value IS NOT NULL
WINDOW sent AS (PARTITION BY topic, msg_key, msg_value
    ORDER BY msg_timestamp, partition_no, msg_offset)
QUALIFY row_number() OVER sent > 1
"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot keys without counting every key."""
    return broker.find_hot_keys(InputTables(spark, data_dir)["kafka_messages"])


def compact_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest message per key and return each with its count of superseded messages."""
    messages_df = InputTables(spark, data_dir)["kafka_messages"]
    archive_table = create_table("compacted_archive", compact_log(messages_df))
    key_counts_df = (
        deduplicate_messages(messages_df, "msg_key").groupBy(*COMPACTION_KEY).count()
    )
    compacted_df = archive_table.read().withColumn(
        "value_bytes", byte_length("msg_value")
    )
    return compacted_df.join(key_counts_df, list(COMPACTION_KEY)).select(
        *TOPIC_PARTITION_COLUMNS,
        lower_hex("msg_key").alias("key_hex"),
        "msg_offset",
        "msg_timestamp",
        "value_bytes",
        (F.col("count") - 1).alias("n_superseded"),
    )


COMPACTED_ARCHIVE_SQL = f"""
SELECT topic, partition_no, lower(hex(msg_key)) AS key_hex, msg_offset, msg_timestamp,
    octet_length(msg_value) AS value_bytes, count(*) OVER same_key - 1 AS n_superseded
FROM {DISTINCT_MESSAGES_SQL} WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
"""


def sample_keys_for_staging(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Copy all production messages for a sample of keys; report on every key, sampled or not."""
    messages_df = (
        InputTables(spark, data_dir).production_messages().filter("msg_key IS NOT NULL")
    )
    sample_table = create_table("staging_sample", sample_by_key(messages_df, fraction))
    source_df = deduplicate_messages(messages_df, "msg_key").selectExpr(
        "msg_key", "false AS copied"
    )
    return (
        source_df.union(sample_table.read().selectExpr("msg_key", "true"))
        .groupBy("msg_key")
        .agg(
            lower_hex("msg_key").alias("key_hex"),
            F.count_if(~F.col("copied")).alias("n_messages"),
            key_is_sampled(fraction).alias("sampled"),
            F.count_if("copied").alias("n_copied"),
        )
        .drop("msg_key")
    )
