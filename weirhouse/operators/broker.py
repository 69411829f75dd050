"""Kafka log health reports. None of them decodes message payloads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.columns import (
    TOPIC_PARTITION_COLUMNS,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER,
    TIME_PARTITION_COLUMNS,
)
from weirhouse.functions import times
from weirhouse.functions.text import byte_length, lower_hex
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import BlockSpec, highest, offset_block
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.location import Workspace


def compute_partition_sizes(
    messages: DataFrame, bucket_widths: Sequence[int]
) -> DataFrame:
    """Compute row and byte counts per table partition for each bucket width, in minutes.

    Messages are pre-aggregated by minute once, regardless of the number of widths.
    """
    layouts = [
        F.struct(
            F.lit(width).alias("width_minutes"),
            times.minute_label("start", width).alias("minute"),
        )
        for width in dict.fromkeys(bucket_widths)
    ]
    minute = times.slot_start("msg_timestamp", times.MINUTE).alias("start")
    minute_totals = messages.groupBy("topic", minute).agg(
        F.count("*").alias("n_rows"),
        F.sum(byte_length("msg_value")).alias("value_bytes"),
    )
    labels = {"dt": times.date_label("start"), "hour": times.hour_label("start")}
    return (
        minute_totals.withColumns(labels)
        .select("*", F.inline(F.array(*layouts)))
        .groupBy("width_minutes", "topic", *TIME_PARTITION_COLUMNS)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("value_bytes").alias("value_bytes"))
    )


def find_offset_gaps(df: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between the observed offsets of each Kafka partition."""
    block_spec = BlockSpec(TOPIC_PARTITION_COLUMNS, offset_block(), ["msg_offset"])
    offsets = df.select(*MESSAGE_ID_COLUMNS).distinct()
    with_previous = block_spec.scan(
        offsets, earlier={"previous": highest("msg_offset")}
    )
    return with_previous.filter("msg_offset > previous + 1").selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "previous + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - previous - 1 AS n_missing",
    )


def measure_timestamp_disorder(
    messages: DataFrame, bucket_seconds: int = times.HALF_HOUR
) -> DataFrame:
    """Measure how often and how far timestamps lag the running maximum in offset order."""
    block_spec = BlockSpec(TOPIC_PARTITION_COLUMNS, offset_block(), ["msg_offset"])
    timestamps = deduplicate_messages(messages, "msg_timestamp")
    with_running_max = block_spec.scan(
        timestamps, earlier={"mark": highest("msg_timestamp")}
    )
    is_out_of_order = F.col("msg_timestamp") < F.col("mark")
    bucket, max_bucket = (
        times.time_bucket_index(t, bucket_seconds) for t in ("msg_timestamp", "mark")
    )
    lag_ms = F.when(
        is_out_of_order, times.millis_between("msg_timestamp", "mark")
    ).otherwise(0)
    return with_running_max.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_messages"),
        F.count_if(is_out_of_order).alias("n_out_of_order"),
        F.count_if(bucket < max_bucket).alias("n_earlier_slot"),
        F.max(lag_ms).alias("max_behind_ms"),
    )


def measure_partition_skew(
    messages: DataFrame, topic_assignments: DataFrame
) -> DataFrame:
    """Report each Kafka partition's share of its topic, most frequent key and assignment status."""
    key_counts = (
        deduplicate_messages(messages, "msg_key")
        .groupBy(*TOPIC_PARTITION_COLUMNS, "msg_key")
        .count()
    )
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(F.when(has_key, F.struct(-F.col("count"), "msg_key", "count")))
    partition_stats = key_counts.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.sum("count").alias("n_messages"),
        F.sum(F.when(has_key, 0).otherwise(F.col("count"))).alias("n_null_keys"),
        F.count("msg_key").alias("n_keys"),
        top_key.alias("top"),
    )
    assigned_partitions = topic_assignments.select(
        "topic",
        F.explode("partition_list").alias("partition_no"),
        F.lit(True).alias("assigned"),
    ).distinct()
    topic_total = F.sum("n_messages").over(Window.partitionBy("topic"))
    return partition_stats.join(
        assigned_partitions, list(TOPIC_PARTITION_COLUMNS), "left"
    ).select(
        *TOPIC_PARTITION_COLUMNS,
        "n_messages",
        (F.col("n_messages") / topic_total).alias("topic_share"),
        "n_null_keys",
        "n_keys",
        lower_hex("top.msg_key").alias("top_key_hex"),
        F.coalesce("top.count", F.lit(0)).alias("top_key_messages"),
        F.col("assigned").isNotNull().alias("assigned"),
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span partitions and count their distinct messages outside the main one.

    Kafka only orders and compacts a key within a single partition. The main partition holds the
    most messages for the key, with ties broken by the lowest partition number.
    """
    keyed_messages = deduplicate_messages(
        messages.filter(F.col("msg_key").isNotNull()), "msg_key"
    )
    key_counts = keyed_messages.groupBy(*TOPIC_PARTITION_COLUMNS, "msg_key").count()
    main_partition = F.max_by("partition_no", F.struct("count", -F.col("partition_no")))
    key_stats = key_counts.groupBy("topic", lower_hex("msg_key").alias("key_hex")).agg(
        F.count("*").alias("n_partitions"),
        main_partition.alias("main_partition"),
        F.sum("count").alias("n_messages"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
    )
    return key_stats.filter("n_partitions > 1")


def compute_rewind_offsets(
    messages: DataFrame, bucket_seconds: int = times.HALF_HOUR
) -> DataFrame:
    """Compute each partition's start offset for replaying all messages from a time bucket onward.

    Timestamps may be out of order, so this is the minimum offset in that bucket or any later one.
    Every partition gets a row for each bucket in which its topic has messages. A partition with
    nothing to replay starts at its end offset. The windows run over one pre-aggregated row per
    bucket rather than over individual messages.
    """
    bucket = times.slot_start("msg_timestamp", bucket_seconds).alias("slot_start")
    offset_ranges = messages.groupBy(*TOPIC_PARTITION_COLUMNS, bucket).agg(
        F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    )
    topic_buckets = offset_ranges.select("topic", "slot_start").distinct()
    bucket_grid = (
        offset_ranges.select(*TOPIC_PARTITION_COLUMNS)
        .distinct()
        .join(topic_buckets, "topic")
    )
    dense_ranges = bucket_grid.join(
        offset_ranges, [*TOPIC_PARTITION_COLUMNS, "slot_start"], "left"
    )
    partition_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS)
    end = F.max("highest").over(partition_window) + 1
    start = F.coalesce(
        F.min("lowest").over(partition_window.orderBy(F.desc("slot_start"))), end
    )
    offset_cols = start.alias("start_offset"), (end - start).alias("n_offsets")
    return dense_ranges.select(*TOPIC_PARTITION_COLUMNS, "slot_start", *offset_cols)


def compute_peak_ingest_rates(
    messages: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute distinct message counts, batch cap usage and peak rates per trigger interval."""
    interval = settings.trigger_seconds
    if interval < times.MINUTE:
        raise ValueError("the trigger interval must be at least a minute")
    second = F.col("second")
    message_seconds = deduplicate_messages(
        messages, F.unix_seconds("msg_timestamp").alias("second")
    )
    # Copy each interval's last 59 seconds into the next so the window can partition by interval.
    own_bucket = F.floor(second / interval)
    buckets = F.explode(F.sequence(own_bucket, F.floor((second + 59) / interval)))
    rolling_window = Window.partitionBy("slot").orderBy("second").rangeBetween(-59, 0)
    rolling_counts = (
        message_seconds.groupBy("second")
        .count()
        .withColumn("slot", buckets)
        .withColumn("burst", F.sum("count").over(rolling_window))
        .filter(F.col("slot") == own_bucket)
    )
    peaks = rolling_counts.groupBy("slot").agg(
        F.timestamp_seconds(F.col("slot") * interval).alias("slot_start"),
        F.sum("count").alias("n_messages"),
        (F.sum("count") / settings.batch_cap).alias("cap_share"),
        F.max("count").alias("peak_per_second"),
        F.timestamp_seconds(F.max_by(second, F.struct("count", -second))).alias(
            "peak_second"
        ),
        F.max("burst").alias("peak_per_60s"),
    )
    return peaks.drop("slot")


def find_resent_messages(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Find messages that duplicate an earlier topic, key and value, paired with the original.

    Messages are compared by a SHA-256 digest of their full content to avoid shuffling payloads.
    """
    key_length = F.coalesce(F.octet_length("msg_key"), F.lit(-1))
    prefix = F.concat_ws(":", F.octet_length("topic"), key_length, "topic").cast(
        "binary"
    )
    content = F.concat(prefix, F.coalesce("msg_key", F.lit(b"")), "msg_value")
    digests = workspace.materialize(
        messages.filter(F.col("msg_value").isNotNull()).select(
            "topic", *MESSAGE_ORDER, F.unhex(F.sha2(content, 256)).alias("digest")
        )
    )
    sort_key = F.struct(*MESSAGE_ORDER)
    originals = workspace.materialize(
        digests.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter("first != last")
        .drop("last")
    )
    duplicates = skew_join(digests, originals, ["digest"], "inner", MESSAGE_ID_COLUMNS)
    return deduplicate_messages(
        duplicates.filter(sort_key != F.col("first")),
        F.col("first.partition_no").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        times.millis_between("first.msg_timestamp", "msg_timestamp").alias("delay_ms"),
    )


def find_hot_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all keys that account for more than ``share`` of their topic's keyed rows.

    Uses one frequent-items sketch per topic, sized to keep the error below a quarter of ``share``.
    Keys are reported at an estimated three quarters of ``share`` or more, so false positives are
    possible, but never below half of ``share``.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    sketch = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(sketch.alias("top"), F.count("*").alias("topic_rows"))
        .select("topic", F.inline("top"), "topic_rows")
        .filter(F.col("count") >= 0.75 * share * F.col("topic_rows"))
        .selectExpr(
            "topic", "lower(item) AS key_hex", "count AS est_rows", "topic_rows"
        )
    )
