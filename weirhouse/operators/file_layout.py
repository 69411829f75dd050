"""Distribute a batch's rows across output files and write tasks."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ID_COLUMNS
from weirhouse.functions.text import byte_length
from weirhouse.functions.times import HOUR, MINUTE, time_bucket_index
from weirhouse.runtime import collect_bounded
from weirhouse.settings import IngestSettings

# Below this many message bytes, starting a task costs more than sorting its rows into files.
MIN_TASK_BYTES = 4 * 1024**2
# Per-row overhead (partition number, offset and timestamp), incurred even when the value is null.
_ENVELOPE_BYTES = 20


@dataclass(frozen=True)
class TopicVolume:
    """Size statistics for one topic in a batch.

    Attributes:
        total_bytes: Total size of the topic's messages in bytes.
        partitions: Number of table partitions the messages belong to.
        busy: Size in bytes of each partition above the target file size, by partition number.
    """

    total_bytes: int = 0
    partitions: int = 0
    busy: Mapping[int, int] = field(default_factory=dict)


def measure_topic_volumes(
    messages: DataFrame, settings: IngestSettings
) -> dict[str, TopicVolume]:
    """Return size statistics for every topic that has messages."""
    partition = _partition_number("msg_timestamp", settings.bucket_minutes).alias(
        "number"
    )
    message_bytes = byte_length("msg_value") + _ENVELOPE_BYTES
    partition_sizes = messages.groupBy("topic", partition).agg(
        F.sum(message_bytes).alias("bytes")
    )
    large_partition = F.when(
        F.col("bytes") > settings.target_file_bytes, F.struct("number", "bytes")
    )
    volumes = partition_sizes.groupBy("topic").agg(
        F.sum("bytes"),
        F.count("*"),
        F.map_from_entries(F.collect_list(large_partition)),
    )
    return {
        topic: TopicVolume(*stats)
        for topic, *stats in collect_bounded(volumes, "topics")
    }


def repartition_for_write(
    df: DataFrame,
    volume: TopicVolume,
    settings: IngestSettings,
    time_col: str = "kafka_ingest_time",
) -> DataFrame:
    """Repartition in a single shuffle so that each table partition gets at most ``max_files`` files.

    A small partition, such as an old one receiving a few late rows, gets one file. A large one
    gets several, each written by a separate task. Its rows are salted by message ID and input task,
    so neither a hot key nor a heavily duplicated message is concentrated in one file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_file_count = _group_large_partitions_by_file_count(
        volume, settings.target_file_bytes, settings.max_files or cores
    )
    extra_files = sum(
        (n_files - 1) * len(partitions) for n_files, partitions in by_file_count.items()
    )
    total_files = max(1, volume.partitions + extra_files)
    n_tasks = min(
        total_files, max(cores, volume.total_bytes // MIN_TASK_BYTES, *by_file_count)
    )

    # Assign partitions to tasks round-robin. A large partition's additional files go to evenly
    # spaced tasks, modulo the task count.
    partition = _partition_number(time_col, settings.bucket_minutes)
    salt = F.hash(*MESSAGE_ID_COLUMNS, F.spark_partition_id())
    task_offsets = [
        F.when(partition.isin(partitions), F.pmod(salt, n_files) * (n_tasks // n_files))
        for n_files, partitions in by_file_count.items()
    ]
    task_id = F.pmod(partition + F.coalesce(*task_offsets, F.lit(0)), n_tasks).cast(
        "int"
    )
    return (
        df.withColumn("_task", task_id).repartitionById(n_tasks, "_task").drop("_task")
    )


def _group_large_partitions_by_file_count(
    volume: TopicVolume, file_bytes: int, max_files: int
) -> dict[int, list[int]]:
    """Group large partitions by file count, rounded up to powers of two to limit per-row checks."""
    by_file_count = defaultdict(list)
    for partition, size in volume.busy.items():
        by_file_count[
            min(2 ** math.ceil(math.log2(size / file_bytes)), max_files)
        ].append(partition)
    return by_file_count


def _partition_number(time_col: str, bucket_minutes: int) -> Column:
    """Map a timestamp to a partition number, numbering adjacent time partitions consecutively."""
    bucket = F.floor(F.pmod(time_bucket_index(time_col, MINUTE), 60) / bucket_minutes)
    return time_bucket_index(time_col, HOUR) * math.ceil(60 / bucket_minutes) + bucket
