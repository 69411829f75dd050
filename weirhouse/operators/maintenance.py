"""Maintenance jobs for topic tables. Each job rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.columns import (
    BATCH_NO,
    MESSAGE_ID_COLUMNS,
    DECODED,
    TIME_PARTITION_COLUMNS,
)
from weirhouse.functions.types import conform_to_schema, merge_types, quoted
from weirhouse.operators.decode import filter_by_topic
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.operators.joins import skew_join
from weirhouse.operators.transform import transform_topic
from weirhouse.runtime import cached
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings, require_positive
from weirhouse.sinks.location import Workspace
from weirhouse.sinks.table import Partition, Table
from weirhouse.sources.registry import SchemaCatalog

REPAIRED = "_repaired"


def read_time_range(
    table: Table,
    start: datetime,
    end: datetime,
    schema: str | None = None,
    bucket_minutes: int = DEFAULT_SETTINGS.bucket_minutes,
) -> DataFrame:
    """Read the rows ingested between ``start`` (inclusive) and ``end`` (exclusive).

    Only the directories for those days are listed, and only overlapping partitions are read.
    """
    first = start.astimezone(UTC)
    last = end.astimezone(UTC) - timedelta(microseconds=1)

    def format_partition(timestamp: datetime) -> str:
        return f"{timestamp:%Y-%m-%d/%H}/{timestamp.minute - timestamp.minute % bucket_minutes:02d}"

    days = [
        (str(date.fromordinal(n)),)
        for n in range(first.toordinal(), last.toordinal() + 1)
    ]
    partition_filter = F.concat_ws("/", *TIME_PARTITION_COLUMNS).between(
        format_partition(first), format_partition(last)
    )
    ingest_time = F.col("kafka_ingest_time")
    df = table.read(partitions=days).filter(
        partition_filter & (ingest_time >= start) & (ingest_time < end)
    )
    return df if schema is None else conform_to_schema(df, schema)


def collect_partition_stats(table: Table, *extra_aggregates: Column) -> DataFrame:
    """Return row and data file counts per partition, followed by any ``extra_aggregates``."""
    grouped = table.read_with_files().groupBy(*table.partition_by)
    file_count = F.count_distinct("_file").alias("n_files")
    return grouped.agg(F.count("*").alias("n_rows"), file_count, *extra_aggregates)


def compact_files(
    table: Table,
    max_rows: int = 1_000_000,
    partitions: Collection[Partition] | None = None,
) -> list[Partition]:
    """Compact partitions into the fewest files of at most ``max_rows``; return those rewritten.

    A row's index in its partition is its index in its file plus the row counts of the preceding
    files. This avoids a sort and lets many tasks rewrite a large partition. ``partitions``
    restricts the job to specific partitions or days, such as yesterday.
    """
    require_positive("max_rows", max_rows)
    window = Window.partitionBy(*table.partition_by)
    file_stats_df = (
        table.read_with_files(partitions).groupBy(*table.partition_by, "_file").count()
    )
    target_file_count = F.ceil(F.sum("count").over(window) / max_rows)
    needs_compaction = (F.count("*").over(window) != target_file_count) | (
        F.max("count").over(window) > max_rows
    )
    row_offset = F.sum("count").over(window.orderBy("_file")) - F.col("count")
    plan_df = file_stats_df.withColumns(
        {"uneven": needs_compaction, "_rows_before": row_offset}
    ).filter("uneven")

    with cached(plan_df):
        affected_partitions = table.partitions_of(plan_df)
        if not affected_partitions:
            return []
        offsets_df = plan_df.select("_file", "_rows_before")
        indexed_df = skew_join(
            table.read_with_files(affected_partitions),
            offsets_df,
            ["_file"],
            "inner",
            ["_row"],
        )
        output_file_index = F.floor((F.col("_rows_before") + F.col("_row")) / max_rows)
        num_full_files = plan_df.agg(F.sum("count")).first()[0] // max_rows
        num_tasks = max(num_full_files, table.spark.sparkContext.defaultParallelism)
        repartitioned_df = indexed_df.repartition(
            num_tasks, *table.partition_by, output_file_index
        )
        output_df = repartitioned_df.drop("_file", "_row", "_rows_before")
        table.replace_partitions(output_df, arranged=True, max_file_rows=max_rows)
    return affected_partitions


def expire_days(table: Table, keep_days: int) -> list[str]:
    """Retain only the last ``keep_days`` calendar days, ending at the table's latest ``dt``.

    Returns the dropped days. No data is read.
    """
    require_positive("keep_days", keep_days)
    if table.partition_by[:1] != ("dt",):
        raise ValueError("retention needs a table that is partitioned by dt first")
    days = sorted(day for (day,) in table.partitions(depth=1))
    if not days:
        return []
    cutoff_date = str(date.fromisoformat(days[-1]) - timedelta(days=keep_days - 1))
    expired_days = [day for day in days if day < cutoff_date]
    table.drop_partitions([(day,) for day in expired_days])
    return expired_days


def delete_rows(table: Table, condition: Column) -> list[Partition]:
    """Delete the rows where ``condition`` is true and return the affected partitions."""
    affected_partitions = table.partitions_of(table.read().filter(condition))
    table.rewrite(
        affected_partitions,
        table.read(partitions=affected_partitions).filter(~condition.eqNullSafe(True)),
    )
    return affected_partitions


def roll_back_batch(table: Table, batch_no: int) -> list[Partition]:
    """Delete one streaming batch's rows from a topic table, without needing the source."""
    if not table.exists() or BATCH_NO not in table.schema().names:
        return []
    return delete_rows(table, F.col(BATCH_NO) == batch_no)


def delete_by_keys(
    table: Table, delete_keys_df: DataFrame, key: str
) -> list[Partition]:
    """Delete all rows whose ``key`` is in ``delete_keys_df`` and return the affected partitions."""
    existing_keys_df = table.read().select(*table.partition_by, key).distinct()
    affected_partitions = table.partitions_of(
        existing_keys_df.join(delete_keys_df, key, "left_semi")
    )
    affected_df = table.read(partitions=affected_partitions)
    table.rewrite(
        affected_partitions,
        skew_join(affected_df, delete_keys_df, [key], "left_anti", MESSAGE_ID_COLUMNS),
    )
    return affected_partitions


def repair_payloads(
    table: Table,
    archive_df: DataFrame,
    catalog: SchemaCatalog,
    topic: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> list[Partition]:
    """Backfill null payloads whose archived message decodes with its writer schema.

    Updated rows keep their partition and batch number, and are marked ``_repaired``. Returns the
    affected partitions. Only rows without a payload are joined; the other rows in those
    partitions bypass the join and are rewritten unchanged.
    """
    existing_df = table.read()
    is_decoded = F.col(DECODED)
    preserved_columns = [
        name for name in (*table.partition_by, BATCH_NO) if name in existing_df.columns
    ]
    writer_schema_settings = replace(settings, schema_choice="writer")

    with Workspace(table.spark, "repair") as workspace:
        undecoded_df = workspace.materialize(existing_df.filter(~is_decoded))
        undecoded_ids_df = undecoded_df.select(*MESSAGE_ID_COLUMNS).distinct()
        raw_df = skew_join(
            filter_by_topic(archive_df, topic),
            undecoded_ids_df,
            MESSAGE_ID_COLUMNS,
            "left_semi",
        )
        decoded_df = transform_topic(
            deduplicate_messages(raw_df), catalog, topic, writer_schema_settings
        ).filter(DECODED)
        repairs_df = decoded_df.drop(*preserved_columns).withColumn(
            REPAIRED, F.lit(True)
        )
        merged_df = workspace.materialize(
            _apply_repairs(undecoded_df, repairs_df, preserved_columns)
        )

        affected_partitions = table.partitions_of(merged_df.filter(is_decoded))
        unchanged_df = table.read(partitions=affected_partitions).filter(
            is_decoded | is_decoded.isNull()
        )
        replacement_df = merged_df.filter(is_decoded | table.holds(affected_partitions))
        table.rewrite(
            affected_partitions,
            replacement_df.unionByName(unchanged_df, allowMissingColumns=True),
        )
    return affected_partitions


def _apply_repairs(
    undecoded_df: DataFrame, repairs_df: DataFrame, preserved_columns: Collection[str]
) -> DataFrame:
    """Return every undecoded row, taking all but ``preserved_columns`` from its repair, if any."""
    schema = merge_types(undecoded_df.schema, repairs_df.schema)
    old_df = conform_to_schema(undecoded_df, schema).alias("_old")
    new_df = conform_to_schema(repairs_df, schema).alias("_new")

    def merge_column(name: str) -> Column:
        old_value = F.col(f"_old.{quoted(name)}")
        new_value = F.col(f"_new.{quoted(name)}")
        return (
            old_value
            if name in preserved_columns
            else F.when(F.col(f"_new.{DECODED}"), new_value).otherwise(old_value)
        )

    return skew_join(old_df, new_df, MESSAGE_ID_COLUMNS, "left").select(
        *(
            name if name in MESSAGE_ID_COLUMNS else merge_column(name).alias(name)
            for name in schema.names
        )
    )
