"""Audit trail reports: volume, throughput, outages and anomalous batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions import times
from weirhouse.functions.numbers import array_median
from weirhouse.operators.ordered import BlockSpec, lowest
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings

BATCH_COLUMNS = ("data_tag", "process_start_time", "delta_time", "num_records")


def deduplicate_batches(audit_df: DataFrame) -> DataFrame:
    """Return one row per audited batch."""
    batches_df = audit_df.withColumn("num_records", F.col("num_records").cast("long"))
    return batches_df.select(*BATCH_COLUMNS).distinct()


def get_batches_with_counts(audit_df: DataFrame) -> DataFrame:
    """Return the deduplicated batches that have a non-null record count."""
    return deduplicate_batches(audit_df).filter("num_records IS NOT NULL")


def batch_duration_micros() -> Column:
    """Return the batch duration, in microseconds so that sums are exact."""
    return times.micros_between("process_start_time", "delta_time")


def build_daily_summary(
    audit_df: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize batches, records, throughput and trigger interval overruns per topic and day."""
    num_records = F.col("num_records")
    duration_micros = batch_duration_micros()
    total_records = F.coalesce(F.sum(num_records), F.lit(0))
    counted_batch_seconds = (
        F.sum(F.when(num_records.isNotNull(), duration_micros)) / 1e6
    )
    throughput = F.when(
        counted_batch_seconds > 0, total_records / counted_batch_seconds
    )
    batch_date = times.date_label("process_start_time").alias("dt")
    return (
        deduplicate_batches(audit_df)
        .groupBy("data_tag", batch_date)
        .agg(
            F.count("*").alias("n_batches"),
            F.count_if(num_records == 0).alias("n_empty"),
            F.count_if(num_records.isNull()).alias("n_unknown"),
            F.count_if(duration_micros > settings.trigger_seconds * 10**6).alias(
                "n_overruns"
            ),
            total_records.alias("total_records"),
            (F.max(duration_micros) / 1e6).alias("max_seconds"),
            throughput.alias("records_per_second"),
        )
    )


def detect_outages(
    audit_df: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps of more than 1.5 trigger intervals between a topic's consecutive batch starts.

    A topic that has stopped has a null ``next_start``; its gap is measured up to the latest batch
    across all topics.
    """
    starts_df = audit_df.selectExpr(
        "data_tag", "process_start_time AS last_start"
    ).distinct()
    block_spec = BlockSpec(
        ["data_tag"], times.time_bucket_index("last_start", times.DAY), ["last_start"]
    )
    intervals_df = block_spec.scan(
        starts_df, later={"next_start": lowest("last_start")}
    )
    latest_start = audit_df.agg(F.max("process_start_time")).scalar()
    is_outage = (
        times.micros_between("last_start", "until")
        > settings.trigger_seconds * 1_500_000
    )
    return (
        intervals_df.withColumn("until", F.coalesce("next_start", latest_start))
        .filter(is_outage)
        .withColumn("pause_s", times.seconds_between("last_start", "until"))
        .drop("until")
    )


def detect_volume_anomalies(
    audit_df: DataFrame, lookback: int = 6, factor: int = 3
) -> DataFrame:
    """Find batches whose record count is more than ``factor`` times above or below the baseline.

    The baseline is the median record count of the previous ``lookback`` batches.
    """
    day_bucket = times.time_bucket_index("process_start_time", times.DAY)
    block_spec = BlockSpec(["data_tag"], day_bucket, BATCH_COLUMNS[1:])
    batches_df = block_spec.preceding(
        get_batches_with_counts(audit_df), "num_records", lookback, "recent"
    )
    num_records = F.col("num_records")
    baseline = F.col("baseline")
    anomaly = F.when(num_records > factor * baseline, "spike").when(
        factor * num_records < baseline, "drop"
    )
    return (
        batches_df.filter(F.size("recent") == lookback)
        .select(*BATCH_COLUMNS, array_median("recent").alias("baseline"))
        .withColumn("anomaly", anomaly)
        .filter("baseline != 0 AND anomaly IS NOT NULL")
    )
