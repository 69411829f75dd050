"""Capacity planning models, fitted for all topics at once using aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions import times
from weirhouse.functions.numbers import array_median
from weirhouse.operators.audit_reports import (
    batch_duration_micros,
    get_batches_with_counts,
)
from weirhouse.operators.joins import skew_join
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings

_SLOTS_PER_DAY = times.DAY // times.HALF_HOUR
_WORKDAY, _WEEKEND, _ANY_DAY = range(3)


def fit_duration_regression(
    audit: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a per-topic linear regression of duration on record count; predict at the batch cap."""
    seconds = batch_duration_micros() / 1e6
    records_millions = F.col("num_records") / 1e6
    has_variance = F.min("num_records") < F.max("num_records")
    models = (
        get_batches_with_counts(audit)
        .filter(seconds >= 0)
        .groupBy("data_tag")
        .agg(
            F.count("*").alias("n_batches"),
            F.when(has_variance, F.regr_intercept(seconds, records_millions)).alias(
                "fixed_s"
            ),
            F.when(has_variance, F.regr_slope(seconds, records_millions)).alias(
                "s_per_million"
            ),
        )
    )
    seconds_at_cap = F.col("fixed_s") + F.col("s_per_million") * (
        settings.batch_cap / 1e6
    )
    fits_trigger = seconds_at_cap <= settings.trigger_seconds
    return models.withColumns(
        {"s_at_cap": seconds_at_cap, "fits_trigger": fits_trigger}
    )


def fit_volume_profiles(batches: DataFrame) -> DataFrame:
    """Estimate each topic's typical batch size per half hour for workdays, weekends and all days.

    Each value is the median across days of a half-hour slot and its two adjacent slots, which is
    robust to spikes and outages. Batches are averaged per slot first, so each median uses at most
    three values per day regardless of topic volume.
    """
    start = times.slot_start("process_start_time", times.HALF_HOUR).alias(
        "process_start_time"
    )
    slot_totals = batches.groupBy("data_tag", start).agg(
        F.count("*").alias("batches"), F.sum("num_records").alias("records")
    )
    slot_indices = [
        _profile_slot_index(day_type, shift)
        for day_type in (_day_type(), _ANY_DAY)
        for shift in (-1, 0, 1)
    ]
    slot_medians = (
        slot_totals.withColumn("cell", F.explode(F.array(*slot_indices)))
        .groupBy("data_tag", "cell")
        .agg(
            array_median(F.collect_list(F.col("records") / F.col("batches"))).alias(
                "records"
            )
        )
        .groupBy("data_tag")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "records"))).alias(
                "usual"
            )
        )
    )
    topic_stats = slot_totals.groupBy("data_tag").agg(
        F.sum("batches").alias("n_train"),
        (F.sum("records") / F.sum("batches")).alias("mean"),
    )
    return topic_stats.join(slot_medians, "data_tag")


def predict_volume(profiles: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``n_train`` and ``predicted_records`` to the batches of topics that have a profile."""
    joined = skew_join(batches, profiles, ["data_tag"], "inner", ["process_start_time"])
    slot_medians = [
        F.try_element_at("usual", _profile_slot_index(day_type))
        for day_type in (_day_type(), _ANY_DAY)
    ]
    predicted = F.greatest(F.coalesce(*slot_medians, "mean"), F.lit(0.0))
    return joined.select(
        *batches.columns, "n_train", predicted.alias("predicted_records")
    )


def _day_type() -> Column:
    is_weekend = F.weekday(times.utc_date("process_start_time")) >= 5
    return F.when(is_weekend, _WEEKEND).otherwise(_WORKDAY)


def _profile_slot_index(day_type: Column | int, shift: int = 0) -> Column:
    slot = times.time_bucket_index("process_start_time", times.HALF_HOUR) + shift
    return F.pmod(slot, _SLOTS_PER_DAY) + day_type * _SLOTS_PER_DAY
