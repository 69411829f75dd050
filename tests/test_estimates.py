"""Check that sketches, samples and models stay within their error bounds on unseen data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support.model import (
    assert_rows,
    parse_client_time,
    distinct,
    fields,
    group_by,
    lag,
    collect_rows,
)
from weirhouse.operators import archives, broker, capacity, client_clocks, rollups
from weirhouse.operators.lateness import LatenessModel
from weirhouse.plans import events, message_log, operations
from weirhouse.plans.inputs import InputTables


def assert_hot_keys(reported, exact_counts):
    """Check the reported hot keys against ``exact_counts``, the row count per (topic, key)."""
    totals = Counter()
    for (topic, _), count in exact_counts.items():
        totals[topic] += count
    required_keys = {
        key for key, count in exact_counts.items() if count > 0.01 * totals[key[0]]
    }
    assert required_keys and required_keys <= {row[:2] for row in reported}
    for topic, key, estimate, total in reported:
        assert total == totals[topic]
        assert exact_counts[topic, key] >= 0.005 * total
        assert abs(estimate - exact_counts[topic, key]) <= 0.005 * total


def test_finds_hot_keys_in_archive(run, tables):
    key_counts = Counter(
        (m.topic, m.msg_key.hex()) for m in tables.messages if m.msg_key is not None
    )
    reported = collect_rows(run(message_log.approx_hot_keys))
    if key_counts:
        assert_hot_keys(reported, key_counts)
    else:
        assert reported == []


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3 END"
    messages_df = spark.range(200_000).selectExpr(
        "'t' AS topic", f"binary(string(coalesce({key}, id))) AS msg_key"
    )
    key_counts = Counter((topic, key.hex()) for topic, key in collect_rows(messages_df))
    assert_hot_keys(collect_rows(broker.find_hot_keys(messages_df)), key_counts)


def test_sampling_copies_all_messages_for_sampled_keys(run, tables):
    key_counts = Counter(
        m.msg_key.hex() for m in distinct(tables.consumed()) if m.msg_key is not None
    )
    rows = collect_rows(run(message_log.sample_keys_for_staging))
    assert {key: count for key, count, *_ in rows} == key_counts
    assert all(copied == count * is_sampled for _, count, is_sampled, copied in rows)


def test_sampling_is_deterministic_per_key(spark):
    def get_sampled_ids(ids_df):
        keys_df = ids_df.selectExpr("id", "binary(string(id)) AS msg_key")
        return {
            row[0] for row in collect_rows(keys_df.filter(archives.key_is_sampled(0.1)))
        }

    sample = get_sampled_ids(spark.range(20_000))
    assert abs(len(sample) - 2_000) <= 1 + 1.2 * math.sqrt(20_000)
    assert get_sampled_ids(spark.range(999, -1, -1, 3)) == {
        key for key in sample if key < 1_000
    }


def test_active_device_estimates_are_within_tolerance(run, tables):
    events_by_day = group_by(
        tables.table("landed_events"), lambda event: event.kafka_ingest_time.date()
    )
    rows = collect_rows(run(events.approx_active_devices))
    assert {row[:2] for row in rows} == {
        (str(day), len(events_by_day[day])) for day in events_by_day
    }
    for end_date, _, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates):
            window = [
                day
                for day in events_by_day
                if 0 <= (date.fromisoformat(end_date) - day).days < window_days
            ]
            exact = len(
                {event.device_id for day in window for event in events_by_day[day]}
                - {None}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_device_sketches_stay_small_and_accurate(spark):
    events_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id div 200000 * 86400) AS kafka_ingest_time",
        "id % 300000 AS device_id",
    )
    sketches_df = rollups.build_daily_device_sketches(events_df)
    assert sketches_df.agg(F.max(F.octet_length("devices"))).first()[0] < 20_000
    second_day = max(collect_rows(rollups.estimate_active_devices(sketches_df)))
    assert second_day[2:] == pytest.approx((200_000, 300_000), rel=0.05)


def assert_near_rank(estimates, lags):
    lags = sorted(lags)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        ranks = range(bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1)
        assert (
            min(abs(rank - quantile * len(lags)) for rank in ranks)
            <= 0.002 * len(lags) + 1
        )


def test_lag_percentiles_are_within_rank_error_for_landed_events(run, tables):
    with_client_time = [
        e
        for e in tables.table("landed_events")
        if parse_client_time(e.extract_client_timestamp)
    ]
    groups = group_by(
        with_client_time,
        lambda e: (str(e.kafka_ingest_time.date()), *fields(e.app, "platform")),
    )
    rows = collect_rows(run(events.approx_lag_percentiles))
    assert {row[:3] for row in rows} == {(*key, len(groups[key])) for key in groups}
    for row in rows:
        group = groups[row[:2]]
        lags = [
            lag(e.kafka_ingest_time, parse_client_time(e.extract_client_timestamp))
            for e in group
        ]
        assert_near_rank(row[3:], lags)


def test_lag_percentiles_are_within_rank_error_for_large_group(spark):
    events_df = spark.range(150_000).selectExpr(
        "timestamp_seconds(id * id % 86399) AS kafka_ingest_time",
        "'1970-01-01T00:00:00' AS extract_client_timestamp",
        "named_struct('platform', 'WEB') AS app",
    )
    (row,) = collect_rows(
        client_clocks.compute_lag_quantiles(events_df, {"a": 0.5, "b": 0.95, "c": 0.99})
    )
    assert_near_rank(row[3:], [n * n % 86399 for n in range(150_000)])


def forecasts_with_means(spark, tables):
    batches = {tuple(vars(row).values()) for row in tables.table("audit_records")}
    with_counts = [batch for batch in batches if batch[1] is not None]
    training = group_by(
        [b for b in with_counts if b[2] < datetime(2024, 2, 28)], lambda b: b[0]
    )
    rows = collect_rows(operations.forecast_batch_volume(spark, tables.folder))
    assert sorted(row[:5] for row in rows) == sorted(
        (tag, start, end, num_records, len(training[tag]))
        for tag, num_records, start, end in with_counts
        if start >= datetime(2024, 2, 28) and tag in training
    )
    means = {tag: mean(batch[1] for batch in training[tag]) for tag in training}
    return [(row[3], row[5], means[row[0]]) for row in rows]


def test_forecasts_every_held_out_batch_for_known_topics(spark, tables):
    assert all(
        0 <= predicted < math.inf
        for _, predicted, _ in forecasts_with_means(spark, tables)
    )


def test_forecasts_beat_mean_baseline_on_held_out_batches(spark, load_tables):
    forecasts = forecasts_with_means(spark, load_tables("sf0.01"))
    beats_baseline = [
        abs(predicted - actual) < abs(baseline - actual)
        for actual, predicted, baseline in forecasts
    ]
    assert len(beats_baseline) >= 100 and mean(beats_baseline) >= 0.7


def test_forecast_is_robust_to_single_outlier(spark):
    batches_df = spark.range(48 * 10).selectExpr(
        "'t' AS data_tag",
        "timestamp_seconds(id * 1800) AS process_start_time",
        "if(id = 100, 1000000, 50) AS num_records",
    )
    predictions_df = capacity.predict_volume(
        capacity.fit_volume_profiles(batches_df), batches_df
    )
    assert_rows(predictions_df.select("predicted_records").distinct(), [(50.0,)])


def test_lateness_model_meets_auc_threshold_on_held_out_days(spark, data_root):
    rows = collect_rows(events.predict_late_events(spark, str(data_root / "sf0.1")))
    assert all(0 <= row[5] <= 1 for row in rows)
    assert any(row[4] is None for row in rows)
    late, on_time = (
        sorted(row[5] for row in rows if row[4] is label) for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(on_time, score) + bisect_right(on_time, score) for score in late
        )
        / 2
    )
    assert u_statistic / (len(late) * len(on_time)) >= 0.72


@pytest.mark.slow
@pytest.mark.parametrize("label", [None, False])
def test_lateness_model_handles_unlabeled_or_single_class_data(spark, tables, label):
    landed_df = InputTables(spark, tables.folder)["landed_events"].drop(
        "extract_client_timestamp"
    )
    model = LatenessModel.fit(
        landed_df.withColumn("is_late", F.lit(label).cast("boolean"))
    )
    assert all(
        0 < probability <= 0.5
        for (probability,) in collect_rows(landed_df.select(model.probability()))
    )


@pytest.mark.slow
def test_lateness_model_learns_rare_feature_at_high_cardinality(spark, caplog):
    landed_df = spark.range(60_030).selectExpr(
        "'tap' AS event_type",
        "named_struct('platform', 'WEB', 'app_version', '1') AS app",
        "array(if(id < 30, 'rare', string(id % 600))) AS experiments",
        "id < 30 AS is_late",
    )
    probability = LatenessModel.fit(landed_df).probability()
    assert dict(
        landed_df.groupBy("is_late").agg(F.avg(probability) > 0.1).collect()
    ) == {1: True, 0: False}
    assert "converged" not in caplog.text
