"""Operational reports built from the audit trail and table commit histories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.operators import audit_reports, capacity, commits
from weirhouse.plans.inputs import (
    PRODUCTION,
    InputTables,
    resolve_output_folder,
    parse_utc,
)
from weirhouse.plans.sql_terms import day, metric, utc_time
from weirhouse.sinks.audit import current_process_time
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Workspace

_BATCHES_SQL = f"""(
    SELECT DISTINCT data_tag, {utc_time("process_start_time")} AS process_start_time,
        {utc_time("delta_time")} AS delta_time, num_records,
        epoch_us(delta_time) - epoch_us(process_start_time) AS micros
    FROM audit_records
)"""


def audit_latest_commits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each table's latest commit to the audit trail and return those commits."""
    start_time = current_process_time()
    latest_commits_df = commits.get_latest_commits(
        InputTables(spark, data_dir)["table_commits"]
    )
    audit_trail = Lake(resolve_output_folder(spark, "lake", root), PRODUCTION).audit
    audit_trail.record_all(
        latest_commits_df.withColumn("process_start_time", F.lit(start_time))
    )
    return latest_commits_df


LATEST_COMMITS_SQL = f"""
SELECT data_tag, commit_version, {metric("numOutputRows")} AS num_records,
    {utc_time("commit_time")} AS delta_time
FROM table_commits QUALIFY commit_version = max(commit_version) OVER (PARTITION BY data_tag)
"""


def reconcile_audit_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the audit trail and commit history, which are written separately."""
    inputs = InputTables(spark, data_dir)
    return commits.find_audit_mismatches(
        inputs["table_commits"], inputs["audit_records"]
    )


AUDIT_MISMATCHES_SQL = f"""
WITH writes AS (
    SELECT data_tag, commit_time, count(*) AS w, max({metric("numOutputRows")}) AS committed_rows
    FROM table_commits WHERE operation_name = 'WRITE' GROUP BY ALL
), audits AS (
    SELECT data_tag, delta_time AS commit_time, count(*) AS a,
        max(num_records)::BIGINT AS audited_rows
    FROM audit_records GROUP BY ALL
)
SELECT data_tag, {utc_time("commit_time")} AS commit_time,
    CASE WHEN a IS NULL THEN 'no_audit' WHEN w IS NULL THEN 'no_write'
        WHEN a > w THEN 'repeated_audit'
        WHEN committed_rows IS DISTINCT FROM audited_rows THEN 'count_differs' END AS finding,
    coalesce(w, 0) AS n_writes, coalesce(a, 0) AS n_audits, committed_rows, audited_rows
FROM writes FULL JOIN audits USING (data_tag, commit_time) WHERE finding IS NOT NULL
"""


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's daily growth and file sizes using only commit metrics."""
    return commits.compute_daily_growth(InputTables(spark, data_dir)["table_commits"])


TABLE_GROWTH_SQL = f"""
SELECT *, bytes_written / nullif(files_written, 0) AS mean_file_bytes,
    (sum(rows_written - rows_deleted) OVER (PARTITION BY data_tag ORDER BY dt))::BIGINT
        AS net_rows_to_date
FROM (
    SELECT data_tag, {day("commit_time")} AS dt, count(*) AS n_commits,
        sum(coalesce({metric("numOutputRows")}, 0))::BIGINT AS rows_written,
        sum(coalesce({metric("numDeletedRows")}, 0))::BIGINT AS rows_deleted,
        sum(coalesce({metric("numOutputBytes")}, 0))::BIGINT AS bytes_written,
        sum(coalesce({metric("numFiles")}, 0))::BIGINT AS files_written
    FROM table_commits GROUP BY ALL
)
"""


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, throughput and trigger interval overruns per topic and day."""
    return audit_reports.build_daily_summary(
        InputTables(spark, data_dir)["audit_records"]
    )


AUDIT_DAILY_SUMMARY_SQL = f"""
SELECT data_tag, {day("process_start_time")} AS dt, count(*) AS n_batches,
    count(*) FILTER (num_records = 0) AS n_empty, count(*) - count(num_records) AS n_unknown,
    count(*) FILTER (micros > 1800e6) AS n_overruns,
    coalesce(sum(num_records), 0)::BIGINT AS total_records, max(micros) / 1e6 AS max_seconds,
    sum(num_records) * 1e6 / nullif(greatest(sum(micros) FILTER (num_records IS NOT NULL), 0), 0)
        AS records_per_second
FROM {_BATCHES_SQL} GROUP BY ALL
"""


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps between each topic's batches, and topics whose ingestion has stopped."""
    return audit_reports.detect_outages(InputTables(spark, data_dir)["audit_records"])


INGEST_OUTAGES_SQL = f"""
WITH pauses AS (
    SELECT *, lead(last_start) OVER (PARTITION BY data_tag ORDER BY last_start) AS next_start,
        epoch_us(coalesce(next_start, max(last_start) OVER ())) - epoch_us(last_start) AS pause
    FROM (SELECT DISTINCT data_tag, process_start_time AS last_start FROM {_BATCHES_SQL})
)
SELECT data_tag, last_start, next_start, pause // 1000000 AS pause_s
FROM pauses WHERE pause > 45 * 60e6
"""


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect row count spikes and drops relative to the topic's previous six batches."""
    return audit_reports.detect_volume_anomalies(
        InputTables(spark, data_dir)["audit_records"]
    )


VOLUME_ANOMALIES_SQL = f"""
SELECT data_tag, process_start_time, delta_time, num_records,
    median(num_records::DOUBLE) OVER recent AS baseline,
    CASE WHEN num_records > 3 * baseline THEN 'spike'
        WHEN 3 * num_records::DOUBLE < baseline THEN 'drop' END AS anomaly
FROM {_BATCHES_SQL} WHERE num_records IS NOT NULL
WINDOW recent AS (PARTITION BY data_tag ORDER BY process_start_time, delta_time, num_records
    ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 6 AND baseline != 0 AND anomaly IS NOT NULL
"""


def fit_batch_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fixed and per-record time by topic; check if a full batch fits the trigger interval."""
    return capacity.fit_duration_regression(
        InputTables(spark, data_dir)["audit_records"]
    )


BATCH_DURATION_REGRESSION_SQL = f"""
SELECT *, fixed_s + 54 * s_per_million AS s_at_cap, s_at_cap <= 1800 AS fits_trigger
FROM (
    SELECT data_tag, count(*) AS n_batches,
        CASE WHEN count(DISTINCT num_records) > 1
            THEN regr_intercept(micros / 1e6, num_records / 1e6) END AS fixed_s,
        CASE WHEN count(DISTINCT num_records) > 1
            THEN regr_slope(micros / 1e6, num_records / 1e6) END AS s_per_million
    FROM {_BATCHES_SQL} WHERE num_records IS NOT NULL AND micros >= 0 GROUP BY data_tag
)
"""


def forecast_batch_volume(
    spark: SparkSession, data_dir: str, train_until: datetime = parse_utc("2024-02-28")
) -> DataFrame:
    """Fit each topic's daily seasonality before ``train_until`` and forecast later batch sizes."""
    batches_df = audit_reports.get_batches_with_counts(
        InputTables(spark, data_dir)["audit_records"]
    )
    is_training = F.col("process_start_time") < train_until
    fitted_df = capacity.fit_volume_profiles(batches_df.filter(is_training))
    profiles_df = Workspace(spark, "volume_profiles").materialize(fitted_df)
    return capacity.predict_volume(profiles_df, batches_df.filter(~is_training))
