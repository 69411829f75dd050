"""Analytics jobs on landed events: client clocks, identity resolution, chains and late arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import CLIENT_TIME_FIELD, MESSAGE_ID_COLUMNS
from weirhouse.functions.times import date_label
from weirhouse.operators import client_clocks, graphs, rollups
from weirhouse.operators.lateness import LatenessModel, is_late
from weirhouse.operators.quality import compute_null_drift
from weirhouse.plans.inputs import InputTables, create_table, parse_utc
from weirhouse.plans.sql_terms import EVENTS_SQL, day
from weirhouse.sinks.location import Workspace


def recover_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client timestamps that fail strict parsing, with recovered values where possible."""
    recovered = client_clocks.recover_client_timestamps(
        InputTables(spark, data_dir)["landed_events"]
    )
    return recovered.select(
        *MESSAGE_ID_COLUMNS, CLIENT_TIME_FIELD, "time_form", "recovered_timestamp"
    )


RECOVERED_CLIENT_TIMES_SQL = rf"""
WITH parts AS (
    SELECT *, trim(extract_client_timestamp, ' ') AS bare, regexp_extract(bare,
        '^((?:19|2\d)\d\d-\d\d?-\d\d?)[T ]((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)(?:\.\d+)?'
        || '(?:Z|([+-])(\d\d):([0-5]\d))?$', ['d', 't', 'sign', 'h', 'm']) AS p
    FROM {EVENTS_SQL} WHERE extract_client_timestamp IS NOT NULL AND sent IS NULL
), readings AS (
    SELECT *, coalesce(try_cast(p.h AS INT) * 60 + try_cast(p.m AS INT), 0) AS shift,
        CASE WHEN shift <= 1080 THEN try_strptime(p.d || ' ' || p.t, '%Y-%m-%d %H:%M:%S')
            - to_minutes(if(p.sign = '-', -shift, shift)) END AS spelled,
        CASE WHEN regexp_full_match(bare, '\d{{13}}')
            THEN epoch_ms(bare::BIGINT // 1000 * 1000) END AS counted
    FROM parts
)
SELECT topic, partition_no, msg_offset, extract_client_timestamp,
    CASE WHEN counted IS NOT NULL THEN 'epoch_ms' WHEN spelled IS NOT NULL THEN 'datetime'
        ELSE 'unusable' END AS time_form,
    coalesce(counted, spelled) AS recovered_timestamp
FROM readings
"""


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by client date and days late to show when each date's data is complete."""
    return client_clocks.build_arrival_matrix(
        InputTables(spark, data_dir)["landed_events"]
    )


LATE_ARRIVAL_MATRIX_SQL = f"""
SELECT *, sum(n_rows) OVER (PARTITION BY client_dt ORDER BY days_late)
    / sum(n_rows) OVER (PARTITION BY client_dt) AS arrived_share
FROM (
    SELECT strftime(sent, '%Y-%m-%d') AS client_dt, (ingested::DATE - sent::DATE)::INT AS days_late,
        count(*) AS n_rows
    FROM {EVENTS_SQL} WHERE sent IS NOT NULL GROUP BY ALL
)
"""


def column_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payload column's daily null rate. A sudden shift indicates a producer change."""
    events = InputTables(spark, data_dir)["landed_events"]
    with_date = events.withColumn("dt", date_label("kafka_ingest_time"))
    return compute_null_drift(
        with_date.drop(*MESSAGE_ID_COLUMNS, "kafka_ingest_time"), "dt"
    )


COLUMN_NULL_DRIFT_SQL = f"""
WITH days AS (
    SELECT dt, count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE dt)) AS "\\0"
    FROM (
        SELECT * EXCLUDE (topic, partition_no, msg_offset, kafka_ingest_time, app),
            app.platform AS "app.platform", app.app_version AS "app.app_version",
            {day("kafka_ingest_time")} AS dt
        FROM landed_events
    ) GROUP BY dt
)
SELECT dt, column_name, n_null, n_rows, n_null / n_rows AS null_share,
    null_share - lag(null_share) OVER (PARTITION BY column_name ORDER BY dt) AS change
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (dt, n_rows)) INTO NAME column_name VALUE n_null)
"""


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device's clock skew based on the lag of its events."""
    return client_clocks.estimate_clock_skew(
        InputTables(spark, data_dir)["landed_events"]
    )


DEVICE_CLOCK_SKEW_SQL = f"""
SELECT device_id, count(*) AS n_rows, min(lag_s) AS min_lag_s,
    list(lag_s ORDER BY lag_s)[(count(*) + 1) // 2] AS median_lag_s,
    CASE WHEN n_rows < 5 THEN 'unknown' WHEN median_lag_s < -60 THEN 'ahead'
        WHEN min_lag_s > 60 THEN 'behind' ELSE 'ok' END AS clock_state
FROM {EVENTS_SQL} WHERE device_id IS NOT NULL AND sent IS NOT NULL GROUP BY device_id
"""


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client-to-broker lag percentiles per day and platform."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    return client_clocks.compute_lag_quantiles(
        InputTables(spark, data_dir)["landed_events"], quantiles
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate daily and weekly active devices."""
    sketches = rollups.build_daily_device_sketches(
        InputTables(spark, data_dir)["landed_events"]
    )
    return rollups.estimate_active_devices(
        create_table("device_sketches", sketches).read()
    )


def stitch_device_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device an identity: the connected component formed by shared accounts."""
    inputs = InputTables(spark, data_dir)
    event_links, snapshot_links = (
        inputs[name].select("device_id", "account_id")
        for name in ("landed_events", "device_snapshot")
    )
    with Workspace(spark, "contraction") as workspace:
        return create_table(
            "identities",
            graphs.resolve_device_identities(
                event_links.union(snapshot_links), workspace
            ),
        ).read()


DEVICE_IDENTITIES_SQL = """
WITH RECURSIVE links AS (
    SELECT device_id, account_id FROM landed_events WHERE device_id IS NOT NULL
    UNION SELECT device_id, account_id FROM device_snapshot
), reach (device_id, other) AS (
    SELECT device_id, device_id FROM links
    UNION
    SELECT b.device_id, other
    FROM reach JOIN links a USING (device_id) JOIN links b ON a.account_id = b.account_id
    WHERE other < b.device_id
), identities AS (
    SELECT device_id, min(other) AS identity_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT identity_id, count(DISTINCT device_id) AS n_devices,
        count(DISTINCT account_id) AS n_accounts
    FROM identities JOIN links USING (device_id) GROUP BY ALL
)
SELECT * FROM identities JOIN sizes USING (identity_id)
"""


def event_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each event's parent chain and flag chains broken by missing messages."""
    events = InputTables(spark, data_dir)["landed_events"]
    with Workspace(spark, "walks") as workspace:
        return create_table(
            "event_chains", graphs.find_chain_roots(events, workspace)
        ).read()


EVENT_CHAIN_ROOTS_SQL = """
WITH RECURSIVE parents AS (
    SELECT event_id, min(parent_event_id) AS parent FROM landed_events
    WHERE event_id IS NOT NULL GROUP BY ALL
), chains AS (
    SELECT event_id, if(parent IS NULL, 'complete', 'broken') AS chain_state,
        event_id AS root_event_id, 0::BIGINT AS depth
    FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT event_id FROM parents)
    UNION ALL
    SELECT p.event_id, chain_state, root_event_id, depth + 1
    FROM chains c JOIN parents p ON p.parent = c.event_id
)
SELECT event_id, coalesce(chain_state, 'circular') AS chain_state, root_event_id, depth
FROM parents LEFT JOIN chains USING (event_id)
"""


def predict_late_events(
    spark: SparkSession, data_dir: str, train_until: datetime = parse_utc("2024-02-25")
) -> DataFrame:
    """Train on events before ``train_until`` and predict late-arrival probability for the rest."""
    events = InputTables(spark, data_dir)["landed_events"].filter(
        "event_id IS NOT NULL"
    )
    labelled = events.withColumn("is_late", is_late())
    is_train = F.col("kafka_ingest_time") < train_until
    probability = (
        LatenessModel.fit(labelled.filter(is_train))
        .probability()
        .alias("late_probability")
    )
    return labelled.filter(~is_train).select(
        *MESSAGE_ID_COLUMNS, "event_id", "is_late", probability
    )
