"""Table maintenance jobs. Each writes its table to a new folder and reports on the result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.columns import (
    MESSAGE_ID_SCHEMA,
    MESSAGE_ID_COLUMNS,
    DECODED,
    TIME_PARTITION_COLUMNS,
)
from weirhouse.functions.times import date_label, in_period
from weirhouse.operators import maintenance, profiles
from weirhouse.operators.client_clocks import plausible_client_date, with_event_date
from weirhouse.operators.decode import decode_records
from weirhouse.operators.dedupe import deduplicate_messages, drop_replayed_rows
from weirhouse.operators.landing import Loader
from weirhouse.operators.quality import build_event_rules, publish_valid_rows
from weirhouse.operators.rollups import DailyRollup
from weirhouse.operators.transform import transform_topic
from weirhouse.plans.inputs import (
    PRODUCTION,
    InputTables,
    create_table,
    resolve_output_folder,
    parse_utc,
)
from weirhouse.plans.sql_terms import EVENTS_SQL
from weirhouse.runtime import cached, in_parallel
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Workspace
from weirhouse.sinks.table import Table
from weirhouse.streaming.events import append_new_events, find_duplicate_events
from weirhouse.topics import EVENT_TOPIC, PAYMENT_TOPIC

LOAD_CUTOFFS = (parse_utc("2024-02-27"), parse_utc("2024-02-28"))


def append_with_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the landed events with schema evolution; new columns are null in existing rows."""
    inputs = InputTables(spark, data_dir)
    table = _create_daily_events_table(inputs)
    new_df = transform_topic(
        inputs["kafka_messages"], inputs.registry([EVENT_TOPIC]), EVENT_TOPIC
    )
    table.append(new_df)
    merged_df = table.read(
        f"{MESSAGE_ID_SCHEMA}, event_id bigint, event_type string, app struct<platform: string>, "
        "network string, props map<string, string>, kafka_ingest_time timestamp"
    )
    n_props = F.array_size(F.map_keys("props")).alias("n_props")
    payload_columns = ("event_id", "event_type", "app.platform", "network", n_props)
    return merged_df.select(*MESSAGE_ID_COLUMNS, *payload_columns, "kafka_ingest_time")


def dedupe_landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed events, dropping duplicates caused by replayed batches."""
    deduplicated_df = drop_replayed_rows(InputTables(spark, data_dir)["landed_events"])
    return create_table("deduplicated_events", deduplicated_df).read(
        f"{MESSAGE_ID_SCHEMA}, event_id bigint, kafka_ingest_time timestamp, n_copies bigint"
    )


DEDUPLICATED_EVENTS_SQL = f"""
SELECT topic, partition_no, msg_offset, event_id, ingested AS kafka_ingest_time,
    count(*) OVER copies AS n_copies
FROM {EVENTS_SQL} WINDOW copies AS (PARTITION BY topic, partition_no, msg_offset)
QUALIFY row_number() OVER (copies ORDER BY event_id DESC NULLS LAST, ingested) = 1
"""


def validate_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed events that pass the data quality rules and return the quarantined rows."""
    events_df = InputTables(spark, data_dir)["landed_events"]
    output_dir = resolve_output_folder(spark, "validated_events")
    published = Table(output_dir / "published")
    quarantine = Table(output_dir / "quarantine")
    publish_valid_rows(events_df, build_event_rules(), published, quarantine)
    return quarantine.read(
        f"{MESSAGE_ID_SCHEMA}, event_id bigint, broken_rules array<string>"
    )


QUARANTINED_EVENTS_SQL = f"""
SELECT topic, partition_no, msg_offset, event_id,
    CASE WHEN event_id IS NULL THEN ['no_payload'] ELSE [rule FOR rule IN [
        CASE WHEN sent IS NULL THEN 'bad_client_time' END,
        CASE WHEN sent > ingested + INTERVAL 300 SECONDS THEN 'future_client_time' END,
        CASE WHEN regexp_full_match(event_type, '[a-z]+') IS NOT TRUE THEN 'bad_event_type' END,
        CASE WHEN duration_ms < 0 THEN 'negative_duration' END
    ] IF rule IS NOT NULL] END AS broken_rules
FROM {EVENTS_SQL} WHERE len(broken_rules) > 0
"""


def repair_null_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load production data with the latest schemas, then repair null payloads with writer schemas.

    Return the post-repair state of every row that initially failed to decode.
    """
    inputs = InputTables(spark, data_dir)
    archive_df = inputs.production_messages()
    assignment = inputs.assignment()
    registry = inputs.registry(assignment.topics)
    lake = Lake(resolve_output_folder(spark, "lake"), PRODUCTION)

    def load_and_repair(topic: str) -> None:
        if Loader(lake, registry).rebuild(archive_df, topic):
            maintenance.repair_payloads(lake.table(topic), archive_df, registry, topic)

    with cached(archive_df):
        # Materialize the cache first so that concurrent topics do not each scan the archive.
        archive_df.count()
        in_parallel(spark, load_and_repair, assignment.topics)
    landed_df = lake.read(
        assignment.topics,
        f"{MESSAGE_ID_SCHEMA}, {maintenance.REPAIRED} boolean, {DECODED} boolean, "
        "device_id bigint, client_timestamp timestamp",
    )
    return landed_df.filter(F.col(maintenance.REPAIRED) | ~F.col(DECODED)).select(
        *MESSAGE_ID_COLUMNS,
        F.col(DECODED).alias("repaired"),
        "device_id",
        "client_timestamp",
    )


def upsert_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device snapshot, then apply upserts and deletes from the profile topic."""
    inputs = InputTables(spark, data_dir)
    table = profiles.ProfileTable(resolve_output_folder(spark, "device_profiles"))
    table.load(inputs["device_snapshot"])
    table.merge(_load_profile_changes(inputs))
    return table.read()


def device_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each device's account, country and tier."""
    changes_df = _load_profile_changes(InputTables(spark, data_dir))
    with Workspace(spark, "profile_runs") as workspace:
        history_df = profiles.build_scd2_history(
            changes_df, ("account_id", "country", "tier"), workspace
        )
        return create_table("profile_history", history_df).read()


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events enriched with their device's country and tier as of the event time.

    Unlike a join to the current profiles, this point-in-time join makes backfills reproducible.
    """
    inputs = InputTables(spark, data_dir)
    registry = inputs.registry([EVENT_TOPIC])
    id_schema = "event_id bigint, device_id bigint"
    events_df = decode_records(
        inputs["kafka_messages"], registry, EVENT_TOPIC, id_schema
    )
    with Workspace(spark, "profile_timeline") as workspace:
        enriched_df = profiles.with_profile_as_of_event(
            workspace.materialize(events_df),
            inputs["device_snapshot"],
            _load_profile_changes(inputs),
            workspace,
        ).selectExpr(
            *("partition_no", "msg_offset", "event_id", "device_id"),
            *("profile IS NOT NULL AS known_device", "profile.country", "profile.tier"),
        )
        return create_table("events_as_of", enriched_df).read()


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived events into a table of landed events, inserting only new event IDs."""
    inputs = InputTables(spark, data_dir)
    table = Table(
        resolve_output_folder(spark, "events"), ("dt",), spread_by=MESSAGE_ID_COLUMNS
    )
    append_new_events(
        table, inputs["landed_events"].withColumn("inserted", F.lit(False))
    )

    messages_df = inputs["kafka_messages"]
    registry = inputs.registry([EVENT_TOPIC])
    with cached(decode_records(messages_df, registry, EVENT_TOPIC)) as source_df:
        duplicates_df = find_duplicate_events(
            table, source_df, Workspace(spark, "offers")
        )
        append_new_events(
            table,
            source_df.withColumn("inserted", F.lit(True)),
            duplicates_df.filter("stored"),
        )
    merged_df = table.read(
        "event_id bigint, partition_no int, msg_offset bigint, kafka_ingest_time timestamp, "
        "inserted boolean"
    )
    n_skipped = F.coalesce(F.col("count") - F.col("inserted").cast("long"), F.lit(0))
    with_counts_df = merged_df.join(duplicates_df, "event_id", "left")
    return with_counts_df.select(*merged_df.columns, n_skipped.alias("n_skipped"))


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Incrementally merge the landed events into a rollup table aggregated by client date."""
    events_df = InputTables(spark, data_dir)["landed_events"]
    rollup = DailyRollup(resolve_output_folder(spark, "daily_rollup"))
    for load_no in range(len(cuts) + 1):
        rollup.apply(
            events_df.filter(in_period("kafka_ingest_time", cuts, load_no)), load_no
        )
    return rollup.read()


DAILY_ROLLUP_SQL = f"""
SELECT strftime(sent, '%Y-%m-%d') AS client_dt, event_type, count(*) AS n_rows,
    sum(duration_ms)::BIGINT AS total_duration_ms,
    min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, (ingested >= '2024-02-27')::INT + (ingested >= '2024-02-28')::INT AS load_no
    FROM {EVENTS_SQL})
GROUP BY ALL
"""


def relayout_by_client_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed events partitioned by event date and return per-partition statistics."""
    events_df = with_event_date(InputTables(spark, data_dir)["landed_events"])
    stored_df = create_table(
        "events_by_client_date", events_df, ("event_dt",), MESSAGE_ID_COLUMNS
    ).read()
    return (
        stored_df.groupBy("event_dt", date_label("kafka_ingest_time").alias("dt"))
        .agg(
            F.count("*").alias("rows"),
            F.count(plausible_client_date()).alias("trusted"),
        )
        .groupBy("event_dt")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.expr("sum(rows - trusted)").alias("n_fallback"),
            F.expr("sum(if(dt = event_dt, 0, rows))").alias("n_moved"),
            F.count("*").alias("n_ingest_days"),
        )
    )


CLIENT_DATE_LAYOUT_SQL = f"""
WITH checked AS (
    SELECT *, coalesce(sent::DATE - ingested::DATE BETWEEN -7 AND 1, false) AS trusted FROM {EVENTS_SQL}
)
SELECT strftime(if(trusted, sent, ingested), '%Y-%m-%d') AS event_dt, count(*) AS n_rows,
    count(*) FILTER (NOT trusted) AS n_fallback,
    count(*) FILTER (trusted AND sent::DATE != ingested::DATE) AS n_moved,
    count(DISTINCT ingested::DATE) AS n_ingest_days
FROM checked GROUP BY ALL
"""


def expire_old_partitions(
    spark: SparkSession, data_dir: str, keep_days: int = 7
) -> DataFrame:
    """Enforce a retention period on the landed events; return daily row counts before and after."""
    table = _create_daily_events_table(InputTables(spark, data_dir))

    def count_rows_by_day(alias: str) -> DataFrame:
        return table.read("dt string").groupBy("dt").agg(F.count("*").alias(alias))

    before_df = Workspace(spark, "before_expiry").materialize(
        count_rows_by_day("rows_before")
    )
    is_expired = (
        F.col("dt").isin(maintenance.expire_days(table, keep_days)).alias("expired")
    )
    counts_df = before_df.join(count_rows_by_day("rows_after"), "dt", "left").fillna(0)
    return counts_df.select("dt", is_expired, "rows_before", "rows_after")


EXPIRED_DAYS_SQL = f"""
SELECT ingest_date::VARCHAR AS dt, ingest_date <= max(ingest_date) OVER () - 7 AS expired,
    rows_before, if(expired, 0, rows_before) AS rows_after
FROM (SELECT ingested::DATE AS ingest_date, count(*) AS rows_before FROM {EVENTS_SQL} GROUP BY ALL)
"""


def erase_deleted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the landed events of devices with a tombstone and return daily deletion counts."""
    inputs = InputTables(spark, data_dir)
    table = _create_daily_events_table(inputs)
    workspace = Workspace(spark, "erasure")

    def count_rows_and_devices(suffix: str) -> DataFrame:
        return (
            table.read("dt string, device_id bigint")
            .groupBy("dt")
            .agg(F.count("*"), F.count_distinct("device_id"))
            .toDF("dt", f"rows_{suffix}", f"devices_{suffix}")
        )

    before_df, deleted_devices_df = in_parallel(
        spark,
        workspace.materialize,
        [
            count_rows_and_devices("before"),
            profiles.find_deleted_devices(inputs["kafka_messages"]),
        ],
    )
    maintenance.delete_by_keys(table, deleted_devices_df, "device_id")
    return (
        before_df.join(count_rows_and_devices("after"), "dt", "left")
        .fillna(0)
        .selectExpr(
            "dt",
            "rows_before",
            "rows_before - rows_after AS rows_erased",
            "rows_after",
            "devices_before - devices_after AS devices_erased",
        )
    )


ERASED_DEVICES_SQL = f"""
WITH doomed AS (
    SELECT DISTINCT try_cast(msg_key::VARCHAR AS BIGINT) AS erased FROM kafka_messages
    WHERE topic = 'device-profiles' AND msg_value IS NULL
        AND regexp_full_match(msg_key::VARCHAR, '[0-9]{{1,18}}')
)
SELECT strftime(ingested, '%Y-%m-%d') AS dt, count(*) AS rows_before,
    count(erased) AS rows_erased, count(*) - count(erased) AS rows_after,
    count(DISTINCT erased) AS devices_erased
FROM {EVENTS_SQL} LEFT JOIN doomed ON device_id = erased GROUP BY ALL
"""


def read_ingest_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = parse_utc("2024-02-29 19:45"),
    end: datetime = parse_utc("2024-03-01 02:10"),
) -> DataFrame:
    """Load the payment topic, then read an ingest time range using partition pruning."""
    inputs = InputTables(spark, data_dir)
    registry = inputs.registry([PAYMENT_TOPIC])
    payments_df = transform_topic(inputs["kafka_messages"], registry, PAYMENT_TOPIC)
    return maintenance.read_time_range(
        create_table(PAYMENT_TOPIC, payments_df, TIME_PARTITION_COLUMNS),
        start,
        end,
        "partition_no int, msg_offset bigint, payment_id bigint, amount decimal(12,2), "
        "status string, kafka_ingest_time timestamp, dt string, hour string, minute string",
    )


def _create_daily_events_table(inputs: InputTables) -> Table:
    events_df = inputs["landed_events"].withColumn(
        "dt", date_label("kafka_ingest_time")
    )
    return create_table("events", events_df, ("dt",), spread_by=MESSAGE_ID_COLUMNS)


def _load_profile_changes(inputs: InputTables) -> DataFrame:
    registry = inputs.registry([profiles.PROFILE_TOPIC])
    return profiles.extract_profile_changes(inputs["kafka_messages"], registry)
