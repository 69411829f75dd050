"""SQL fragments shared by this package's DuckDB queries. Timestamps are timezone-naive UTC."""


def utc_time(column: str) -> str:
    """Return SQL converting a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def day(column: str) -> str:
    """Return SQL formatting a timestamp as a UTC date string."""
    return f"strftime({utc_time(column)}, '%Y-%m-%d')"


def metric(key: str) -> str:
    """Return SQL parsing a commit's operation metric as a BIGINT, or NULL if it is invalid."""
    raw_value = f"operation_metrics['{key}']"
    return f"CASE WHEN regexp_full_match({raw_value}, '[0-9]{{1,18}}') THEN {raw_value}::BIGINT END"


MESSAGE_ROWS_SQL = f"""(
    SELECT * REPLACE ({utc_time("msg_timestamp")} AS msg_timestamp) FROM kafka_messages
)"""

DISTINCT_MESSAGES_SQL = f"(SELECT DISTINCT * FROM {MESSAGE_ROWS_SQL})"

PRODUCTION_PARTITIONS_SQL = """(
    SELECT topic, unnest(partition_list) AS partition_no
    FROM topic_assignments WHERE env_name = 'production'
)"""

EVENTS_SQL = rf"""(
    SELECT *, floor((epoch_us(ingested) - epoch_us(sent)) / 1e6)::BIGINT AS lag_s
    FROM (
        SELECT *, {utc_time("kafka_ingest_time")} AS ingested,
            CASE WHEN regexp_full_match(
                    extract_client_timestamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND NOT starts_with(extract_client_timestamp, '0000')
            THEN try_strptime(extract_client_timestamp, '%Y-%m-%dT%H:%M:%S') END AS sent
        FROM landed_events
    )
)"""
