"""Reports on the schema registry."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.columns import RESERVED_FIELDS
from weirhouse.plans.inputs import InputTables
from weirhouse.plans.sql_terms import DISTINCT_MESSAGES_SQL
from weirhouse.sources.registry import list_topics

_FIELDS_SQL = """
CASE WHEN json_valid(schema_json) THEN
    CASE WHEN json_extract(schema_json, '$.type')::VARCHAR = '"record"'
        AND json_type(schema_json, '$.fields') = 'ARRAY'
    THEN json_extract(schema_json, '$.fields[*]') END
END"""


LATEST_SCHEMAS_SQL = """
SELECT left(subject, -6) AS topic, schema_version, schema_id, schema_json,
    count(*) OVER (PARTITION BY subject) AS n_versions
FROM schema_versions WHERE ends_with(subject, '-value')
QUALIFY schema_version = max(schema_version) OVER (PARTITION BY subject)
"""


SCHEMA_PREFLIGHT_SQL = f"""
SELECT topic || '-value' AS subject, schema_version, fields IS NOT NULL AS is_record,
    coalesce(len([f FOR f IN fields IF (f ->> 'name') = 'extract_client_timestamp'
        AND (f -> 'type')::VARCHAR IN ('"string"', '["null","string"]', '["string","null"]')]), 0)
        > 0 AS has_client_time,
    coalesce([f ->> 'name' FOR f IN fields IF lower(f ->> 'name') IN {RESERVED_FIELDS}], [])
        AS clashing_fields,
    has_client_time AND len(clashing_fields) = 0 AS ingestible
FROM (SELECT *, {_FIELDS_SQL} AS fields FROM ({LATEST_SCHEMAS_SQL}))
"""


SCHEMA_ID_USAGE_SQL = f"""
WITH counts AS (
    SELECT topic, date_trunc('hour', msg_timestamp) AS hour_start,
        CASE WHEN octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
            THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id,
        count(*) AS n_messages
    FROM {DISTINCT_MESSAGES_SQL} GROUP BY ALL
), versions AS (
    SELECT c.*, max(s.schema_version) FILTER (s.schema_id = c.schema_id) AS schema_version,
        max(s.schema_version) AS newest
    FROM counts c LEFT JOIN schema_versions s ON s.subject = c.topic || '-value' GROUP BY ALL
)
SELECT topic, hour_start, schema_id, schema_version,
    CASE WHEN schema_id IS NULL THEN 'no_header' WHEN schema_version IS NULL THEN 'unknown'
        WHEN schema_version = newest THEN 'latest' ELSE 'outdated' END AS status,
    n_messages, n_messages / sum(n_messages) OVER (PARTITION BY topic, hour_start) AS hour_share
FROM versions
"""
