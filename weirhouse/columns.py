"""Column names and types common to all messages and topic tables."""

ENVELOPE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
    "msg_timestamp timestamp, timestamp_type int"
)
ENVELOPE_COLUMNS = tuple(column.split()[0] for column in ENVELOPE_SCHEMA.split(", "))

TOPIC_PARTITION_COLUMNS = ("topic", "partition_no")
MESSAGE_ID_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "msg_offset")
MESSAGE_ID_SCHEMA = "topic string, partition_no int, msg_offset bigint"
TIME_PARTITION_COLUMNS = ("dt", "hour", "minute")

# Sort keys that define send order within a topic, for raw messages and for ingested rows.
MESSAGE_ORDER = ("msg_timestamp", "partition_no", "msg_offset")
LANDED_ORDER = ("kafka_ingest_time", "partition_no", "msg_offset")

CLIENT_TIME_FIELD = "extract_client_timestamp"
CLIENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
HEADER_BYTES = 5

# Lineage columns that record how each row was ingested into a topic table.
SCHEMA_VERSION = "_schema_version"
DECODED = "_decoded"
BATCH_NO = "_batch_no"

# Reserved names that payload fields cannot use (case-insensitive).
RESERVED_FIELDS = (
    "topic",
    "partition",
    "partition_no",
    "offset",
    "msg_offset",
    "kafka_ingest_time",
    "dt",
    "hour",
    "minute",
    "client_timestamp",
    "client_dt",
)
