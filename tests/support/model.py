"""In-memory reference model of a directory of tables, for computing expected results by brute force."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import plain_avro


def plain(value):
    """Normalize a value: make UTC datetimes naive and convert records and lists to tuples."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def collect_rows(df):
    """Collect a DataFrame's rows as normalized tuples."""
    return [plain(row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    """Assert that the rows equal ``expected`` as multisets, comparing floats with a tolerance."""

    def sort_and_extract_floats(rows):
        masked_rows = [
            tuple(0.0 if isinstance(v, float) else v for v in row) for row in rows
        ]
        floats = [[v for v in row if isinstance(v, float)] for row in rows]
        pairs = sorted(
            zip(masked_rows, floats), key=lambda pair: (repr(pair[0]), pair[1])
        )
        return [row for row, _ in pairs], [v for _, row in pairs for v in row]

    actual_rows, actual_floats = sort_and_extract_floats(collect_rows(df))
    expected_rows, expected_floats = sort_and_extract_floats(
        [plain(row) for row in expected]
    )
    assert actual_rows == expected_rows
    assert actual_floats == pytest.approx(expected_floats, rel=1e-7, nan_ok=True)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def fields(payload, names):
    """Return the values of the space-separated field ``names``. The payload may be None."""
    return tuple((payload or {}).get(name) for name in names.split())


def parse_client_time(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.split("[-T:]", text)))
    except ValueError:
        return None


def get_client_time(payload):
    return parse_client_time(*fields(payload, "extract_client_timestamp"))


def client_columns(payload):
    client_time = get_client_time(payload)
    return client_time, client_time and client_time.date().isoformat()


def lag(received_at, sent_at):
    return math.floor((received_at.replace(microsecond=0) - sent_at).total_seconds())


def labels(timestamp):
    return (
        timestamp.date().isoformat(),
        f"{timestamp.hour:02d}",
        f"{timestamp.minute // 30 * 30:02d}",
    )


def coordinates(row):
    return row.topic, row.partition_no, row.msg_offset


def send_order(message):
    return message.msg_timestamp, message.partition_no, message.msg_offset


def batch_no(message):
    return sum(message.msg_timestamp >= datetime(2024, 2, 29, hour) for hour in (8, 16))


def distinct(messages):
    return list({coordinates(message): message for message in messages}.values())


class ReferenceModel:
    def __init__(self, folder, messages="kafka_messages", registry="schema_versions"):
        self.folder = str(folder)
        self.messages = self.table(messages)
        self.assignments = self.table("topic_assignments")
        versions = sorted(self.table(registry), key=lambda row: row.schema_version)
        self._subjects = group_by(versions, lambda row: row.subject)
        for version in versions:
            version.record = self._record(version.schema_json)

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            SimpleNamespace(
                **{k: plain(v) if isinstance(v, datetime) else v for k, v in r.items()}
            )
            for r in rows
        ]

    def subjects(self):
        return list(self._subjects.values())

    def of_topic(self, topic):
        return [message for message in self.messages if message.topic == topic]

    def assigned(self, environment="production"):
        return {
            row.topic: set(row.partition_list) - {None}
            for row in self.assignments
            if row.env_name == environment
        }

    def consumed(self, environment="production"):
        partitions_by_topic = self.assigned(environment)
        return [
            m
            for m in self.messages
            if m.partition_no in partitions_by_topic.get(m.topic, ())
        ]

    def latest_schema(self, topic, before=datetime.max):
        versions = [
            v for v in self._subjects[f"{topic}-value"] if v.registered_at < before
        ]
        return versions[-1] if versions else None

    def writer_schema(self, message):
        versions = self._subjects[f"{message.topic}-value"]
        matches = [v for v in versions if v.schema_id == self.header_id(message)]
        return matches[-1] if matches else None

    def latest(self, message):
        """Decode the payload with the topic's latest schema, or return None on failure."""
        return self.decode(message, self.latest_schema(message.topic))

    def written(self, message):
        """Decode the payload with its writer schema, or return None on failure."""
        return self.decode(message, self.writer_schema(message))

    def records(self, messages):
        """Return (message, payload) pairs for messages that decode with their writer schema."""
        return [
            (m, payload) for m in messages if (payload := self.written(m)) is not None
        ]

    @staticmethod
    def header_id(message):
        value = message.msg_value or b""
        return int.from_bytes(value[1:5]) if len(value) >= 5 and value[0] == 0 else None

    @staticmethod
    def decode(message, version):
        if message.msg_value is None or version is None or version.record is None:
            return None
        return plain_avro.decode(version.record, message.msg_value[5:])

    @staticmethod
    def _record(schema_json):
        try:
            schema = json.loads(schema_json)
        except ValueError:
            return None
        is_record = isinstance(schema, dict) and schema.get("type") == "record"
        return schema if is_record and isinstance(schema.get("fields"), list) else None
