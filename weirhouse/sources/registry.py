"""Avro schemas by topic, loaded from a table or a schema registry service."""

import base64
import json
import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.avro_schema import AvroType, InvalidSchemaError, parse_record
from weirhouse.runtime import collect_bounded
from weirhouse.settings import SchemaChoice

VALUE_SUFFIX = "-value"
MAX_SCHEMAS = 20_000

_log = logging.getLogger(__name__)


class UnusableSchema(ValueError):
    """Raised when a required schema is not an Avro record that can be stored in a table."""


@dataclass(frozen=True)
class SchemaVersion:
    """One registered version of a topic's value schema."""

    topic: str
    version: int
    schema_id: int
    text: str

    @cached_property
    def record(self) -> AvroType | None:
        """The parsed schema, or None if it is not an Avro record usable for decoding."""
        try:
            return parse_record(self.text)
        except InvalidSchemaError as error:
            _log.warning(
                "version %s of topic %s is unusable: %s",
                self.version,
                self.topic,
                error,
            )
            return None


class SchemaCatalog:
    """A point-in-time snapshot of the value schemas registered for a set of topics."""

    def __init__(self, versions: Iterable[SchemaVersion]):
        self._by_topic: dict[str, list[SchemaVersion]] = {}
        for schema in sorted(versions, key=lambda entry: (entry.topic, entry.version)):
            self._by_topic.setdefault(schema.topic, []).append(schema)

    @classmethod
    def from_table(
        cls, schema_versions: DataFrame, topics: Collection[str] | None = None
    ) -> "SchemaCatalog":
        """Load the schemas for ``topics``, or for all topics, from a registry snapshot table."""
        df = filter_value_schemas(schema_versions)
        if topics is not None:
            df = df.filter(
                F.col("subject").isin([topic + VALUE_SUFFIX for topic in topics])
            )
        df = df.select("topic", "schema_version", "schema_id", "schema_json")
        return cls(
            SchemaVersion(*row) for row in collect_bounded(df, "schemas", MAX_SCHEMAS)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._by_topic)

    def latest(self, topic: str) -> SchemaVersion | None:
        """Return the topic's latest schema version, or None if it has none."""
        return self._by_topic.get(topic, [None])[-1]

    def candidates(
        self, topic: str, schema_choice: SchemaChoice
    ) -> list[SchemaVersion]:
        """Return the candidate schema versions for decoding the topic, oldest first.

        This is either just the latest version or, for writer schemas, the highest version per ID.
        """
        versions = self._by_topic.get(topic, [])
        if schema_choice == "latest":
            return versions[-1:]
        latest_by_id = {schema.schema_id: schema for schema in versions}
        return [
            schema for schema in versions if latest_by_id[schema.schema_id] is schema
        ]


Registry = Callable[[Collection[str]], SchemaCatalog]


def list_topics(messages: DataFrame) -> list[str]:
    """List the distinct topics in ``messages``, so that only their schemas need to be loaded."""
    return [
        row.topic
        for row in collect_bounded(messages.select("topic").distinct(), "topics")
    ]


def filter_value_schemas(schema_versions: DataFrame) -> DataFrame:
    """Filter to subjects named ``<topic>-value`` and add a ``topic`` column."""
    topic = F.left("subject", F.length("subject") - len(VALUE_SUFFIX))
    return schema_versions.filter(F.col("subject").endswith(VALUE_SUFFIX)).withColumn(
        "topic", topic
    )


@dataclass
class HttpRegistry:
    """A ``Registry`` backed by the Schema Registry REST API. Fetched versions are cached.

    Transient failures are retried after each delay in ``retry_seconds``, so that a registry
    restart does not fail the stream.
    """

    url: str
    user: str | None = None
    password: str = field(default="", repr=False)
    timeout_seconds: float = 30
    retry_seconds: Sequence[float] = (1, 5, 30)
    _known: dict[tuple[str, int], SchemaVersion] = field(
        default_factory=dict, repr=False
    )

    def __call__(self, topics: Collection[str]) -> SchemaCatalog:
        return SchemaCatalog(
            self._version(topic, version)
            for topic in topics
            for version in self._numbers(topic)
        )

    def _numbers(self, topic: str) -> list[int]:
        try:
            return self._get(topic, "versions")
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                raise LookupError(
                    f"the registry has no schema for topic {topic}"
                ) from error
            raise

    def _version(self, topic: str, version: int) -> SchemaVersion:
        if (topic, version) not in self._known:
            body = self._get(topic, f"versions/{version}")
            self._known[topic, version] = SchemaVersion(
                topic, version, body["id"], body["schema"]
            )
        return self._known[topic, version]

    def _get(self, topic: str, resource: str) -> Any:
        for delay in self.retry_seconds:
            try:
                return self._request(topic, resource)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    raise
                _log.warning(
                    "the registry failed, trying again in %s s: %s", delay, error
                )
                time.sleep(delay)
        return self._request(topic, resource)

    def _request(self, topic: str, resource: str) -> Any:
        subject = quote(topic + VALUE_SUFFIX, safe="")
        request = Request(f"{self.url.rstrip('/')}/subjects/{subject}/{resource}")
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)
