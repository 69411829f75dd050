"""Weirhouse ingests Avro-encoded Kafka topics into time-partitioned tables and maintains them."""

from weirhouse.operators.transform import transform_topic
from weirhouse.session import build_session
from weirhouse.settings import IngestSettings
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Location
from weirhouse.sinks.table import Table
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.kafka import KafkaSource
from weirhouse.sources.registry import HttpRegistry, SchemaCatalog
from weirhouse.streaming.ingest import IngestJob

__version__ = "0.1.0"

__all__ = [
    "ArchiveSource",
    "Assignment",
    "HttpRegistry",
    "IngestJob",
    "IngestSettings",
    "KafkaSource",
    "Lake",
    "Location",
    "SchemaCatalog",
    "Table",
    "build_session",
    "transform_topic",
]
