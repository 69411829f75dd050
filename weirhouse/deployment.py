"""The ingest job of an environment, built from a TOML file such as ``conf/example.toml``."""

import tomllib
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from weirhouse.credentials import Secret, resolve_secret
from weirhouse.settings import IngestSettings
from weirhouse.sinks.lake import Lake
from weirhouse.sinks.location import Location
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment, UnknownEnvironment
from weirhouse.sources.kafka import KafkaSource
from weirhouse.sources.registry import HttpRegistry, Registry, SchemaCatalog
from weirhouse.sources.tables import SCHEMAS
from weirhouse.streaming.events import EventDeduplicator
from weirhouse.streaming.ingest import IngestJob, MessageSource
from weirhouse.streaming.monitors import DecodeMonitor, TrafficMonitor
from weirhouse.streaming.payments import CheckoutPaymentMatcher, PaymentStateTracker
from weirhouse.streaming.runner import MicroBatchJob

# Optional streaming jobs that consume an environment's topics, each with its own checkpoint.
DOWNSTREAM_JOBS: dict[str, Callable[[Location, IngestJob], MicroBatchJob]] = {
    "traffic": lambda job_dir, _: TrafficMonitor(job_dir),
    "decode-alerts": lambda job_dir, job: DecodeMonitor(job_dir, job.registry),
    "unique-events": lambda job_dir, job: EventDeduplicator(job_dir, job.registry),
    "payment-states": lambda job_dir, job: PaymentStateTracker(job_dir, job.registry),
    "checkout-matches": lambda job_dir, job: CheckoutPaymentMatcher(
        job_dir, job.registry
    ),
}


def load_config(path: str | Path, environment: str) -> dict[str, dict]:
    """Load the top-level config sections and apply overrides from ``[environments.<name>]``."""
    base_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    environments = base_config.pop("environments", {})
    if environment not in environments:
        available = ", ".join(environments) or "none"
        raise UnknownEnvironment(
            f"{path} has no environment {environment!r}; it has {available}"
        )
    overrides = environments[environment]
    return {
        name: {**base_config.get(name, {}), **overrides.get(name, {})}
        for name in {*base_config, *overrides}
    }


def build_job(
    spark: SparkSession,
    config: Mapping[str, dict],
    environment: str,
    remover: Callable[[str], None] | None = None,
) -> IngestJob:
    """Build the ingest job and resolve its secrets without reading or writing any data."""
    for section in ("lake", "registry", "topics"):
        if not config.get(section):
            raise ValueError(f"environment {environment!r} needs a [{section}] section")
    lake_config = dict(config["lake"])
    return IngestJob(
        source=_source(config),
        registry=_build_registry(spark, config["registry"]),
        assignment=Assignment.of(config["topics"]),
        lake=Lake(
            Location(spark, lake_config.pop("root"), remover),
            environment,
            **lake_config,
        ),
        settings=IngestSettings(**config.get("ingest", {})),
    )


def build_downstream_job(job: IngestJob, name: str) -> MicroBatchJob:
    """Build a job from ``DOWNSTREAM_JOBS`` using the ingest job's registry and table format."""
    job_dir = job.lake.home / "streams" / name
    return replace(
        DOWNSTREAM_JOBS[name](job_dir, job), table_format=job.lake.table_format
    )


def _source(config: Mapping[str, dict]) -> MessageSource:
    if "archive" in config:
        return ArchiveSource(**config["archive"])
    if "kafka" in config:
        extra_options = _resolve_secrets(config["kafka"].get("extra_options", {}))
        return KafkaSource(**{**config["kafka"], "extra_options": extra_options})
    raise ValueError("the environment needs a [kafka] or an [archive] section")


def _build_registry(spark: SparkSession, section: Mapping[str, Secret]) -> Registry:
    if "table" not in section:
        return HttpRegistry(**_resolve_secrets(section))

    def load_catalog(topics: Collection[str]) -> SchemaCatalog:
        versions = spark.read.schema(SCHEMAS["schema_versions"]).parquet(
            section["table"]
        )
        return SchemaCatalog.from_table(versions, topics)

    return load_catalog


def _resolve_secrets(section: Mapping[str, Secret]) -> dict[str, str]:
    return {name: resolve_secret(value) for name, value in section.items()}
