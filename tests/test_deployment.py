"""Tests for configuration, Kafka source options, the schema registry client and the CLI.

All hosts and credentials are fake, and no test opens a network connection.
"""

import io
import json
import re
import sys
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support.files import Inbox
from tests.support.model import assert_rows
from tests.support.odd_tables import (
    LEAP_DAY,
    OLD_EVENT,
    event_message,
    schema_versions,
    write_table,
)
from weirhouse import cli
from weirhouse.columns import ENVELOPE_COLUMNS
from weirhouse.credentials import resolve_secret
from weirhouse.deployment import build_job, load_config
from weirhouse.operators.commits import find_audit_mismatches
from weirhouse.runtime import create_local_dataframe
from weirhouse.sinks.table import DeltaTable
from weirhouse.sources import registry
from weirhouse.sources.kafka import CONNECTOR_COLUMNS, to_envelope

EXAMPLE = Path(__file__).parent.parent / "conf/example.toml"


@pytest.fixture
def example_job(spark, monkeypatch):
    monkeypatch.setenv("REGISTRY_PASSWORD", "made-up")
    return lambda environment: build_job(
        spark, load_config(EXAMPLE, environment), environment
    )


def test_environment_overrides_shared_config(example_job):
    staging = example_job("staging")
    production = example_job("production")
    assert (staging.settings.decode_mode, production.settings.decode_mode) == (
        "permissive",
        "quarantine",
    )
    table = production.lake.table("app-events")
    assert isinstance(table, DeltaTable)
    assert table.location.uri == "s3a://example-bucket/production/data/app-events"
    assert staging.checkpoint.uri == "s3a://example-bucket/staging/checkpoint/ingest"
    assert "made-up" not in repr(production)


@pytest.fixture
def stand_ins(monkeypatch, spark, tmp_path):
    """Fake Kafka with a file source and Delta with Parquet, and return the source's inbox."""
    inbox = Inbox(spark, tmp_path)
    original_save = DataFrameWriter.save
    commits = defaultdict(list)
    row_counts = defaultdict(int)

    def fake_kafka_load(reader, **options):
        assert options["format"] == "kafka"
        return inbox.stream().toDF(*CONNECTOR_COLUMNS)

    def force_parquet(original_format):
        def patched_format(builder, name):
            builder.is_delta = name == "delta"
            return original_format(builder, "parquet")

        return patched_format

    def save_with_delta_log(writer, path):
        original_save(writer, path)
        if writer.is_delta:
            Path(path, "_delta_log").mkdir(exist_ok=True)
            row_count = sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
            metrics, row_counts[path] = {
                "numOutputRows": str(row_count - row_counts[path])
            }, row_count
            commits[path].insert(
                0, (len(commits[path]), datetime.now(UTC), "WRITE", metrics)
            )

    def describe_history(statement):
        path, limit = re.fullmatch(
            r"DESCRIBE HISTORY delta.`(.*)`( LIMIT 1)?", statement
        ).groups()
        columns = "version bigint, timestamp timestamp, operation string"
        history = commits[path][: 1 if limit else None]
        return create_local_dataframe(
            spark, history, f"{columns}, operationMetrics map<string, string>"
        )

    monkeypatch.setattr(spark, "sql", describe_history)
    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    monkeypatch.setattr(DataFrameWriter, "save", save_with_delta_log)
    for builder in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(builder, "format", force_parquet(builder.format))
    return inbox


def test_example_deployment_runs_with_fake_kafka_and_delta(
    example_job, stand_ins, workspace, catalog
):
    production_job = example_job("production")
    lake = replace(production_job.lake, root=workspace.root)
    job = replace(production_job, lake=lake, registry=lambda topics: catalog)
    stand_ins.add([event_message(1), event_message(2, schema_id=OLD_EVENT)])
    job.catch_up()

    audit_df = lake.audit.read().select("data_tag", "num_records")
    assert_rows(audit_df, [("app-events", 2), ("payment-events", 0)])
    assert_rows(lake.table("app-events").read("event_id bigint"), [(1,), (2,)])
    assert lake.table("app-events").partitions(depth=1) == [("2024-02-29",)]
    assert lake.table("payment-events").exists()

    stand_ins.add([event_message(3)])
    job.catch_up()
    event_commits, payment_commits = (
        lake.table(topic).history(topic) for topic in job.assignment.topics
    )
    assert lake.audit.read().count() == 4
    assert_rows(
        find_audit_mismatches(event_commits.union(payment_commits), lake.audit.read()),
        [],
    )


def test_kafka_options_enable_tls_rate_limit_and_fail_on_data_loss(example_job):
    job = example_job("staging")
    options = job.source.options(job.assignment, job.settings)
    assert json.loads(options["assign"]) == {
        "stg-app-events": [0, 1],
        "stg-payment-events": [0, 1],
    }
    assert options["kafka.bootstrap.servers"] == "kafka.staging.example.com:9094"
    assert options["kafka.security.protocol"] == "SSL"
    assert options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "54000000"
    assert options["failOnDataLoss"] == "true"


def test_resolves_secrets_from_env_file_or_ssm(monkeypatch, tmp_path):
    def fake_client(service, region_name):
        def get_parameter(**request):
            assert request["WithDecryption"]
            return {
                "Parameter": {"Value": f"{service} {region_name} {request['Name']}"}
            }

        return SimpleNamespace(get_parameter=get_parameter)

    monkeypatch.setitem(sys.modules, "boto3", SimpleNamespace(client=fake_client))
    monkeypatch.setenv("MADE_UP", "from a variable")
    (tmp_path / "secret").write_text("from a file\n")

    assert resolve_secret("plain") == "plain"
    assert resolve_secret({"env": "MADE_UP"}) == "from a variable"
    assert resolve_secret({"file": str(tmp_path / "secret")}) == "from a file"
    assert resolve_secret({"ssm": "/user", "region": "north"}) == "ssm north /user"
    with pytest.raises(LookupError, match="NEVER_SET"):
        resolve_secret({"env": "NEVER_SET"})
    with pytest.raises(ValueError, match="vault"):
        resolve_secret({"vault": "/user"})


def test_renames_connector_columns_to_envelope_columns(spark):
    records_df = spark.range(1).selectExpr(
        *(f"'{c}' AS `{c}`" for c in reversed(CONNECTOR_COLUMNS))
    )
    assert to_envelope(records_df).first().asDict() == dict(
        zip(ENVELOPE_COLUMNS, CONNECTOR_COLUMNS)
    )


def test_registry_client_discovers_new_versions_and_caches_schemas(monkeypatch):
    versions, requested_paths = [1], []

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Basic bWU6bWFkZS11cA=="
        path = request.full_url.removeprefix("https://registry.example.com/subjects/")
        requested_paths.append(path)
        if not path.startswith("orders-value/"):
            raise HTTPError(request.full_url, 404, "not found", None, None)
        segment = path.rpartition("/")[2]
        body = (
            versions
            if segment == "versions"
            else {"id": 10 + int(segment), "schema": '"int"'}
        )
        return io.StringIO(json.dumps(body))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    client = registry.HttpRegistry("https://registry.example.com/", "me", "made-up")
    assert client(["orders"]).latest("orders").schema_id == 11
    versions.append(3)
    assert client(["orders"]).latest("orders").schema_id == 13
    assert requested_paths.count("orders-value/versions/1") == 1
    with pytest.raises(LookupError, match="missing"):
        client(["missing"])


def test_registry_client_retries_transient_errors_but_not_auth_errors(monkeypatch):
    def make_http_error(status):
        return HTTPError("https://registry.example.com", status, "made up", None, None)

    def fake_urlopen(request, timeout):
        if failures:
            raise failures.pop()
        return io.StringIO("[]")

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    client = registry.HttpRegistry("https://registry.example.com", retry_seconds=(0, 0))
    failures = [TimeoutError(), make_http_error(503)]
    assert client(["orders"]).latest("orders") is None
    for failures in ([make_http_error(401)], [make_http_error(503)] * 3):
        with pytest.raises(HTTPError):
            client(["orders"])


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_ingest_and_maintenance_commands(command, tmp_path):
    archive = tmp_path / "archive"
    config = tmp_path / "local.toml"
    archive.mkdir()
    write_table(tmp_path / "schemas.parquet", "schema_versions", schema_versions())
    config.write_text(f"""
        lake.root = "{tmp_path}/lake"
        archive.path = "{archive}"
        registry.table = "{tmp_path}/schemas.parquet"
        ingest.starting_position = "earliest"
        environments.local.topics.app-events = [0]
        """)
    env_args = "--config", config, "--environment", "local"
    for name, message in (
        ("a", event_message(1)),
        ("b", event_message(2, schema_id=OLD_EVENT)),
    ):
        write_table(archive / f"{name}.parquet", "kafka_messages", [message, message])
        command("ingest", *env_args, "--catch-up")

    assert "|app-events|4|2|2|4|" in command("status", *env_args).replace(" ", "")
    assert "every archived message" in command(
        "verify", *env_args, "--archive", archive
    )
    assert "0 partitions compacted" in command(
        "compact", *env_args, "--day", "2024-03-01"
    )
    assert command("compact", *env_args) == "app-events: 1 partitions compacted\n"
    assert (
        command("repair", *env_args, "--archive", archive)
        == "app-events: 1 partitions repaired\n"
    )
    assert (
        command("backfill", *env_args, "--archive", archive) == "app-events: 2 rows\n"
    )
    assert command("redrive", *env_args) == "app-events: 0 rows\n"

    command("follow", "unique-events", *env_args, "--catch-up")
    assert (
        pq.read_table(tmp_path / "lake/local/streams/unique-events/events").num_rows
        == 2
    )

    next_day_message = event_message(3, LEAP_DAY + timedelta(days=1))
    write_table(archive / "c.parquet", "kafka_messages", [next_day_message])
    with pytest.raises(SystemExit, match="app-events/0: 1 missing, 0 surplus"):
        command("verify", *env_args, "--archive", archive)
    command("ingest", *env_args, "--catch-up")

    assert (
        command("expire", *env_args, "--keep-days", 2) == "app-events: 0 days expired\n"
    )
    files_before = set((tmp_path / "lake").rglob("*.parquet"))
    with pytest.raises(
        SystemExit, match="remove these folders.*\n.*app-events/dt=2024-02-29$"
    ):
        command("expire", *env_args, "--keep-days", 1)
    with pytest.raises(SystemExit, match="app-events/dt=2024-03-01/hour=00/minute=00$"):
        command("rollback", *env_args, "--batch", 2)
    assert set((tmp_path / "lake").rglob("*.parquet")) == files_before


def test_cli_rejects_missing_or_unknown_environment(command, capsys):
    cases = ([], "--environment"), (["--environment", "qa"], "no environment 'qa'")
    for extra_args, expected_error in cases:
        with pytest.raises(SystemExit):
            command("ingest", "--config", EXAMPLE, *extra_args)
        assert expected_error in capsys.readouterr().err
