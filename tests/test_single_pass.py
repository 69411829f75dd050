"""Tests that multi-topic jobs scan the archive once and that joins do not repeat decoding."""

import pytest
from pyspark.sql import functions as F

from tests.support.model import assert_rows
from tests.support.odd_tables import event_message, write_edge_case_tables
from weirhouse.functions import avro
from weirhouse.operators.landing import Loader
from weirhouse.plans import decoding, ingestion, recovery, streams, upkeep
from weirhouse.plans.inputs import InputTables, resolve_output_folder
from weirhouse.sinks.lake import Lake
from weirhouse.sources.tables import read_table

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("without_broadcast")]


def backfill(spark, data_dir):
    inputs = InputTables(spark, data_dir)
    lake = Lake(resolve_output_folder(spark, "lake"), "production")
    Loader(lake, inputs.registry()).backfill(
        inputs["kafka_messages"], inputs.assignment()
    )
    return lake.audit.read()


def count_reads(spark, monkeypatch, column):
    """Return an accumulator that counts the values of ``column`` read from the archive."""
    values_read = spark.sparkContext.accumulator(0)

    def count_values(values):
        values_read.add(len(values))
        return values

    def read_and_count(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        if name != "kafka_messages":
            return df
        return df.withColumn(
            column, F.arrow_udf(count_values, df.schema[column].dataType)(column)
        )

    monkeypatch.setattr("weirhouse.plans.inputs.read_table", read_and_count)
    return values_read


@pytest.fixture
def values_read(spark, monkeypatch):
    return count_reads(spark, monkeypatch, "msg_value")


@pytest.mark.parametrize(
    "job",
    [
        backfill,
        decoding.latest_schema_misreads,
        ingestion.decode_failfast_load,
        recovery.ingest_from_saved_offsets,
        upkeep.repair_null_payloads,
    ],
)
def test_values_are_read_from_the_archive_once(run, tables, values_read, job):
    run(job).collect()
    assert bool(tables.messages) <= values_read.value <= len(tables.messages)


def test_archive_is_cached_before_topics_are_repaired(
    run, tables, values_read, monkeypatch
):
    monkeypatch.setattr(upkeep, "in_parallel", lambda *_: [])
    run(upkeep.repair_null_payloads)
    assert values_read.value == len(tables.consumed())


def test_offset_validation_and_all_consumers_share_single_scan(
    spark, run, tables, monkeypatch
):
    offsets_read = count_reads(spark, monkeypatch, "msg_offset")
    run(recovery.ingest_from_saved_offsets).collect()
    assert bool(tables.messages) <= offsets_read.value <= len(tables.messages)


@pytest.mark.parametrize("job", [streams.stream_enrich_events, upkeep.merge_new_events])
def test_each_message_is_decoded_once(spark, run, tables, monkeypatch, job):
    decoded_count = spark.sparkContext.accumulator(0)
    read_batch = avro.read_batch

    def read_and_count(keys, *args):
        decoded_count.add(len(keys))
        return read_batch(keys, *args)

    monkeypatch.setattr(avro, "read_batch", read_and_count)
    run(job).collect()
    assert decoded_count.value == len(tables.of_topic("app-events"))


def test_merge_stores_counts_only_for_duplicate_events(spark, tmp_path):
    messages = [*map(event_message, range(50)), event_message(50, event_id=7)]
    write_edge_case_tables(tmp_path, kafka_messages=messages, landed_events=[])
    merged = upkeep.merge_new_events(spark, str(tmp_path))
    assert_rows(
        merged.select("event_id", "n_skipped"), [(n, int(n == 7)) for n in range(50)]
    )
    duplicate_count_files = [file for file in merged.inputFiles() if "/dt=" not in file]
    assert_rows(spark.read.parquet(*duplicate_count_files).select("event_id"), [(7,)])
