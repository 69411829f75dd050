"""Query plan and task size checks that jobs must pass to scale to large, skewed tables."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.model import assert_rows, group_by, collect_rows
from weirhouse.operators.decode import decode_records
from weirhouse.operators.file_layout import (
    TopicVolume,
    repartition_for_write,
    measure_topic_volumes,
)
from weirhouse.operators.graphs import find_chain_roots, connected_components
from weirhouse.operators.joins import as_of_join, skew_join
from weirhouse.operators.ordered import (
    BlockSpec,
    assign_balanced_blocks,
    highest,
    lowest,
    sum_aggregate,
)
from weirhouse.operators.transform import transform_topic
from weirhouse.plans import decoding, events, message_log, operations
from weirhouse.plans.inputs import InputTables
from weirhouse.runtime import create_local_dataframe
from weirhouse.settings import DEFAULT_SETTINGS, IngestSettings
from weirhouse.sinks.table import Table


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_nodes(df, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", explain_plan(df), re.MULTILINE))


def count_materialized_steps(workspace):
    return len(list(Path(workspace.root.uri).iterdir()))


@pytest.fixture
def inputs(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.001"))


def test_topic_ingestion_decodes_once_and_shuffles_once(inputs):
    df = transform_topic(inputs["kafka_messages"], inputs.registry(), "app-events")
    assert (
        count_plan_nodes(df, "ArrowEvalPython"),
        count_plan_nodes(df, "Exchange"),
    ) == (1, 0)
    assert "EqualTo(topic,app-events)" in explain_plan(df)
    assert "msg_key" not in re.search("ReadSchema: .*", explain_plan(df))[0]
    assert (
        count_plan_nodes(
            repartition_for_write(
                df, TopicVolume(10**9, 2, {7: 10**9}), DEFAULT_SETTINGS
            ),
            "Exchange",
        )
        == 1
    )


def test_payload_filters_do_not_repeat_decoding(inputs):
    records = decode_records(inputs["kafka_messages"], inputs.registry(), "app-events")
    assert (
        count_plan_nodes(records.filter("event_type = 'tap'"), "ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "job", [decoding.topic_quality_metrics, decoding.preview_table_partitions]
)
def test_metrics_for_all_topics_use_single_scan(spark, inputs, job):
    metrics = job(spark, inputs.data_dir)
    assert (
        count_plan_nodes(metrics, "Scan parquet"),
        count_plan_nodes(metrics, "ArrowEvalPython"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "job",
    [
        message_log.offset_gaps,
        message_log.timestamp_disorder,
        message_log.peak_intake_rate,
        message_log.partition_skew,
        message_log.keys_across_partitions,
        message_log.rewind_offsets,
        events.device_clock_skew,
        operations.audit_volume_anomalies,
    ],
)
def test_ordered_reports_avoid_single_partition_and_payload_reads(spark, inputs, job):
    plan = explain_plan(job(spark, inputs.data_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|msg_value", plan)


def test_block_windows_match_standard_windows(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), n, rng.randrange(-9, 9))
        for n in rng.sample(range(2000), 200)
    ]
    df = create_local_dataframe(spark, rows, "key string, at int, value int")
    blocks = BlockSpec(["key"], F.floor(F.col("at") / 40), ["at"])
    window = Window.partitionBy("key").orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)

    scanned = blocks.scan(
        df,
        {"sum": sum_aggregate("value"), "max": highest("value")},
        {"min": lowest("value")},
    )
    expected = df.withColumns(
        {
            "sum": F.sum("value").over(preceding),
            "max": F.max("value").over(preceding),
            "min": F.min("value").over(following),
            "recent": F.collect_list("value").over(window.rowsBetween(-4, -1)),
        }
    )
    assert_rows(blocks.preceding(scanned, "value", 4, "recent"), collect_rows(expected))


def test_hot_key_with_identical_timestamps_is_split_into_balanced_blocks(
    spark, workspace, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed = spark.range(8000).selectExpr(
        "7 AS key", "timestamp_seconds(0) AS time", "id"
    )
    with_block_no, blocks = assign_balanced_blocks(
        skewed, ["key"], ["time", "id"], workspace
    )
    assert (
        max(size for _, size in collect_rows(with_block_no.groupBy("block_no").count()))
        < 2000
    )
    ranked = blocks.scan(with_block_no, earlier={"rank": sum_aggregate(F.lit(1))})
    assert_rows(ranked.select("id", "rank"), [(n, n or None) for n in range(8000)])


@pytest.mark.usefixtures("without_broadcast")
def test_as_of_join_forward_fills_versions_across_blocks(
    spark, workspace, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    lookups = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.randrange(300)) for _ in range(500)
    ]
    versions = [(1, 10, "first"), (1, 200, None), (1, 201, "third"), (2, 150, "only")]

    def get_value_as_of(key, timestamp):
        return [
            None,
            *(
                value
                for k, valid_from, value in versions
                if k == key and valid_from <= timestamp
            ),
        ][-1]

    df = create_local_dataframe(spark, lookups, "key int, at int")
    history = create_local_dataframe(spark, versions, "key int, at int, value string")
    joined = as_of_join(df, history, "key", "at", workspace)
    assert_rows(joined, [(*row, get_value_as_of(*row)) for row in lookups])


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    left = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )
    right = spark.range(40).selectExpr("int(id div 2) AS key", "id AS label")
    assert_rows(
        skew_join(left, right, ["key"], how, ["id"]),
        collect_rows(left.join(right, "key", how)),
    )


@pytest.mark.usefixtures("without_broadcast")
def test_skew_join_distributes_hot_key_across_all_tasks(spark, session_setting):
    session_setting("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(80_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = skew_join(skewed, spark.range(80_000).toDF("key"), ["key"], "left", ["id"])
    max_partition_size = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < 1.5 * 80_000 / 8


def test_hot_partition_with_duplicates_is_written_by_many_tasks(spark):
    messages = spark.range(90_000, numPartitions=40).selectExpr(
        "'t' AS topic",
        "0 AS partition_no",
        "if(id % 3 = 0, 0, id) AS msg_offset",
        "timestamp_seconds(0) AS msg_timestamp",
        "X'00' AS msg_value",
    )
    settings = IngestSettings(max_files=16, target_file_bytes=1000)
    volume = measure_topic_volumes(messages, settings)["t"]
    repartitioned = repartition_for_write(messages, volume, settings, "msg_timestamp")
    sizes = [
        size
        for _, size in collect_rows(
            repartitioned.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(sizes) == 16 and max(sizes) < 2 * 90_000 / 16


def test_write_to_single_date_partition_uses_multiple_tasks(
    spark, workspace, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(workspace.root, ("dt",), spread_by=("id",))
    table.append(spark.range(8000).withColumn("dt", F.lit("2024-02-29")))
    assert table.read().columns == ["id", "dt"]
    assert (
        table.read_with_files().groupBy("_file").count().agg(F.max("count")).first()[0]
        < 4000
    )


def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, workspace
):
    path_edges = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(5001, 8000).selectExpr("5000L", "id")
    labelled = collect_rows(
        connected_components(path_edges.union(star_edges), workspace)
    )
    components = group_by(labelled, lambda row: row[1]).values()
    members = [sorted(vertex for vertex, _ in rows) for rows in components]
    assert sorted(members) == [list(range(2001)), list(range(5000, 8000))]
    assert count_materialized_steps(workspace) <= 3 * 16


def test_find_chain_roots_converges_quickly_on_deep_chains_and_cycles(spark, workspace):
    parent_expr = (
        "CASE id WHEN 0 THEN -1 WHEN 1000 THEN 1500 ELSE id - 1 END AS parent_event_id"
    )
    roots = find_chain_roots(
        spark.range(3000).selectExpr("id AS event_id", parent_expr), workspace
    )
    expected_broken = [(n, "broken", 0, n) for n in range(1000)]
    assert_rows(
        roots,
        expected_broken + [(n, "circular", None, None) for n in range(1000, 3000)],
    )
    assert count_materialized_steps(workspace) <= 13
