"""Data quality checks for messages and event table rows."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.columns import CLIENT_TIME_FIELD
from weirhouse.functions.avro import decode_avro_by
from weirhouse.functions.times import (
    HOUR,
    client_time,
    lag_seconds,
    micros_between,
    slot_start,
)
from weirhouse.functions.types import as_struct, quoted
from weirhouse.operators.decode import apply_decoder
from weirhouse.operators.dedupe import deduplicate_messages
from weirhouse.runtime import run_jobs_in_parallel
from weirhouse.sinks.table import Table
from weirhouse.sources.registry import SchemaCatalog


def compute_hourly_quality(messages: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Compute decode outcome counts and lag statistics per topic and hour.

    Messages are decoded with the latest schema and deduplicated.
    """
    decoder = partial(decode_avro_by, fields=as_struct(f"{CLIENT_TIME_FIELD} string"))
    raw_client_time = F.col("payload")[CLIENT_TIME_FIELD]
    with_lag = apply_decoder(
        messages, catalog, "latest", "payload", decoder
    ).withColumn("lag", lag_seconds("msg_timestamp", client_time(raw_client_time)))
    outcomes = {
        "n_null_value": F.col("msg_value").isNull(),
        "n_undecodable": F.col("payload").isNull(),
        "n_missing_time": raw_client_time.isNull(),
        "n_bad_time": F.col("lag").isNull(),
        "n_usable": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(cond, code) for code, cond in enumerate(outcomes.values()))
    )
    hour = slot_start("msg_timestamp", HOUR).alias("hour_start")
    counts = [
        F.count_if(F.col("outcome") == code).alias(name)
        for code, name in enumerate(outcomes)
    ]
    return (
        deduplicate_messages(with_lag, hour, first_match.alias("outcome"), "lag")
        .groupBy("topic", "hour_start")
        .agg(
            F.count("*").alias("n_messages"),
            *counts,
            F.min("lag").alias("min_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.avg("lag").alias("mean_lag_s"),
        )
    )


def compute_null_drift(df: DataFrame, period_col: str) -> DataFrame:
    """Compute each column's null rate per period and its change from the previous period.

    Nested struct fields are treated as columns. All null counts are computed in a single scan.
    """
    paths = list(_leaf_columns(df.drop(period_col).schema))
    null_counts = [F.count_if(F.isnull(".".join(map(quoted, path)))) for path in paths]
    names = F.lit([".".join(path) for path in paths])
    counts = df.groupBy(period_col).agg(
        F.count("*").alias("n_rows"),
        F.map_from_arrays(names, F.array(*null_counts)).alias("nulls"),
    )
    null_rate = F.col("n_null") / F.col("n_rows")
    previous_rate = F.lag(null_rate).over(
        Window.partitionBy("column_name").orderBy(period_col)
    )
    by_column = counts.select(
        period_col, F.explode("nulls").alias("column_name", "n_null"), "n_rows"
    )
    return by_column.withColumns(
        {"null_share": null_rate, "change": null_rate - previous_rate}
    )


def build_event_rules(max_seconds_ahead: int = 300) -> dict[str, Column]:
    """Return violation conditions by rule name. Rows with no payload fail only ``no_payload``."""
    sent_at = client_time()
    payload_rules = {
        "bad_client_time": sent_at.isNull(),
        "future_client_time": micros_between("kafka_ingest_time", sent_at)
        > max_seconds_ahead * 10**6,
        "bad_event_type": ~F.coalesce("event_type", F.lit("")).rlike(r"\A[a-z]+\z"),
        "negative_duration": F.col("duration_ms") < 0,
    }
    no_payload = F.col("event_id").isNull()
    return {
        "no_payload": no_payload,
        **{name: ~no_payload & cond for name, cond in payload_rules.items()},
    }


def publish_valid_rows(
    df: DataFrame, rules: Mapping[str, Column], target: Table, quarantine: Table
) -> list[int]:
    """Append valid rows to ``target`` and quarantine invalid rows with their ``broken_rules``.

    A rule is violated when its condition is true. Returns the published and quarantined row counts.
    """
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    is_invalid = reduce(or_, rules.values(), F.lit(False)).eqNullSafe(True)
    return run_jobs_in_parallel(
        df.sparkSession,
        lambda: target.append(df.filter(~is_invalid)),
        lambda: quarantine.append(
            df.filter(is_invalid).withColumn("broken_rules", violations)
        ),
    )


def _leaf_columns(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_columns(field.dataType))
        else:
            yield (field.name,)
