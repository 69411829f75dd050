"""Deduplication operators. All use map-side aggregation to avoid skew from frequent duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import MESSAGE_ID_COLUMNS
from weirhouse.functions.types import quoted


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate messages, keeping the ID columns and ``columns``, or all columns by default.

    Rows with the same topic, partition and offset are identical, as are any derived values.
    Projecting small derived columns first keeps payloads out of the shuffle.
    """
    return (
        messages.select(*MESSAGE_ID_COLUMNS, *columns) if columns else messages
    ).distinct()


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first full row per key by ``order_by``, followed by the key's ``aggregates``."""
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last full row per key by ``order_by``, followed by the key's ``aggregates``."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def drop_replayed_rows(df: DataFrame, id_column: str = "event_id") -> DataFrame:
    """Deduplicate a topic table to one row per message, adding ``n_copies``.

    A replay may have failed to decode, so keep the row with the highest ``id_column``, breaking
    ties by earliest ingest time.
    """
    order_by = [F.col(id_column), -F.unix_micros("kafka_ingest_time")]
    return last_per_key(
        df, MESSAGE_ID_COLUMNS, order_by, F.count("*").alias("n_copies")
    )


def _select_row_per_key(select_fn, df, keys, order_by, aggregates) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    selected_row = select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    grouped = df.groupBy(*keys).agg(selected_row, *aggregates)
    row_cols = [name if name in keys else f"_row.{quoted(name)}" for name in df.columns]
    return grouped.select(*row_cols, *grouped.columns[len(keys) + 1 :])
