"""Data quality checks for client timestamps in event tables: format, lateness and clock skew."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.columns import CLIENT_TIME_FIELD
from weirhouse.functions import times
from weirhouse.operators.ordered import BlockSpec, lowest, sum_aggregate


def with_lag(events: DataFrame) -> DataFrame:
    """Add the ingest ``lag`` in seconds, keeping only rows with a valid client timestamp."""
    lag = times.lag_seconds("kafka_ingest_time", times.client_time())
    return events.withColumn("lag", lag).filter("lag IS NOT NULL")


def recover_client_timestamps(events: DataFrame) -> DataFrame:
    """Return rows whose client timestamp fails strict parsing, reparsed with lenient formats."""
    raw_time = F.trim(CLIENT_TIME_FIELD)
    parsed_by_format = {
        "epoch_ms": times.parse_epoch_millis(raw_time),
        "datetime": times.parse_lenient_time(raw_time),
    }
    format_labels = [
        F.when(parsed.isNotNull(), fmt) for fmt, parsed in parsed_by_format.items()
    ]
    rejected = events.filter(
        F.col(CLIENT_TIME_FIELD).isNotNull() & times.client_time().isNull()
    )
    return rejected.withColumns(
        {
            "time_form": F.coalesce(*format_labels, F.lit("unusable")),
            "recovered_timestamp": F.coalesce(*parsed_by_format.values()),
        }
    )


def plausible_client_date(days_before: int = 7, days_after: int = 1) -> Column:
    """Return the client date if it is within the given range of the ingest date, otherwise null."""
    client_date = times.utc_date(times.client_time())
    days_ahead = F.datediff(client_date, times.utc_date("kafka_ingest_time"))
    return F.when(days_ahead.between(-days_before, days_after), client_date)


def with_event_date(
    events: DataFrame, days_before: int = 7, days_after: int = 1
) -> DataFrame:
    """Add ``event_dt``: the client date if plausible, otherwise the ingest date."""
    client_date = plausible_client_date(days_before, days_after)
    event_date = F.coalesce(client_date, times.utc_date("kafka_ingest_time"))
    return events.withColumn("event_dt", event_date.cast("string"))


def build_arrival_matrix(events: DataFrame) -> DataFrame:
    """Count rows by client date and days late, with each date's cumulative arrival share."""
    counts = (
        events.groupBy(
            times.utc_date(times.client_time()).alias("happened"),
            times.utc_date("kafka_ingest_time").alias("ingested"),
        )
        .count()
        .filter("happened IS NOT NULL")
        .selectExpr(
            "string(happened) AS client_dt",
            "datediff(ingested, happened) AS days_late",
            "count AS n_rows",
        )
    )
    date_window = Window.partitionBy("client_dt")
    cumulative_rows = F.sum("n_rows").over(date_window.orderBy("days_late"))
    return counts.withColumn(
        "arrived_share", cumulative_rows / F.sum("n_rows").over(date_window)
    )


def estimate_clock_skew(
    events: DataFrame, min_rows: int = 5, tolerance_seconds: int = 60
) -> DataFrame:
    """Classify each device's clock skew from its minimum and exact lower median lag.

    The median is computed from cumulative counts over a lag histogram, so a high-volume device's
    rows are never collected or sorted in a single task.
    """
    lag_counts = (
        with_lag(events.filter("device_id IS NOT NULL"))
        .groupBy("device_id", "lag")
        .count()
    )
    cumulative_counts = BlockSpec(["device_id"], F.shiftright("lag", 14), ["lag"]).scan(
        lag_counts,
        earlier={"below": sum_aggregate("count"), "lowest_lag": lowest("lag")},
        later={"above": sum_aggregate("count")},
    )
    medians = (
        cumulative_counts.fillna(0, ["below", "above"])
        .filter("below < count + above AND above <= count + below")
        .selectExpr(
            "device_id",
            "below + count + above AS n_rows",
            "least(lag, lowest_lag) AS min_lag_s",
            "lag AS median_lag_s",
        )
    )
    clock_state = (
        F.when(F.col("n_rows") < min_rows, "unknown")
        .when(F.col("median_lag_s") < -tolerance_seconds, "ahead")
        .when(F.col("min_lag_s") > tolerance_seconds, "behind")
        .otherwise("ok")
    )
    return medians.withColumn("clock_state", clock_state)


def compute_lag_quantiles(
    events: DataFrame, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Estimate lag quantiles per ingest date and platform, with rank error up to 1/``accuracy``."""
    ingest_date = times.date_label("kafka_ingest_time").alias("dt")
    estimates = F.percentile_approx("lag", list(quantiles.values()), accuracy)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    grouped = with_lag(events).groupBy(
        ingest_date, F.col("app.platform").alias("platform")
    )
    return grouped.agg(F.count("*").alias("n_rows"), *quantile_cols)
