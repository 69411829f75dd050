"""Small materialized aggregates, updated incrementally without rescanning the event table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import client_time, date_label, utc_date
from weirhouse.sinks.location import Location
from weirhouse.sinks.table import Table

_ROLLUP_COLUMNS = (
    "client_dt string, event_type string, n_rows bigint, total_duration_ms bigint, "
    "first_load int, last_load int"
)


@dataclass(frozen=True)
class DailyRollup:
    """Row counts and total durations per client date and event type.

    Each load writes a new version of the rollup to a partition whose path includes the load ID,
    so the updated rollup and the record of the applied load are committed atomically.
    """

    location: Location

    @property
    def _versions(self) -> Table:
        return Table(self.location, ("version", "load"))

    def read(self) -> DataFrame:
        """Return the latest version of the rollup."""
        return self._versions.read(_ROLLUP_COLUMNS, self._versions.partitions()[-1:])

    def apply(self, events: DataFrame, load_id: int) -> bool:
        """Merge a load into the rollup. Return False without writing if it was already applied."""
        applied_loads = [
            int(applied_id) for _, applied_id in self._versions.partitions()
        ]
        if load_id in applied_loads:
            return False
        increments = events.select(
            date_label(client_time()).alias("client_dt"),
            "event_type",
            F.lit(1).alias("n_rows"),
            F.col("duration_ms").alias("total_duration_ms"),
            F.lit(load_id).alias("first_load"),
            F.lit(load_id).alias("last_load"),
        )
        merged = (
            self.read()
            .unionByName(increments)
            .groupBy("client_dt", "event_type")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("total_duration_ms").alias("total_duration_ms"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )
        partition_cols = {
            "version": F.lit(f"{len(applied_loads):09d}"),
            "load": F.lit(load_id),
        }
        self._versions.replace_partitions(
            merged.withColumns(partition_cols), arranged=True
        )
        return True


def build_daily_device_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Compute a row count and HyperLogLog device sketch (8 KB by default) per ingest date."""
    sketches = events.groupBy(utc_date("kafka_ingest_time").alias("dt")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("device_id", lg_k).alias("devices"),
    )
    return sketches.withColumn("dt", F.col("dt").cast("string"))


def estimate_active_devices(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct devices per day and over the trailing ``window_days`` calendar days."""
    day = F.col("dt").cast("date")
    window_end = F.explode(F.sequence(day, F.date_add(day, window_days - 1))).alias(
        "last_day"
    )
    is_last_day = F.col("last_day") == day
    totals = (
        sketches.select("*", window_end)
        .groupBy("last_day")
        .agg(
            F.max(F.when(is_last_day, F.col("dt"))).alias("dt"),
            F.max(F.when(is_last_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("devices"))).alias(
                "devices_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(
                f"devices_{window_days}d"
            ),
        )
    )
    return totals.filter("dt IS NOT NULL").drop("last_day")
