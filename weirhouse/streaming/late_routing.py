"""Watermarking that routes late events to a separate table, where Spark's would drop them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.columns import BATCH_NO
from weirhouse.functions.times import HALF_HOUR, client_time
from weirhouse.runtime import cached, run_jobs_in_parallel
from weirhouse.sinks.location import Location
from weirhouse.sinks.table import Table
from weirhouse.streaming.runner import MicroBatchJob


@dataclass(frozen=True)
class LateEventRouter(MicroBatchJob):
    """Splits an event stream into on-time and late rows.

    A row is late if its client time is more than ``allowed_delay_seconds`` behind the high-water
    mark, the maximum client time of previous batches. Client times later than their ingest time
    indicate clock skew and don't advance the high-water mark, which is saved with the checkpoint
    after every batch.
    """

    allowed_delay_seconds: int = HALF_HOUR

    @property
    def timely(self) -> Table:
        """The rows that arrived on time or have no client time."""
        return self.own_table("timely", BATCH_NO)

    @property
    def late(self) -> Table:
        """The late rows, with their ``client_timestamp`` and the ``cutoff`` that they missed."""
        return self.own_table("late", BATCH_NO)

    def process(self, df: DataFrame, batch_no: int) -> None:
        saved_state = self._mark_file(batch_no - 1).read_text() if batch_no else ""
        high_water_mark = F.lit(int(saved_state) if saved_state else None).cast("long")
        event_time = F.col("client_timestamp")
        is_late = (event_time < F.col("cutoff")).eqNullSafe(True)

        with cached(df.withColumn("client_timestamp", client_time())) as events:
            with_cutoff_df = events.withColumns(
                {
                    "cutoff": F.timestamp_seconds(
                        high_water_mark - self.allowed_delay_seconds
                    ),
                    BATCH_NO: F.lit(batch_no).cast("long"),
                }
            )
            on_time_df = with_cutoff_df.filter(~is_late).select(
                *df.drop(BATCH_NO).columns, BATCH_NO
            )
            valid_event_seconds = F.when(
                event_time <= F.col("kafka_ingest_time"), F.unix_seconds(event_time)
            )
            new_high_water_mark, *_ = run_jobs_in_parallel(
                df.sparkSession,
                lambda: events.agg(
                    F.greatest(F.max(valid_event_seconds), high_water_mark)
                ).first()[0],
                lambda: self.timely.replace_partitions(on_time_df, arranged=True),
                lambda: self.late.replace_partitions(
                    with_cutoff_df.filter(is_late), arranged=True
                ),
            )
        self._mark_file(batch_no).update_text(
            "" if new_high_water_mark is None else str(new_high_water_mark)
        )

    def _mark_file(self, batch_no: int) -> Location:
        """Return the file that stores a batch's high-water mark.

        Batches alternate between two files, so a replay can still read the previous batch's value.
        """
        return self.checkpoint / f"marks/{batch_no % 2}"
