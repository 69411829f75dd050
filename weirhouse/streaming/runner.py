"""Helpers for running micro-batch streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirhouse.sinks.location import Location
from weirhouse.sinks.table import TABLE_FORMATS, Table


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch number.

    Without ``trigger_seconds``, the query processes all available data and then stops.
    """
    if trigger_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{trigger_seconds} seconds"}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint.uri)


@dataclass(frozen=True)
class MicroBatchJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``home``."""

    home: Location
    table_format: str = field(default="parquet", kw_only=True)

    @property
    def checkpoint(self) -> Location:
        """The job's checkpoint location."""
        return self.home / "checkpoint"

    def own_table(
        self, name: str, *partition_by: str, spread_by: tuple[str, ...] = ()
    ) -> Table:
        """Return the table ``name`` under the job's ``home`` directory."""
        return TABLE_FORMATS[self.table_format](
            self.home / name, partition_by, spread_by
        )

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start processing ``stream`` from the job's checkpoint; see ``start_foreach_batch``."""
        return start_foreach_batch(
            stream, self.process, self.checkpoint, trigger_seconds
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch. The same batch is replayed after a failure."""
