"""Replay stored rows as a stream, in their original batches or arrival order."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.columns import TOPIC_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from weirhouse.functions.times import period_number
from weirhouse.operators.ordered import BlockSpec, offset_block, sum_aggregate
from weirhouse.runtime import collect_bounded, create_local_dataframe
from weirhouse.sinks.location import Location, Workspace
from weirhouse.sources.archive import ArchiveSource, stream_files


class Feed:
    """Delivers staged rows to an inbox directory one ``period`` at a time, starting from 0.

    ``max_rows`` is the caller's declared upper bound on rows per period.
    """

    def __init__(
        self, df: DataFrame, periods: int, folder: Location, max_rows: int | None = None
    ):
        self.periods = periods
        self._columns = df.drop("period").schema
        self._max_rows = max_rows
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        self._delivered = 0
        df.write.partitionBy("period").parquet(self._waiting.uri)
        self._inbox.make_folder()
        staged_names = set(self._waiting.names())
        self._filled = [n for n in range(periods) if f"period={n}" in staged_names]

    @property
    def source(self) -> ArchiveSource:
        """The inbox as a message source. Each batch reads all newly delivered files."""
        return ArchiveSource(
            self._inbox.uri, takes_all=True, rows_waiting=self._max_rows
        )

    def stream(self) -> DataFrame:
        """Read the inbox as a stream."""
        return stream_files(self._inbox.spark, self._inbox.uri, self._columns)

    def deliver(self, query: StreamingQuery | None = None) -> None:
        """Move the next period to the inbox and wait for ``query``, if given, to process it."""
        period = self._delivered
        self._delivered += 1
        if period in self._filled:
            (self._waiting / f"period={period}").move_to(self._inbox / str(period))
        if query is not None:
            # The first call can return early if a trigger listed files just before the move.
            query.processAllAvailable()
            query.processAllAvailable()

    def play(self, query: StreamingQuery, periods: int | None = None) -> None:
        """Deliver the next ``periods`` periods, or all remaining ones, then stop ``query``."""
        try:
            for _ in range(periods or self.periods - self._delivered):
                self.deliver(query)
        finally:
            query.stop()

    def batch_of(self, period: int) -> int | None:
        """Return a period's batch number, or None for an empty period, which triggers no batch."""
        return self._filled.index(period) if period in self._filled else None

    def period_of(self, batch_no: str) -> Column:
        """Map a batch number column to the period that each batch contained."""
        return F.get(
            F.lit(self._filled).cast("array<int>"), F.col(batch_no).cast("int")
        )


class Replay(Feed):
    """A feed whose periods are time intervals split at the timestamps in ``cuts``."""

    def __init__(
        self,
        df: DataFrame,
        time_column: str,
        cuts: Sequence[datetime],
        folder: Location,
    ):
        bucketed_df = df.withColumn("period", period_number(time_column, cuts))
        super().__init__(bucketed_df, len(cuts) + 1, folder)
        self._cuts = cuts

    @property
    def clock(self) -> datetime | None:
        """The end time of the last delivered period, or None for the final, open-ended period."""
        return (
            self._cuts[self._delivered - 1]
            if self._delivered <= len(self._cuts)
            else None
        )


class Backlog:
    """Archived messages served like a broker backlog: deduplicated and in offset order.

    Batch boundaries are computed from message IDs alone, so payloads are shuffled only once.
    """

    def __init__(self, messages: DataFrame, workspace: Workspace):
        self._messages = messages
        self._workspace = workspace
        self._coordinates = workspace.materialize(
            messages.select(*MESSAGE_ID_COLUMNS).distinct()
        )
        counts_df = self._coordinates.groupBy(*TOPIC_PARTITION_COLUMNS).count()
        self._firsts, self.size = [], 0
        for topic, partition_no, count in sorted(
            collect_bounded(counts_df, "broker partitions")
        ):
            self._firsts.append((topic, partition_no, self.size))
            self.size += count

    def in_portions(self, max_rows: int) -> DataFrame:
        """Split the distinct messages into batches of up to ``max_rows``, indexed by ``period``."""
        block_spec = BlockSpec(TOPIC_PARTITION_COLUMNS, offset_block(), ["msg_offset"])
        ranked_df = block_spec.scan(
            self._coordinates, earlier={"rank": sum_aggregate(F.lit(1))}
        ).fillna(0, "rank")
        schema = "topic string, partition_no int, first bigint"
        start_indexes = F.broadcast(
            create_local_dataframe(ranked_df.sparkSession, self._firsts, schema)
        )
        period = F.expr(f"(first + rank) div {max_rows:d}").alias("period")
        offset_ranges = (
            ranked_df.join(start_indexes, list(TOPIC_PARTITION_COLUMNS))
            .groupBy(*TOPIC_PARTITION_COLUMNS, offset_block().alias("block"), period)
            .agg(
                F.min("msg_offset").alias("lowest"),
                F.max("msg_offset").alias("highest"),
            )
        )
        return (
            self._messages.withColumn("block", offset_block())
            .join(
                self._workspace.materialize(offset_ranges),
                [*TOPIC_PARTITION_COLUMNS, "block"],
            )
            .filter("msg_offset BETWEEN lowest AND highest")
            .distinct()
            .select(*self._messages.columns, "period")
        )

    def feed(self, max_rows: int) -> Feed:
        """Return the batches as a feed.

        Deliver each batch while no stream is running, to avoid partial reads.
        """
        periods = math.ceil(self.size / max_rows)
        return Feed(
            self.in_portions(max_rows), periods, self._workspace.root / "feed", max_rows
        )
