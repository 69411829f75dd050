"""Input tables and output location helpers shared by the jobs in this package."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sinks.location import Location, Workspace
from weirhouse.sinks.table import Table
from weirhouse.sources.archive import ArchiveSource, stream_table
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.registry import SchemaCatalog
from weirhouse.sources.replay import Replay
from weirhouse.sources.tables import read_table, table_path

PRODUCTION = "production"
STAGING = "staging"


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or datetime string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# Default timestamps at which replays split the message archive into batches.
BATCH_CUTOFFS = (parse_utc("2024-02-29 08:00"), parse_utc("2024-02-29 16:00"))


@dataclass(frozen=True)
class InputTables:
    """Reader for the platform's input tables under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table in place as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    @property
    def archive(self) -> ArchiveSource:
        """The archived messages as a source for the ingest job."""
        return ArchiveSource(table_path(self.data_dir, "kafka_messages"))

    def registry(self, topics: Collection[str] | None = None) -> SchemaCatalog:
        """Load the schemas currently in the registry table."""
        return SchemaCatalog.from_table(self["schema_versions"], topics)

    def partner_registry(self, topics: Collection[str]) -> SchemaCatalog:
        """Load the schemas for the partner broker, which has its own schema IDs."""
        return SchemaCatalog.from_table(self["partner_schemas"], topics)

    def assignment(self, environment: str = PRODUCTION) -> Assignment:
        """Return the topic partitions assigned to an environment."""
        return Assignment.from_table(self["topic_assignments"], environment)

    def production_messages(self) -> DataFrame:
        """Return the archived messages from the partitions assigned to production."""
        return self["kafka_messages"].filter(self.assignment().covers())

    @contextmanager
    def replay(
        self,
        cutoffs: Sequence[datetime],
        df: DataFrame | None = None,
        time_column: str = "msg_timestamp",
    ) -> Iterator[Replay]:
        """Yield a replay of ``df`` (default: all messages), split into periods at ``cutoffs``.

        The data is staged in a temporary directory that is removed when the context exits.
        """
        with Workspace(self.spark, "replay") as workspace:
            yield Replay(
                self["kafka_messages"] if df is None else df,
                time_column,
                cutoffs,
                workspace.root,
            )


def resolve_output_folder(
    spark: SparkSession, purpose: str, root: str | None = None
) -> Location:
    """Return ``root`` if given, otherwise a new location under the cluster's shared directory."""
    return Workspace(spark, purpose).root if root is None else Location(spark, root)


def create_table(
    name: str,
    df: DataFrame,
    partition_by: tuple[str, ...] = (),
    spread_by: tuple[str, ...] = (),
) -> Table:
    """Write ``df`` as a table in a new directory."""
    table = Table(resolve_output_folder(df.sparkSession, name), partition_by, spread_by)
    table.append(df)
    return table
