"""Streaming Parquet sources for archived messages and append-only tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.columns import ENVELOPE_SCHEMA
from weirhouse.settings import IngestSettings
from weirhouse.sources.assignment import Assignment
from weirhouse.sources.tables import SCHEMAS, table_path

# Each batch is cached during processing, so batch size scales with cluster size.
BATCH_BYTES_PER_CORE = 256 * 1024**2


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{parent}{slash}{{{escaped_name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table as a stream with a bounded batch size."""
    path = table_path(data_dir, name)
    return stream_files(
        spark, path, SCHEMAS[name], maxBytesPerTrigger=_batch_bytes(spark)
    )


@dataclass(frozen=True)
class ArchiveSource:
    """A source of archived messages, used in place of a broker in replays and tests.

    Files are read in full, so batches have a byte limit proportional to cluster size. Enforcing a
    message limit requires a declared upper bound: ``rows_per_file`` or, if each batch reads all
    available files (``takes_all``), ``rows_waiting``, the most rows pending at any time. Without
    that bound, a job that sets its own message limit is rejected.
    """

    path: str
    rows_per_file: int | None = None
    takes_all: bool = False
    rows_waiting: int | None = None

    def options(self, spark: SparkSession, settings: IngestSettings) -> dict[str, int]:
        """Return the file source options that limit batch size."""
        max_rows = self.rows_waiting if self.takes_all else self.rows_per_file
        if max_rows is None and settings.has_own_cap:
            raise ValueError(
                "an archive can keep a cap on messages only if rows_per_file is given"
            )
        if max_rows is not None and max_rows > settings.batch_cap:
            raise ValueError(
                "the archive may deliver more messages than a batch at once"
            )
        if self.takes_all:
            return {}
        if max_rows is None:
            return {"maxBytesPerTrigger": _batch_bytes(spark)}
        return {"maxFilesPerTrigger": settings.batch_cap // max_rows}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the archive."""
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, assignment: Assignment, settings: IngestSettings
    ) -> DataFrame:
        """Read the assigned partitions as a stream of message envelopes."""
        messages = stream_files(
            spark, self.path, ENVELOPE_SCHEMA, **self.options(spark, settings)
        )
        return messages.filter(assignment.covers())


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
