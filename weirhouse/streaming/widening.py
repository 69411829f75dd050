"""Backfill of partitions assigned to a job after it has already read part of an archive.

A broker source automatically reads a new partition from its earliest offset, but a file stream
never revisits processed files. A newly assigned partition is therefore backfilled from all files
that exist at that point, and the stream then excludes only that partition's rows in those files.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.sinks.location import Location
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import Assignment

SOURCE_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class AssignmentExpansion:
    """Partitions ``added`` at a single job startup. Their backfill uses a negative batch number."""

    batch_no: int
    added: Assignment
    home: Location

    def backlog(self, archive: ArchiveSource) -> DataFrame:
        """Return the messages already in the added partitions when they were assigned."""
        return self._match(
            with_source_file(archive.read(self.home.spark)), "left_semi"
        ).drop(SOURCE_FILE_COLUMN)

    def without_backlog(self, stream: DataFrame) -> DataFrame:
        """Exclude backlog messages from an archive stream prepared by ``with_source_file``."""
        return self._match(stream, "left_anti")

    def _match(self, messages: DataFrame, how: str) -> DataFrame:
        files = self.home.spark.read.schema("file string").parquet(
            (self.home / "files").uri
        )
        return messages.join(
            files,
            (F.col(SOURCE_FILE_COLUMN) == files["file"]) & self.added.covers(),
            how,
        )


def record_assignment(
    state_dir: Location, assignment: Assignment, archive: ArchiveSource
) -> list[AssignmentExpansion]:
    """Record partitions not assigned in any previous run and return all expansions so far."""
    filenames = [name for name in state_dir.names() if name.endswith(".json")]
    entries = [json.loads((state_dir / name).read_text()) for name in filenames]
    added = assignment.beyond(*(Assignment.of(entry["added"]) for entry in entries))
    if added.partitions or not entries:
        entry = {"added": added.partitions, "home": uuid.uuid4().hex}
        if entries:
            backlog = with_source_file(archive.read(state_dir.spark)).filter(
                added.covers()
            )
            files = backlog.select(F.col(SOURCE_FILE_COLUMN).alias("file")).distinct()
            files.write.parquet((state_dir / entry["home"] / "files").uri)
        (state_dir / f"{len(entries):06d}.json").write_text(json.dumps(entry))
        entries.append(entry)
    return [
        AssignmentExpansion(
            -index, Assignment.of(entry["added"]), state_dir / entry["home"]
        )
        for index, entry in enumerate(entries[1:], start=1)
    ]


def with_source_file(messages: DataFrame) -> DataFrame:
    """Add each row's source file path as ``SOURCE_FILE_COLUMN``.

    Slashes after the URI scheme are normalized because streaming and batch reads differ there.
    """
    return messages.withColumn(
        SOURCE_FILE_COLUMN, F.regexp_replace("_metadata.file_path", ":/+", ":/")
    )
