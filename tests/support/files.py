"""Test helpers for inspecting data files and writing input files for streaming sources."""

from contextlib import contextmanager
from pathlib import Path

from tests.support.odd_tables import write_table
from weirhouse.sources.archive import stream_files
from weirhouse.sources.tables import SCHEMAS


def data_files(table):
    """Return the paths of a table's Parquet files. Rewritten files get new names."""
    return {str(path) for path in Path(table.location.uri).rglob("*.parquet")}


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so the test fails if a job reads or replaces them."""
    original_contents = {Path(file): Path(file).read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("made unreadable for the test")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


class Inbox:
    """A streaming source directory for one of the platform's tables."""

    def __init__(self, spark, folder, name="kafka_messages"):
        self.spark = spark
        self.name = name
        self.path = folder / "inbox"
        self.path.mkdir()

    def add(self, rows):
        temp_path = self.path / ".draft"
        write_table(temp_path, self.name, rows)
        temp_path.rename(self.path / f"{len(list(self.path.iterdir()))}.parquet")

    def stream(self):
        return stream_files(self.spark, str(self.path), SCHEMAS[self.name])

    def feed(self, job, *batches):
        """Write and process the batches one at a time, restarting the job for each."""
        for rows in batches:
            self.add(rows)
            job.start(self.stream()).awaitTermination()
