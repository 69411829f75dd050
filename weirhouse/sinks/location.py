"""Paths on Hadoop-compatible file systems, and scratch folders on shared storage."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, cached_property
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def encode_path_segment(text: str) -> str:
    """Percent-encode ``text`` as one path segment that Spark won't treat as hidden or as a glob."""
    if not text:
        raise ValueError("a folder needs a name")
    escaped = quote(text, safe="")
    return f"%{ord(text[0]):02X}{escaped[1:]}" if text[0] in "._" else escaped


@dataclass(frozen=True)
class Location:
    """A path to a file or folder.

    The library only deletes paths that it created in the same run. Jobs that drop table
    partitions pass the partition paths to ``remover``, a callback supplied by the data owner.
    """

    spark: SparkSession
    uri: str
    remover: Callable[[str], None] | None = None

    def __truediv__(self, name: str) -> "Location":
        return replace(self, uri=f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = replace(
            self, uri=f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        temp_file.update_text(text)
        temp_file.move_to(self)

    def update_text(self, text: str) -> None:
        """Write a small file in place. This is not atomic, so a crash may leave it empty."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class Workspace:
    """A new folder for one run, below the shared folder named in ``spark.checkpoint.dir``.

    What is written here survives the loss of executors. Used in a ``with`` block, the folder is
    removed at the end; otherwise it stays, so that results can be read from it lazily.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        uri = f"{_get_shared_folder(spark).rstrip('/')}/{encode_path_segment(prefix)}-{uuid.uuid4().hex}"
        self.root = Location(spark, uri, self._remove)
        self.root.make_folder()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self.root.uri)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage and give Spark its actual size."""
        uri = (self.root / f"step-{uuid.uuid4().hex}").uri
        df.write.parquet(uri)
        return df.sparkSession.read.schema(df.schema).parquet(uri)

    def _remove(self, uri: str) -> None:
        relative_path = f"{uri}/".removeprefix(f"{self.root.uri}/")
        if relative_path == f"{uri}/" or ".." in relative_path.split("/"):
            raise PermissionError(f"{uri} was not created by this run")
        target = replace(self.root, uri=uri)
        target._files.delete(target._path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="weirhouse-")
