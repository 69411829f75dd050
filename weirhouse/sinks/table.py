"""Partitioned tables with schema evolution."""

import json
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.types import as_struct, conform_to_schema, merge_types, quoted
from weirhouse.runtime import collect_bounded
from weirhouse.sinks.location import Location

Partition = tuple[str, ...]

WRITERS_PER_PARTITION = 8


class RemovalNeeded(PermissionError):
    """Raised when partitions must be dropped but the table's location has no remover."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"the table's location has no remover for {', '.join(folders)}"
        )
        self.folders = folders


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that commits only the output of its own tasks.

    With the default attempt ID, a commit would also publish completed task output that a killed
    application left in ``_temporary``. No ``_SUCCESS`` file is written, as a table is never final.
    """
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    return df.write.format("parquet").options(**options)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, partitioned by simple values such as dates and numbers.

    The schema is saved under ``_schema`` whenever a write extends it. Readers therefore don't
    need to merge schemas from Parquet footers, and partition values such as ``08`` stay strings.

    With coarse partitioning, such as by day, an entire write may go to one partition.
    ``spread_by`` lists the columns hashed into a salt that distributes its rows across tasks.
    """

    location: Location
    partition_by: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the table."""
        return self.location.spark

    def schema(self) -> StructType | None:
        """Return the merged schema of all writes so far, or None before the first write."""
        schema_files = self._schema_notes()
        return (
            StructType.fromJson(json.loads(schema_files[-1].read_text()))
            if schema_files
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._schema_notes())

    def create(self, schema: StructType) -> None:
        """Create the table or merge ``schema`` into its existing schema, without writing rows."""
        stored_schema = self.schema()
        merged_schema = merge_types(stored_schema or schema, schema)
        if merged_schema != stored_schema:
            schema_file = (
                self.location / f"_schema/{len(self._schema_notes()):06d}.json"
            )
            schema_file.write_text(merged_schema.json())

    def read(
        self,
        schema: StructType | str | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read the current rows. Columns in ``schema`` that the table lacks are read as null.

        ``partitions`` may be partition prefixes of equal length, such as just the day.
        """
        stored_schema = self.schema()
        if stored_schema is None and schema is None:
            raise FileNotFoundError(f"no table at {self.location.uri}")
        target_schema = stored_schema if schema is None else as_struct(schema)
        if stored_schema is None:
            return self._no_rows(target_schema)
        df = self._scan(stored_schema, partitions)
        return conform_to_schema(
            df if partitions is None else df.filter(self.holds(partitions)),
            target_schema,
        )

    def read_with_files(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows with their file path (``_file``) and row index in that file (``_row``)."""
        df = self.read(partitions=partitions)
        return df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )

    def partitions(self, depth: int | None = None) -> list[Partition]:
        """List existing partitions down to ``depth`` levels, using only directory names."""
        partitions: list[Partition] = [()]
        for column in self.partition_by[:depth]:
            partitions = [
                (*parent, name.partition("=")[2])
                for parent in partitions
                for name in self._folder(parent).names()
                if name.startswith(f"{column}=")
            ]
        return partitions

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions present in ``df``."""
        partitions_df = df.select(*self.partition_by).distinct()
        return [
            tuple(map(str, row))
            for row in collect_bounded(partitions_df, "table partitions")
        ]

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching ``partitions``, which Spark uses for partition pruning."""
        columns = self.partition_by[: max(map(len, partitions), default=0)]
        if not columns:
            return F.lit(bool(partitions))
        # Build a single SQL expression, since each literal created in Python costs a JVM call.
        literals = ", ".join(
            f"string(X'{'/'.join(part).encode().hex()}')" for part in partitions
        )
        return F.expr(
            f"concat_ws('/', {', '.join(map(quoted, columns))}) IN ({literals})"
        )

    def last_commit_time(self) -> datetime | None:
        """Return the latest commit time, or None if the table format keeps no history."""
        return None

    def append(self, df: DataFrame, arranged: bool = False) -> int:
        """Append rows and any new columns, and return the row count. Existing files are unchanged.

        Set ``arranged`` if ``df`` is already partitioned for writing. Otherwise it is rebalanced
        so that small partitions get one file and large ones are split across tasks.
        """
        return self._write(df, "append", arranged, F.count("*"))

    def replace_partitions(
        self, df: DataFrame, arranged: bool = False, max_file_rows: int = 0
    ) -> int:
        """Overwrite only the partitions present in ``df``, and return the row count.

        Spark replaces the old files only after all new files are written, so ``df`` may be
        derived from the table itself.
        """
        return self._write(df, "overwrite", arranged, F.count("*"), max_file_rows)

    def rewrite(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, dropping those for which it has no rows.

        If a partition must be dropped but cannot be, the table is left unchanged.
        """
        if not partitions:
            return
        if not self._can_drop():
            self.drop_partitions(sorted(set(partitions) - set(self.partitions_of(df))))
        partition_keys = F.collect_set(F.concat_ws("/", *self.partition_by))
        written_keys = set(self._write(df, "overwrite", False, partition_keys))
        self.drop_partitions(
            [part for part in partitions if "/".join(part) not in written_keys]
        )

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions using the location's remover, or raise ``RemovalNeeded``."""
        paths = [self._folder(partition).uri for partition in partitions]
        if paths and not self._can_drop():
            raise RemovalNeeded(paths)
        for path in paths:
            self.location.remover(path)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.range(0).drop("id"), schema)

    def _can_drop(self) -> bool:
        return self.location.remover is not None

    def _write(
        self,
        df: DataFrame,
        mode: str,
        arranged: bool,
        metric: Column,
        max_file_rows: int = 0,
    ):
        """Write ``df`` and return the value of ``metric`` observed during the write."""
        if mode == "overwrite" and not self.partition_by:
            raise ValueError("only a partitioned table has partitions to replace")
        if self.partition_by and not arranged:
            df = self._rebalanced(df)
        observation = Observation()
        writer = self._writer(df.observe(observation, metric.alias("metric")))
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer = writer.option("maxRecordsPerFile", max_file_rows)
        writer.mode(mode).partitionBy(*self.partition_by).save(self.location.uri)
        return observation.get["metric"]

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        if not self.spread_by:
            return df.hint("rebalance", *self.partition_by)
        salted_df = df.withColumn(
            "_share", F.pmod(F.xxhash64(*self.spread_by), WRITERS_PER_PARTITION)
        )
        return salted_df.hint("rebalance", *self.partition_by, "_share").drop("_share")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.create(df.schema)
        return parquet_writer(df)

    def _scan(
        self, schema: StructType, partitions: Collection[Partition] | None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.location.uri)
        if partitions is None:
            return reader.parquet(self.location.uri)
        dir_names = {
            f"{self.partition_by[0]}={partition[0]}" for partition in partitions
        }
        paths = [
            (self.location / name).uri
            for name in self.location.names()
            if name in dir_names
        ]
        return reader.parquet(*paths)

    def _folder(self, partition: Partition) -> Location:
        return self.location / "/".join(
            map("=".join, zip(self.partition_by, partition))
        )

    def _schema_notes(self) -> list[Location]:
        schema_dir = self.location / "_schema"
        return [
            schema_dir / name for name in schema_dir.names() if name.endswith(".json")
        ]


class DeltaTable(Table):
    """A ``Table`` with atomic commits and commit history. Requires the Delta Lake package."""

    def schema(self) -> StructType | None:
        return self._scan(None, None).schema if self.exists() else None

    def exists(self) -> bool:
        return (self.location / "_delta_log").exists()

    def create(self, schema: StructType) -> None:
        writer = self._writer(self._no_rows(schema))
        writer.mode("append").partitionBy(*self.partition_by).save(self.location.uri)

    def partitions(self, depth: int | None = None) -> list[Partition]:
        partitions = self.partitions_of(self.read()) if self.exists() else []
        return sorted({partition[:depth] for partition in partitions})

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        key_expr = f"concat_ws('/', {', '.join(self.partition_by)})"
        if partitions:
            self.spark.sql(
                f"DELETE FROM {self._name()} WHERE {key_expr} IN ({', '.join('?' * len(partitions))})",
                args=["/".join(partition) for partition in partitions],
            )

    def last_commit_time(self) -> datetime:
        return self.history("", newest=1).toArrow()["commit_time"][0].as_py()

    def history(self, data_tag: str, newest: int | None = None) -> DataFrame:
        """Return all commits, or the last ``newest``, in the schema the commit reports expect."""
        limit = "" if newest is None else f" LIMIT {newest:d}"
        return self.spark.sql(f"DESCRIBE HISTORY {self._name()}{limit}").select(
            F.lit(data_tag).alias("data_tag"),
            F.col("version").alias("commit_version"),
            F.col("timestamp").alias("commit_time"),
            F.col("operation").alias("operation_name"),
            F.col("operationMetrics").alias("operation_metrics"),
        )

    def _can_drop(self) -> bool:
        return True

    def _name(self) -> str:
        return f"delta.{quoted(self.location.uri)}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("delta").option("mergeSchema", True)

    def _scan(
        self, schema: StructType | None, partitions: Collection[Partition] | None
    ) -> DataFrame:
        return self.spark.read.format("delta").load(self.location.uri)


TABLE_FORMATS = {"parquet": Table, "delta": DeltaTable}
