"""Data lake folder layout for one environment."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from weirhouse.columns import MESSAGE_ID_COLUMNS, TIME_PARTITION_COLUMNS
from weirhouse.runtime import in_parallel, create_local_dataframe
from weirhouse.sinks.audit import AuditTrail
from weirhouse.sinks.location import Location, encode_path_segment
from weirhouse.sinks.table import TABLE_FORMATS, Table


@dataclass(frozen=True)
class Lake:
    """Output locations for one environment under ``root``::

    <env>/data/<topic>/dt=/hour=/minute=
    <env>/monitoring/spark/dt=/topic=
    <env>/checkpoint/<job>
    <env>/exception_case/<job>/schema_error/<topic>/dt=
    """

    root: Location
    environment: str
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(f"table_format must be one of {', '.join(TABLE_FORMATS)}")

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to access the lake."""
        return self.root.spark

    @property
    def home(self) -> Location:
        """The environment's base folder."""
        return self.root / encode_path_segment(self.environment)

    @property
    def audit(self) -> AuditTrail:
        """The audit trail shared by all topics."""
        return AuditTrail(self.home / "monitoring/spark")

    def table(self, topic: str) -> Table:
        """Return the target table for a topic."""
        location = self.home / "data" / encode_path_segment(topic)
        return TABLE_FORMATS[self.table_format](location, TIME_PARTITION_COLUMNS)

    def quarantine(self, job_name: str, topic: str) -> Table:
        """Return the job's quarantine table for a topic's undecodable messages."""
        folder = (
            self.home
            / "exception_case"
            / encode_path_segment(job_name)
            / "schema_error"
        )
        return TABLE_FORMATS[self.table_format](
            folder / encode_path_segment(topic), ("dt",), MESSAGE_ID_COLUMNS
        )

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location shared by all of a job's topics."""
        return self.home / "checkpoint" / encode_path_segment(job_name)

    def read(self, topics: Iterable[str], schema_ddl: str) -> DataFrame:
        """Read the given topics' tables with a common schema and union the results."""
        return union_tables(self.spark, map(self.table, topics), schema_ddl)


def union_tables(
    spark: SparkSession, tables: Iterable[Table], schema_ddl: str
) -> DataFrame:
    """Union tables using a common schema, returning an empty DataFrame if there are none."""
    dfs = in_parallel(spark, lambda table: table.read(schema_ddl), tables)
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_local_dataframe(spark, [], schema_ddl)
    )
