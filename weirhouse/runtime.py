"""Small helpers for coordinating Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_METADATA_ROWS = 200_000


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect metadata such as schemas or partition names, raising if it exceeds ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected_rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group.

    If a job fails, wait for the running jobs to finish before raising the error.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs_in_parallel(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``in_parallel``."""
    return in_parallel(spark, lambda job: job(), jobs)
