"""Shared helpers for identifying, filtering and aggregating documents."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
BLOCK_BYTES = 1 << 20
MAX_BROADCAST_KEYS = 1_000_000


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, with a replacement character for each invalid sequence."""
    return F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def document_key() -> Column:
    """Build a non-null join key whose text hash distinguishes rows with duplicate or null ids."""
    return F.struct(
        document_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("key")


def only(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents whose ``key`` is in ``keys_df``, which should be cheap to count."""
    return _match(docs, keys_df, "left_semi")


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``keys_df``, which should be cheap to count."""
    return _match(docs, keys_df, "left_anti")


def _match(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on the document key: broadcast up to ``MAX_BROADCAST_KEYS`` keys, otherwise shuffle."""
    keys = keys_df.select(F.col("key").alias("chosen_key"))
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return docs.join(keys, document_key() == keys["chosen_key"], how)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for ``factory(*args)``, built once per Python worker and reused by its tasks."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def aggregate_to_vector(
    df: DataFrame, agg_expr: Column, size: int, dtype: type
) -> np.ndarray:
    """Aggregate rows by ``slot``, an index in ``[0, size)``, into a dense vector of that size."""
    totals = df.groupBy("slot").agg(agg_expr.alias("total")).toArrow()
    vector = np.zeros(size, dtype)
    vector[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    return vector


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path so a task can stream the file."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
