"""Store a corpus as a single stream of token IDs in compressed, random-access binary files.

IDs are split into fixed-size chunks. Each chunk is transposed into byte planes or bit planes, and
each plane is compressed with Zstandard. High-order planes are nearly constant, so 32-bit IDs take
no more space than the vocabulary size requires.

Each file is self-contained, and all integers are little-endian:

    frames       compressed planes in chunk order, least significant plane first
    chunk index  start offset of each frame and end offset of the last frame, 8 bytes each
    documents    one compressed frame of ``DOCUMENT_DTYPE`` records
    trailer      ``TRAILER_FORMAT``

The folder's ``manifest`` table lists each file and its offset in the stream. Task attempts write to
unique file names and Spark commits only the manifest, so files from failed attempts are never read.
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.corpus import (
    resolve_arrow_path,
    split_batches,
    document_id,
    text_bytes,
)
from weirhouse.llm.tokenizer import ID_TYPE, shared_encoder
from weirhouse.sinks.location import Location, Workspace

MAGIC_BYTES = b"IDPLANE1"
# Chunk index offset, total ID count, IDs per chunk, planes per chunk, and MAGIC_BYTES.
TRAILER_FORMAT = "<QQII8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
PLANE_COUNTS = {"byte": 4, "bit": 32}
MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

_BLOCK_BYTES = 4 << 20
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenLayout:
    """File layout. ``planes`` is ``byte`` or ``bit``. Files roll over at ``file_ids`` or more IDs."""

    planes: str = "byte"
    chunk_ids: int = 1 << 16
    file_ids: int = 1 << 27
    compression_level: int = 3

    def __post_init__(self):
        if self.planes not in PLANE_COUNTS or min(self.chunk_ids, self.file_ids) < 1:
            raise ValueError(
                f"planes must be one of {sorted(PLANE_COUNTS)}, and sizes positive"
            )


def to_planes(ids: np.ndarray, n_planes: int) -> np.ndarray:
    """Transpose token IDs into one row of bytes per plane."""
    byte_planes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if n_planes == PLANE_COUNTS["byte"]:
        return byte_planes
    return np.packbits(np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1)


def from_planes(planes: np.ndarray, n_ids: int) -> np.ndarray:
    """Reconstruct token IDs from the output of ``to_planes``."""
    if len(planes) == PLANE_COUNTS["bit"]:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def write_token_file(
    sink: BinaryIO,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    layout: TokenLayout,
) -> tuple[int, int]:
    """Write ``(records, ids)`` batches until the file is full; return document and token counts."""
    compressor = zstandard.ZstdCompressor(layout.compression_level, write_checksum=True)
    frame_offsets = [0]
    documents = []
    n_ids = 0
    pending_ids = np.empty(0, ID_TYPE)

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            for plane in to_planes(
                ids[start : start + layout.chunk_ids], PLANE_COUNTS[layout.planes]
            ):
                bytes_written = sink.write(compressor.compress(plane.tobytes()))
                frame_offsets.append(frame_offsets[-1] + bytes_written)

    for records, ids in batches:
        documents.append(records)
        n_ids += len(ids)
        pending_ids = np.concatenate([pending_ids, ids])
        full_chunks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
        if n_ids >= layout.file_ids:
            break
    write_chunks(pending_ids)
    sink.write(np.array(frame_offsets, "<u8").tobytes())
    sink.write(
        compressor.compress(b"".join(records.tobytes() for records in documents))
    )
    shape = n_ids, layout.chunk_ids, PLANE_COUNTS[layout.planes]
    sink.write(struct.pack(TRAILER_FORMAT, frame_offsets[-1], *shape, MAGIC_BYTES))
    return sum(map(len, documents)), n_ids


class TokenFile:
    """Random-access token file reader that loads only the chunks it needs. Does not require Spark."""

    def __init__(self, source: BinaryIO):
        self._source = source
        source.seek(-struct.calcsize(TRAILER_FORMAT), os.SEEK_END)
        trailer_offset = source.tell()
        trailer = struct.unpack(TRAILER_FORMAT, source.read())
        index_offset, self.n_ids, self._chunk_ids, self._n_planes, magic = trailer
        if magic != MAGIC_BYTES:
            raise ValueError("not a complete token file")
        source.seek(index_offset)
        n_frames = -(-self.n_ids // self._chunk_ids) * self._n_planes
        self._frame_starts = np.frombuffer(
            source.read(8 * (n_frames + 1)), "<u8"
        ).tolist()
        record_bytes = zstandard.decompress(source.read(trailer_offset - source.tell()))
        self.documents = np.frombuffer(record_bytes, DOCUMENT_DTYPE)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the range ``[start, end)``."""
        if not 0 <= start < end <= self.n_ids:
            raise IndexError(
                f"the file has ids 0 to {self.n_ids}, not {start} to {end}"
            )
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(index)
            for index in range(first_chunk, -(-end // self._chunk_ids))
        ]
        return np.concatenate(chunks)[offset : offset + end - start]

    def _chunk(self, index: int) -> np.ndarray:
        offsets = self._frame_starts[
            index * self._n_planes : (index + 1) * self._n_planes + 1
        ]
        self._source.seek(offsets[0])
        frames = (self._source.read(end - start) for start, end in pairwise(offsets))
        planes = np.frombuffer(b"".join(map(zstandard.decompress, frames)), np.uint8)
        n_ids = min(self._chunk_ids, self.n_ids - index * self._chunk_ids)
        return from_planes(planes.reshape(self._n_planes, -1), n_ids)


def write_tokens(
    docs_df: DataFrame,
    folder: Location,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Write each row's token IDs and ``end_id`` to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document IDs sort first; rows with duplicate
    IDs are all written, ordered by text hash. Empty input produces an empty manifest. A long text
    can span chunks but never files, and extra columns are ignored. Texts are shuffled once, before
    tokenization.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(folder.uri)
    get_encoder = shared_encoder(docs_df.sparkSession, tokenizer_path)
    uri = folder.uri.rstrip("/")
    folder.make_folder()

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        records = np.empty(batch.num_rows, DOCUMENT_DTYPE)
        records["doc_id"] = batch["doc_id"].fill_null(0)
        records["has_id"] = batch["doc_id"].is_valid()
        ids, records["n_tokens"] = get_encoder().encode(
            batch["text"].to_pylist(), end_id
        )
        return records, ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, split_batches(batches, _BLOCK_BYTES))
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.ids"
            filesystem, path = resolve_arrow_path(f"{uri}/{file_name}")
            with filesystem.open_output_stream(path) as sink:
                n_documents, n_ids = write_token_file(
                    sink, chain([first_batch], encoded_batches), layout
                )
            yield pa.record_batch(
                {"file": [file_name], "n_tokens": [n_ids], "n_documents": [n_documents]}
            )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    file_stats_df = (
        docs_df.select(
            document_id(), text_bytes(), F.spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file string, n_tokens bigint, n_documents bigint")
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    with Workspace(docs_df.sparkSession, "token-files") as workspace:
        manifest_df = workspace.materialize(file_stats_df).withColumn(
            "start", start_offset
        )
        manifest_df.write.parquet((folder / "manifest").uri)


def read_tokens(folder: Location) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt frame fails checksum validation.
    """
    spark, uri = folder.spark, folder.uri.rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_arrow_path(f"{uri}/{entry['file']}")
            with filesystem.open_input_file(path) as source:
                yield from _iter_document_batches(TokenFile(source), entry["start"])

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").uri)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _iter_document_batches(
    token_file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = np.cumulative_sum(
        token_file.documents["n_tokens"], include_initial=True
    )
    batch_starts = np.flatnonzero(
        np.diff(doc_offsets[:-1] // _IDS_PER_READ, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(token_file.documents)]):
        records = token_file.documents[start:end]
        ids = token_file.read(doc_offsets[start], doc_offsets[end])
        local_offsets = doc_offsets[start : end + 1] - doc_offsets[start]
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": base_offset + doc_offsets[start:end],
                "n_tokens": np.diff(local_offsets),
                "ids": [
                    ids[low:high].tobytes()
                    for low, high in pairwise(local_offsets.tolist())
                ],
            }
        )
