"""Pack related documents into training sequences using BM25 retrieval.

A first pass counts terms and bytes across the corpus. This provides the BM25 statistics and
defines equal-sized shards that tend to co-locate documents with similar vocabulary. Each shard is
then indexed and packed by a single task, so tracking unused documents needs no shared state.
Texts are shuffled once, and token ids are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.corpus import (
    split_batches,
    document_id,
    aggregate_to_vector,
    cache_per_worker,
    text_bytes,
)
from weirhouse.llm.tokenizer import ID_TYPE, shared_encoder
from weirhouse.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    TokenizedTexts,
    concat_ranges,
    count_values,
)

TERM_BITS = 20
NUM_TERM_BUCKETS = 1 << TERM_BITS
NUM_TOPIC_BUCKETS = 1 << 18
PIECE_COLUMNS = ("sequence_id", "offset", "start", "length", "doc_tokens")

# Added to each row's size so that shards of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Queries use a seed's top ``query_terms`` terms, then fall back to all."""

    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 4 << 20
    query_terms: int = 48
    k1: float = 1.2
    b: float = 0.75


class CorpusStatistics:
    """Corpus-wide statistics for hashed terms and topics, built from a fixed-size vector.

    The vector holds document frequency per term, bytes per topic, and total document and word
    counts. A document's topic is its word with the minimum hash, so the probability that two
    documents share a topic equals the Jaccard similarity of their word sets.
    """

    SIZE = NUM_TERM_BUCKETS + NUM_TOPIC_BUCKETS + 2

    def __init__(self, totals: np.ndarray):
        doc_freqs, self._topic_bytes, (n_docs, n_words) = np.split(
            totals, [NUM_TERM_BUCKETS, NUM_TERM_BUCKETS + NUM_TOPIC_BUCKETS]
        )
        self._topic_starts = np.cumsum(self._topic_bytes) - self._topic_bytes
        self.idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        self.mean_words = max(n_words, 1) / max(n_docs, 1)

    def place(self, texts: list[bytes], salts: np.ndarray) -> np.ndarray:
        """Estimate each text's byte offset in a corpus sorted by topic and then by salt."""
        topics = _assign_topics(TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE))
        return self._topic_starts[topics] + salts % self._topic_bytes[topics]


class Bm25Index:
    """Inverted index over one shard that retrieves documents without replacement."""

    def __init__(
        self, texts: list[bytes], statistics: CorpusStatistics, config: PackingConfig
    ):
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
        terms, self._docs, term_freqs = _build_postings(words)
        length_norm = 1 - config.b + config.b * words.counts / statistics.mean_words
        saturation = (
            term_freqs
            * (config.k1 + 1)
            / (term_freqs + config.k1 * length_norm[self._docs])
        )
        self._scores = statistics.idf[terms] * saturation
        self._list_sizes = np.bincount(terms, minlength=NUM_TERM_BUCKETS)
        self._list_starts = np.cumsum(self._list_sizes) - self._list_sizes

        # Only terms that also occur in another document can produce a match.
        shared_postings = np.flatnonzero(self._list_sizes[terms] > 1)
        by_doc = (
            np.sort(self._docs[shared_postings] << 32 | shared_postings) & 0xFFFFFFFF
        )
        self._query_bounds = np.searchsorted(
            self._docs[by_doc], np.arange(len(texts) + 1)
        )
        self._query_terms, self._query_weights = terms[by_doc], self._scores[by_doc]
        self._short_query = config.query_terms
        self._unused = np.ones(len(texts), bool)

    def neighbours(self, seed_doc: int | None) -> Iterator[int]:
        """Consume unused documents, best match first. Ties and non-matches follow shard order."""
        for query in self._queries(seed_doc):
            postings = concat_ranges(self._list_starts[query], self._list_sizes[query])
            scores = np.bincount(
                self._docs[postings], self._scores[postings], len(self._unused)
            )
            yield from self._best_first(scores * self._unused)
        yield from self._best_first(self._unused.copy())

    def _queries(self, seed_doc: int | None) -> Iterator[np.ndarray]:
        if seed_doc is None:
            return
        seed_slice = slice(*self._query_bounds[seed_doc : seed_doc + 2])
        terms = self._query_terms[seed_slice]
        top_k = self._short_query
        if len(terms) > top_k:
            yield terms[
                np.argpartition(-self._query_weights[seed_slice], top_k)[:top_k]
            ]
        yield terms

    def _best_first(self, scores: np.ndarray) -> Iterator[int]:
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = self._unused[best] = False
            yield best


def fill_windows(
    index: Bm25Index, doc_lengths: list[int], window: int
) -> Iterator[tuple[int, ...]]:
    """Yield the document index and ``PIECE_COLUMNS`` values for each piece in a shard.

    A document that overflows a window is split at the boundary, and its remainder seeds the next
    window. Only the shard's last window can therefore be partially filled.
    """
    position = 0
    candidates = index.neighbours(None)
    for _ in doc_lengths:
        doc, start = next(candidates), 0
        while start < doc_lengths[doc]:
            sequence_id, offset = divmod(position, window)
            length = min(doc_lengths[doc] - start, window - offset)
            yield doc, sequence_id, offset, start, length, doc_lengths[doc]
            position = position + length
            start = start + length
            if offset == 0:
                candidates = index.neighbours(doc)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each row, append the end id, and pack into sequences of ``config.window`` tokens.

    Each output row is a piece of a document: its ``doc_id``, its ``sequence_id`` and ``offset`` in
    that sequence, its ``start`` and ``length`` within the document's ``doc_tokens``, and its
    ``ids`` as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Null or empty texts produce only the end id, and long texts span multiple sequences. Duplicate
    rows and rows with a null id are packed normally. Ties are broken by lowest id, so the result
    is independent of input partitioning. Empty input returns no pieces.
    """
    spark = docs.sparkSession
    texts = docs.select(document_id(), text_bytes())
    partial_counts = texts.select("text").mapInArrow(
        _count_corpus, "slot bigint, amount bigint"
    )
    totals = aggregate_to_vector(
        partial_counts, F.sum("amount"), CorpusStatistics.SIZE, np.int64
    )
    statistics = cache_per_worker(spark, CorpusStatistics, totals)
    encoder = shared_encoder(spark, tokenizer_path)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            byte_offsets = statistics().place(
                batch["text"].to_pylist(), batch["salt"].to_numpy()
            )
            yield batch.append_column(
                "shard", pa.array(byte_offsets // config.shard_bytes)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for shard_id, shard in _iter_shards(batches, 2 * config.shard_bytes):
            shard_texts = shard["text"].to_pylist()
            token_ids, doc_lengths = encoder().encode(shard_texts, config.end_id)
            index = Bm25Index(shard_texts, statistics(), config)
            pieces = fill_windows(index, doc_lengths.tolist(), config.window)
            next_sequence_id = max(next_sequence_id, shard_id << 32)
            yield from _iter_piece_batches(
                pieces, shard["doc_id"], token_ids, doc_lengths, next_sequence_id
            )
            next_sequence_id += -(-len(token_ids) // config.window)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    piece_fields = ", ".join(f"{name} bigint" for name in PIECE_COLUMNS)
    return (
        texts.withColumn("salt", F.xxhash64("doc_id", "text"))
        .mapInArrow(
            assign_shards, "doc_id bigint, text binary, salt bigint, shard bigint"
        )
        .repartitionById(n_partitions, (F.col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", "doc_id", "salt")
        .mapInArrow(pack_partition, f"doc_id bigint, {piece_fields}, ids binary")
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return ``sequence_id``, ``doc_ids``, ``n_tokens`` and padded ``ids`` for each sequence.

    A sequence whose length is a power of two is left unpadded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    target_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad(token_ids, (target_length * ID_TYPE.itemsize).cast("int"), padding)
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    return sequences.select("sequence_id", doc_ids, "n_tokens", padded.alias("ids"))


def _build_postings(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return terms, text indices and term frequencies, sorted by term and then by text."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs, counts = count_values(
        (words.hashes.view(np.int64) & NUM_TERM_BUCKETS - 1) << 32 | text_indices
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _assign_topics(words: TokenizedTexts) -> np.ndarray:
    topics = np.zeros(len(words.counts), np.int64)
    non_empty = words.counts > 0
    topics[non_empty] = (
        np.minimum.reduceat(words.hashes, words.bounds[:-1][non_empty])
        % NUM_TOPIC_BUCKETS
    )
    return topics


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(CorpusStatistics.SIZE, np.int64)
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC_TOKEN_TABLE)
        np.add.at(totals, _build_postings(words)[0], 1)
        np.add.at(
            totals, NUM_TERM_BUCKETS + _assign_topics(words), _estimate_row_bytes(batch)
        )
        totals[-2:] += batch.num_rows, len(words.hashes)
    slots = np.flatnonzero(totals)
    yield pa.record_batch({"slot": slots, "amount": totals[slots]})


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return (
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group sorted rows by shard, splitting shards that are oversized due to duplicate rows."""
    current_shard = None
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        start = 0
        rows = zip(
            batch["shard"].to_pylist(), _estimate_row_bytes(batch).tolist(), strict=True
        )
        for row_index, (shard, row_bytes) in enumerate(rows):
            if buffered_bytes and (
                shard != current_shard or buffered_bytes >= max_bytes
            ):
                yield current_shard, pa.concat_batches(
                    [*buffer, batch[start:row_index]]
                )
                start, buffer, buffered_bytes = row_index, [], 0
            current_shard = shard
            buffered_bytes = buffered_bytes + row_bytes
        buffer.append(batch[start:])
    if buffered_bytes:
        yield current_shard, pa.concat_batches(buffer)


def _iter_piece_batches(
    pieces: Iterable[tuple[int, ...]],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    doc_starts = np.cumsum(doc_lengths) - doc_lengths
    for chunk in batched(pieces, _PIECES_PER_BATCH):
        doc_indices, *arrays = np.array(chunk).T.copy()
        columns = dict(zip(PIECE_COLUMNS, arrays, strict=True))
        columns["sequence_id"] += first_sequence_id
        starts = doc_starts[doc_indices] + columns["start"]
        spans = zip(starts.tolist(), (starts + columns["length"]).tolist(), strict=True)
        piece_tokens = [token_ids[start:end].tobytes() for start, end in spans]
        yield pa.record_batch(
            {"doc_id": doc_ids.take(doc_indices), **columns, "ids": piece_tokens}
        )
