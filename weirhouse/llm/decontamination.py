"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document span that
contains enough of them must include one of the window's rarest shingles, called its prefix. Only
prefix shingles are joined, so phrases common across the corpus generate no candidates.

The benchmark can be any size: tasks receive only a fixed-size Bloom filter of its shingles, and
only the context words around shingles that pass the filter are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.llm.corpus import (
    KEY_TYPE,
    split_batches,
    document_key,
    aggregate_to_vector,
    cache_per_worker,
    text_bytes,
)
from weirhouse.llm.words import ALPHANUMERIC_TOKEN_TABLE, TokenizedTexts, count_values
from weirhouse.operators.joins import skew_join
from weirhouse.sinks.location import Workspace

_BITMAP_WORDS = 1 << 20
_PROBES_PER_BATCH = 10_000


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for a window of ``window_words`` words from a benchmark item.

    A document span of the same length matches if at least a ``min_containment`` fraction of the
    window's shingles appear at the same offsets. A value of 1 requires identical words; lower
    values also match passages with substituted words. A shorter item is a single window.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "shingles must fit a window, and containment lie above 0 and up to 1"
            )


class _BloomFilter:
    """A Bloom filter over shingle hashes, with no false negatives and few false positives."""

    def __init__(self, bitmap: np.ndarray, widths: list[int]):
        self._bitmap, self._widths = bitmap, widths

    def sift(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return passing shingles as three rows: hashes, text indices and start word positions."""
        matches = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            hashes, text_indices, starts = tokens.ngrams(width)
            hashes = hashes.view(np.int64)
            bit_masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
            is_match = (
                self._bitmap[hashes >> 12 & _BITMAP_WORDS - 1] & bit_masks == bit_masks
            )
            matches.append(
                np.stack([hashes[is_match], text_indices[is_match], starts[is_match]])
            )
        return np.concatenate(matches, axis=1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    workspace: Workspace,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``key`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is split into words on ASCII
    punctuation, whitespace and control characters, and A to Z are lowercased. ``n_hit`` counts the
    words covered by any window match, and ``item_ids`` lists the items with a matching window.

    Null or empty text has no words. Duplicate items count once, and items with a null id
    contribute to ``n_hit`` but are not listed. Rows with a duplicate or null ``doc_id`` are
    evaluated on their own text. Texts are never truncated, and extra columns are ignored. An empty
    benchmark produces no hits, and an empty corpus produces no rows.
    """
    item_windows = workspace.materialize(_build_item_windows(benchmark, config))
    # Deduplicate windows shared by multiple items so each is searched for only once.
    windows = item_windows.drop("item_id").distinct()
    texts = docs.select(document_key(), text_bytes())
    prefixes = workspace.materialize(_select_prefix_shingles(windows, texts))
    scanned = workspace.materialize(
        _probe_bloom_filter(texts, _build_bloom_filter(prefixes), config.window_words)
    )

    probes = scanned.where("shingle IS NOT NULL")
    candidates = (
        skew_join(probes, prefixes, ["shingle"], "inner", ["key"])
        .withColumn("start", F.col("position") - F.col("offset"))
        .where("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
    )
    hits = candidates.where(_count_shared_shingles() >= F.col("needed")).select(
        "key", "words", "start", (F.col("start") + F.size("words")).alias("end")
    )
    hit_spans = hits.groupBy("key", "words").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    window_item_ids = item_windows.select("words", "item_id").distinct()
    hits_by_doc = (
        skew_join(
            workspace.materialize(hit_spans),
            window_item_ids,
            ["words"],
            "inner",
            ["key"],
        )
        .groupBy("key")
        .agg(
            _count_covered_positions(F.flatten(F.collect_set("spans"))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        scanned.where("shingle IS NULL")
        .join(hits_by_doc, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "key",
        )
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each window's ``words``, ordered ``shingles`` and the count ``needed`` for a match."""
    containment = Fraction(str(config.min_containment))

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 16):
            tokens = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC_TOKEN_TABLE)
            sizes = np.minimum(tokens.counts, config.window_words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                _, text_indices, starts = tokens.ngrams(size)
                text_indices, starts = (
                    text_indices[sizes[text_indices] == size],
                    starts[sizes[text_indices] == size],
                )
                hashes, _, shingle_starts = tokens.ngrams(
                    min(size, config.shingle_words)
                )
                n_shingles = max(size - config.shingle_words, 0) + 1
                shingle_indices = np.searchsorted(shingle_starts, starts)[
                    :, None
                ] + np.arange(n_shingles)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(text_indices),
                        "words": [
                            tokens.spelled(start, start + size) for start in starts
                        ],
                        "shingles": hashes.view(np.int64)[shingle_indices].tolist(),
                        "needed": np.full(
                            len(starts), math.ceil(containment * n_shingles)
                        ),
                    }
                )

    items = benchmark.select("item_id", text_bytes())
    id_type = items.schema["item_id"].dataType.simpleString()
    output_schema = (
        f"item_id {id_type}, words array<binary>, shingles array<bigint>, needed bigint"
    )
    return items.mapInArrow(extract_windows, output_schema)


def _select_prefix_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must contain one."""
    shingles = windows.select(
        "words",
        "needed",
        F.size("shingles").alias("n_shingles"),
        (F.size("words") - F.size("shingles") + 1).alias("width"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    get_bloom_filter = _build_bloom_filter(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, _, _ = get_bloom_filter().sift(
                TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC_TOKEN_TABLE)
            )
            yield pa.record_batch(list(count_values(hashes)), ["shingle", "uses"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("uses"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where("rank <= n_shingles - needed + 1 AND uses IS NOT NULL")
        .drop("rank", "uses")
    )


def _build_bloom_filter(shingles: DataFrame) -> Callable[[], _BloomFilter]:
    """Return a getter for a Bloom filter that sets two bits of one 64-bit word per ``shingle``."""
    slots = shingles.withColumn(
        "slot", F.shiftright("shingle", 12).bitwiseAND(_BITMAP_WORDS - 1)
    )
    bit_mask = F.expr(
        "shiftleft(1L, shingle & 63) | shiftleft(1L, shiftright(shingle, 6) & 63)"
    )
    bitmap = aggregate_to_vector(slots, F.bit_or(bit_mask), _BITMAP_WORDS, np.int64)
    widths = shingles.agg(F.collect_set("width")).first()[0]
    return cache_per_worker(shingles.sparkSession, _BloomFilter, bitmap, widths)


def _probe_bloom_filter(
    texts: DataFrame, get_bloom_filter: Callable[[], _BloomFilter], window_words: int
) -> DataFrame:
    """Emit one row per text, plus one row with context words per shingle that passes the filter."""
    output_schema = StructType.fromDDL(
        f"key {KEY_TYPE}, n_words bigint, shingle bigint, position bigint, "
        "context_start bigint, context array<binary>"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC_TOKEN_TABLE)
            null_columns = [
                pa.nulls(batch.num_rows, field.type) for field in list(arrow_schema)[2:]
            ]
            yield pa.record_batch(
                [batch["key"], tokens.counts, *null_columns], arrow_schema.names
            )
            matches = get_bloom_filter().sift(tokens)
            for offset in range(0, matches.shape[1], _PROBES_PER_BATCH):
                hashes, text_indices, starts = matches[
                    :, offset : offset + _PROBES_PER_BATCH
                ].copy()
                text_starts = tokens.bounds[text_indices]
                text_ends = tokens.bounds[text_indices + 1]
                context_starts = np.maximum(starts - window_words + 1, text_starts)
                context_ends = np.minimum(starts + window_words, text_ends)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_indices),
                        "n_words": tokens.counts[text_indices],
                        "shingle": hashes,
                        "position": starts - text_starts,
                        "context_start": context_starts - text_starts,
                        "context": list(
                            map(tokens.spelled, context_starts, context_ends)
                        ),
                    }
                )

    return texts.mapInArrow(probe, output_schema)


def _count_shared_shingles() -> Column:
    """Count the window shingles a candidate has at the same offsets, comparing words, not hashes."""
    return F.expr(
        "size(filter(sequence(1, n_shingles), at -> "
        "slice(words, at, width) = slice(context, start - context_start + at, width)))"
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial_state = F.expr("named_struct('total', 0L, 'reach', 0L)")
    return F.aggregate(F.sort_array(spans), initial_state, merge_span)["total"]
