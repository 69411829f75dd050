"""Near-duplicate detection using circulant MinHash LSH with exact Jaccard verification.

A single bucket can hold a third of the corpus, so no step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are collapsed to one representative, the lowest key.
2. Signatures are split into bands. Each document is compared with a few of its bucket leaders.
3. Buckets whose members are now connected are resolved. For the remaining buckets, prefix
   filtering finds all cross-group edges, so limiting the number of leaders costs no recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.components import connected_components
from weirhouse.llm.corpus import (
    KEY_TYPE,
    split_batches,
    document_key,
    only,
    cache_per_worker,
    text_bytes,
    exclude_documents,
)
from weirhouse.llm.words import (
    WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
    combine_hashes,
    count_values,
)
from weirhouse.operators.joins import skew_join
from weirhouse.runtime import run_jobs_in_parallel
from weirhouse.sinks.location import Workspace

_UNIVERSE_SIZE = 1 << 21
_SHINGLE_BATCH_SIZE = 1024
_NUM_LEADERS = 2
_SMALL_GROUP_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match at ``min_percent`` Jaccard similarity or above.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults, that is one in eight million at 80 percent and far lower at higher similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles. A text shorter than a shingle forms a single one."""
        words = text.lower().split()
        shifts = range(min(self.shingle_words, len(words)))
        return set(zip(*(words[shift:] for shift in shifts), strict=False))

    def hashed_shingles(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, WHITESPACE_TOKEN_TABLE)
        hashes, text_indices, _ = words.ngrams(self.shingle_words)
        spans = pairwise(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
        for (start, end), (word_start, word_end) in zip(
            spans, pairwise(words.bounds), strict=True
        ):
            if start == end and word_start < word_end:
                yield combine_hashes(words.hashes[word_start:word_end, None])
            else:
                yield count_values(hashes[start:end])[0]

    def reached(self, overlap: Column | int, size_sum: Column | int) -> Column | bool:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from two permutations.

    ``sigma`` permutes the set's elements within the universe. Coordinate k is the minimum over
    the permuted set of ``pi`` circularly shifted by k + 1.
    """

    def __init__(self, size: int, seed: int, universe: int = _UNIVERSE_SIZE):
        rng = np.random.default_rng(seed)
        self.sigma, self.pi = (
            rng.permutation(universe).astype(np.uint32) for _ in range(2)
        )
        # Row i holds pi[i - size] to pi[i - 1], so all shifts of an element are contiguous.
        self._shifts = sliding_window_view(
            np.concatenate([self.pi[-size:], self.pi]), size
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit hashes."""
        positions = self.sigma[hashes % len(self.sigma)]
        min_values = np.full(self._shifts.shape[1], len(self.pi), np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            chunk = self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_values, chunk.min(axis=0), out=min_values)
        return min_values[::-1]


def find_near_duplicates(
    docs: DataFrame,
    workspace: Workspace,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``key`` for every row.

    The component id is the lowest id in the connected component of matching documents. Texts are
    split on ASCII whitespace, with A-Z lowercased. Null or empty texts never match. Rows with a
    null id never match and get a null component. Rows that share an id are treated as one document
    with the edges of all its texts. The similarity threshold is inclusive. Texts are never
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    with Workspace(spark, "near-duplicates") as scratch:
        signatures = scratch.materialize(_compute_signatures(docs, similarity))
        eligible = signatures.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
        distinct = scratch.materialize(
            eligible.groupBy("fingerprint").agg(
                F.min("key").alias("key"),
                F.first("bands").alias("bands"),
                F.count("*").alias("n"),
            )
        )
        exact_edges, members = run_jobs_in_parallel(
            spark,
            lambda: scratch.materialize(_exact_duplicate_edges(eligible, distinct)),
            lambda: scratch.materialize(_bucket_members(distinct)),
        )
        candidates = only(docs, members.filter("first_bucket"))
        texts = scratch.materialize(
            candidates.select(document_key(), text_bytes()).dropDuplicates(["key"])
        )

        leader_pairs = scratch.materialize(_leader_pairs(members))
        leader_edges = scratch.materialize(_confirm(leader_pairs, texts, similarity))
        groups = connected_components(leader_edges, scratch)
        unresolved = texts.join(_multi_group_bucket_members(members, groups), "key")
        shingle_sets = scratch.materialize(_hash_shingle_sets(unresolved, similarity))
        prefix_pairs = scratch.materialize(
            _prefix_candidate_pairs(shingle_sets, similarity, scratch)
        )
        prefix_edges = scratch.materialize(_confirm(prefix_pairs, texts, similarity))
        components = connected_components(
            exact_edges.union(groups).union(prefix_edges), scratch
        )

        labeled = signatures.select("key.doc_id", "n_shingles", "key").join(
            components, "doc_id", "left"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return workspace.materialize(
            labeled.select("doc_id", "n_shingles", component_id, "key")
        )


def drop_near_duplicates(
    docs: DataFrame,
    workspace: Workspace,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and deduplicate rows by id and text."""
    components = find_near_duplicates(docs, workspace, similarity)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    duplicate_keys = workspace.materialize(
        components.groupBy("key", is_representative)
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    size = similarity.bands * similarity.band_rows
    minhash = cache_per_worker(
        docs.sparkSession, CirculantMinHash, size, similarity.seed
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(similarity.hashed_shingles(batch["text"].to_pylist()))
            signatures = np.array(
                [minhash().signature(hashes) for hashes in shingle_sets], np.uint64
            )
            band_indices = np.tile(
                np.arange(similarity.bands, dtype=np.uint64), len(shingle_sets)
            )
            buckets = combine_hashes(
                [band_indices, *signatures.reshape(-1, similarity.band_rows).T]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "bands": list(
                        buckets.view(np.int64).reshape(len(shingle_sets), -1)
                    ),
                }
            )

    schema = (
        f"key {KEY_TYPE}, n_shingles bigint, fingerprint binary, bands array<bigint>"
    )
    return docs.select(document_key(), text_bytes()).mapInArrow(hash_batches, schema)


def _exact_duplicate_edges(signatures: DataFrame, distinct: DataFrame) -> DataFrame:
    representatives = distinct.filter("n > 1").selectExpr(
        "fingerprint", "key.doc_id AS b"
    )
    fingerprints = signatures.selectExpr("fingerprint", "key.doc_id AS a")
    return (
        skew_join(fingerprints, representatives, ["fingerprint"], "inner", ["a"])
        .filter("a != b")
        .select("a", "b")
    )


def _bucket_members(distinct: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with their summed bucket sizes as ``centrality``.

    Centrality is highest for a group's most typical text, which makes that text the best leader.
    """
    entries = distinct.select("key", F.explode("bands").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    key_window = Window.partitionBy("key")
    return skew_join(entries, bucket_sizes, ["bucket"], "inner", ["key"]).select(
        "key",
        "bucket",
        F.sum("count").over(key_window).alias("centrality"),
        (F.col("bucket") == F.min("bucket").over(key_window)).alias("first_bucket"),
    )


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with the most frequent leaders of its buckets."""
    leader = F.max(F.struct("centrality", "key"))["key"]
    leaders = members.groupBy("bucket").agg(leader.alias("other"))
    pairs = skew_join(members, leaders, ["bucket"], "inner", ["key"]).filter(
        "key != other"
    )
    rank_window = Window.partitionBy("key").orderBy(F.desc("count"), "other")
    pair_counts = pairs.repartition("key").groupBy("key", "other").count()
    ranked = pair_counts.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= _NUM_LEADERS).select("key", "other")


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the (``key``, ``other``) pairs that match on their unhashed shingles."""

    def is_similar(text: bytes, other_text: bytes) -> bool:
        left = similarity.shingles(text)
        right = similarity.shingles(other_text)
        return similarity.reached(len(left & right), len(left) + len(right))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mask = map(
                is_similar, batch["text"].to_pylist(), batch["other_text"].to_pylist()
            )
            yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))

    other_texts = texts.toDF("other", "other_text")
    joined = skew_join(pairs, other_texts, ["other"], "inner", ["key"]).join(
        texts, "key"
    )
    text_pairs = joined.selectExpr(
        "key.doc_id AS a", "other.doc_id AS b", "text", "other_text"
    )
    return text_pairs.mapInArrow(verify_pairs, "a bigint, b bigint")


def _multi_group_bucket_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``key`` and ``group`` for members of buckets that span multiple groups."""
    grouped = members.join(
        groups, F.col("key.doc_id") == groups["doc_id"], "left"
    ).select("key", "bucket", F.coalesce("component_id", "key.doc_id").alias("group"))
    mixed_buckets = _find_cross_group_values(grouped, "bucket")
    unresolved = skew_join(grouped, mixed_buckets, ["bucket"], "left_semi", ["key"])
    return unresolved.select("key", "group").distinct()


def _find_cross_group_values(df: DataFrame, value: str) -> DataFrame:
    """Return the values that occur in multiple groups, with their row counts as ``uses``."""
    value_stats = df.groupBy(value).agg(
        F.count("*").alias("uses"), (F.min("group") != F.max("group")).alias("mixed")
    )
    return value_stats.filter("mixed").drop("mixed")


def _hash_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = similarity.hashed_shingles(batch["text"].to_pylist())
            shingles = pa.array([hashes.view(np.int64) for hashes in shingle_sets])
            yield batch.select(["key", "group"]).append_column("shingles", shingles)

    return texts.mapInArrow(
        hash_batches, f"key {KEY_TYPE}, group bigint, shingles array<bigint>"
    )


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest one a text shares with a cross-group match.

    With shingles ordered rarest first, ``rest`` counts those from the current one onward, which is
    an upper bound on the overlap. Shingles unique to one group sort first and can be omitted.
    """
    entries = shingle_sets.selectExpr(
        "key", "group", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared = skew_join(
        entries,
        _find_cross_group_values(entries, "shingle"),
        ["shingle"],
        "inner",
        ["key"],
    )
    frequency_window = Window.partitionBy("key").orderBy(F.desc("uses"), "shingle")
    ranked = shared.withColumn(
        "rest", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked.filter(
        100 * F.col("rest") >= similarity.min_percent * F.col("size")
    ).drop("uses")


def _prefix_candidate_pairs(
    shingle_sets: DataFrame, similarity: SimilarityConfig, scratch: Workspace
) -> DataFrame:
    """Return cross-group candidate pairs that pass the size and prefix filters.

    Each text is joined to per-group summaries first, and then only to members of groups that could
    meet the threshold. This avoids enumerating the members of its own group, or of a large group
    whose combined shingles overlap too little with the text.
    """
    prefixes = scratch.materialize(_select_prefix_shingles(shingle_sets, similarity))
    size, suffix_size = F.col("size"), F.col("rest")
    # The smaller text of a pair must share a larger fraction of its shingles, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        similarity.reached(suffix_size, 2 * size)
    ).selectExpr(
        "shingle",
        "key AS other",
        *(f"{name} AS other_{name}" for name in ("group", "size", "rest")),
    )
    summaries = short_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_rest").alias("other_rest"),
        (F.count("*") > _SMALL_GROUP_THRESHOLD).alias("crowded"),
    )
    max_overlap = F.least(suffix_size, "other_rest")
    can_match = (F.col("other_size") <= size) & similarity.reached(
        max_overlap, size + F.col("other_size")
    )
    candidates = skew_join(prefixes, summaries, ["shingle"], "inner", ["key"])
    candidates = scratch.materialize(
        candidates.filter(can_match & (F.col("group") != F.col("other_group")))
    )
    large_group_pairs = candidates.filter("crowded").select("key", "other_group")
    if not large_group_pairs.isEmpty():
        with_overlap = candidates.join(
            _count_group_overlap(large_group_pairs.distinct(), shingle_sets),
            large_group_pairs.columns,
            "left",
        )
        candidates = with_overlap.withColumn(
            "rest", F.least(suffix_size, "count")
        ).filter(can_match)
    pairs = candidates.drop("other_size", "other_rest").join(
        short_prefixes, ["shingle", "other_group"]
    )
    is_canonical_order = (F.col("other_size") < size) | (
        F.col("other_group") < F.col("group")
    )
    return (
        pairs.filter(can_match & is_canonical_order).select("key", "other").distinct()
    )


def _count_group_overlap(
    key_group_pairs: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Count the shingles of each ``key`` that occur in any member of its ``other_group``."""
    shingle = F.explode("shingles").alias("shingle")
    doc_shingles = shingle_sets.join(key_group_pairs, "key").select(
        *key_group_pairs.columns, shingle
    )
    members = shingle_sets.selectExpr("group AS other_group", "shingles")
    candidate_members = members.join(
        key_group_pairs.select("other_group").distinct(), "other_group", "left_semi"
    )
    group_shingles = candidate_members.select("other_group", shingle).distinct()
    return (
        doc_shingles.join(group_shingles, group_shingles.columns)
        .groupBy(*key_group_pairs.columns)
        .count()
    )
