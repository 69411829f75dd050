"""Logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Shards of the training data are trained in parallel, and their optimizer states are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.corpus import split_batches, document_id, text_bytes
from weirhouse.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    PUNCTUATION_TOKEN_TABLE,
    TokenizedTexts,
    count_values,
)

_BIAS_SLOT, _DOUBLED_WORD_SLOT, _FIRST_HASHED_SLOT = range(3)


@dataclass(frozen=True)
class NgramFeatures:
    """Word and punctuation n-grams of up to ``max_width`` tokens, hashed into ``size`` slots.

    Repeated-word bigrams also share one slot, since each is too rare to learn individually. A
    slot's value is the square root of its relative frequency, which normalizes for text length.
    """

    size: int = 1 << 20
    max_width: int = 2

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format (rows, slots, values), one row per text."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
        entries = []
        for tokens in (words, TokenizedTexts(texts, PUNCTUATION_TOKEN_TABLE)):
            for width in range(1, self.max_width + 1):
                hashes, text_indices, starts = tokens.ngrams(width)
                slots = (hashes % (self.size - _FIRST_HASHED_SLOT)).view(np.int64)
                entries.append(text_indices << 32 | slots + _FIRST_HASHED_SLOT)
                if tokens is words and width == 2:
                    is_repeated = words.hashes[starts] == words.hashes[starts + 1]
                    entries.append(text_indices[is_repeated] << 32 | _DOUBLED_WORD_SLOT)
        entries.append(np.arange(len(texts)) << 32 | _BIAS_SLOT)
        packed_indices, counts = count_values(np.concatenate(entries))
        rows = packed_indices >> 32
        slots = packed_indices & 0xFFFFFFFF
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return rows, slots, np.where(slots == _BIAS_SLOT, 1, values)


@dataclass(frozen=True)
class FtrlConfig:
    """Learning rate, regularization and sample size settings for FTRL.

    The model is trained on the ``max_rows`` labeled documents with the lowest id hashes.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5
    max_rows: int = 24_000
    shard_rows: int = 4_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated ``(z, n)`` state for one training example's slots."""
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per feature slot. Most weights are zero."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its text.

        Null or empty texts use only the bias, long texts are not truncated, and identical texts
        score the same regardless of id. Extra columns are ignored, and empty input returns no rows.
        """
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                rows, slots, values = features.of(batch["text"].to_pylist())
                margins = np.bincount(rows, weights.value[slots] * values)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
                )

        texts = docs.select(document_id(), text_bytes())
        return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: NgramFeatures = NgramFeatures(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityClassifier:
    """Train a classifier on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Null ids and labels are ignored, conflicting labels are averaged, and ``docs`` is deduplicated
    by id. If there are no labels, every score is 0.5.
    """
    targets = labels.select(
        document_id(), F.col(label_col).cast("double").alias("label")
    ).dropna()
    targets = targets.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = targets.orderBy(F.xxhash64("doc_id")).limit(ftrl.max_rows)
    n_shards = max(math.ceil(sample.count() / ftrl.shard_rows), 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = list(_iter_examples(shard.sort_by("doc_id"), features))
        z, n = np.zeros((2, features.size))
        for epoch in range(ftrl.epochs):
            for index in np.random.default_rng(epoch).permutation(len(examples)):
                slots, values, target = examples[index]
                z[slots], n[slots] = ftrl.step(z[slots], n[slots], values, target)
        slots = np.flatnonzero(n)
        return pa.table({"slot": slots, "z": z[slots], "n": n[slots]})

    state = (
        docs.select(document_id(), text_bytes())
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(F.pmod(F.hash(F.lit("shard"), "doc_id"), F.lit(n_shards)))
        .applyInArrow(train_shard, "slot bigint, z double, n double")
        .groupBy("slot")
        .agg(*((F.sum(name) / n_shards).alias(name) for name in "zn"))
        .filter(F.abs("z") > ftrl.l1)
        .toArrow()
    )
    weights = np.zeros(features.size, np.float32)
    weights[state["slot"].to_numpy()] = ftrl.weights(
        state["z"].to_numpy(), state["n"].to_numpy()
    )
    return QualityClassifier(features, weights)


def _iter_examples(
    shard: pa.Table, features: NgramFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    for batch in split_batches(shard.to_batches()):
        rows, slots, values = features.of(batch["text"].to_pylist())
        slots = slots.astype(np.int32)
        values = values.astype(np.float32)
        spans = pairwise(np.searchsorted(rows, np.arange(batch.num_rows + 1)))
        for (start, end), label in zip(spans, batch["label"].to_pylist(), strict=True):
            yield slots[start:end], values[start:end], label


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
