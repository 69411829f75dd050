"""Count byte-pair encoding (BPE) tokens without generating token ids."""

from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from weirhouse.llm.corpus import (
    split_batches,
    document_id,
    cache_per_worker,
    text_bytes,
)
from weirhouse.llm.tokenizer import WordCache

_BLOCK_BYTES = 4 << 20
_SPACE_MARK = "▁"
_VALIDATION_TEXT = (
    "Counting  the tokens of 1,234 naïve <s> sentences\n\t\U0001f9ff unquestionably. "
)


def count_merges(word: str, get_rank: Callable[[str], float | None]) -> int:
    """Count the BPE merges applied to ``word``, starting from single characters.

    Symbols are stored as a doubly linked list of character positions. A min-heap holds candidate
    pairs, ordered by rank and then position. Pairs invalidated by an earlier merge stay in the heap
    and are skipped when popped (lazy deletion), so each word takes O(n log n) time.
    """
    length = len(word)
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(length - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        prev_start = prev_pos[left]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, left, end))
        if end < length and (rank := get_rank(word[left:next_end])) is not None:
            heappush(heap, (rank, left, end, next_end))
    return n_merges


class TokenCounter:
    """Token counter for SentencePiece BPE models with byte fallback. Other models are rejected.

    SentencePiece is only used to read the vocabulary and normalize text. An out-of-vocabulary
    character becomes one symbol per byte, and these never merge.
    """

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ranks = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): -processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._memo = WordCache(
            self._borders(), lambda words: map(self._count_word, words)
        )
        # User-defined symbols have no merge rank, so BPE merging would miss them.
        sample_text = " ".join(
            [
                _VALIDATION_TEXT,
                *(piece for piece, rank in self._ranks.items() if rank == 0),
            ]
        )
        if self.count([sample_text.encode()])[0] != len(processor.encode(sample_text)):
            raise ValueError(
                "expected a BPE model with byte fallback and no user-defined symbols"
            )

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each UTF-8 text."""
        normalized = (self._model.normalize(text.decode()) for text in texts)
        normalized_bytes = [
            text.replace(_SPACE_MARK, " ").encode() for text in normalized
        ]
        counts, indices, offsets = self._memo.look_up(normalized_bytes)
        prefix_sums = np.cumulative_sum(
            np.array(counts, np.int64)[indices], include_initial=True
        )
        return np.diff(prefix_sums[offsets])

    def _count_word(self, word: str) -> int:
        oov_chars = [char for char in word if char not in self._ranks]
        n_symbols = len(word) - len(oov_chars) + len("".join(oov_chars).encode())
        return n_symbols - count_merges(word, self._ranks.get)

    def _borders(self) -> np.ndarray:
        """Return a mask of safe splits: character boundaries whose byte pair occurs in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. A
    null or empty text has no tokens. Among pairs of equal rank the leftmost merges first. Duplicate
    rows and rows with a null id are counted normally, and there is no length limit. Extra columns
    are ignored, and empty input returns no rows.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, Path(model_path).read_bytes()
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            texts = batch["text"].to_pylist()
            counts = {
                "n_bytes": list(map(len, texts)),
                "n_tokens": get_counter().count(texts),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return docs.select(document_id(), text_bytes()).mapInArrow(
        count_partition_tokens, schema
    )
