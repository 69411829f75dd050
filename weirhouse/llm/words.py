"""Vectorized word tokenization and n-gram hashing for batches of texts, using flat arrays."""

import string
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


WHITESPACE_TOKEN_TABLE = build_translation_table(string.whitespace.encode())
ALPHANUMERIC_TOKEN_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
PUNCTUATION_TOKEN_TABLE = build_translation_table(
    set(range(256)) - set(string.punctuation.encode())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order affects the result."""
    combined, *rest = columns
    for column in rest:
        combined = combined * _HASH_MULTIPLIER + column
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


class TokenizedTexts:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, at indices ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._buffer, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``, which must not be empty."""
        return self._buffer[self._starts[start] : self._ends[end - 1]].split()

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and starting word index of each n-gram within a text."""
        counts = np.maximum(self.counts - n + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        n_windows = max(len(self.hashes) - n + 1, 0)
        hashes = combine_hashes(
            self.hashes[offset : offset + n_windows] for offset in range(n)
        )
        return hashes[starts], np.repeat(np.arange(len(counts)), counts), starts

    def _hash_words(self) -> np.ndarray:
        """Hash all words in vectorized passes, eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )
        lengths = self._ends - self._starts
        prefixes = uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self._starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        spans = zip(
            self._starts[pending].tolist(), self._ends[pending].tolist(), strict=True
        )
        digests = (
            xxhash.xxh3_64_intdigest(self._buffer[start:end]) for start, end in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes
