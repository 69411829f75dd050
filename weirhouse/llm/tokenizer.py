"""Tokenize texts using a word-level cache, so each distinct word is encoded only once."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weirhouse.llm.corpus import cache_per_worker

ID_TYPE = np.dtype("<u4")
MEMO_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_LATIN_WORD_PATTERN = re.compile("[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_VALIDATION_TEXT = (
    "It's a  test, e.g. of\n\n 12.5 Café camelCase\xa0 words .\nThe end.\nYes,  \n"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_word_boundary_table(special_tokens: Sequence[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that word-splitting tokenizers always split."""
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[0x21:, list(b" \n")] = True
    boundary_table[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            boundary_table[pair] = False
    return boundary_table


class WordCache:
    """Splits texts at boundaries that no token can span and caches a result for each word.

    ``boundary_table`` indicates whether to split between two adjacent bytes. When the cache is full,
    it retains the older half of its entries, which contains the most common words.
    """

    def __init__(
        self, boundary_table: np.ndarray, compute: Callable[[list[str]], Iterable]
    ):
        self._borders = boundary_table.T.ravel()
        self._compute = compute
        self._known = {}

    def look_up(self, texts: Sequence[bytes]) -> tuple[list, np.ndarray, np.ndarray]:
        """Return results per distinct word, each word's result index, and per-text word offsets."""
        words, word_offsets = self._cut(texts)
        encoded_words = words.dictionary_encode()
        distinct_words = encoded_words.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        results = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        computed = self._compute(
            [distinct_words[index].decode() for index in cache_misses]
        )
        for index, result in zip(cache_misses, computed, strict=True):
            results[index] = result
            if len(distinct_words[index]) <= MAX_CACHED_WORD_BYTES:
                self._known[distinct_words[index]] = result
        if len(self._known) > MEMO_WORDS:
            self._known = dict(islice(self._known.items(), MEMO_WORDS // 2))
        return results, encoded_words.indices.to_numpy(), word_offsets

    def _cut(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        buffer = b"".join([b"  ", *texts, b" "])
        text_starts = np.cumsum([2, *map(len, texts)])
        byte_pairs = np.ndarray(len(buffer) - 1, "<u2", buffer, strides=(1,))
        boundaries = np.flatnonzero(self._borders.take(byte_pairs)) + 1
        is_word_start = np.zeros(len(buffer), bool)
        is_word_start[
            boundaries[
                ~_UNICODE_SPACE_BYTE_MASK[
                    np.frombuffer(buffer, np.uint8)[boundaries - 2]
                ]
            ]
        ] = True
        is_word_start[text_starts] = True
        offsets = np.flatnonzero(is_word_start[2:]) + 2
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(buffer)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words, np.searchsorted(offsets, text_starts)


class Encoder:
    """Produces the same token IDs as the ``tokenizers`` library, without adding special tokens.

    Words of Latin letters need no pre-tokenization, so they are normalized character by character
    and passed directly to the tokenizer's model. If this fast path changes the encoding of a
    validation text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = [self._spell(chr(code_point)) for code_point in range(256)]
        self._spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))
        self._line_feed = self._encode_whole("\n")
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = WordCache(
            build_word_boundary_table(added_tokens), self._encode_words
        )
        validation_text = " ".join([_VALIDATION_TEXT, *added_tokens])
        if self.encode([validation_text.encode()], 0)[0][
            :-1
        ].tobytes() != self._encode_whole(validation_text):
            self._memo = WordCache(
                np.zeros((256, 256), bool), partial(map, self._encode_whole)
            )

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and per-text counts."""
        results, result_indices, word_offsets = self._memo.look_up(texts)
        _, byte_offsets, data = (
            pa.array(results, pa.large_binary()).take(result_indices).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[word_offsets] // ID_TYPE.itemsize
        )
        ids = np.frombuffer(data, ID_TYPE, token_offsets[-1])
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if _LATIN_WORD_PATTERN.fullmatch(word):
                tokens = tokenize(word.lstrip("\n").translate(self._spelling))
                ids = array("I", [token.id for token in tokens]).tobytes()
                yield self._line_feed + ids if word[0] == "\n" else ids
            else:
                yield self._encode_whole(word)

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spell(self, text: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            text = "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for an encoder cached per worker. Only the driver needs access to the file."""
    return cache_per_worker(spark, Encoder, Path(path).read_text(encoding="utf-8"))
