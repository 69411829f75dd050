"""Tests for token counting, token files and sequence packing against the reference tokenizers."""

import io
import math
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, documents, edge_case_rows, prose
from tests.support.model import assert_rows, group_by, collect_rows
from weirhouse.llm import queries
from weirhouse.llm.packing import (
    NUM_TERM_BUCKETS,
    Bm25Index,
    CorpusStatistics,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from weirhouse.llm.token_counts import TokenCounter, count_merges, count_tokens
from weirhouse.llm.token_files import (
    DOCUMENT_DTYPE,
    TokenFile,
    TokenLayout,
    read_tokens,
    write_token_file,
    write_tokens,
)
from weirhouse.llm.tokenizer import Encoder, tokenizer_file
from weirhouse.llm.words import ALPHANUMERIC_TOKEN_TABLE, TokenizedTexts

SENTENCEPIECE_BPE = tokenizer_file(queries.COUNTING_VOCABULARY)
WORD_BPE = tokenizer_file(queries.STORAGE_VOCABULARY)
BYTE_BPE = tokenizer_file(queries.PACKING_VOCABULARY)

FRAGMENTS = [
    *set("".join(filter(None, EDGE_CASE_TEXTS))),
    "the",
    " ",
    "  ",
    "'s",
    "12",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(sorted(FRAGMENTS)) | st.text(max_size=2), max_size=30
).map("".join)

load_reference_tokenizer = cache(Tokenizer.from_file)


@cache
def encoder(path):
    return Encoder(Path(path).read_text())


@cache
def counters():
    return TokenCounter(Path(SENTENCEPIECE_BPE).read_bytes()), SentencePieceProcessor(
        model_file=SENTENCEPIECE_BPE
    )


def encode_to_bytes(path, text, eos_id):
    ids = (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )
    return np.array([*ids, eos_id], "<u4").tobytes()


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(path, texts):
    ids, lengths = encoder(path).encode([text.encode() for text in texts], 7)
    actual = [part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [encode_to_bytes(path, text, 7) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str()).encode([b"One, two.\nThree"], 0)
    assert ids[:-1].tolist() == tokenizer.encode("One, two.\nThree").ids


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("weirhouse.llm.tokenizer.MEMO_WORDS", 20)
    for seed in range(4):
        text = prose(seed, 100)
        assert encoder(BYTE_BPE).encode([text.encode()], 0)[
            0
        ].tobytes() == encode_to_bytes(BYTE_BPE, text, 0)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_counts_match_sentencepiece(texts):
    counter, model = counters()
    actual = counter.count([text.encode() for text in texts])
    assert actual.tolist() == [len(model.encode(text)) for text in texts]


def test_leftmost_pair_merges_first_on_rank_tie():
    assert count_merges("abc", {"ab": 1, "bc": 1}.get) == 1
    assert count_merges("abcd", {"ab": 1, "bc": 1, "cd": 1}.get) == 2
    assert count_merges("abcd", {"ab": 1, "bc": 0, "cd": 1}.get) == 1


def test_count_tokens_handles_edge_case_rows(spark):
    model = counters()[1]
    texts = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(model.encode(text))) for doc_id, text in texts
    ]
    assert_rows(
        count_tokens(documents(spark, edge_case_rows()), SENTENCEPIECE_BPE), expected
    )


def test_sample_token_counts_match_reference(spark, corpus_dir, sample):
    texts = sample("documents", "text")
    counts = {doc_id: len(counters()[1].encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_rows(queries.document_token_counts(spark, corpus_dir), expected)


def make_token_file(ids, layout):
    sink = io.BytesIO()
    write_token_file(
        sink, [(np.array([(1, True, len(ids))], DOCUMENT_DTYPE), ids)], layout
    )
    return sink


@pytest.mark.parametrize("planes", ["byte", "bit"])
@given(
    values=st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=60), data=st.data()
)
def test_token_file_round_trips_any_range(planes, values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    file = TokenFile(
        make_token_file(np.array(values, "<u4"), TokenLayout(planes, chunk_ids=11))
    )
    assert file.read(start, end).tolist() == values[start:end]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_file_compresses_unused_high_planes_and_detects_corruption(planes):
    ids = np.random.default_rng(0).integers(0, 1 << 16, 100_000).astype("<u4")
    buffer = make_token_file(ids, TokenLayout(planes))
    assert len(buffer.getvalue()) < 2.05 * len(ids)
    buffer.getbuffer()[500] ^= 1
    with pytest.raises(zstandard.ZstdError):
        TokenFile(buffer).read(0, 1)
    assert TokenFile(buffer).read(99_999, 100_000) == ids[-1]


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, workspace, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = edge_case_rows()[::-1]
    layout = TokenLayout("bit", chunk_ids=1000, file_ids=10)
    write_tokens(documents(spark, rows), workspace.root, WORD_BPE, 1, layout)
    (workspace.root / "00000000-000000-lost.ids").write_text("what a lost attempt left")

    stored_rows = sorted(
        read_tokens(workspace.root).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, encode_to_bytes(WORD_BPE, text, 1)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), workspace.root, WORD_BPE, 1)


def test_sample_stored_token_ids_match_reference(spark, corpus_dir, sample):
    expected, start = [], 0
    for doc_id, text in sorted(sample("documents", "text").items()):
        ids = encode_to_bytes(WORD_BPE, text, 1)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.stored_token_ids(spark, corpus_dir), expected)


def sequence_sizes(pieces):
    """Return the unpadded length of each sequence, asserting that its pieces are contiguous."""
    sizes = []
    for sequence_pieces in group_by(pieces, lambda piece: piece.sequence_id).values():
        sequence_pieces = sorted(sequence_pieces, key=lambda piece: piece.offset)
        end_offsets = list(accumulate(piece.length for piece in sequence_pieces))
        assert [piece.offset for piece in sequence_pieces] == [0, *end_offsets[:-1]]
        sizes.append(end_offsets[-1])
    return sizes


def test_sample_packing_preserves_all_tokens_and_fills_sequences(
    spark, corpus_dir, sample
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    pieces_by_doc = group_by(pieces, lambda piece: piece.doc_id)
    for doc_id, text in sample("documents", "text").items():
        ids = encode_to_bytes(BYTE_BPE, text, 0)
        position = 0
        for piece in sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start):
            checksum = zlib.crc32(ids[4 * position : 4 * (position + piece.length)])
            assert (piece.start, piece.ids_crc32, 4 * piece.doc_tokens) == (
                position,
                checksum,
                len(ids),
            )
            position += piece.length
        assert 4 * position == len(ids)
    assert set(sorted(sequence_sizes(pieces))[1:]) == {1024}


def test_packing_edge_case_and_duplicate_rows_is_independent_of_partitioning(spark):
    rows = edge_case_rows() + [(5, "the very same row")] * 200
    config = PackingConfig(window=96, shard_bytes=5000)
    packed_df = pack_documents(documents(spark, rows), BYTE_BPE, config)
    pieces = packed_df.collect()
    assert max(sequence_sizes(pieces)) == 96

    def enumerate_tokens(doc_id, start, ids):
        return [
            (doc_id, *entry)
            for entry in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    actual = Counter(
        x
        for piece in pieces
        for x in enumerate_tokens(piece.doc_id, piece.start, piece.ids)
    )
    assert actual == Counter(
        x
        for doc_id, text in rows
        for x in enumerate_tokens(doc_id, 0, encode_to_bytes(BYTE_BPE, text, 0))
    )
    assert_rows(
        pack_documents(documents(spark, rows[::-1]), BYTE_BPE, config),
        collect_rows(packed_df),
    )


def test_sequences_group_related_documents_and_are_padded(spark):
    topics = "river water boat fish", "stars orbit moon planet", "bread flour oven cake"
    rows = [(doc_id, topics[doc_id % 3]) for doc_id in range(17)]
    pieces_df = pack_documents(
        documents(spark, rows), BYTE_BPE, PackingConfig(window=15)
    )
    sequences = (
        assemble_sequences(pieces_df, 15, pad_id=9).orderBy("sequence_id").collect()
    )
    assert all(len({doc_id % 3 for doc_id in row.doc_ids}) == 1 for row in sequences)
    assert [row.n_tokens for row in sequences] == [15] * 5 + [10]
    assert (
        sequences[-1].ids
        == 2 * encode_to_bytes(BYTE_BPE, topics[2], 0) + 5 * b"\x09\0\0\0"
    )


def test_neighbour_ranking_matches_reference_bm25():
    texts = [
        prose(i, 20 + 3 * i).replace(",", "").replace(".", "").lower()
        for i in range(40)
    ]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    totals = np.zeros(CorpusStatistics.SIZE, np.int64)
    buckets = (
        TokenizedTexts([" ".join(doc_freqs).encode()], ALPHANUMERIC_TOKEN_TABLE).hashes
        % NUM_TERM_BUCKETS
    )
    totals[buckets], totals[-2:] = list(doc_freqs.values()), (
        40,
        sum(tf.total() for tf in term_freqs),
    )

    def score(tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * 40 / totals[-1])
        idf = {word: math.log(41 / (doc_freqs[word] + 0.5)) for word in term_freqs[0]}
        return sum(
            idf[word] * tf[word] * 2.2 / (tf[word] + length_norm) for word in idf
        )

    index = Bm25Index(
        [text.encode() for text in texts], CorpusStatistics(totals), PackingConfig()
    )
    assert next(index.neighbours(None)) == 0
    assert list(index.neighbours(0)) == sorted(
        range(1, 40), key=lambda i: -score(term_freqs[i])
    )


def test_empty_input_returns_no_rows(spark, workspace):
    empty_df = documents(spark, [])
    write_tokens(empty_df, workspace.root, WORD_BPE, 1)
    assert read_tokens(workspace.root).count() == 0
    assert count_tokens(empty_df, SENTENCEPIECE_BPE).count() == 0
    assert pack_documents(empty_df, BYTE_BPE).count() == 0
