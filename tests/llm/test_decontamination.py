"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.support import documents, edge_case_rows, prose, with_conflicting_columns
from tests.support.model import assert_rows
from weirhouse.llm import queries
from weirhouse.llm.decontamination import OverlapConfig, find_contamination
from weirhouse.runtime import create_local_dataframe


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string")
    )


@pytest.mark.usefixtures("without_broadcast")
def test_contamination_matches_brute_force_on_edge_cases(spark, workspace):
    passage = prose("item", 30)
    words = passage.split()
    items = [
        *[(10, passage)] * 2,
        (9, " ".join(words[5:25])),
        (None, " ".join(["ab"] * 12)),
        (3, "ONE"),
        (4, "naïve café"),
        (5, "it s two spaces and"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        passage,
        f"{prose(1, 20)} {passage.title()} {prose(2, 5)} {passage}",
        " ".join(words[:9]),
        "--".join(words[:10]),
        " ".join(words[-10:]),
        " ".join(words[::-1]),
        " ".join([*words[:14], "other", *words[15:]]),
    ]
    rows = [
        *enumerate(texts + [passage] * 30),
        *edge_case_rows(),
        (None, passage),
        (0, passage),
    ]
    overlap_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), workspace
    )
    assert_rows(overlap_df.drop("key"), list(brute_force_contamination(rows, items)))


def test_contamination_matches_brute_force_on_sample(spark, corpus_dir, sample):
    expected = []
    tables = (sample(table, "text").items() for table in ("documents", "benchmark"))
    for doc_id, n_words, n_hit, item_ids in brute_force_contamination(*tables):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_lower_containment_threshold_detects_single_word_substitutions(
    spark, workspace
):
    item = "a b c d e f g h i j"
    texts = [item.replace(letter, "x") for letter in item.split()] + [
        "a b x d e f x h i j"
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, [(1, item)])
    overlap_df = find_contamination(
        docs, benchmark_df, workspace, OverlapConfig(min_containment=0.625)
    )
    assert_rows(overlap_df.select("doc_id", "n_hit"), list(enumerate([10] * 10 + [0])))


def test_empty_inputs_produce_no_hits(spark, workspace):
    rows = [(1, "some words")]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, rows), workspace
        ).count()
        == 0
    )
    overlap_df = find_contamination(
        documents(spark, rows), benchmark(spark, []), workspace
    )
    assert_rows(overlap_df.drop("key"), [(1, 2, 0, [])])
