"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, prose
from tests.support.model import assert_rows
from weirhouse.llm import components, near_duplicates, queries
from weirhouse.llm.components import connected_components
from weirhouse.llm.near_duplicates import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from weirhouse.runtime import create_local_dataframe


def shingles(text, shingle_size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def flood_fill_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_near_duplicates(rows, shingle_size):
    shingled = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    eligible = [
        (doc_id, ngrams) for doc_id, ngrams in shingled if ngrams and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, ngrams_a), (b, ngrams_b) in combinations(eligible, 2)
        if 180 * len(ngrams_a & ngrams_b) >= 80 * (len(ngrams_a) + len(ngrams_b))
    ]
    component_ids = flood_fill_components(edges)
    return [
        (doc_id, len(ngrams), component_ids.get(doc_id, doc_id))
        for doc_id, ngrams in shingled
    ]


def adversarial_texts():
    """Generate hard cases for near-duplicate detection.

    Covers groups near the similarity threshold with no central document, a chain of overlapping
    texts, exact duplicates, and texts that share a boilerplate passage.
    """
    rng, texts = random.Random(3), []
    for group, size in enumerate((3, 10, 30, 120)):
        for _ in range(size):
            words = prose(f"group {group}", 150).split()
            for _ in range(rng.choice((1, 2, 2, 2, 2, 3, 3))):
                words[rng.randrange(150)] = f"new{rng.randrange(9)}"
            texts.append(" ".join(words))
    chain_words = prose("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [
        f"{prose('passage', 60)} {prose(n, rng.randrange(5, 40))}" for n in range(100)
    ]
    threshold_words = [f"w{n}" for n in range(14)]
    texts += [" ".join(threshold_words[:size]) for size in (14, 12, 10)]
    texts += [
        "Short Text",
        "short\n text",
        "short text two",
        "É",
        "é",
        "a " * 5,
        "A " * 50,
    ]
    texts += [prose("copy", 50)] * 150
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.usefixtures("without_broadcast")
def test_groups_match_brute_force_on_adversarial_and_edge_cases(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("weirhouse.llm.corpus.MAX_BROADCAST_KEYS", 0)
    rows = adversarial_texts() + edge_case_rows()
    groups_df = find_near_duplicates(documents(spark, rows), workspace)
    assert_rows(groups_df.drop("key"), brute_force_near_duplicates(rows, 5))


def test_groups_match_brute_force_on_sample(spark, corpus_dir, sample):
    expected = brute_force_near_duplicates(sample("documents", "text").items(), 4)
    groups_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert_rows(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_large_groups_just_below_threshold_avoid_pairwise_comparison(
    spark, workspace, monkeypatch
):
    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    pair_counts = []
    original_confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    # Three variants of a text, each with two of three clauses, and 150 near-duplicates of each.
    variants = [
        " ".join([prose("core", 100), *(prose(clause, 16) for clause in clauses)])
        for clauses in combinations("pqr", 2)
    ]
    rows = [(n, f"{variants[n % 3]} copy{n}") for n in range(450)]
    groups_df = find_near_duplicates(documents(spark, rows), workspace)
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 3) for n in range(450)]
    )
    assert sum(pair_counts) <= 2 * len(rows)


def test_deduplication_keeps_one_row_per_group(spark, workspace):
    text = prose(1, 200)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, workspace)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_produces_no_groups(spark, workspace):
    assert find_near_duplicates(documents(spark, []), workspace).count() == 0


def test_minhash_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(size=16, seed=1, universe=5000)
    members = np.arange(0, 4500, 3, dtype=np.uint64)
    shifted = (np.roll(minhash.pi, shift) for shift in range(1, 17))
    assert list(minhash.signature(members)) == [
        pi[minhash.sigma[members]].min() for pi in shifted
    ]


def test_minhash_estimates_jaccard_similarity():
    minhash = CirculantMinHash(size=4000, seed=0)
    left = np.arange(90, dtype=np.uint64)
    right = np.arange(10, 100, dtype=np.uint64)
    estimated_jaccard = np.mean(minhash.signature(left) == minhash.signature(right))
    assert estimated_jaccard == pytest.approx(0.8, abs=0.025)


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark, workspace
):
    path = random.Random(0).sample(range(300), 300)
    edges = [*pairwise(path), *((999, n) for n in range(500, 700)), (400, 401)]
    edges += [*pairwise(range(-300, 0)), (401, 400), (400, 401), (450, 450)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), workspace
    )
    assert_rows(components_df, list(flood_fill_components(edges).items()))


@pytest.mark.usefixtures("without_broadcast")
def test_large_star_graph_converges_in_one_iteration(spark, workspace):
    edges_df = spark.range(1, 200_000).selectExpr("id AS a", "0L AS b")
    with patch.object(components, "_hubs", wraps=components._hubs) as hubs_spy:
        components_df = connected_components(edges_df, workspace)
    assert_rows(components_df.groupBy("component_id").count(), [(0, 200_000)])
    assert hubs_spy.call_count == 1
