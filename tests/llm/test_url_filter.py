"""Tests for URL filtering. All hostnames are fictitious."""

import math
import re
from itertools import pairwise, product

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.model import assert_rows
from weirhouse.llm import queries
from weirhouse.llm.url_filter import (
    find_best_segmentation,
    count_words_in_pages,
    filter_urls,
    compute_naive_bayes_log_odds,
    segment_names,
)
from weirhouse.runtime import create_local_dataframe

RULES_SCHEMA = "host string, path string, verdict string"
SPAM_WORDS = "lucky spin bonus cash win slots".split()
BENIGN_WORDS = "garden city news book river school".split()


def word_counts(spark):
    html = (
        f"<p class='hidden'>{' '.join(SPAM_WORDS + BENIGN_WORDS).title()} cheap</p> 1 < 2 "
        * 20
    )
    return count_words_in_pages(
        create_local_dataframe(spark, [(html,), (None,)], "html string")
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string")
    )


def reference_rule_match(url, rules):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1]),
            default=(None, None),
        ),
    )


def test_viterbi_finds_minimum_cost_segmentation():
    costs = {"a": 3.0, "ab": 2.5, "ba": 2.0, "bab": 6.1}

    def compute_cost(words):
        return sum(costs.get(word, 1 + len(word) * math.log(10)) for word in words)

    for name in map("".join, product("abc", repeat=5)):
        split_points = (
            [i for i, bit in enumerate(mask, 1) if bit]
            for mask in product((0, 1), repeat=4)
        )
        candidates = (
            [name[start:end] for start, end in pairwise([0, *points, 5])]
            for points in split_points
        )
        actual = find_best_segmentation(name, costs, 1)
        assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
            min(map(compute_cost, candidates))
        )


def test_names_are_segmented_using_page_vocabulary(spark):
    names_df = create_local_dataframe(
        spark, [("cheappills",), ("citynewsqq",), ("hidden",)] * 2, "name string"
    )
    assert_rows(
        segment_names(names_df, word_counts(spark)).select("words"),
        [(["cheap", "pills"],), (["city", "news", "qq"],), (["hidden"],)],
    )


def test_log_odds_match_multinomial_naive_bayes(spark, workspace):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (4, "a"),
        (4, "a"),
        (4, "new"),
    ]
    tokens_df = create_local_dataframe(spark, rows, "address int, token string")
    labels_df = create_local_dataframe(
        spark, [(1, True), (2, False), (3, False)], "address int, blocked boolean"
    )
    log_odds = dict(
        compute_naive_bayes_log_odds(tokens_df, labels_df, workspace).collect()
    )
    assert log_odds[4] == pytest.approx(
        math.log(1 / 2 * (2.1 / 2.2 / (1.1 / 3.2)) ** 2), abs=1e-6
    )


def test_unseen_compound_hostnames_are_classified_by_their_words(spark, workspace):
    labeled_urls = [
        (f"https://{first}{second}.example.net/", verdict)
        for words, verdict in ((SPAM_WORDS, "block"), (BENIGN_WORDS, "allow"))
        for first, second in product(words, repeat=2)
    ]
    train_df = create_local_dataframe(
        spark, [*labeled_urls[::2], (None, "block")], "url string, verdict string"
    )
    holdout_df = pages(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(labeled_urls[1::2])]
    )
    verdicts_df = filter_urls(
        holdout_df,
        create_local_dataframe(spark, [], RULES_SCHEMA),
        word_counts(spark),
        workspace,
        train_df,
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict"),
        [(i, label) for i, (_, label) in enumerate(labeled_urls[1::2])],
    )


@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_urls_use_longest_matching_rule(spark, workspace):
    rules = [*queries.URL_RULES, ("net", "/tie", "allow"), ("net", "/tie", "block")]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "HTTP://A.EXAMPLE.ORG/es/1?x#y",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org?/es/",
        "http://example.org:80/es/",
        "x://É.example.org/en/12\n3",
        "http://example.net/tie",
        "http://example.com/de/?u=http://example.com/fr/",
        f"http://{'a.' * 500}org/{'b' * 5000}",
    ]
    rows = [*enumerate(urls), (5, urls[5]), (None, urls[6])]
    rules_df = create_local_dataframe(
        spark, [*rules, (None, "/", "block")], RULES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages(spark, rows), rules_df, word_counts(spark), workspace
    )
    expected_matches = [
        (page_id, *reference_rule_match(url, rules)) for page_id, url in rows
    ]
    assert_rows(
        verdicts_df.drop("log_odds"),
        [(*row[:4], row[4] or "allow") for row in expected_matches],
    )


def test_classifier_blocks_only_spam_hosts_among_unmatched_sample_urls(
    spark, corpus_dir, sample
):
    expected = []
    for page_id, url in sample("pages", "url").items():
        host, path, rule, verdict = reference_rule_match(url, queries.URL_RULES)
        spam_match = re.search("casino|bets|pills|adult|spam|ads", host)
        expected.append(
            (page_id, host, path, rule, verdict or ("block" if spam_match else "allow"))
        )
    assert_rows(queries.url_verdicts(spark, corpus_dir).drop("log_odds"), expected)


def test_empty_input_returns_no_verdicts(spark, workspace):
    rules_df = create_local_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    counts_df = word_counts(spark).limit(0)
    assert filter_urls(pages(spark, []), rules_df, counts_df, workspace).count() == 0
