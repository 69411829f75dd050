"""Test quality rules against reference metrics and risk bounds, and held-out classifier accuracy."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, junk, edge_case_rows, prose
from tests.support.model import assert_rows
from weirhouse.llm import queries
from weirhouse.llm.quality_classifier import FtrlConfig, train_quality_classifier
from weirhouse.llm.quality_rules import (
    RiskControlConfig,
    binomial_p_value,
    calibrate_cutoffs,
    evaluate_quality,
    measure_documents,
)
from weirhouse.runtime import create_local_dataframe

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_unlabeled_edge_case_rows_use_base_rules(spark, workspace):
    threshold_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    rows = [*edge_case_rows(), (1, "a\n \na\n \na \n#*$%&|<>"), (2, threshold_text)]
    quality_df = evaluate_quality(documents(spark, rows), labels(spark, []), workspace)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_sample_metrics_match_reference_and_good_documents_are_kept(
    spark, corpus_dir, sample
):
    quality_df = queries.quality_rule_verdicts(spark, corpus_dir)
    expected = [
        (n, *reference_metrics(text)) for n, text in sample("documents", "text").items()
    ]
    assert_rows(quality_df.select("doc_id", *METRIC_COLUMNS), expected)
    labels_by_id = sample("labels", "quality")
    passing_rows = quality_df.filter("NOT base_failed").collect()
    counts = Counter((labels_by_id.get(row.doc_id), row.kept) for row in passing_rows)
    assert counts[1, False] <= 0.02 * counts[1, True] and counts[0, False] > 0


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, corpus_dir):
    metrics_df = measure_documents(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    assert not re.search(
        "Python|Arrow|Exchange", metrics_df._jdf.queryExecution().toString()
    )


def test_binomial_p_value_matches_exact_cdf(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 150),
        (22, 700),
        (450, 10_000),
        (1400, 30_000),
    ]
    df = create_local_dataframe(spark, cases, "k bigint, n bigint")
    for k, n, p_value in df.withColumn(
        "p", binomial_p_value(df.k, df.n, 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert p_value == pytest.approx(float(expected), rel=1e-9)


def test_calibrates_only_strata_with_enough_labels(spark, workspace):
    junk_ids = {n for n in range(900) if n % 7 == 0}
    strata = ["en"] * 430 + [None] * 430 + ["rare"] * 40
    rows = [
        (n, (junk if n in junk_ids else prose)(n, 80), lang)
        for n, lang in enumerate(strata)
    ]
    label_rows = [(n, int(n not in junk_ids)) for n in range(900)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (3, 1),
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), labels(spark, label_rows), workspace
    )
    assert_rows(
        quality_df.filter("NOT kept").select("doc_id"),
        [(n,) for n in junk_ids if n < 860],
    )


def test_risk_bound_holds_when_stricter_cutoffs_would_reduce_total_error(
    spark, workspace
):
    # The symbol ratios of good and bad documents overlap, and most documents are bad.
    symbols_expr = "pmod(xxhash64(id, 1), 100) + if(id % 4 = 0, 0, 60)"
    metrics_df = spark.range(40_000).selectExpr(
        "named_struct('doc_id', id, 'text_hash', xxhash64(id)) AS key",
        "string(id % 5) AS stratum",
        f"{symbols_expr} AS n_symbols",
        *(f"1000 AS {name}" for name in ("word_chars", "n_words", "n_lines")),
        *(
            f"0 AS n_{name}"
            for name in ("capitals", "dup_lines", "repeat_words", "stutter_words")
        ),
        "false AS base_failed",
    )
    labels_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS quality"
    )
    strata = calibrate_cutoffs(
        metrics_df, labels_df, workspace, RiskControlConfig()
    ).collect()
    assert len(strata) == 5
    for stratum in strata:
        true_risk = (
            sum(count / 1000 > stratum.cutoffs.symbols for count in range(100)) / 100
        )
        assert (
            true_risk <= 0.05
            and stratum.cutoffs.symbols < 0.11
            and stratum.p_value <= 0.1 / 5
        )


def test_classifier_accuracy_on_held_out_rows(spark, corpus_dir, sample):
    labels_by_id = sample("labels", "quality")
    scores = queries.quality_scores(spark, corpus_dir).collect()
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in labels_by_id
    ]
    assert len(scores) == len(sample("documents", "text"))
    assert (
        np.mean([row.predicted == labels_by_id[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_sharded_training_on_capped_sample_generalizes_and_scores_edge_cases(spark):
    rows = [(n, (prose if n % 5 else junk)(n, 60)) for n in range(600)]
    label_rows = [(n, int(n % 5 > 0)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (9000, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    model = train_quality_classifier(
        docs, labels(spark, label_rows), ftrl=FtrlConfig(max_rows=400, shard_rows=150)
    )
    scores_df = model.score(docs)
    assert scores_df.filter(F.col("score").between(0, 1)).count() == docs.count()
    held_out_df = scores_df.filter("doc_id BETWEEN 500 AND 599").selectExpr(
        "doc_id", "score > 0.5"
    )
    assert_rows(held_out_df, [(n, n % 5 > 0) for n in range(500, 600)])


def test_unregularized_ftrl_matches_adagrad():
    ftrl = FtrlConfig(l1=0, l2=0)
    rng = np.random.default_rng(0)
    z, n, weights, squared_gradient_sum = np.zeros((4, 3))
    for features, label in zip(
        rng.random((20, 3)), rng.integers(2, size=20), strict=True
    ):
        z, n = ftrl.step(z, n, features, label)
        gradient = (1 / (1 + math.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= ftrl.alpha * gradient / (ftrl.beta + np.sqrt(squared_gradient_sum))
    assert ftrl.weights(z, n) == pytest.approx(weights)
    assert not FtrlConfig(l1=100).weights(z, n).any()


def test_rules_and_classifier_handle_empty_inputs(spark, workspace):
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df, labels(spark, [(1, 1)]), workspace).count() == 0
    model = train_quality_classifier(empty_df, labels(spark, []))
    assert model.score(empty_df).count() == 0
    assert_rows(model.score(documents(spark, [(1, "any text")])), [(1, 0.5)])
