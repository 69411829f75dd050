"""Test PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, edge_case_rows, prose
from tests.support.model import assert_rows
from weirhouse.llm import queries
from weirhouse.llm.pii import (
    SpanTrainingConfig,
    find_pii,
    mask_pii,
    mask_text,
    train_span_model,
)
from weirhouse.llm.pii_examples import planted_lines
from weirhouse.llm.pii_patterns import find_pattern_spans
from weirhouse.llm.span_model import Lattice

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é0",
    "b.c",
    "@d.e",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "4242",
    "4242424242424242",
]


def plain_matches(text):
    spans = []
    for pii_type, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            is_valid = (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 14 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            )
            spans += [(pii_type, *match.span())] * is_valid
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        documents(spark, [*edge_case_rows(), *((n, prose(n, 40)) for n in range(300))])
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == plain_matches(text)


@settings(max_examples=200, deadline=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_masked_text_has_no_pattern_matches(model, text):
    assert not plain_matches(mask_text(text, model))


def test_masks_long_character_runs_in_linear_time(model):
    text = f"{'a' * 500_000} {'1' * 500_000} x@example.com"
    assert mask_text(text, model).endswith("1 [EMAIL]")


def test_lattice_best_path_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    spans = [(0, 2), (0, 5), (2, 5), (3, 7), (5, 7), (6, 9)]
    for _ in range(20):
        scores, transitions = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
        transitions[0, 0] = 0
        weights = {}
        for labels in product(range(3), repeat=len(spans)):
            path, prev_end, total = [0], 0, 0.0
            for span_idx in np.flatnonzero(labels):
                start, end = spans[span_idx]
                total += (
                    scores[span_idx, labels[span_idx]] if start >= prev_end else -np.inf
                )
                path, prev_end = (
                    path + [0] * (start > prev_end) + [labels[span_idx]],
                    end,
                )
            weights[labels] = np.exp(
                total + sum(transitions[step] for step in pairwise([*path, 0]))
            )

        best_labels = max(weights, key=weights.get)
        assert Lattice(spans).best_path(scores, transitions) == {
            span_idx: label for span_idx, label in enumerate(best_labels) if label
        }
        marginals, _ = Lattice(spans).expectations(scores, transitions)
        for span_idx, label in product(range(len(spans)), (1, 2)):
            mass = sum(
                weight
                for labels, weight in weights.items()
                if labels[span_idx] == label
            )
            assert marginals[span_idx, label] == pytest.approx(
                mass / sum(weights.values())
            )


def test_exact_span_precision_and_recall_on_held_out_lines(model):
    lines = list(
        planted_lines([prose(f"unseen {n}", 40) for n in range(50)], 400, seed=1)
    )
    expected = {(line, span) for line, spans in lines for span in spans}
    predicted = {(line, span) for line, _ in lines for span in model.tag(line)}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jo [at] example [dot] org today", "write to [EMAIL] today"),
        (
            "ask Dr. Mira Holt or call (555) 010-4477 now",
            "ask Dr. [NAME] or call [PHONE] now",
        ),
        (
            "\U0001f600\nlives at 12 Maple Street, alone",
            "\U0001f600\nlives at [ADDRESS], alone",
        ),
        (
            "log in with password=k3Jd93mZq1 first",
            "log in with password=[SECRET] first",
        ),
        ("from 192.0.2.173 4242424242424242 came", "from [IP] [CARD] came"),
        ("Licensed under CC BY-NC 4.0.", None),
        ("Licensed under the Apache License, Version 2.0.", None),
        ("In 2019, 35% of the 1,250 boats cost $19.99 on 2024-02-29.", None),
    ],
)
def test_masks_pii_missed_by_regexes_and_preserves_non_pii_numbers(
    model, text, expected
):
    assert mask_text(text, model) == (expected or text)


def test_edge_case_rows_without_pii_are_unchanged(spark, model):
    docs = documents(spark, [*edge_case_rows(), (None, "é a@example.com")])
    masked_df = mask_pii(docs, model)
    assert masked_df.columns == docs.columns
    assert_rows(
        masked_df.select("doc_id", "text"), [*edge_case_rows(), (None, "é [EMAIL]")]
    )
    spans_df = find_pii(docs, model).selectExpr("doc_id", "inline(spans)")
    assert_rows(spans_df, [(None, "email", 2, 15, True)])


def test_learns_new_pii_type_from_annotations_with_empty_corpus(spark):
    lines = [
        (f"our badge B/{n}/X is", [("badge", 10, 17)]) for n in range(100, 130)
    ] + [(None, None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    empty_df = documents(spark, [])
    model = train_span_model(
        empty_df, spark.createDataFrame(lines, schema), SpanTrainingConfig(50)
    )
    assert mask_text("a badge B/777/X was", model) == "a badge [BADGE] was"
    assert find_pii(empty_df, model).count() == 0


def test_sample_report_includes_all_pattern_matches_and_flags_no_clean_text(
    spark, corpus_dir, sample
):
    texts = sample("documents", "text")
    report = queries.personal_data_report(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        matches = plain_matches(texts[row.doc_id])
        serialized_spans = [
            f"{pii_type}:{start}:{end}" for pii_type, start, end in matches
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in matches) for pii_type in PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        has_secret = re.search("(?i)password=|token = |AKIA", texts[row.doc_id])
        has_card = any(map(plain_matches, re.findall("[0-9]{16}", texts[row.doc_id])))
        assert bool(row.spans) == bool(matches or has_secret or has_card)
