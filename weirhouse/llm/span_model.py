"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the tokens of a line.

Each line is segmented into entities and non-entity text. Features describe a whole candidate span,
such as its shape and checksum, and one dynamic program decodes boundaries and labels jointly. A
candidate has at most ``MAX_TOKENS`` tokens and ``MAX_WORDS`` words, and contains the end of a
``TRIGGER_PATTERN`` match.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from weirhouse.llm.pii_patterns import (
    Span,
    extract_digits,
    passes_luhn,
    find_pattern_spans,
)

MAX_TOKENS = 16
MAX_WORDS = 6
# Every entity contains or follows a trigger. The token where a match ends is part of the entity.
TRIGGER_PATTERN = (
    r"[0-9]+|@|[\[(]at[\])]|\b(?:AKIA|ghp_)"
    r"|\b(?:Mrs?|Ms|Dr|Herr|Frau|Mme|Sra?|Dear|name is)\.? [A-ZÀ-Þ]"
    r"|(?i:password|secret|token|key) ?[=:] ?[\"']?[A-Za-z]"
)

_OUTSIDE_LABEL = 0
_COMPILED_TRIGGER_PATTERN = re.compile(TRIGGER_PATTERN, re.ASCII)
_TOKEN_PATTERN = re.compile(r"\w+|\S")
_SPAN_BATCH_SIZE = 4096

Candidate = tuple[int, int, tuple]


def candidates(line: str) -> Iterator[Candidate]:
    """Yield the start, end and features of each candidate entity span."""
    trigger_ends = [match.end() for match in _COMPILED_TRIGGER_PATTERN.finditer(line)]
    if not trigger_ends:
        return
    # Pad each side with three empty tokens so every span has context.
    offsets = [(0, 0)] * 3 + [match.span() for match in _TOKEN_PATTERN.finditer(line)]
    offsets += [(len(line), len(line))] * 3
    starts, ends = zip(*offsets, strict=True)
    tokens = [line[start:end].lower() for start, end in offsets]
    shapes = [_token_shape(line[start:end]) for start, end in offsets]
    spaced_shapes = [
        " " * (starts[i] > ends[i - 1]) + shape for i, shape in enumerate(shapes)
    ]
    pattern_kinds = {
        (span.start, span.end): span.kind for span in find_pattern_spans(line)
    }

    def extract_features(first: int, last: int, shape: str) -> tuple:
        text = line[starts[first] : ends[last]]
        digits = extract_digits(text)
        cue = next(
            (token for token in tokens[first - 3 : first][::-1] if len(token) > 1), ""
        )
        is_luhn_valid = 12 < len(digits) < 20 and passes_luhn(digits)
        return (
            ("bias",),
            ("shape", shape),
            ("layout", shape, len(digits), is_luhn_valid),
            ("length", shape, len(text).bit_length()),
            ("words", shape.count(" ")),
            ("plain words", shape.split().count("a")),
            ("checksum", min(len(digits), 24), is_luhn_valid),
            ("checksum and words", is_luhn_valid, shape.count(" ")),
            ("pattern", pattern_kinds.get((starts[first], ends[last]))),
            ("ends", shapes[first], shapes[last]),
            ("first", tokens[first][:4]),
            ("second", tokens[first + 1] if last > first else ""),
            ("last", tokens[last][:8]),
            ("cue", cue),
            ("cue and shape", cue, shape),
            ("before", shapes[first - 1], spaced_shapes[first]),
            (
                "further before",
                shapes[first - 2],
                spaced_shapes[first - 1],
                spaced_shapes[first],
            ),
            ("after", shapes[last], spaced_shapes[last + 1]),
            (
                "further after",
                shapes[last],
                spaced_shapes[last + 1],
                spaced_shapes[last + 2],
            ),
        )

    # Emit each span only once, for the first trigger it contains.
    prev_trigger = 2
    for trigger in sorted({bisect_left(ends, end) for end in trigger_ends}):
        for first in range(max(prev_trigger, trigger - MAX_TOKENS) + 1, trigger + 1):
            if not (shapes[first].isalnum() or shapes[first] in "+("):
                continue
            for last in range(trigger, min(first + MAX_TOKENS, len(offsets) - 3)):
                shape = "".join(spaced_shapes[first : last + 1]).lstrip()
                if shape.count(" ") >= MAX_WORDS:
                    break
                if shapes[last].isalnum():
                    yield starts[first], ends[last], extract_features(
                        first, last, shape
                    )
        prev_trigger = trigger


class Lattice:
    """All segmentations of a line, as paths whose edges are spans or gaps between boundaries."""

    def __init__(self, spans: Sequence[tuple[int, int]]):
        boundaries, nodes = np.unique(spans, return_inverse=True)
        gaps = np.arange(len(boundaries) - 1)
        self.n_spans = len(spans)
        self.n_nodes = len(boundaries)
        self.tails = np.append(nodes[:, 0], gaps)
        self.heads = np.append(nodes[:, 1], gaps + 1)

    def best_path(
        self, span_scores: np.ndarray, transitions: np.ndarray
    ) -> dict[int, int]:
        """Return the label of each span in the highest-scoring segmentation (Viterbi)."""
        scores = self._edge_scores(span_scores)
        forward = self._sweep(self.tails, self.heads, scores, transitions, np.maximum)
        incoming_edges = _edges_by_node(self.heads)
        span_labels = {}
        node = self.n_nodes - 1
        label = _OUTSIDE_LABEL
        while node:
            edges = incoming_edges[node - 1]
            path_scores = (
                forward[self.tails[edges]] + scores[edges] + transitions[:, label]
            )
            best_index, label = divmod(int(path_scores.argmax()), len(transitions))
            if label != _OUTSIDE_LABEL:
                span_labels[int(edges[best_index])] = label
            node = self.tails[edges[best_index]]
        return span_labels

    def expectations(
        self, span_scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label marginals per span and expected transition counts (forward-backward)."""
        scores = self._edge_scores(span_scores)
        last_node = self.n_nodes - 1
        forward = self._sweep(self.tails, self.heads, scores, transitions, np.logaddexp)
        reversed_edges = last_node - self.heads, last_node - self.tails
        backward = self._sweep(*reversed_edges, scores, transitions.T, np.logaddexp)[
            ::-1
        ]
        log_z = forward[last_node, _OUTSIDE_LABEL]
        edge_alpha = forward[self.tails] + scores
        edge_beta = scores + backward[self.heads]

        alpha, beta = np.full((2, *forward.shape), -np.inf)
        alpha[0, _OUTSIDE_LABEL] = beta[last_node, _OUTSIDE_LABEL] = 0
        np.logaddexp.at(alpha, self.heads, edge_alpha)
        np.logaddexp.at(beta, self.tails, edge_beta)
        counts = np.exp(alpha[:, :, None] + transitions + beta[:, None, :] - log_z).sum(
            axis=0
        )
        return np.exp(edge_alpha + backward[self.heads] - log_z)[: self.n_spans], counts

    def _edge_scores(self, span_scores: np.ndarray) -> np.ndarray:
        scores = np.full((len(self.tails), span_scores.shape[1]), -np.inf)
        scores[: self.n_spans, _OUTSIDE_LABEL + 1 :] = span_scores[
            :, _OUTSIDE_LABEL + 1 :
        ]
        scores[self.n_spans :, _OUTSIDE_LABEL] = 0
        return scores

    def _sweep(
        self, tails, heads, scores, transitions, combine: np.ufunc
    ) -> np.ndarray:
        """Compute, per node and label, the combined score of paths continuing with that label."""
        forward = np.empty((self.n_nodes, len(transitions)))
        forward[0] = transitions[_OUTSIDE_LABEL]
        for node, edges in enumerate(_edges_by_node(heads), start=1):
            alpha = combine.reduce(forward[tails[edges]] + scores[edges])
            forward[node] = combine.reduce(alpha[:, None] + transitions)
        return forward


@dataclass(frozen=True)
class SpanModel:
    """``weights`` has a column per label and a row per feature; row 0 is for unknown features."""

    kinds: tuple[str, ...]
    rows: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, line: str) -> list[Span]:
        """Return the entities in the line's highest-scoring segmentation."""
        # Prune spans that cannot beat the outside label even with the best transition scores.
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        spans, scores = [], []
        for batch in batched(candidates(line), _SPAN_BATCH_SIZE):
            feature_ids = [
                [self.rows.get(feature, 0) for feature in features]
                for _, _, features in batch
            ]
            batch_scores = self.weights[np.array(feature_ids)].sum(axis=1)
            for index in np.flatnonzero(
                (batch_scores + max_gain)[:, 1:].max(axis=1, initial=0) > 0
            ):
                spans.append(batch[index][:2])
                scores.append(batch_scores[index])
        if not spans:
            return []
        span_labels = Lattice(spans).best_path(np.array(scores), transitions)
        return [
            Span(self.kinds[label - 1], *spans[i])
            for i, label in reversed(span_labels.items())
        ]


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int,
    learning_rate: float = 0.5,
) -> SpanModel:
    """Maximise the conditional likelihood with AdaGrad. Only candidate spans can be learned."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    feature_index, training_data = {}, []
    transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))
    for line, spans in examples:
        if not (line_candidates := list(candidates(line))):
            continue
        offsets = [(start, end) for start, end, _ in line_candidates]
        feature_ids = [
            [feature_index.setdefault(f, len(feature_index) + 1) for f in features]
            for _, _, features in line_candidates
        ]
        # Constrain the scores to the gold segmentation to get its labels and transition counts.
        gold_scores = np.full((len(line_candidates), len(transitions)), -np.inf)
        for span in spans:
            if span[1:] in offsets:
                gold_scores[offsets.index(span[1:]), kinds.index(span.kind) + 1] = 100
        lattice = Lattice(offsets)
        targets = lattice.expectations(gold_scores, transitions)
        training_data.append(
            (lattice, *np.unique(feature_ids, return_inverse=True), *targets)
        )

    weights = np.zeros((len(feature_index) + 1, len(transitions)))
    weight_grad_sq = np.full_like(weights, 0.1)
    transition_grad_sq = np.full_like(transitions, 0.1)
    for lattice, active_ids, feature_ids, gold_labels, gold_counts in (
        training_data * epochs
    ):
        feature_matrix = np.zeros((len(feature_ids), len(active_ids)))
        np.put_along_axis(feature_matrix, feature_ids, 1, axis=1)
        marginals, expected_counts = lattice.expectations(
            feature_matrix @ weights[active_ids], transitions
        )
        gradient = feature_matrix.T @ (gold_labels - marginals)
        weight_grad_sq[active_ids] += gradient**2
        weights[active_ids] += (
            learning_rate * gradient / np.sqrt(weight_grad_sq[active_ids])
        )
        transition_grad_sq += (gold_counts - expected_counts) ** 2
        transitions += (
            learning_rate
            * (gold_counts - expected_counts)
            / np.sqrt(transition_grad_sq)
        )
        # Non-entity text must score zero regardless of how many gaps it is split into.
        transitions[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
    return SpanModel(kinds, feature_index, weights.astype(np.float32), transitions)


def _edges_by_node(heads: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(heads, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(heads[order])) + 1)


def _token_shape(token: str) -> str:
    if token.isdigit():
        return "9"
    if token.isalpha():
        return "A" if token.isupper() else "Aa" if token.istitle() else "a"
    return "x" if len(token) > 1 else token
