"""Detect and mask PII using regex patterns and a semi-Markov CRF, without a shuffle."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weirhouse.llm.corpus import document_id, cache_per_worker, text_or_empty
from weirhouse.llm.pii_examples import planted_lines
from weirhouse.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from weirhouse.llm.span_model import TRIGGER_PATTERN, SpanModel, fit_span_model

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_CONTEXT_CHARACTERS = 200


@dataclass(frozen=True)
class SpanTrainingConfig:
    """Training settings, including sample limits for synthetic and optional annotated lines."""

    planted_lines: int = 1200
    max_annotated_lines: int = 10_000
    epochs: int = 2


def train_span_model(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    config: SpanTrainingConfig = SpanTrainingConfig(),
) -> SpanModel:
    """Train the span model on synthetic values inserted into context sampled from ``docs``.

    ``annotated`` optionally adds lines in ``text`` with ground-truth ``spans`` (``kind``, ``start``
    and ``end``). If the corpus is empty, random words are used as context.
    """
    excerpt = F.make_valid_utf8(
        F.right(text_or_empty(), F.lit(_CONTEXT_CHARACTERS))
    ).alias("text")
    sample = (
        docs.select(excerpt).orderBy(F.xxhash64("text")).limit(config.planted_lines)
    )
    context_texts = sorted(
        row.text
        for row in sample.where(~F.col("text").rlike(TRIGGER_PATTERN)).collect()
    )
    examples = list(planted_lines(context_texts, config.planted_lines))
    if annotated is not None:
        lines = annotated.select("text", "spans").dropna().orderBy(F.xxhash64("text"))
        for line, spans in lines.limit(config.max_annotated_lines).collect():
            examples.append(
                (line, [Span(span.kind, span.start, span.end) for span in spans])
            )
    order = np.random.default_rng(0).permutation(len(examples))
    return fit_span_model([examples[index] for index in order], config.epochs)


def find_pii_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, by_pattern)`` spans, sorted by start and then by kind.

    All pattern matches are kept. Model predictions are added unless contained in a pattern match.
    """
    matches = find_pattern_spans(text)
    max_match_end = np.zeros(len(text) + 1, np.int32)
    for span in matches:
        max_match_end[span.start] = max(max_match_end[span.start], span.end)
    np.maximum.accumulate(max_match_end, out=max_match_end)

    spans = [(*span, True) for span in matches]
    line_start = 0
    for line in text.split("\n"):
        for kind, start, end in model.tag(line):
            if line_start + end > max_match_end[line_start + start]:
                spans.append((kind, line_start + start, line_start + end, False))
        line_start += len(line) + 1
    kinds = PATTERN_KINDS + model.kinds
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def mask_text(text: str, model: SpanModel) -> str:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Masking can split a run of digits so that the remainder matches a pattern, which is masked too.
    """
    spans = find_pii_spans(text, model)
    while spans:
        parts, cursor = [], 0
        for kind, start, end, *_ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_spans(text)
    return text


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` from ``find_pii_spans``, with code point offsets.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    with a null id are processed normally. Extra columns are ignored, and empty input returns no
    rows.
    """
    get_model = _share(docs.sparkSession, model)

    def find_spans(texts: pa.Array) -> pa.Array:
        row_spans = [[]] * len(texts)
        for row in np.flatnonzero(_may_contain_pii(texts)):
            row_spans[row] = find_pii_spans(texts[row].as_py(), get_model())
        return pa.array(row_spans, _SPANS_TYPE)

    spans = F.arrow_udf(find_spans, from_arrow_type(_SPANS_TYPE))(
        F.make_valid_utf8(text_or_empty())
    )
    return docs.select(document_id(), spans.alias("spans"))


def mask_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Mask PII in the ``text`` column. Null texts and all other columns are unchanged."""
    get_model = _share(docs.sparkSession, model)

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row in np.flatnonzero(_may_contain_pii(texts)):
            masked_texts[row] = mask_text(texts[row].as_py(), get_model())
        return pa.array(masked_texts, pa.string())

    masked = F.arrow_udf(mask_batch, "string")(F.make_valid_utf8(text_or_empty()))
    return docs.withColumn("text", F.coalesce(masked, "text"))


def _may_contain_pii(texts: pa.Array) -> np.ndarray:
    """Flag texts containing a trigger. Other texts have no pattern matches or model candidates."""
    return pc.match_substring_regex(texts, TRIGGER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _share(spark: SparkSession, model: SpanModel) -> Callable[[], SpanModel]:
    return cache_per_worker(
        spark, SpanModel, model.kinds, model.rows, model.weights, model.transitions
    )
