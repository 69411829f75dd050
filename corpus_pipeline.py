"""Turns raw documents into packed training sequences: filter, dedupe, decontaminate, mask, pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Each row is evaluated on its own text, even when ids are duplicated or
null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.corpus import exclude_documents
from weirhouse.llm.decontamination import find_contamination
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.packing import pack_documents
from weirhouse.llm.pii import mask_pii, train_span_model
from weirhouse.llm.quality_rules import evaluate_quality
from weirhouse.llm.queries import PACKING_VOCABULARY, read_corpus_table
from weirhouse.llm.tokenizer import tokenizer_file
from weirhouse.sinks.location import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or calibrated rules, including null and empty texts."""
    workspace = Workspace(spark, "quality-rules")
    quality_df = evaluate_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), workspace
    )
    return exclude_documents(docs, quality_df.filter("NOT kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id.

    Texts with no words are never grouped.
    """
    return drop_near_duplicates(docs, Workspace(spark, "near-duplicates"))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    workspace = Workspace(spark, "decontamination")
    overlap_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), workspace
    )
    return exclude_documents(
        docs, workspace.materialize(overlap_df.filter("n_hit > 0"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars`` if present. Null text stays null."""
    masked_df = mask_pii(docs, train_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids.

    An empty text yields a single EOS token.
    """
    return pack_documents(docs, tokenizer_file(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs
