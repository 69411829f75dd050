"""Ready-to-run jobs that apply each operator to a directory of tables and return a compact report.

The input tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Vocabularies are loaded
from ``TOKENIZER_DIR``. Each DuckDB query is a brute-force reference implementation of the job
defined above it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.decontamination import find_contamination
from weirhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from weirhouse.llm.packing import pack_documents
from weirhouse.llm.pii import find_pii, train_span_model
from weirhouse.llm.pii_patterns import PATTERN_KINDS
from weirhouse.llm.quality_classifier import train_quality_classifier
from weirhouse.llm.quality_rules import evaluate_quality
from weirhouse.llm.token_counts import count_tokens
from weirhouse.llm.token_files import read_tokens, write_tokens
from weirhouse.llm.tokenizer import tokenizer_file
from weirhouse.llm.url_filter import count_words_in_pages, filter_urls
from weirhouse.runtime import create_local_dataframe
from weirhouse.sinks.location import Workspace
from weirhouse.sources.tables import table_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
STORAGE_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def _word_ngrams_sql(
    table: str, id_column: str, word_pattern: str, ngram_size: int
) -> str:
    """Build SQL that returns each word with the n-gram of up to ``ngram_size`` words it starts."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT row_no, {id_column}, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(
                translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}'
            ) AS words
            FROM {table}
        )
    )"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_pii(docs, train_span_model(docs))
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(matches, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        fields = "kind", "start", "end"
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(matches), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with 20% of the ids held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    training_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores_df = train_quality_classifier(docs, training_labels).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        docs, benchmark, Workspace(spark, "benchmark-overlap")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents),
items AS (SELECT row_number() OVER () AS row_no, item_id, text FROM benchmark),
doc_runs AS ({_word_ngrams_sql("docs", "doc_id", _ALPHANUMERIC_WORD_PATTERN, 10)}),
item_runs AS ({_word_ngrams_sql("items", "item_id", _ALPHANUMERIC_WORD_PATTERN, 10)}),
hit_words AS (
    SELECT d.row_no, i.item_id, unnest(range(d.place, d.place + least(i.n_words, 10))) AS place
    FROM doc_runs d JOIN item_runs i USING (word)
    WHERE i.place <= greatest(i.n_words - 9, 1) AND starts_with(d.run || ' ', i.run || ' ')
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit_words GROUP BY row_no
),
sizes AS (SELECT DISTINCT row_no, n_words FROM doc_runs)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN sizes USING (row_no) LEFT JOIN hits USING (row_no)
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_file(COUNTING_VOCABULARY))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the ones to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups_df = find_near_duplicates(
        docs, Workspace(spark, "groups"), SimilarityConfig(shingle_words=4)
    )
    return groups_df.drop("key").withColumn("kept", F.expr("doc_id <=> component_id"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents),
shingles AS (
    SELECT row_no, doc_id, run, count(*) OVER (PARTITION BY row_no) AS size
    FROM ({_word_ngrams_sql("docs", "doc_id", _NON_WHITESPACE_PATTERN, 4)})
    WHERE place <= greatest(n_words - 3, 1)
    GROUP BY row_no, doc_id, run
),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.row_no, a.doc_id, a.size, b.row_no, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
paths AS (SELECT a, b FROM links UNION SELECT p.a, l.b FROM paths p JOIN links l ON p.b = l.a),
lowest AS (SELECT a AS doc_id, min(b) AS reached FROM paths GROUP BY a),
sizes AS (SELECT DISTINCT row_no, size FROM shingles)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(reached, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN sizes USING (row_no) LEFT JOIN lowest USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the URL's words."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(
        pages, rules, count_words_in_pages(pages), Workspace(spark, "url-verdicts")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return a checksum per document."""
    output_dir = Workspace(spark, "token-ids").root
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(docs, output_dir, tokenizer_file(STORAGE_VOCABULARY), end_id=1)
    return read_tokens(output_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and calibrated rules."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(docs, labels, Workspace(spark, "quality-rules"))
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(docs, tokenizer_file(PACKING_VOCABULARY))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
