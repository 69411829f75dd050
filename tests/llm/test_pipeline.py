"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tests.llm.support import documents, junk, edge_case_rows, prose
from weirhouse.runtime import create_local_dataframe

CLEAN_DOCS = {n: prose(n, 60) for n in range(300)}
JUNK_DOCS = {n: junk(n, 60) for n in range(300, 360)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: f"{CLEAN_DOCS[2]} and more"}
CONTAMINATED_DOCS = {500: f"{prose('before', 30)} {prose('question', 15)}"}
# The email address is synthetic.
PII_DOCS = {600: f"{prose('letter', 30)} kim@example.com"}


def write_tables(spark, output_dir, docs):
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS]
    tables = {
        "documents": docs,
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, prose("question", 15))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.slow
def test_each_stage_affects_only_its_target_documents(spark, workspace, tmp_path):
    input_texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    docs = documents(spark, [*input_texts.items(), *edge_case_rows()])
    sf_dir = write_tables(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES

    expected_ids = set(input_texts)
    for (_, stage), removed in zip(
        cleaning_stages, (JUNK_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}), strict=True
    ):
        docs = workspace.materialize(stage(spark, docs, sf_dir))
        rows = {row.doc_id: row for row in docs.collect()}
        expected_ids -= removed.keys()
        assert (
            docs.dtypes == input_dtypes
            and rows.keys() & input_texts.keys() == expected_ids
        )
    assert all(rows[n].text == text for n, text in CLEAN_DOCS.items())
    assert rows[600].text.endswith(" [EMAIL]") and rows[600].n_chars == len(
        rows[600].text
    )
    assert {
        segment.doc_id for segment in pack(spark, docs, sf_dir).collect()
    } == rows.keys()


@pytest.mark.slow
def test_empty_corpus_produces_empty_output(spark, tmp_path):
    sf_dir = write_tables(spark, tmp_path, documents(spark, [], clashing=False))
    assert corpus_pipeline.run(spark, sf_dir).count() == 0
