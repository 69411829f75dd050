"""Test corpus jobs against their DuckDB reference queries, where available."""

import duckdb
import pytest

from tests.llm.support import documents, edge_case_rows
from tests.support.model import assert_rows
from weirhouse.llm import queries
from weirhouse.runtime import create_local_dataframe

SQL_BY_JOB = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
}
EDGE_CASE_ITEMS = [
    ("short", "ONE"),
    ("short", "ONE"),
    (None, "naïve café"),
    ("null", None),
    ("0", "?"),
]


@pytest.fixture(scope="module")
def folder(spark, corpus_dir, tmp_path_factory):
    """Write the sample tables with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_tables = {
        "documents": documents(spark, edge_case_rows(), clashing=False),
        "benchmark": create_local_dataframe(
            spark, EDGE_CASE_ITEMS, "item_id string, text string"
        ),
    }
    for name, edge_case_df in edge_case_tables.items():
        sample_df = queries.read_corpus_table(spark, corpus_dir, name).to(
            edge_case_df.schema
        )
        sample_df.union(edge_case_df).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet/*.parquet").create_view(
                name
            )
        expected = connection.sql(SQL_BY_JOB[job])
        result_df = job(spark, folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
