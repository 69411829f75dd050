from functools import cache

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Return a loader that reads a sample table's column as a dict keyed by the first column."""

    @cache
    def load(table, column):
        arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet")
        return dict(
            zip(
                arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True
            )
        )

    return load
