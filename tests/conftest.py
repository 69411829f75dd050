import os
from functools import cache, partial
from pathlib import Path

import duckdb
import pytest

from tests.support.model import ReferenceModel
from tests.support.odd_tables import schema_versions, write_edge_case_tables
from weirhouse.runtime import create_local_dataframe
from weirhouse.session import build_session, local_mode_config
from weirhouse.sinks.location import Workspace
from weirhouse.sources.registry import SchemaCatalog
from weirhouse.sources.tables import SCHEMAS

STATIC_TABLES = {
    "schema_versions",
    "partner_schemas",
    "topic_assignments",
    "consumer_offsets",
}
GROWING_TABLES = SCHEMAS.keys() - STATIC_TABLES


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the ready-made jobs on these tables: a folder in TEST_DATA_DIR, "
        "made-up-<seed> for generated ones, or empty for a platform without traffic",
    )


def pytest_generate_tests(metafunc):
    """Run job tests on synthetic tables and, unless marked slow, on the smallest sample dataset."""
    if "tables" in metafunc.fixturenames:
        slow_marker = metafunc.definition.get_closest_marker("slow")
        default_datasets = ["made-up-0"] if slow_marker else ["made-up-0", "sf0.001"]
        selected_datasets = metafunc.config.getoption("tables", None)
        metafunc.parametrize(
            "tables", selected_datasets or default_datasets, indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            **local_mode_config(cores=8),
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8,2]",
            # On data this small, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use an unusual time zone, since results must not depend on it.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def load_tables(spark, data_root, tmp_path_factory):
    @cache
    def load(name):
        if name == "empty":
            empty_tables = dict.fromkeys(GROWING_TABLES, [])
            return ReferenceModel(
                write_edge_case_tables(
                    tmp_path_factory.mktemp("tables"), **empty_tables
                )
            )
        if not name.startswith("made-up-"):
            return ReferenceModel(data_root / name)
        seed = int(name.removeprefix("made-up-"))
        return ReferenceModel(
            write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed)
        )

    return load


@pytest.fixture
def tables(request, load_tables):
    return load_tables(request.param)


@pytest.fixture
def run(spark, tables):
    return lambda job, **options: job(spark, tables.folder, **options)


@pytest.fixture
def duck(tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables.folder}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="session")
def catalog(spark):
    versions_df = create_local_dataframe(
        spark, schema_versions(), SCHEMAS["schema_versions"]
    )
    return SchemaCatalog.from_table(versions_df)


@pytest.fixture
def workspace(spark):
    with Workspace(spark, "test") as temp_workspace:
        yield temp_workspace


@pytest.fixture
def session_setting(spark, request):
    """Override a Spark session config for the duration of one test."""

    def override_conf(name, value):
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def without_broadcast(session_setting):
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
