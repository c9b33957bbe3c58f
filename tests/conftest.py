"""Shared pytest fixtures: a local SparkSession, stores and input tables."""

import pytest

from shelfworks.operators import joins
from shelfworks.session import build_session
from shelfworks.sources.parquet import ParquetStore
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import NO_COALESCE_CONF, NO_BROADCAST_CONF, settings


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="repeat the tests on further inputs"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if "thorough" in item.keywords]
        )
        items[:] = [item for item in items if "thorough" not in item.keywords]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # These JVM options keep Derby's log out of the working directory and speed up short jobs.
    java_options = (
        f"-Dderby.system.home={base_dir} -Djdk.lang.Process.launchMechanism=vfork"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    return build_session(
        "shelfworks tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_at_scale(spark, monkeypatch):
    """Force large-scale plans on small data: no broadcasts, multiple partitions, split hot keys."""
    monkeypatch.setattr(joins, "MIN_PART_ROWS", 5)
    monkeypatch.setattr(joins, "ROWS_PER_PROBE", 2)
    with settings(spark, {**NO_BROADCAST_CONF, **NO_COALESCE_CONF}):
        yield


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
