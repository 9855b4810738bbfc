"""Shared fixtures: the Spark session and the datasets that the queries are tested on."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from boxsieve.session import build_session
from tests import odd_tables
from tests.expected import ReferenceTables

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given() -> ReferenceTables:
    """The smallest provided dataset (scale factor 0.001)."""
    return ReferenceTables(data_folder() / "sf0.001")


@pytest.fixture(scope="session")
def larger() -> ReferenceTables:
    """A provided dataset large enough for statistical assertions (scale factor 0.01)."""
    return ReferenceTables(data_folder() / "sf0.01")


@pytest.fixture(scope="session")
def given_dirty() -> list[ReferenceTables]:
    """The provided dataset with nulls and duplicates, if a sibling ``odd`` directory exists."""
    dirty_dir = (data_folder() / "sf0.001").resolve().with_name("odd")
    return [ReferenceTables(dirty_dir)] if dirty_dir.is_dir() else []


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> ReferenceTables:
    return ReferenceTables(
        odd_tables.write(
            odd_tables.build_dirty_tables(), tmp_path_factory.mktemp("odd")
        )
    )


@pytest.fixture(scope="session")
def one_class(tmp_path_factory) -> ReferenceTables:
    return ReferenceTables(
        odd_tables.write(
            odd_tables.build_dirty_tables(n_classes=1), tmp_path_factory.mktemp("one")
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> ReferenceTables:
    return ReferenceTables(
        odd_tables.write(
            odd_tables.build_tables_without_objects(), tmp_path_factory.mktemp("empty")
        )
    )


@pytest.fixture
def tables(request) -> ReferenceTables:
    """Resolve the dataset fixture named by indirect parametrisation."""
    return request.getfixturevalue(request.param)
