from __future__ import annotations

import os
from pathlib import Path

import pytest

from gleanery.defaults import default_plan, default_scheme
from gleanery.queries.registry import get_all_queries
from gleanery.schemas import TABLE_SCHEMAS
from gleanery.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    LARGE_INPUT_SETTINGS,
    sort_rows,
    session_settings,
    write_tables,
)

# The tables are tiny, so the JVM's optimising JIT compiler would cost more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC time zone to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query over the given tables and collects its rows.

    Omitted tables are empty. Rows are sorted unless `ordered` is set, which keeps the query's order.
    """

    def run_query(
        query: str, ordered: bool = False, **tables: list[dict]
    ) -> list[tuple]:
        folder = write_tables(
            tmp_path / query, dict.fromkeys(TABLE_SCHEMAS, ()) | tables
        )
        rows = get_all_queries()[query](spark, folder).collect()
        return [tuple(row) for row in rows] if ordered else sort_rows(rows)

    return run_query


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), generate_edge_case_tables(seed=7, size=0)
    )


@pytest.fixture(scope="session")
def plan(spark):
    return default_plan(spark)


@pytest.fixture(scope="session")
def scheme(spark):
    return default_scheme(spark)
