"""Tests that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanery.queries.definitions import list_defined_queries, build_query_sql
from gleanery.queries.registry import get_all_queries
from tests.builders import LARGE_INPUT_SETTINGS, sort_rows, collect_sorted, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since one query on tiny tables leaves most cores idle."""
    sessions = {
        "sample_dir": spark,
        "awkward_dir": spark.newSession(),
        "empty_dir": spark,
    }
    for setting in LARGE_INPUT_SETTINGS.items():
        sessions["awkward_dir"].conf.set(*setting)

    def run_query(session, name, tables_dir):
        result_df = get_all_queries()[name](session, tables_dir)
        return result_df.columns, collect_sorted(result_df)

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            sessions[case["tables"]],
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_defined_queries())
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_definition(request, results, tables, name):
    cursor = run_sql(request.getfixturevalue(tables), build_query_sql(name))
    expected = [
        tuple(
            pytest.approx(value, rel=1e-8) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(cursor.fetchall())
    ]
    columns, rows = results[name, tables].result()
    assert columns == [column[0] for column in cursor.description]
    assert rows == expected
    assert rows or tables == "empty_dir"
