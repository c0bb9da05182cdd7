"""Compare every named query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketbook.cli import discover_queries
from marketbook.queries.crosscheck import has_sql, build_query_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()


def check(spark, name: str, data_dir: str) -> int:
    result = QUERIES[name](spark, data_dir).toArrow()
    if has_sql(name):
        assert_same_rows(result, run_sql(build_query_sql(name), data_dir))
    return result.num_rows


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks concurrently, since a single query on tables this small leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_runs_and_matches_reference_sql(checks, name, tables):
    n_rows = checks[name, tables].result()
    assert n_rows or tables != "sample_dir", "Agreement on no rows proves nothing."
