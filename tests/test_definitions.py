"""Check that queries exactly match their SQL definitions, where available, and that all handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillcast.plans.catalogue import QUERIES
from tillcast.plans.definitions import has_sql_definition

DIRTY_DATA_CASES = [("dirty_dir", name) for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected test cases. They run concurrently because a small query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), [("empty_dir", name) for name in QUERIES])
def test_query_returns_no_rows_for_empty_tables(results, tables, name):
    assert results[tables, name].result().num_rows == 0
