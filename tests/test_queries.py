"""Compare each built-in query with the reference SQL statement defined next to it."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import stocktake.queries
from stocktake.queries import polls, sql_fragments
from tests.sql_check import assert_matches_sql

# Columns with implementation-defined values, which the reference SQL therefore omits.
NONDETERMINISTIC_COLUMNS = {
    "write_copy_lists": ["list_file"],
    "locate_changed_folders": ["src_digest", "dst_digest"],
}


def _collect_query_statements():
    """Map each query to the SQL statement that follows it in its module, or None if it has none."""
    statements = {}
    for module_info in pkgutil.iter_modules(
        stocktake.queries.__path__, "stocktake.queries."
    ):
        if module_info.name == sql_fragments.__name__:
            continue
        for name, value in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module_info.name
                and not name.startswith("_")
            ):
                statements[value] = None
            elif name.endswith("_SQL"):
                query = next(reversed(statements))
                assert statements[query] is None, f"{name} follows no query of its own"
                statements[query] = value
    return statements | {polls.progress_windows: polls.REQUEST_PROGRESS_SQL}


STATEMENTS = _collect_query_statements()
QUERIES = [
    pytest.param(query, statement, id=query.__name__)
    for query, statement in STATEMENTS.items()
    if statement
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, data_root):
    """Yield futures for the selected comparisons, run concurrently because one alone leaves most cores idle."""
    data_dirs = {"odd_rows": odd_dir, "sample_tables": str(data_root / "sf0.01")}

    def compare(query, statement, tables):
        actual_df = query(spark, data_dirs[tables]).drop(
            *NONDETERMINISTIC_COLUMNS.get(query.__name__, [])
        )
        assert_matches_sql(actual_df, statement, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["statement"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), QUERIES)
@pytest.mark.parametrize("tables", ["odd_rows", "sample_tables"])
def test_query_matches_reference_sql(comparisons, query, statement, tables):
    comparisons[query, statement, tables].result()
