"""Test that every query with a plain SQL equivalent matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spreadwatch.queries import catalog, sql_statements
from tests.support.compare import assert_matches_sql, sql_rows

QUERIES = catalog()
STATEMENTS = sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(dataset: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders[dataset]), folders[dataset], STATEMENTS[name]
        )

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


def test_every_statement_returns_rows_on_edge_case_data(folders):
    assert [
        name
        for name, sql in STATEMENTS.items()
        if not sql_rows(folders["awkward"], sql)
    ] == []


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["kpis"](spark, str(tmp_path / "mistyped"))
