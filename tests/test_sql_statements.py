"""Parity tests comparing each Spark query with its DuckDB reference SQL, where one exists."""

import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import to_multiset, run_sql
from vacancylens.queries.catalog import QUERIES


def _get_sql_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


STATEMENTS = {
    name: statement for name in QUERIES if (statement := _get_sql_statement(name))
}
COLUMNS_NOT_IN_SQL = {
    "stream_master": {"title", "technologies", "experience_level", "salary_extracted"},
    "resume_enrichment": {"attempt"},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    if "TEST_DATA_DIR" not in os.environ:
        cases = [case for case in cases if case["tables"] != "sample_tables"]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    columns, expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    actual = results[name, tables].result()

    extra_columns = set(actual.column_names) - set(columns)
    assert extra_columns <= COLUMNS_NOT_IN_SQL.get(name, {"processed_at"})
    assert expected, "the tables should give this query something to find"
    assert to_multiset(
        row.values() for row in actual.select(columns).to_pylist()
    ) == to_multiset(expected)
