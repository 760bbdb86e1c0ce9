"""Tests that every job with a SQL definition returns exactly the same rows as that definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cardwarden.catalog import JOBS
from cardwarden.definitions import build_definition_sql, is_defined
from tests.support import to_multiset, connect_duckdb, write_feeds

JOBS_WITH_DEFINITIONS = [name for name in JOBS if is_defined(name)]
MAX_CONCURRENT_JOBS = 5

# Allowed Spark types for each DuckDB type. DuckDB uses wider types for sums, ranks and differences.
SPARK_TYPES = {
    "BOOLEAN": ["boolean"],
    "INTEGER": ["int"],
    "BIGINT": ["int", "bigint"],
    "HUGEINT": ["bigint"],
    "DECIMAL": ["decimal(10,2)", "decimal(20,2)"],
    "DOUBLE": ["double"],
    "VARCHAR": ["string"],
    "DATE": ["date"],
    "TIMESTAMP": ["timestamp_ntz"],
}


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_feeds(tmp_path_factory.mktemp("empty"))
    return {"sample": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request, spark, harsh_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, dataset: str):
        result_df = JOBS[name](
            harsh_spark if dataset == "awkward" else spark, folders[dataset]
        )
        return result_df.dtypes, to_multiset(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_job_matches_sql_definition(results, folders, name, data):
    dtypes, rows = results[name, data].result()
    expected = connect_duckdb(folders[data]).execute(build_definition_sql(name))
    assert [name for name, _ in dtypes] == [
        column[0] for column in expected.description
    ]
    for (name, spark_type), (_, duckdb_type, *_) in zip(dtypes, expected.description):
        assert spark_type in SPARK_TYPES[str(duckdb_type).partition("(")[0]], name
    assert rows == to_multiset(expected.fetchall())
    assert rows or data != "awkward"


@pytest.mark.parametrize("name", [name for name in JOBS if not is_defined(name)])
@pytest.mark.parametrize("data", ["empty"])
def test_job_without_definition_returns_no_rows_for_empty_feeds(results, name, data):
    _, rows = results[name, data].result()
    assert not rows
