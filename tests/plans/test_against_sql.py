"""Check that every job with a reference SQL query returns the same rows as that query, on both regular and dirty, skewed tables."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.catalog import discover_entry_points
from holdfast.plans.statements import load_sql_statements
from tests.rough_tables import write_dirty_tables
from tests.support import assert_matches_sql

STATEMENTS = load_sql_statements()
JOBS = {
    name: job for name, job in discover_entry_points().items() if name in STATEMENTS
}


@pytest.fixture(scope="module", params=["ordinary", "rough"])
def results(
    request, spark, strained, small_tables, tiny_tables, tmp_path_factory
) -> Iterator[tuple[str, dict]]:
    """Yield the input directory and a future for each selected job. The jobs are small, so they run concurrently."""
    session, data_dir = spark, small_tables
    if request.param == "rough":
        session = strained
        data_dir = write_dirty_tables(tiny_tables, tmp_path_factory.mktemp("rough"))
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name):
        return JOBS[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(run_job, name) for name in sorted(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), data_dir, STATEMENTS[name])
