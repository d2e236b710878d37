"""Parity tests that compare each job's output with its reference SQL query, if it has one."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.building import write_inputs
from tests.comparing import assert_same_rows, connect
from townmark.jobs import JOBS

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module", params=["tangled", "sample", "empty"])
def input_dir(request, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_inputs(tmp_path_factory.mktemp("empty"))
    if request.param == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.001")
    return request.getfixturevalue("tangled_dir")


@pytest.fixture(scope="module")
def result_of(spark, input_dir):
    """Yield a function that returns a job's output.

    Small jobs spend most of their time waiting, so they are submitted up front to run concurrently.
    """

    def run_job(name):
        return JOBS[name](spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {name: pool.submit(run_job, name) for name in STATEMENTS}
    yield lambda name: (
        run_job(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_output_matches_reference_sql(name, input_dir, result_of):
    expected = connect(input_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert_same_rows(result_of(name), expected)


def test_every_reference_query_returns_rows_on_random_tables(tangled_dir):
    conn = connect(tangled_dir)
    assert [
        name for name, sql in STATEMENTS.items() if not conn.sql(sql).fetchall()
    ] == []
