"""Parity tests between Spark jobs and their SQL definitions run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from epimart.jobs import JOBS
from epimart.sql_definitions import sql_files
from tests.messy import write_messy_copy
from tests.support import assert_same_rows, sample_dir

DEFINED_JOBS = [name for name in JOBS if name in sql_files()]


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("messy")
    write_messy_copy(sample_dir("sf0.01"), directory)
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, messy_dir, request):
    """Yield a future per selected job. Jobs run concurrently, as one alone leaves cores idle."""

    def run_job(name):
        return JOBS[name](spark, messy_dir).toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"n": [1, 1, 3], "x": [0.5, 0.5, None]},
        {"n": [1, 2, 2], "x": [0.5, None, None]},
        {"n": [1, 1, 2], "x": [0.5, 0.5001, None]},
        {"n": [1.0, 1.0, 2.0], "x": [0.5, 0.5, None]},
        {"x": [0.5, 0.5, None], "n": [1, 1, 2]},
    ],
)
def test_assert_same_rows_checks_values_duplicates_types_and_column_order(other):
    table = pa.table({"n": [1, 2, 1], "x": [0.5, None, 0.5]})
    assert_same_rows(table, table.take([1, 0, 2]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
