"""Helpers for testing jobs on small synthetic inputs against hand-computed results."""

import pytest

from epimart.jobs import JOBS
from tests.support import (
    add_rows,
    day,
    make_staged_lines,
    sort_rows,
    collect_sorted_rows,
)

LOCATION_COLUMNS = "country_region province_state admin2"


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts keyed by the space-separated ``columns``. Omitted columns load as null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def files(contents_by_path: dict[str, str]) -> list[dict]:
    """Build staged line rows from file contents, assigning consecutive dates to the files."""
    numbered_files = enumerate(contents_by_path.items(), start=1)
    return [
        row
        for n, (path, text) in numbered_files
        for row in make_staged_lines(path, text.split("\n"), day(n))
    ]


def make_example(job: str, columns: str, expected: list[tuple], **inputs: list[dict]):
    """Build a test case. ``columns`` names the output columns in ``expected``; empty means all."""
    return pytest.param(job, inputs, columns.split(), expected, id=job)


def check_example(spark, data_dir, job, inputs, columns, expected):
    for table_name, rows in inputs.items():
        add_rows(data_dir, table_name, rows)
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(expected)
    ]
    assert collect_sorted_rows(JOBS[job](spark, data_dir), *columns) == expected_approx
