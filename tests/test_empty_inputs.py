"""Tests that iterative, ML, streaming and multi-step write jobs handle empty inputs."""

import pytest

from epimart.jobs import JOBS
from epimart.schemas import INPUT_TABLES
from tests.support import add_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        add_rows(input_dir, table, [])
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stage_gzip_files",
        "load_audit",
        "upsert_restated_reports",
        "compact_case_history",
        "dashboard_chart_datasets",
        "reports_to_wide_series",
        "resolve_recode_chains",
        "location_hierarchy_doses",
        "outbreak_clusters",
        "doses_to_daily_series",
        "forecast_confirmed_cases",
        "cluster_case_curves",
        "predict_second_dose_return",
        "impute_people_vaccinated",
        "stream_case_files",
        "stream_latest_per_place",
        "stream_course_completions",
    ],
)
def test_empty_input_produces_empty_output(spark, empty_dir, name):
    assert collect_sorted_rows(JOBS[name](spark, empty_dir)) == []


def test_refresh_builds_empty_tables(spark, empty_dir):
    summary_df = JOBS["refresh_serving_tables"](spark, empty_dir)
    assert collect_sorted_rows(summary_df, "row_count", "status") == [(0, "done")] * 7


def test_smoke_check_reports_zero_rows_for_empty_tables(spark, empty_dir):
    row_counts_df = JOBS["warehouse_smoke_check"](spark, empty_dir)
    assert collect_sorted_rows(row_counts_df, "row_count") == [(0,)] * 4 + [(3,)]
