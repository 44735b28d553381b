"""Tests for resolving input tables across multiple directories, including the warehouse."""

import pytest

from epimart.plans.cases.totals import country_daily_cases
from epimart.plans.loads.case_feeds import append_global_cases
from epimart.plans.serving.states import us_vaccination_mart
from epimart.schemas import US_VACCINATIONS
from epimart.sources.inputs import check_input, read_table, stream_table
from epimart.storage.table import MissingTableError
from tests.support import add_rows, day, make_staged_lines, collect_sorted_rows


def test_downstream_job_reads_rows_appended_by_load(spark, data_dir, output_dir):
    existing_row = {"report_date": day(1), "country_region": "X", "confirmed": 4}
    add_rows(data_dir, "global_cases", [existing_row])
    lines = make_staged_lines(
        "global_cases/s/1.csv", ["header", ",,X,,,,9"], file_date=day(2)
    )
    add_rows(data_dir, "staged_lines", lines)
    append_global_cases(spark, data_dir, output_dir)
    daily_df = country_daily_cases(spark, f"{output_dir}/loaded,{data_dir}")
    assert collect_sorted_rows(daily_df, "date", "new_confirmed") == [
        (day(1), None),
        (day(2), 5),
    ]
    assert (
        read_table(spark, f"{data_dir},{output_dir}/loaded", "global_cases").count()
        == 1
    )


def test_loaded_table_is_read_with_input_schema(spark, data_dir, output_dir):
    add_rows(
        data_dir,
        "staged_lines",
        make_staged_lines("us_vaccinations/s/1.csv", ["location", "A"]),
    )
    add_rows(data_dir, "state_codes", [])
    us_vaccination_mart(spark, data_dir, output_dir)
    loaded_dir = f"{output_dir}/loaded"
    check_input(spark, loaded_dir, "us_vaccinations")
    assert read_table(spark, loaded_dir, "us_vaccinations").schema == US_VACCINATIONS
    with pytest.raises(ValueError, match="cannot be streamed"):
        stream_table(spark, loaded_dir, "us_vaccinations")


def test_error_identifies_missing_directory_or_table(spark, data_dir):
    add_rows(data_dir, "state_codes", [])
    with pytest.raises(MissingTableError, match="no input folder at .*mistyped"):
        read_table(spark, f"{data_dir}/mistyped,{data_dir}", "state_codes")
    with pytest.raises(MissingTableError, match="no input table dose_records"):
        read_table(spark, data_dir, "dose_records")
