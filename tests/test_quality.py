"""Tests for data quality quarantining and for dose counts on synthetic vaccination courses."""

import pytest

from epimart.plans.cases.history import recode_country_names
from epimart.plans.cases.trends import case_death_lag, surge_episodes
from epimart.plans.doses.counts import dose_totals, doses_to_daily_series
from epimart.plans.doses.courses import get_max_course_length
from epimart.plans.quality.lookups import resolve_recode_chains
from epimart.plans.quality.rules import validate_case_reports
from epimart.schemas import DOSE_RECORDS
from tests.support import add_rows, day, make_df, make_timestamp, collect_sorted_rows


def make_dose_courses(*courses):
    """Build dose records a day apart from one (doses given, doses required) pair per person."""
    return [
        {
            "dose_id": person_id * 100 + dose_index,
            "person_id": person_id,
            "location": "A",
            "doses_required": doses_required,
            "given_at": make_timestamp(dose_index + 1),
        }
        for person_id, (doses_given, doses_required) in enumerate(courses)
        for dose_index in range(doses_given)
    ]


def test_invalid_report_is_quarantined_once_with_all_failed_rules(
    spark, data_dir, warehouse, output_dir
):
    valid_report = {
        "country_region": "X",
        "report_date": day(2),
        "last_update": make_timestamp(3),
        "confirmed": 5,
    }
    max_long = 2**63 - 1
    reports = [
        valid_report | {"admin2": "repeated"},
        valid_report | {"admin2": "repeated"},
        valid_report
        | {
            "admin2": "many",
            "last_update": make_timestamp(1),
            "deaths": 6,
            "active": -1,
        },
        valid_report
        | {"admin2": "huge", "deaths": 1, "recovered": max_long, "active": max_long},
        *(valid_report | {"confirmed": count} for count in (5, 6, None)),
    ]
    add_rows(data_dir, "global_cases", reports)
    scores_df = validate_case_reports(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        warehouse.quarantine("case_reports").read(), "admin2", "broken_rules"
    ) == [
        (None, ["conflict"]),
        (None, ["conflict"]),
        (None, ["missing_field"]),
        ("huge", ["unbalanced"]),
        ("many", ["negative_count", "deaths_over_confirmed", "stale"]),
    ]
    assert (
        collect_sorted_rows(warehouse.curated("valid_case_reports").read(), "admin2")
        == [("repeated",)] * 2
    )
    assert ("X", "conflict", 7, 2) in collect_sorted_rows(scores_df)


def test_ambiguous_and_cyclic_recodes_are_flagged(
    spark, data_dir, warehouse, output_dir
):
    pairs = ["AB", "BC", "DN", "NX", "NY", "PQ", "QR", "RQ"]
    add_rows(
        data_dir,
        "country_recodes",
        [{"old_name": old, "new_name": new} for old, new in pairs],
    )
    add_rows(data_dir, "global_cases", [{"country_region": name} for name in "ACDNP"])
    assert collect_sorted_rows(
        resolve_recode_chains(spark, data_dir).drop("row_count")
    ) == [
        ("A", "resolved", "C", 2),
        ("C", "resolved", "C", 0),
        ("D", "ambiguous", None, None),
        ("N", "ambiguous", None, None),
        ("P", "cycle", None, None),
    ]
    recode_country_names(spark, data_dir, output_dir)
    assert collect_sorted_rows(warehouse.quarantine("ambiguous_recodes").read()) == [
        ("N", 2)
    ]


def test_dose_counts_for_complete_and_partial_two_dose_courses(spark, data_dir):
    add_rows(data_dir, "dose_records", make_dose_courses((2, 2), (1, 2), (1, 2)) * 2)
    assert collect_sorted_rows(dose_totals(spark, data_dir)) == [("A", 4, 3, 1)]
    assert collect_sorted_rows(doses_to_daily_series(spark, data_dir)) == [
        ("A", day(1), 3, 3, 0),
        ("A", day(2), 4, 3, 1),
    ]


def test_long_course_completes_and_typo_does_not_inflate_max_course_length(
    spark, data_dir
):
    records = make_dose_courses((13, 12), (3, 9999), (2, 0), (1, None))
    assert get_max_course_length(make_df(spark, DOSE_RECORDS, records)) == 12
    add_rows(data_dir, "dose_records", records)
    series = dict(
        collect_sorted_rows(
            doses_to_daily_series(spark, data_dir), "date", "people_fully_vaccinated"
        )
    )
    assert (series[day(11)], series[day(12)], series[day(13)]) == (0, 1, 1)


@pytest.mark.parametrize("no_rate", [None, float("nan"), float("inf"), 149.9])
def test_surge_ends_on_null_non_finite_or_below_threshold_rate(
    spark, data_dir, no_rate
):
    rates = [150, 300, 300, 150, 150, 150, 150, no_rate, *[200] * 6]
    rows = [
        {
            "location": "A",
            "date": day(day_number),
            "new_cases_smoothed_per_million": rate,
        }
        for day_number, rate in enumerate(rates, start=1)
    ]
    add_rows(data_dir, "combined_daily", rows)
    assert collect_sorted_rows(surge_episodes(spark, data_dir)) == [
        ("A", day(1), day(7), 7, day(2), 300)
    ]


def test_constant_series_has_null_correlation(spark, data_dir):
    rows = [
        {"location": "A", "date": day(n), "new_cases": n, "new_deaths": 3}
        for n in range(15)
    ]
    add_rows(data_dir, "combined_daily", rows)
    assert collect_sorted_rows(case_death_lag(spark, data_dir)) == [
        ("A", 0, 15, None),
        ("A", 1, 14, None),
    ]
