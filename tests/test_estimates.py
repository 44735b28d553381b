"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from collections import defaultdict

import pytest

from epimart.plans.cases.trends import QUANTILES, approx_new_case_quantiles
from epimart.plans.doses.counts import approx_people_vaccinated
from epimart.sql_definitions import load_sql_definition
from tests.support import (
    add_rows,
    day,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


@pytest.fixture(params=["sample", "built"])
def source(request, data_dir):
    """Provide sample data, or generate data with country skew, tiny groups, nulls and duplicates."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    rng = random.Random(2)
    doses = [
        {
            "dose_id": dose_id,
            "person_id": rng.choice([None, *rng.sample(range(40_000), 9)]),
            "location": rng.choices(["Hot", "Small", None], [500, 1, 5])[0],
            "given_at": make_timestamp(rng.randrange(1, 90)),
        }
        for dose_id in range(90_000)
    ]
    places = [("Hot", str(district_id), 100) for district_id in range(300)] + [
        ("Two", None, 3),
        (None, None, 9),
    ]
    reports = [
        {
            "country_region": country,
            "admin2": district,
            "report_date": day(day_number),
            "confirmed": int(rng.paretovariate(0.7)),
        }
        for country, district, num_days in places
        for day_number in range(num_days)
    ]
    for part in range(3):
        add_rows(data_dir, "dose_records", doses[part::3] + doses[:50])
        add_rows(
            data_dir,
            "global_cases",
            reports[part::3] + [{**reports[0], "confirmed": None}],
        )
    return str(data_dir)


def test_approx_distinct_counts_are_within_five_percent_at_every_level(spark, source):
    people_by_group = defaultdict(set)
    doses = run_sql(
        "SELECT person_id, location, given_at FROM dose_records", source
    ).drop_null()
    for person_id, location, given_at in collect_sorted_rows(doses):
        month = given_at.date().replace(day=1)
        people_by_group["location_month", location, month].add(person_id)
        people_by_group["location", location, None].add(person_id)
        people_by_group["month", None, month].add(person_id)
        people_by_group["all", None, None].add(person_id)
    estimates = collect_sorted_rows(approx_people_vaccinated(spark, source))
    assert len(estimates) == len(people_by_group)
    for *group_key, estimate in estimates:
        exact_count = len(people_by_group[tuple(group_key)])
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, source
):
    new_cases_by_country = defaultdict(list)
    new_cases_by_place = run_sql(load_sql_definition("new_cases_by_place"), source)
    for country, new_cases in collect_sorted_rows(
        new_cases_by_place.select(["country_region", "new_cases"]).drop_null()
    ):
        new_cases_by_country[country].append(new_cases)
    estimates = collect_sorted_rows(approx_new_case_quantiles(spark, source))
    assert len(estimates) == len(new_cases_by_country)
    for country, count, *quantiles in estimates:
        values = new_cases_by_country[country]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count
            )
