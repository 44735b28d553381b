"""Test vaccination jobs against hand-computed results, covering ties, nulls and boundary values."""

import pytest

from epimart.plans.vaccinations.coverage import flag_aggregate_rows
from tests.support import add_rows, day, make_timestamp, collect_sorted_rows
from tests.worked import check_example, make_example, table

TOTAL_VACCINATIONS_COLUMNS = "location date total_vaccinations"
PEOPLE_VACCINATED_COLUMNS = "location date people_vaccinated"
IRREGULAR_TOTALS = table(
    TOTAL_VACCINATIONS_COLUMNS,
    *(
        ("A", day(d), n)
        for d, n in [(1, 100), (2, 120), (2, 130), (3, None), (5, 190), (6, None)]
    ),
    ("A", None, 999),
    (None, day(1), 999),
)
VACCINE_LISTS = table(
    "location date vaccine source_url",
    ("A", day(1), " Y,X/Z,,Y", "old"),
    ("A", day(2), "X/Z", None),
    ("A", day(2), "Y", None),
    ("A", day(3), " , ", None),
    ("A", day(4), "y", None),
    ("A", day(9), "X/Z, Y", "a"),
    ("A", day(9), None, "b"),
    ("B", day(1), None, None),
)

EXAMPLES = [
    make_example(
        "daily_vaccinations_raw",
        "",
        [("A", day(1), 100, None), ("A", day(2), 130, 30), ("A", day(5), 190, None)],
        country_vaccinations=IRREGULAR_TOTALS,
    ),
    make_example(
        "fill_daily_gaps",
        "total_vaccinations daily_doses",
        [(100, None), (130, 30.0), (None, 20.0), (None, 20.0), (190, 20.0)],
        country_vaccinations=IRREGULAR_TOTALS,
    ),
    make_example(
        "smoothed_daily_vaccinations",
        "date daily_vaccinations",
        [
            (day(1), None),
            (day(2), 30.0),
            (day(3), 25.0),
            (day(4), 70 / 3),
            (day(5), 22.5),
        ],
        country_vaccinations=IRREGULAR_TOTALS,
    ),
    make_example(
        "build_vaccinations_table",
        "iso_code date total_vaccinations_per_hundred daily_vaccinations_per_million",
        [
            ("XA", day(1), 10.0, None),
            ("XA", day(2), 13.0, 30_000.0),
            ("XA", day(3), None, 25_000.0),
            ("XA", day(4), None, 70_000 / 3),
            ("XA", day(5), 19.0, 22_500.0),
        ],
        country_vaccinations=IRREGULAR_TOTALS,
        location_population=table("location iso_code population", ("A", "XA", 1_000)),
    ),
    make_example(
        "build_us_vaccinations_table",
        "date daily_vaccinations_raw daily_vaccinations_per_million people_vaccinated_per_hundred",
        [
            (day(1), None, None, 2.0),
            (day(2), None, None, None),
            (day(3), -10, -10_000.0, None),
            (day(4), None, None, None),
            (day(5), None, None, None),
        ],
        us_vaccinations=table(
            f"{TOTAL_VACCINATIONS_COLUMNS} people_vaccinated",
            *[("A", day(1), None, 20), ("A", day(2), 50, None)],
            *[("A", day(3), 40, None), ("A", day(5), None, None)],
        ),
        state_codes=table(
            "country_region province_state population", ("US", "A", 1_000)
        ),
    ),
    make_example(
        "build_us_vaccination_metrics",
        "",
        [
            ("A", day(1), 30, 20, 200, 15.0, 10.0, 1.5),
            ("Body", day(1), 5, 0, *[None] * 4),
        ],
        us_vaccinations=table(
            f"{TOTAL_VACCINATIONS_COLUMNS} total_distributed",
            *[("A", day(1), 30, 10), ("A", day(1), None, 20), ("Body", day(1), 5, 0)],
        ),
        state_codes=table(
            "country_region province_state population",
            *[("US", "A", 100), ("US", "A", 200), ("India", "Body", 1)],
        ),
    ),
    make_example(
        "vaccinations_per_hundred",
        "location population total_vaccinations_per_hundred people_vaccinated_per_hundred",
        [(None, None, None, None), *[("A", 2, 150.0, None)] * 2, ("B", 0, None, None)],
        country_vaccinations=table(
            TOTAL_VACCINATIONS_COLUMNS,
            *((location, None, 3) for location in (None, "A", "A", "B")),
        ),
        location_population=table("location population", ("A", 2), ("B", 0)),
    ),
    make_example(
        "flag_aggregate_rows",
        "location is_aggregate",
        [("A", True), ("B", False), ("C", False), ("D", None), ("E", None)],
        country_vaccinations=table("location", *zip("ABCDE")),
        location_population=table(
            "location iso_code", *zip("ABCD", ["OWID_A", "OWID_ZZZ", "owid_C", None])
        ),
    ),
    make_example(
        "continent_world_rollup",
        "",
        [
            ("continent", None, day(1), 1, None, None, None),
            ("continent", "K", day(1), 2, 12, None, None),
            ("world", None, day(1), 3, 12, None, None),
        ],
        country_vaccinations=table(
            TOTAL_VACCINATIONS_COLUMNS,
            *(
                (location, day(1), n)
                for location, n in zip("AABCDE", [1, 5, 7, None, 99, 99])
            ),
        ),
        location_population=table(
            "location iso_code continent",
            *[("A", "XA", "K"), ("B", "OWID_ZZZ", "K"), ("C", "XC", None)],
            *[("D", "OWID_D", "K"), ("E", None, "K")],
        ),
    ),
    make_example(
        "vaccination_milestones",
        "",
        [
            ("A", 1, day(4), 2),
            ("A", 5, day(4), 2),
            ("A", 10, day(9), 7),
            ("A", 25, None, None),
            ("A", 50, None, None),
        ],
        country_vaccinations=table(
            PEOPLE_VACCINATED_COLUMNS,
            *(
                ("A", day(d), n)
                for d, n in [(1, None), (2, 1), (4, 10), (5, 0), (9, 49)]
            ),
            ("B", day(1), 5),
        ),
        location_population=table("location population", ("A", 200), ("B", 0)),
    ),
    make_example(
        "project_vaccination_trend",
        "",
        [("A", day(29), 2, 2.0, 124.0), ("B", day(1), 1, None, None)],
        country_vaccinations=table(
            PEOPLE_VACCINATED_COLUMNS,
            *(
                ("A", day(d), n)
                for d, n in [(1, 999), (2, 10), (29, 3), (29, 64), (30, None)]
            ),
            ("B", day(1), 5),
        ),
    ),
    make_example(
        "validate_vaccination_reports",
        "date rule_name excess",
        [
            (day(1), "conflicting_totals", 3),
            (day(2), "fully_over_people", 2),
            (day(3), "people_over_doses", 7),
            (day(3), "people_over_population", 1),
            (day(3), "total_fell", 6),
        ],
        country_vaccinations=table(
            f"{TOTAL_VACCINATIONS_COLUMNS} people_vaccinated people_fully_vaccinated",
            *[("A", day(1), 10, 10, 10), ("A", day(1), 7, None, None)],
            *[("A", day(2), None, 3, 5), ("A", day(3), 4, 11, None)],
        ),
        location_population=table("location population", ("A", 10)),
    ),
    make_example(
        "vaccines_by_location",
        "",
        [
            ("A", "X/Z", day(1), day(9), 3),
            ("A", "Y", day(1), day(9), 3),
            ("A", "y", day(4), day(4), 1),
        ],
        country_vaccinations=VACCINE_LISTS * 2,
    ),
    make_example(
        "vaccine_list_history",
        "",
        [
            ("A", 1, "X/Z, Y", day(1), day(4)),
            ("A", 2, "y", day(4), day(9)),
            ("A", 3, "X/Z, Y", day(9), None),
        ],
        country_vaccinations=VACCINE_LISTS,
    ),
    make_example(
        "location_summary",
        "",
        [("A", "XA", "X/Z, Y, y", day(9), "b"), ("B", None, "", day(1), None)],
        country_vaccinations=VACCINE_LISTS,
        location_population=table("location iso_code", ("A", "XA")),
    ),
    make_example(
        "india_vaccination_profile",
        "",
        [("A", day(2), 40, None, None, 0.25, None, None, None)],
        india_vaccinations=table(
            "state updated_on total_doses_administered second_dose_administered "
            "total_sessions_conducted",
            *[
                ("A", day(1), 99, 99, 9),
                ("A", day(2), 40, 5, 0),
                ("A", day(2), 30, 10, None),
            ],
            *[("A", day(3), None, 50, 5), ("India", day(2), 40, 10, 1)],
        ),
        state_codes=table("country_region province_state population", ("US", "A", 100)),
    ),
    make_example(
        "coverage_by_age_group",
        "",
        [
            (None, "unknown", 2, 0, 0.0),
            ("A", "0-17", 1, 1, 1.0),
            ("A", "18-24", 1, 0, 0.0),
            ("A", "80+", 1, 1, 1.0),
        ],
        dose_records=table(
            "dose_id person_id given_at location age doses_required",
            *[
                (1, 1, make_timestamp(1), "A", 17, 2),
                (2, 1, make_timestamp(1), "B", 18, 3),
            ],
            *[(3, 2, make_timestamp(1), "A", 18, 2)] * 2,
            *[
                (4, 3, make_timestamp(1), "A", 120, 1),
                (5, 4, make_timestamp(1), None, 121, None),
            ],
            *[(6, 5, make_timestamp(1), None, -1, 2), (7, 5, None, None, 1, 1)],
        ),
    ),
    make_example(
        "location_hierarchy_doses",
        "",
        [
            ("Top", 0, 2, 3),
            ("Mid", 1, 1, 3),
            ("Low", 2, 0, 2),
            ("P", 1, 1, 1),
            ("Q", 0, 1, 1),
        ],
        dose_records=table(
            "dose_id location",
            (1, "Low"),
            (1, "Low"),
            (2, "Low"),
            (3, "Mid"),
            (4, "P"),
            (5, "?"),
        ),
        location_population=table(
            "location parent_location",
            *[("Top", "?"), ("Mid", "Top"), ("Low", "Mid"), ("P", "Q"), ("Q", "P")],
        ),
    ),
    make_example(
        "approx_busiest_sites",
        "",
        [(1, 1_995, 2_000), (2, 4, 2_000)],
        dose_records=table("site_id", *zip([1] * 1_995 + [2] * 4 + [3, None])),
    ),
]


@pytest.mark.parametrize(("job", "inputs", "columns", "expected"), EXAMPLES)
def test_job_output_matches_expected(spark, data_dir, job, inputs, columns, expected):
    check_example(spark, data_dir, job, inputs, columns, expected)


def test_country_codes_override_aggregate_prefix(spark, data_dir):
    add_rows(data_dir, "country_vaccinations", table("location", ("A",), ("B",)))
    iso_code_rows = table("location iso_code", ("A", "OWID_A"), ("B", "OWID_B"))
    add_rows(data_dir, "location_population", iso_code_rows)
    flagged_df = flag_aggregate_rows(spark, data_dir, country_codes=["OWID_A"])
    assert collect_sorted_rows(flagged_df, "location", "is_aggregate") == [
        ("A", False),
        ("B", True),
    ]
