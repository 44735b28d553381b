"""Test case report jobs against hand-computed results, covering ties, nulls and boundary values."""

import pytest

from tests.support import day, make_timestamp
from tests.worked import LOCATION_COLUMNS, check_example, make_example, table

LOCATION_CODE_COLUMNS = "country_region province_state code population"
DAILY_REPORT_COLUMNS = "admin2 report_date confirmed"
TIME_SERIES_COLUMNS = "series_scope metric country_region d20210101 d20210102"

EXAMPLES = [
    make_example(
        "world_case_totals",
        "",
        [
            ("country", "First", "X", 2, 12, 1, make_timestamp(2)),
            ("country", "Unknown", "Y", 1, 3, 0, make_timestamp(3)),
            ("region", "First", None, 2, 12, 1, make_timestamp(2)),
            ("region", "Unknown", None, 1, 3, 0, make_timestamp(3)),
            ("world", None, None, 3, 15, 1, make_timestamp(3)),
        ],
        global_cases=table(
            "country_region admin2 last_update confirmed deaths",
            ("X", None, make_timestamp(1), 99, 9),
            ("X", None, make_timestamp(2), 5, None),
            ("X", None, make_timestamp(2), 5, 1),
            ("X", "a", make_timestamp(1), 7, None),
            ("X", "a", None, 50, 5),
            ("Y", None, make_timestamp(3), 3, None),
            (None, None, make_timestamp(9), 1, 1),
        ),
        country_lookup=table(
            "row_no country_name region",
            (2, "X", "Late"),
            (1, "X", "First"),
            (3, "Y", None),
        ),
    ),
    make_example(
        "stream_country_totals",
        "",
        [("X", 2, 9, 0, make_timestamp(2))],
        global_cases=table(
            "country_region admin2 last_update confirmed",
            ("X", None, make_timestamp(1), 99),
            *[("X", None, make_timestamp(2), 5)] * 2,
            ("X", "a", make_timestamp(1), 4),
            ("X", "a", make_timestamp(3), None),
            (None, None, make_timestamp(1), 1),
        ),
    ),
    make_example(
        "india_latest_snapshot",
        "province_state last_update confirmed code population",
        [
            ("A", make_timestamp(2), n, code, 0)
            for n in (None, 5, 5)
            for code in ("A1", "A2")
        ],
        global_cases=table(
            "country_region province_state last_update confirmed",
            *(("India", "A", make_timestamp(2), n) for n in (None, 5, 5)),
            ("India", "A", make_timestamp(1), 9),
            ("India", "A", None, 9),
            ("India", "B", make_timestamp(2), 9),
            ("india", "A", make_timestamp(3), 9),
        ),
        state_codes=table(
            LOCATION_CODE_COLUMNS,
            ("India", "A", "A1", 0),
            ("India", "A", "A2", 0),
            ("US", "B", "B1", 1),
        ),
    ),
    make_example(
        "case_fatality_ratio",
        "province_state confirmed deaths case_fatality_ratio",
        [(None, 0, 0, None), ("S", 50, 5, 10.0)],
        global_cases=table(
            "province_state admin2 report_date last_update confirmed deaths",
            ("S", "a", day(1), None, 900, 90),
            ("S", "a", day(1), make_timestamp(1), 20, 1),
            ("S", "a", day(1), make_timestamp(1), 20, 2),
            ("S", "a", day(1), make_timestamp(2), 70, None),
            ("S", None, day(1), None, 30, 3),
            (None, None, day(1), None, 0, 0),
        ),
    ),
    make_example(
        "case_doubling_time",
        "report_date confirmed_week_before growth_factor doubling_days",
        [
            (day(1), None, None, None),
            (day(8), 0, None, None),
            (day(15), 10, 4.0, 3.5),
            (day(22), 40, 1.0, None),
            (day(30), None, None, None),
        ],
        global_cases=table(
            "report_date confirmed",
            *(
                (day(d), n)
                for d, n in [(1, 0), (8, 10), (15, 3), (15, 40), (22, 40), (30, 80)]
            ),
        ),
    ),
    make_example(
        "backlog_spikes",
        "admin2 report_date new_cases baseline",
        [("spike", day(8), 50, 9.0)],
        global_cases=table(
            DAILY_REPORT_COLUMNS,
            *(
                (district, day(d), daily_cases * min(d, 7) + spike_cases * (d == 8))
                for district, start_day, daily_cases, spike_cases in [
                    ("spike", 0, 9, 50),
                    ("exactly fivefold", 0, 10, 50),
                    ("too small", 0, 1, 49),
                    ("six days known", 1, 1, 500),
                ]
                for d in range(start_day, 9)
            ),
        ),
    ),
    make_example(
        "reporting_gaps",
        "admin2 gap_start gap_end missing_days is_open",
        [(None, day(2), day(3), 2, False), (None, day(6), day(6), 1, True)],
        global_cases=table(
            DAILY_REPORT_COLUMNS,
            *((None, day(d), None) for d in (1, 4, 4, 5)),
            ("late start", day(6), 1),
        ),
    ),
    make_example(
        "place_freshness",
        "admin2 last_update last_report_date days_reported days_behind",
        [
            (None, None, day(3), 1, None),
            ("a", make_timestamp(1, 23, 59), day(2), 2, 1),
            ("b", make_timestamp(2), day(1), 1, 0),
        ],
        global_cases=table(
            "admin2 report_date last_update",
            (None, day(3), None),
            *[("a", day(1), make_timestamp(1, 23, 59))] * 2,
            ("a", day(2), None),
            ("b", day(1), make_timestamp(2)),
        ),
    ),
    make_example(
        "repair_cumulative_cases",
        "report_date reported_confirmed repaired_confirmed new_confirmed",
        [(day(1), 5, 5, None), (day(2), 90, 8, 3), (day(5), 8, 8, 0)],
        global_cases=table(
            "report_date confirmed",
            *((day(d), n) for d, n in [(1, 5), (2, 90), (3, None), (5, 2), (5, 8)]),
        ),
    ),
    make_example(
        "top_states_by_day",
        "position province_state confirmed",
        [
            (1, "z", 6),
            *((rank, state, 5) for rank, state in enumerate("ABCDEFGHI", start=2)),
        ],
        global_cases=table(
            f"{LOCATION_COLUMNS} report_date confirmed",
            *(("X", state, None, day(1), 5) for state in "aABCDEFGHIJ"),
            *(
                ("X", "z", district, day(1), n)
                for district, n in [(None, 4), (None, 1), ("d", 2)]
            ),
            ("X", None, None, day(1), 99),
        ),
    ),
    make_example(
        "state_weekly_incidence",
        "week_start new_cases population cases_per_100k",
        [
            (day(-3), 4, 2_000, 200.0),
            (day(4), -1, 2_000, -50.0),
            (day(18), 0, 2_000, 0.0),
        ],
        global_cases=table(
            "country_region province_state report_date confirmed",
            *(
                ("X", "S", day(d), n)
                for d, n in [(1, 6), (3, 10), (4, 9), (5, None), (20, 9)]
            ),
        ),
        state_codes=table(
            LOCATION_CODE_COLUMNS, ("X", "S", None, 1_000), ("X", "S", None, 2_000)
        ),
    ),
    make_example(
        "case_map_grid",
        "",
        [(-1, 180, 2, 12, 1)],
        global_cases=table(
            "admin2 last_update lat long_ confirmed deaths",
            ("a", make_timestamp(1), -0.5, 180.0, 5, None),
            ("a", make_timestamp(2), 90.5, 0.0, 99, 9),
            ("b", make_timestamp(1), -7.0, 3.0, 7, 1),
            ("b", make_timestamp(1), -1.0, 180.0, 7, 1),
        ),
    ),
    make_example(
        "outbreak_clusters",
        "",
        [(0, 1, 50, 0, 1, 2, 110), (1, 0, 60, 0, 1, 2, 110), (3, 0, 70, 3, 0, 1, 70)],
        global_cases=table(
            f"{DAILY_REPORT_COLUMNS} lat long_",
            *(
                (str(cases), day(d, month=3), cases * (d == 31), y / 4, x / 4)
                for y, x, cases in [(0, 1, 50), (1, 0, 60), (2, 0, 49), (3, 0, 70)]
                for d in (17, 31)
            ),
        ),
    ),
    make_example(
        "wide_series_to_long",
        "date confirmed deaths recovered",
        [
            *((day(d), None, None, None) for d in range(-30, 91) if d not in (1, 2)),
            (day(1), 6, 1, None),
            (day(2), None, 2, None),
        ],
        case_series=table(
            TIME_SERIES_COLUMNS,
            *[("us", "confirmed", None, 3, None)] * 2,
            ("us", "deaths", None, 1, 2),
        ),
    ),
    make_example(
        "reconcile_series_with_reports",
        "",
        [
            ("X", day(1), 6, 6, 0, "equal"),
            ("X", day(2), 8, 9, -1, "differs"),
            ("Y", day(1), 1, None, None, "series_only"),
            ("Y", day(2), None, 2, None, "reports_only"),
        ],
        case_series=table(
            TIME_SERIES_COLUMNS,
            *[("global", "confirmed", "X", 3, 4)] * 2,
            ("global", "confirmed", "Y", 1, None),
            ("us", "confirmed", "X", 50, 50),
        ),
        global_cases=table(
            f"country_region {DAILY_REPORT_COLUMNS}",
            *(
                ("X", district, day(1), n)
                for district, n in [(None, 1), (None, 4), ("d", 2)]
            ),
            ("X", None, day(2), 9),
            ("Y", None, day(2), 2),
        ),
    ),
    make_example(
        "countries_missing_from_lookup",
        "",
        [("case_series", "X ", 1), ("global_cases", "x", 2)],
        global_cases=table("country_region", ("X",), ("x",), ("x",), (None,)),
        case_series=table(
            "series_scope country_region", ("global", "X "), ("us", "US")
        ),
        country_lookup=table("row_no country_name", (1, "X"), (2, None)),
    ),
    make_example(
        "suggest_country_recodes",
        "",
        [(" MALI", 2, "Mali", 0), ("Pali", 1, "Bali", 1)],
        global_cases=table(
            "country_region", *zip([" MALI", " MALI", "Pali", "Mali", None])
        ),
        country_lookup=table(
            "row_no country_name", (1, "Mali"), (2, "Bali"), (3, None)
        ),
    ),
    make_example(
        "states_missing_from_codes",
        "",
        [
            ("global_cases", None, 0, 2),
            ("india_vaccinations", "Twice", 2, 1),
            ("us_vaccinations", "Once", 0, 1),
        ],
        global_cases=table(
            "country_region province_state",
            ("India", None),
            ("India", None),
            ("US", "S"),
        ),
        india_vaccinations=table("state", ("Once",), ("Twice",)),
        us_vaccinations=table("location", ("Once",)),
        state_codes=table(
            LOCATION_CODE_COLUMNS,
            *(("India", s, "", 1) for s in ("Once", "Twice", "Twice", None)),
        ),
    ),
    make_example(
        "state_dashboard_board",
        "",
        [
            ("India", "A", 1_000, 7, day(1), 30, 700.0, 3.0),
            ("US", "A", 0, None, day(4), 8, None, None),
            ("US", "Silent", 5, None, None, None, None, None),
        ],
        state_codes=table(
            "country_region province_state population",
            *[
                ("India", "A", 10),
                ("India", "A", 1_000),
                ("India", None, 1),
                ("X", "A", 1),
            ],
            *[("US", "A", 0), ("US", "Silent", 5)],
        ),
        global_cases=table(
            f"{LOCATION_COLUMNS} last_update confirmed",
            ("India", "A", None, make_timestamp(1), 99),
            ("India", "A", None, make_timestamp(2), 3),
            ("India", "A", "d", make_timestamp(1), 4),
            ("India", "A", "d", make_timestamp(2), None),
        ),
        india_vaccinations=table(
            "state updated_on total_doses_administered",
            *[("A", day(1), 20), ("A", day(1), 30), ("A", day(2), None)],
        ),
        us_vaccinations=table("location date total_vaccinations", ("A", day(4), 8)),
    ),
    make_example(
        "cases_with_vaccination_coverage",
        "",
        [
            ("US", day(1), 5, None, None, None),
            ("US", day(2), 5, day(2), 30, 15.0),
            ("US", day(90), 5, day(2), 30, 15.0),
        ],
        global_cases=table(
            "country_region report_date confirmed",
            *(("US", day(d), 5) for d in (1, 2, 2, 90)),
        ),
        country_vaccinations=table(
            "location date people_vaccinated",
            *(
                ("United States", day(d), n)
                for d, n in [(2, 20), (2, 30), (3, None), (91, 99)]
            ),
        ),
        location_population=table("location population", ("United States", 200)),
    ),
    make_example(
        "stream_india_cases_with_doses",
        "",
        [("A", day(1), 7, 30)],
        global_cases=table(
            f"{LOCATION_COLUMNS} report_date confirmed",
            *(
                ("India", "A", district, day(1), n)
                for district, n in [(None, 1), (None, 3), ("d", 4)]
            ),
            ("India", "A", None, day(2), 9),
            ("US", "A", None, day(1), 50),
        ),
        india_vaccinations=table(
            "state updated_on total_doses_administered",
            *[("A", day(1), 20), ("A", day(1), 30), ("A", day(2), None)],
        ),
    ),
]


@pytest.mark.parametrize(("job", "inputs", "columns", "expected"), EXAMPLES)
def test_job_output_matches_expected(spark, data_dir, job, inputs, columns, expected):
    check_example(spark, data_dir, job, inputs, columns, expected)
