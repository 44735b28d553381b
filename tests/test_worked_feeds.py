"""Test raw file jobs against hand-computed results. The malformed lines are synthetic."""

import pytest

from tests.support import day, make_timestamp
from tests.worked import check_example, make_example, files, table

MANUFACTURER_FILE_LINES = files(
    {
        "by_manufacturer/1.csv": "location,date,vaccine,total_vaccinations\n"
        "A,2021-01-01,X,99\nA,2021-01-02,X,20\nA,2021-01-02,X,30.0\r\n\n"
        'A,2021-01-01,"Y, Z",10\nB,2021-01-01,X,0\nA,2021-01-03,X,\n'
        'A,2021-01-03,X\nA,2021-02-30,X,1\nA,2021-01-03,"X',
        "by_manufacturer/2.csv": "only a header",
        "by_manufacturer/3.csv.tmp": "header\nA,2021-01-09,X,1",
    }
)

EXAMPLES = [
    make_example(
        "load_vaccinations_by_manufacturer",
        "vaccine total_vaccinations",
        [("X", 99), ("X", 20), ("X", 30), ("Y, Z", 10), ("X", 0), ("X", None)],
        staged_lines=MANUFACTURER_FILE_LINES,
    ),
    make_example(
        "manufacturer_shares",
        "",
        [
            ("A", "X", day(2), 30, 0.75),
            ("A", "Y, Z", day(1), 10, 0.25),
            ("B", "X", day(1), 0, None),
        ],
        staged_lines=MANUFACTURER_FILE_LINES,
    ),
    make_example(
        "load_audit",
        "lines_read lines_loaded bad_quote bad_field_count bad_value",
        [(9, 6, 1, 1, 1), (0, 0, 0, 0, 0)],
        staged_lines=MANUFACTURER_FILE_LINES,
    ),
    make_example(
        "load_vaccinations_by_age",
        "",
        [("A ", day(1), "80+", 1.5, None)] * 2,
        staged_lines=files(
            {
                "by_age/1.csv": "h\n"
                + "A ,2021-01-01,80+,1.5,\n" * 2
                + "A,,18,1e3,\nA,,18,1,2,3"
            }
        ),
    ),
    make_example(
        "load_global_vaccinations",
        "location date total_vaccinations people_fully_vaccinated_per_hundred",
        [("World", None, -6, 0.5)],
        staged_lines=files(
            {"vaccinations/1.csv": "h\nWorld,,,-6.0,,,,,,,,0.5\nA,,,6.5,,,,,,,,"}
        ),
    ),
    make_example(
        "reload_india_cases",
        "province_state last_update confirmed code",
        [("A", make_timestamp(2, 9, 5), 6, None), ("B", None, None, "BB")],
        staged_lines=files(
            {
                "india_cases/1.csv": "h\nA,,02-01-2021 09:05,6\r\nB,,,,,,,BB,9\nC,,2021-01-02 09:05"
            }
        ),
    ),
    make_example(
        "reload_us_cases",
        "province_state last_update total_test_results",
        [
            ("A", make_timestamp(2, 3, 4), 7),
            ("B", None, 8),
            ("C", make_timestamp(2), None),
        ],
        staged_lines=files(
            {
                "us_cases/1.csv": "﻿PROVINCE_STATE,People_Tested,Total_Test_Results,"
                "Last_Update\nA,7,,1/2/2021 3:04\nB,junk,8\nD,1,1,,extra",
                "us_cases/2.csv": "Last_Update,Other,Province_State\n2021-01-02T00:00:00,junk,C",
            }
        ),
    ),
    make_example(
        "us_test_positivity",
        "",
        [("A", day(-3), 5, 20, 0.25), ("A", day(4), 1, 0, None)],
        staged_lines=files(
            {
                "us_cases/1.csv": "Province_State,Last_Update,Confirmed,People_Tested\n"
                "A,1/1/2021 0:00,10,100\nA,1/3/2021 0:00,15,110\nA,1/3/2021 23:59,12,120\n"
                "A,1/4/2021 0:00,16,120\nA,1/5/2021 0:00,99,"
            }
        ),
    ),
    make_example(
        "india_vaccination_mart",
        "updated_on state male_individuals_vaccinated code",
        [(day(1, month=2), "A", 6, "A1"), (day(1, month=2), "A", 6, "A2")],
        staged_lines=files(
            {
                "india_vaccinations/1.csv": "Updated On,State,Male(Individuals Vaccinated),AEFI\n"
                "01/2/2021,A,6.0,junk\n1/2/2021,India,6,\n1/13/2021,A,6,"
            }
        ),
        state_codes=table(
            "country_region province_state code",
            ("India", "A", "A1"),
            ("India", "A", "A2"),
        ),
    ),
    make_example(
        "header_drift_report",
        "",
        [
            ("f", "a,b", 2, day(1), day(4), "", "", True),
            ("f", "b,a", 1, day(2), day(2), "", "", False),
            ("f", "c,a, b,c", 1, day(3), day(3), " b,c", "b", False),
        ],
        staged_lines=files(
            {
                "f/z.csv": "﻿a,b\r",
                "f/2.csv": "b,a",
                "f/3.csv": "c,a, b,c",
                "f/4.csv": "a,b",
                "f/5.csv.bak": "x",
            }
        ),
    ),
    make_example(
        "infer_feed_schemas",
        "",
        [
            ("f", "at 95%", 20, 19, 19, 0, "bigint"),
            ("f", "at 90%", 20, 18, 18, 0, "string"),
            ("f", "rate", 20, 20, 18, 0, "double"),
            ("f", "day", 1, 0, 0, 1, "date"),
            ("f", "empty", 0, 0, 0, 0, "string"),
        ],
        staged_lines=files(
            {
                "f/1.csv": "at 95%,at 90%,rate,day,empty\n"
                + "1,1,6.0,,\n" * 18
                + "-1,x,0.5,2021-01-01,\nx, 1,0.5,,\ntoo,short"
            }
        ),
    ),
]


@pytest.mark.parametrize(("job", "inputs", "columns", "expected"), EXAMPLES)
def test_job_output_matches_expected(spark, data_dir, job, inputs, columns, expected):
    check_example(spark, data_dir, job, inputs, columns, expected)
