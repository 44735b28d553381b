"""Tests for detecting late, missing and resent files."""

from epimart.plans.feeds.deliveries import feed_deliveries, resent_files
from tests.support import (
    add_rows,
    day,
    make_staged_lines,
    make_timestamp,
    collect_sorted_rows,
)


def test_day_with_only_temp_file_counts_as_missed_delivery(spark, data_dir):
    lines = [
        *make_staged_lines(
            "f/1.csv", ["header", "a"], day(1), make_timestamp(2, 23, 59)
        ),
        *make_staged_lines("f/2.csv.tmp", ["header", "b"], day(2), make_timestamp(3)),
        *make_staged_lines("f/3.csv", ["header"], day(3), make_timestamp(5)),
    ]
    add_rows(data_dir, "staged_lines", lines)
    assert collect_sorted_rows(feed_deliveries(spark, data_dir)) == [
        ("f", day(1), 1, 0, 0, make_timestamp(2, 23, 59)),
        ("f", day(2), 0, 0, 0, None),
        ("f", day(3), 1, 1, 1, make_timestamp(5)),
    ]


def test_resent_valid_lines_are_attributed_to_earliest_file_only(spark, data_dir):
    feed = "global_cases"
    header = "Admin2,State,Country,Last_Update"

    def make_delivery(path, landed_day, *lines):
        return make_staged_lines(
            path, [header, *lines, header], landed_at=make_timestamp(landed_day)
        )

    lines = [
        *make_delivery(f"{feed}/z.csv", 1, "a", "b\r", "", "c"),
        *make_delivery(f"{feed}/again.csv", 2, "b", "a", "a", "", "d"),
        *make_delivery(f"{feed}/more.csv", 3, "a", "d"),
        *make_delivery(f"{feed}/new.csv", 3, "e"),
        *make_delivery("india_cases/1.csv", 4, "a"),
    ]
    add_rows(data_dir, "staged_lines", lines)
    assert collect_sorted_rows(resent_files(spark, data_dir)) == [
        (feed, f"{feed}/again.csv", f"{feed}/z.csv", 2),
        (feed, f"{feed}/more.csv", f"{feed}/again.csv", 1),
        (feed, f"{feed}/more.csv", f"{feed}/z.csv", 1),
    ]
