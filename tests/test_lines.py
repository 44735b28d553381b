"""Tests for header mapping, type casting and line rejection. Malformed lines are synthetic."""

from dataclasses import replace

import pytest

from epimart.schemas import COUNT, DATE, STAGED_LINES, TEXT, schema_of
from epimart.sources.feeds import (
    BY_HEADER,
    BY_HEADER_CASE_INSENSITIVE,
    RAGGED,
    STRICT,
    Feed,
)
from epimart.sources.lines import (
    accepted_rows,
    audit_by_file,
    classify_lines,
    files_with_unknown_columns,
    parse_lines,
    rejected_lines,
)
from tests.support import day, make_staged_lines, make_df, collect_sorted_rows

SCHEMA = schema_of(k=TEXT, n=COUNT, d=DATE)
# Maps each line to its expected verdict under the STRICT, BY_HEADER and RAGGED formats.
LINES = {
    "\ufeffk,n,d\r": ("skipped", "skipped", "skipped"),
    "ok,1,2021-01-01\r": ("loaded", "loaded", "loaded"),
    "short,2": ("bad_field_count", "loaded", "loaded"),
    "long,3,2021-01-01,x": ("bad_field_count", "bad_field_count", "loaded"),
    "bad,zz,2021-01-01": ("bad_value", "bad_value", "bad_value"),
    "long and bad,zz,,": ("bad_field_count", "bad_field_count", "bad_value"),
    '"q,r","",2021-01-02': ("loaded", "loaded", "loaded"),
    "fl ,6.0,2021-01-02": ("loaded", "loaded", "loaded"),
    '"cut,zz': ("bad_quote", "bad_quote", "bad_quote"),
    "\r": ("skipped", "skipped", "skipped"),
    " ": ("bad_field_count", "loaded", "loaded"),
    "k,n,d": ("bad_value", "bad_value", "bad_value"),
}
FEEDS = [
    Feed("strict", SCHEMA, STRICT),
    Feed("named", SCHEMA, BY_HEADER),
    Feed("ragged", SCHEMA, RAGGED),
]


def make_lines_df(spark, lines_by_path):
    rows = [
        row
        for path, lines in lines_by_path.items()
        for row in make_staged_lines(path, lines)
    ]
    return make_df(spark, STAGED_LINES, rows[::-1])


@pytest.mark.parametrize("index", range(len(FEEDS)), ids=[feed.name for feed in FEEDS])
def test_parse_lines_assigns_expected_verdicts_per_format(spark, index):
    feed = FEEDS[index]
    parsed_df = parse_lines(
        make_lines_df(spark, {f"{feed.name}/a.csv": list(LINES)}), feed
    )
    assert dict(collect_sorted_rows(parsed_df, "line_text", "verdict")) == {
        text: verdicts[index] for text, verdicts in LINES.items()
    }


def test_classify_lines_handles_multiple_feeds_in_one_pass(spark):
    feed_names = [feed.name for feed in FEEDS]
    lines_df = make_lines_df(
        spark, {f"{name}/a.csv": list(LINES) for name in [*feed_names, "unknown"]}
    )
    expected = [
        (name, text, verdicts[index])
        for index, name in enumerate(feed_names)
        for text, verdicts in LINES.items()
    ]
    assert collect_sorted_rows(
        classify_lines(lines_df, FEEDS), "feed", "line_text", "verdict"
    ) == sorted(expected)


def test_ragged_lines_are_padded_or_truncated_without_trimming_whitespace(spark):
    parsed_df = parse_lines(
        make_lines_df(spark, {"ragged/a.csv": list(LINES)}), FEEDS[2]
    )
    assert collect_sorted_rows(accepted_rows(parsed_df, SCHEMA.names)) == [
        (" ", None, None),
        ("fl ", 6, day(2)),
        ("long", 3, day(1)),
        ("ok", 1, day(1)),
        ("q,r", None, day(2)),
        ("short", 2, None),
    ]


def test_audit_counts_reconcile_with_loaded_and_rejected_lines(spark):
    lines_df = make_lines_df(
        spark, {"strict/a.csv": list(LINES), "strict/bare.csv": ["k,n,d"]}
    )
    parsed_df = parse_lines(lines_df, FEEDS[0])
    assert collect_sorted_rows(audit_by_file(parsed_df)) == [
        ("strict/a.csv", "strict", 10, 3, 1, 4, 2),
        ("strict/bare.csv", "strict", 0, 0, 0, 0, 0),
    ]
    rejected_rows = collect_sorted_rows(rejected_lines(parsed_df))
    assert len(rejected_rows) == 7
    assert ("strict", "strict/a.csv", 9, '"cut,zz', "bad_quote") in rejected_rows


def test_columns_are_mapped_by_header_per_file(spark):
    lines_by_path = {
        "named/1.csv": ["k,n", "a,1"],
        "named/2.csv": ['n,other,"k"', "2,unchecked,b"],
        "named/3.csv": ["K,n", "c,3"],
    }
    parsed_df = parse_lines(make_lines_df(spark, lines_by_path), FEEDS[1])
    assert collect_sorted_rows(accepted_rows(parsed_df, ["k", "n"])) == [
        (None, 3),
        ("a", 1),
        ("b", 2),
    ]


def test_falls_back_to_legacy_column_only_when_current_is_missing_or_empty(spark):
    feed = replace(
        FEEDS[1], csv_format=BY_HEADER_CASE_INSENSITIVE, former_names={"n": "old"}
    )
    lines_by_path = {
        "named/1.csv": ["K,Old", "a,1"],
        "named/2.csv": ["K,N,Old", "b,2,junk", "c,,3", "d,junk,4", "e,,junk"],
    }
    parsed_df = parse_lines(make_lines_df(spark, lines_by_path), feed)
    assert collect_sorted_rows(accepted_rows(parsed_df, ["k", "n"])) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_lines_of_headerless_file_are_rejected_not_dropped(spark):
    lines_df = make_lines_df(spark, {"named/1.csv": ["k,n", "a,1"]}).filter(
        "line_no > 1"
    )
    assert collect_sorted_rows(parse_lines(lines_df, FEEDS[1]), "verdict") == [
        ("bad_field_count",)
    ]


def test_detects_files_with_unknown_columns(spark):
    lines_df = make_lines_df(
        spark, {"named/1.csv": ["n,k"], "named/2.csv": ["k,extra,n"]}
    )
    assert collect_sorted_rows(files_with_unknown_columns(lines_df, FEEDS[1])) == [
        ("named/2.csv", ["extra"])
    ]
