"""Unit tests for the DataFrame operators, using hand-computed expected results."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from epimart.operators.aggregates import (
    greatest_row,
    group_concat,
    region_rollup,
    sum_columns,
)
from epimart.operators.columns import drop_columns, harmonize_columns, rename_columns
from epimart.operators.joins import (
    as_of_join,
    join_spread,
    latest_per_key,
    missing_keys,
)
from epimart.operators.ordering import top_regions_by_day
from epimart.operators.recoding import (
    suggest_nearest_names,
    build_recode_rules,
    recode_values,
    find_spelling_variants,
)
from epimart.operators.reshape import to_long, to_wide
from epimart.operators.series import (
    carried_totals,
    change_since_previous,
    daily_change_raw,
    daily_max,
    daily_series,
    lower_to_later_values,
    smooth_7day,
    spread_over_gaps,
    weekly_changes,
)
from epimart.schemas import SchemaError
from tests.support import day, make_df, sort_rows, collect_sorted_rows

SERIES_SCHEMA = "k string, date date, total long"


def test_drop_columns_raises_on_missing_column(spark):
    df = make_df(spark, "`60+ years (Age.)` int, b int", [])
    assert drop_columns(df, ["60+ years (Age.)"]).columns == ["b"]
    with pytest.raises(SchemaError, match="B, c"):
        drop_columns(df, ["B", "c"])


def test_rename_columns_applies_renames_simultaneously(spark):
    df = make_df(spark, "a int, b int", [])
    assert rename_columns(df, {"a": "b", "b": "c", "absent": "d"}).columns == ["b", "c"]
    with pytest.raises(SchemaError):
        rename_columns(df, {"a": "b"})


def test_harmonize_columns_coalesces_aliases(spark):
    df = make_df(spark, "old int, k int, `N.ew` int", [(1, 1, None), (2, 2, 20)])
    harmonized_df = harmonize_columns(
        df, {"new": ["N.ew", "older", "old"], "absent": ["gone"]}
    )
    assert harmonized_df.columns == ["k", "new"]
    assert collect_sorted_rows(harmonized_df) == [(1, 1), (2, 20)]


def test_latest_per_key_keeps_ties_and_duplicates(spark):
    reports = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("a", 2, 20),
        ("a", 2, 21),
        ("b", None, 5),
        (None, 3, 7),
    ]
    df = make_df(spark, "k string, t int, v int", reports)
    assert collect_sorted_rows(latest_per_key(df, ["k"], "t")) == reports[1:4]
    assert collect_sorted_rows(latest_per_key(df, ["k"], "t", keep_null_keys=True))[
        0
    ] == (None, 3, 7)


def test_greatest_row_ranks_nulls_lowest(spark):
    df = make_df(
        spark, "k int, a int, b int", [(1, None, 9), (1, -5, None), (1, -5, 0)]
    )
    assert collect_sorted_rows(greatest_row(df, ["k"], ["a", "b"])) == [(1, -5, 0)]


def test_missing_keys_counts_unmatched_keys_and_ignores_nulls(spark):
    facts_df = make_df(spark, "k string", [("a",), ("A",), ("A",), (None,)])
    lookup_df = make_df(spark, "name string", [("a",), ("a",), (None,)])
    assert collect_sorted_rows(missing_keys(facts_df, lookup_df, "k", "name")) == [
        ("A", 2)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_salted_and_broadcast_joins_match_standard_join(spark, how, limit_bytes):
    facts_df = spark.range(60).selectExpr("nullif(least(id % 9, 4), 0) AS k", "id")
    lookup_df = make_df(
        spark, "k long, v string", [(1, "a"), (4, "b"), (4, "c"), (7, "d"), (None, "e")]
    )
    joined_df = join_spread(facts_df, lookup_df, ["k"], how, limit_bytes=limit_bytes)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "k", how)
    )
    null_safe_df = join_spread(
        facts_df, lookup_df, ["k"], how, null_safe=True, limit_bytes=limit_bytes
    )
    expected_df = facts_df.join(
        lookup_df.toDF("other", "v"), expr("k <=> other"), how
    ).drop("other")
    assert collect_sorted_rows(null_safe_df) == collect_sorted_rows(expected_df)


def test_as_of_join_never_matches_future_rows(spark):
    facts_df = make_df(
        spark, "k string, t int", [("a", 1), ("a", 2), ("a", 9), ("b", 9), (None, 9)]
    )
    history_df = make_df(
        spark, "k string, at int, v int", [("a", 2, 20), ("a", 3, None), (None, 1, 0)]
    )
    assert collect_sorted_rows(as_of_join(facts_df, history_df, ["k"], "t", "at")) == [
        (None, 9, None, None),
        ("a", 1, None, None),
        ("a", 2, 2, 20),
        ("a", 9, 3, None),
        ("b", 9, None, None),
    ]


def test_rollup_distinguishes_subtotals_from_null_keys(spark):
    df = make_df(spark, "continent string, n long", [("A", 1), (None, 2)])
    totals_df = region_rollup(
        df, {"continent": ["continent"], "world": []}, *sum_columns("n")
    )
    assert collect_sorted_rows(totals_df) == [
        ("continent", None, 2),
        ("continent", "A", 1),
        ("world", None, 3),
    ]


def test_group_concat_orders_values_by_sort_column(spark):
    df = make_df(
        spark,
        "k int, no int, t string",
        [(1, 3, "a"), (1, 1, "b"), (1, 2, None), (2, 4, None)],
    )
    assert collect_sorted_rows(group_concat(df, ["k"], ["t"], "no")) == [
        (1, "ba"),
        (2, None),
    ]


def test_ranking_breaks_ties_by_name(spark):
    df = make_df(
        spark,
        "d int, name string, n int",
        [(1, "b", 5), (1, "a", 5), (1, "Z", 5), (1, "c", 6)],
    )
    assert collect_sorted_rows(top_regions_by_day(df, ["d"], "name", "n", 2)) == [
        (1, 1, "c", 6),
        (1, 2, "Z", 5),
    ]


def test_recoding_is_not_transitive_and_skips_ambiguous_mappings(spark):
    mappings = [
        ("A", "B"),
        ("A", "B"),
        ("A", "A"),
        ("A", None),
        ("B", "C"),
        ("NA", "X"),
        ("NA", "Y"),
    ]
    rules = build_recode_rules(
        make_df(spark, "old_name string, new_name string", mappings)
    )
    df = make_df(
        spark, "id int, name string", list(enumerate(["A", "B", "NA", "a", None]))
    )
    assert collect_sorted_rows(recode_values(df, "name", rules)) == list(
        enumerate(["B", "C", "NA", "a", None])
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for index, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[index] + (source_char != target_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("names_per_block", [3, 1000])
def test_suggest_nearest_names_matches_brute_force_search(spark, names_per_block):
    rng = random.Random(5)
    words = sorted(
        {"".join(rng.choices("abAé😀 ", k=rng.randrange(7))) for _ in range(80)}
    )
    input_words, candidates = words[::2], words[1::2]
    suggestions_df = suggest_nearest_names(
        make_df(spark, "word string", [(word,) for word in input_words]),
        "word",
        make_df(spark, "name string", [(name,) for name in [*candidates, None]]),
        names_per_block,
    )
    assert collect_sorted_rows(
        suggestions_df, "word", "distance", "suggested_name"
    ) == [
        (
            word,
            *min(
                (edit_distance(word.lower().strip(), name.lower().strip()), name)
                for name in candidates
            ),
        )
        for word in input_words
    ]


def test_suggest_nearest_names_returns_null_without_candidates(spark):
    suggestions_df = suggest_nearest_names(
        make_df(spark, "w string", [("a",)]), "w", make_df(spark, "name string", [])
    )
    assert collect_sorted_rows(suggestions_df) == [("a", None, None)]


def test_pivot_and_unpivot_round_trip(spark):
    long_rows = [
        ("a", day(1), 1),
        ("a", day(3), None),
        ("b", day(1), None),
        ("b", day(3), 4),
    ]
    wide_df = to_wide(make_df(spark, SERIES_SCHEMA, long_rows), ["k"], "date", "total")
    assert wide_df.columns == ["k", "d20210101", "d20210103"]
    assert collect_sorted_rows(to_long(wide_df, ["k"], "date", "total")) == long_rows


def test_computes_raw_interpolated_and_smoothed_daily_changes(spark):
    totals = {0: None, 1: 100, 2: 130, 5: 190, 6: None, 7: 250, 9: None}
    daily_df = (
        make_df(
            spark,
            SERIES_SCHEMA,
            [("a", day(day_number), total) for day_number, total in totals.items()],
        )
        .transform(spread_over_gaps, ["k"], "date", "total", "spread")
        .transform(daily_change_raw, ["k"], "date", "total", "raw")
        .transform(smooth_7day, ["k"], "date", "spread", "smooth")
    )
    assert collect_sorted_rows(
        daily_df, "date", "total", "raw", "spread", "smooth"
    ) == [
        (day(1), 100, None, None, None),
        (day(2), 130, 30, 30, 30),
        (day(3), None, None, 20, 25),
        (day(4), None, None, 20, 70 / 3),
        (day(5), 190, None, 20, 22.5),
        (day(6), None, None, 30, 24),
        (day(7), 250, None, 30, 25),
    ]


@pytest.mark.parametrize("reduce", [daily_max, daily_series])
def test_aggregates_reports_by_day_including_pre_epoch_dates(spark, reduce):
    rng = random.Random(3)
    dates = [None, *map(day, range(1, 12)), *map(day, range(-18635, -18620))]
    reports = [
        (rng.choice(["a", None]), rng.choice(dates), rng.choice([None, None, -1, 5]))
        for _ in range(90)
    ]
    expected = {
        (
            key,
            date,
            max(
                (row[2] for row in reports if row[:2] == (key, date) and row[2]),
                default=None,
            ),
        )
        for key, date, _ in reports
        if date
    }
    daily_df = reduce(make_df(spark, SERIES_SCHEMA, reports), ["k"], "date", ["total"])
    assert collect_sorted_rows(daily_df) == sort_rows(expected)


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    composed, decomposed = "R\u00e9o", "Re\u0301o"
    names = [
        composed,
        composed,
        decomposed,
        composed.upper(),
        f" {composed}",
        "Reo",
        None,
        "",
    ]
    df = make_df(
        spark, "state string, district string", [(name, None) for name in names]
    )
    variants_df = find_spelling_variants(df, df.columns).selectExpr(
        "state", "usual.state AS usual"
    )
    assert collect_sorted_rows(variants_df) == sorted(
        (name, composed) for name in names[2:5]
    )


def test_rolling_mean_keeps_precision_when_large_values_cancel(spark):
    changes = [("a", day(1), 1), ("a", day(2), 2**60), ("a", day(3), 2 - 2**60)]
    smoothed_df = smooth_7day(
        make_df(spark, SERIES_SCHEMA, changes), ["k"], "date", "total", into="mean"
    )
    assert collect_sorted_rows(smoothed_df, "date", "mean")[-1] == (day(3), 1)


def test_group_totals_forward_fill_missing_reports(spark):
    reports = [
        ("a", day(1), None),
        ("a", day(2), 10),
        ("b", day(2), 1),
        ("b", day(4), 0),
    ]
    df = make_df(spark, SERIES_SCHEMA, reports).withColumn("g", lit(1))
    totals_df = carried_totals(
        df, ["g", "k"], ["g"], "date", ["total"], until=lit(day(5))
    )
    assert collect_sorted_rows(totals_df, "date", "total") == list(
        zip(map(day, range(1, 6)), [0, 11, 11, 10, 10])
    )


def test_weekly_changes_are_attributed_to_week_of_later_report(spark):
    sunday, monday = day(3), day(4)
    reports = [
        ("a", day(2), 5),
        ("a", sunday, 5),
        ("a", day(10), 3),
        ("b", monday, 100),
    ]
    weekly_df = weekly_changes(
        make_df(spark, SERIES_SCHEMA, reports), ["k"], [], "date", {"total": "new"}
    )
    assert collect_sorted_rows(weekly_df) == [(day(-3), 0), (monday, -2)]


@pytest.mark.parametrize("newest_first", [False, True])
def test_change_since_previous_skips_gaps_and_nulls_in_either_sort_order(
    spark, newest_first
):
    totals = {1: None, 2: 3, 3: None, 4: None, 7: 10, 8: 9, 9: None}
    reports = [
        (key, day(n), total) for key in (None, "a") for n, total in totals.items()
    ]
    change_expr = change_since_previous(["k"], "date", "total", newest_first)
    change_rows = collect_sorted_rows(
        make_df(spark, SERIES_SCHEMA, reports).withColumn("total", change_expr)
    )
    assert [total for _, _, total in change_rows] == 2 * [
        None,
        None,
        None,
        None,
        7,
        -1,
        None,
    ]


def test_repaired_series_is_non_decreasing_and_preserves_last_value(spark):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", day(n), total) for n, total in enumerate([3, 50, 6, 8, 7], start=1)],
    )
    repaired_df = lower_to_later_values(df, ["k"], "date", "total", into="total")
    assert [total for _, _, total in collect_sorted_rows(repaired_df)] == [
        3,
        6,
        6,
        7,
        7,
    ]
    assert collect_sorted_rows(
        lower_to_later_values(repaired_df, ["k"], "date", "total", "total")
    ) == collect_sorted_rows(repaired_df)
