"""Tests for the chart datasets, compared with aggregates computed in plain Python."""

from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from epimart.plans.serving.charts import dashboard_chart_datasets
from epimart.schemas import INPUT_TABLES, PLACE
from epimart.sql_definitions import load_sql_definition
from tests.support import add_rows, day, collect_sorted_rows, run_sql, sample_dir


def collect_chart_points(charts_df):
    """Return ``{(dashboard, chart): {date or area: value}}``, asserting that points are unique."""
    charts = defaultdict(dict)
    for dashboard, chart, date, area, _, value in collect_sorted_rows(charts_df):
        assert (date or area) not in charts[dashboard, chart]
        charts[dashboard, chart][date or area] = value
    return charts


def test_line_charts_forward_fill_each_place_and_match_map_totals(spark, data_dir):
    source_dir = data_dir
    for table in INPUT_TABLES.keys() - {"country_recodes"}:
        rows = pq.read_table(f"{sample_dir('sf0.001')}/{table}.parquet").to_pylist()
        if table == "global_cases":
            # Drop rare place names: these are spelling variants, which are tested separately.
            place_counts = Counter(map(itemgetter(*PLACE), rows))
            rows = [row for row in rows if place_counts[itemgetter(*PLACE)(row)] > 10]
        add_rows(source_dir, table, rows)
    charts = collect_chart_points(dashboard_chart_datasets(spark, source_dir))
    reports = sorted(
        collect_sorted_rows(
            run_sql(load_sql_definition("confirmed_by_place"), source_dir)
        ),
        key=lambda r: r[3],
    )
    for dashboard in ("India", "US", "World"):
        latest_by_place, totals = {}, {}
        for *place, date, confirmed in reports:
            if dashboard in ("World", place[0]):
                latest_by_place[tuple(place)] = confirmed
                totals[date] = sum(latest_by_place.values())
        assert charts[dashboard, "confirmed_line"].items() >= totals.items()
        for metric in ("confirmed", "deaths", "total_doses", "people_vaccinated"):
            series = charts[dashboard, f"{metric}_line"]
            assert (
                sum(charts[dashboard, f"{metric}_map"].values())
                == series[max(series)]
                > 0
            )
            assert charts[dashboard, f"{metric}_headline"] == {
                None: series[max(series)]
            }
    assert {
        dashboard_name
        for dashboard_name, chart in charts
        if chart.startswith("covaxin_doses")
    } == {"India"}
    assert {
        dashboard_name
        for dashboard_name, chart in charts
        if chart.startswith("share_doses_used")
    } == {"US"}


def test_overlapping_areas_and_duplicates_are_not_double_counted(spark, data_dir):
    def insert_rows(table, columns, *rows):
        add_rows(data_dir, table, [dict(zip(columns.split(), row)) for row in rows])

    insert_rows(
        "global_cases",
        "country_region province_state report_date confirmed",
        *[("US", "S", day(1), 10)] * 2,
        ("US", "S", day(3), 16),
        (None, None, day(2), 1),
    )
    insert_rows(
        "country_vaccinations",
        "location date total_vaccinations",
        *[
            (name, day(1), 50)
            for name in ("United States", "A continent", "World", None)
        ],
    )
    insert_rows(
        "india_vaccinations",
        "state updated_on total_doses_administered",
        ("India", day(1), 7),
        ("T", day(1), 7),
        ("T", None, 99),
    )
    insert_rows("us_vaccinations", "location")
    insert_rows(
        "state_codes",
        "country_region province_state code population",
        *[("US", "S", "US-S", 800)] * 2,
    )
    insert_rows(
        "location_population",
        "location iso_code population",
        ("United States", "XAB", 200),
        ("A continent", "OWID_CON", 900),
    )
    charts_df = dashboard_chart_datasets(spark, data_dir)
    charts = collect_chart_points(charts_df)
    assert charts["World", "confirmed_line"] == {day(1): 10, day(2): 11, day(3): 17}
    assert charts["US", "new_cases_7day_line"] == {day(2): 0, day(3): 3}
    assert charts["World", "doses_per_hundred_map"] == {"United States": 25}
    assert charts["World", "total_doses_line"][day(3)] == 50
    assert charts["India", "total_doses_map"] == {"T": 7}
    assert charts["US", "confirmed_per_100k_map"] == {"S": pytest.approx(2000)}
    assert ("S", "US-S") in collect_sorted_rows(charts_df, "area", "code")


def test_reports_resent_under_name_variants_do_not_change_charts(spark, data_dir):
    def add_reports(country, state):
        place = {"country_region": country, "province_state": state}
        add_rows(
            data_dir,
            "global_cases",
            [{**place, "report_date": day(1), "confirmed": 10}],
        )
        doses = {"location": country, "date": day(1), "total_vaccinations": 5}
        add_rows(data_dir, "country_vaccinations", [doses])

    for table in ("india_vaccinations", "us_vaccinations"):
        add_rows(data_dir, table, [])
    add_rows(
        data_dir, "state_codes", [{"country_region": "India", "province_state": "Goa"}]
    )
    add_rows(data_dir, "location_population", [{"location": "Côte", "iso_code": "XCO"}])
    recodes = [("Oldest", "Older"), ("Older", "Côte"), ("India", "Elsewhere")]
    add_rows(
        data_dir,
        "country_recodes",
        [{"old_name": old, "new_name": new} for old, new in recodes],
    )
    add_reports("Côte", None)
    add_reports("India", "Goa")
    before = collect_sorted_rows(dashboard_chart_datasets(spark, data_dir))
    assert ("World", "confirmed_headline", None, None, None, 20) in before
    for country in ("côte ", "Co\u0302te", "Co\u0302te", "OLDEST"):
        add_reports(country, None)
    add_reports("india", " GOA")
    assert collect_sorted_rows(dashboard_chart_datasets(spark, data_dir)) == before
