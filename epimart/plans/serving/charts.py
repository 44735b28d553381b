"""Chart datasets for the India, US and world dashboards.

Every chart reads the same long-format table, filtered by ``dashboard`` and ``chart``. A headline
has one row and a line chart has one row per ``date``. A map has one row per ``area``, with a
``code`` that identifies its geometry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, inline, lag, lit, struct, when

from epimart.functions.locations import (
    COUNTRIES_WITH_PREFIX,
    INDIA,
    US,
    is_aggregate_code,
    to_vaccination_location,
)
from epimart.functions.ratios import per_capita, ratio_metric
from epimart.operators.aggregates import group_max, region_rollup, sum_columns
from epimart.operators.columns import slice_by_key, union_by_name, where_present
from epimart.operators.series import (
    accumulate,
    as_changes,
    date_range_window,
    daily_series,
    timeline,
)
from epimart.plans.serving.place_names import PlaceNames, build_place_name_mappings
from epimart.plans.serving.states import read_state_vaccinations
from epimart.schemas import CASE_COUNTS, PLACE
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.scratch import temporary_copy
from epimart.storage.warehouse import Warehouse

WORLD = "World"

_DASHBOARD_KEY = ("dashboard",)
_DAY_KEY = ("dashboard", "date")
_AREA_KEY = ("dashboard", "area")
# Only India reports by sex and product, and only the US reports shipments. Others omit such charts.
_VACCINATION_TOTALS = (
    "total_doses",
    "people_vaccinated",
    "people_fully_vaccinated",
    "men_vaccinated",
    "women_vaccinated",
    "covaxin_doses",
    "covishield_doses",
    "doses_shipped",
)
_TOTALS = (*CASE_COUNTS, *_VACCINATION_TOTALS)
_DAILY_CHANGE_SOURCES = {
    "new_cases": "confirmed",
    "new_deaths": "deaths",
    "new_doses": "total_doses",
}


def dashboard_chart_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
) -> DataFrame:
    """Precompute the headlines, line charts and maps of cases and vaccinations for each dashboard.

    A place's totals are forward-filled when it misses a report, so lines don't dip on those days.
    A single pass aggregates the deltas both by day (for lines) and by area (for maps), so each map
    adds up to its headline and to the last point of its line. Spelling variants and former names
    are normalized to the place's canonical name.
    """
    names = build_place_name_mappings(spark, data_dir)
    areas = _read_dashboard_areas(spark, data_dir, names, country_codes)
    sources = [
        _case_changes(spark, data_dir, names),
        _vaccination_changes(spark, data_dir, names, areas),
    ]
    changes = region_rollup(
        union_by_name(sources),
        {"day": _DAY_KEY, "area": _AREA_KEY},
        *sum_columns(*_TOTALS),
    )
    with temporary_copy(changes, spark) as aggregated:
        by_day = slice_by_key(aggregated, "level", "day").drop("area")
        by_area = slice_by_key(aggregated, "level", "area").drop("date")
        charts = union_by_name(
            [
                _build_headline_charts(by_area),
                _build_line_charts(by_day),
                _build_map_charts(by_area, areas),
            ]
        )
        datasets = charts.select("dashboard", "chart", "date", "area", "code", "value")
        table = Warehouse(spark, output_dir).serving("chart_datasets")
        return replace_table_as(datasets, table, partition_by="dashboard")


def _build_headline_charts(by_area: DataFrame) -> DataFrame:
    totals = by_area.groupBy(*_DASHBOARD_KEY).agg(*sum_columns(*_TOTALS))
    return _unpivot_to_charts(
        totals.withColumns(_ratio_columns()), _DASHBOARD_KEY, "headline"
    )


def _build_line_charts(by_day: DataFrame) -> DataFrame:
    date_window = timeline(_DASHBOARD_KEY, "date")
    week_window = date_range_window(_DASHBOARD_KEY, "date", -6, 0)
    deltas = {
        name: col(total) - lag(total).over(date_window)
        for name, total in _DAILY_CHANGE_SOURCES.items()
    }
    rolling_avgs = {f"{name}_7day": avg(name).over(week_window) for name in deltas}
    totals = accumulate(by_day, _DASHBOARD_KEY, "date", _TOTALS)
    return _unpivot_to_charts(
        totals.withColumns(deltas).withColumns(rolling_avgs | _ratio_columns()),
        _DAY_KEY,
        "line",
    )


def _build_map_charts(by_area: DataFrame, areas: DataFrame) -> DataFrame:
    rates = {
        "confirmed_per_100k": per_capita("confirmed", 100_000),
        "deaths_per_100k": per_capita("deaths", 100_000),
        "doses_per_hundred": per_capita("total_doses", 100),
        "people_vaccinated_per_hundred": per_capita("people_vaccinated", 100),
        "people_fully_vaccinated_per_hundred": per_capita(
            "people_fully_vaccinated", 100
        ),
    }
    metrics = by_area.join(areas, list(_AREA_KEY), "left").withColumns(
        rates | _ratio_columns()
    )
    return _unpivot_to_charts(
        metrics.drop("population", "overlaps"), [*_AREA_KEY, "code"], "map"
    )


def _ratio_columns() -> dict[str, Column]:
    return {
        "case_fatality_ratio": ratio_metric("deaths", "confirmed", 100),
        "share_doses_used": ratio_metric("total_doses", "doses_shipped"),
    }


def _unpivot_to_charts(
    metrics: DataFrame, keys: Sequence[str], chart_type: str
) -> DataFrame:
    """Unpivot each non-key column into a chart named ``<column>_<chart_type>``, dropping nulls."""
    metric_columns = [name for name in metrics.columns if name not in keys]
    values = [expr(f"double({name}) AS {name}_{chart_type}") for name in metric_columns]
    return where_present(metrics.unpivot(list(keys), values, "chart", "value"), "value")


def _case_changes(spark: SparkSession, data_dir: str, names: PlaceNames) -> DataFrame:
    """Return each place's case deltas, keyed by country (world) and by state (India and the US)."""
    country = col("country_region")
    world_key = struct(
        lit(WORLD).alias("dashboard"),
        to_vaccination_location("country_region").alias("area"),
    )
    national_key = struct(
        country.alias("dashboard"), col("province_state").alias("area")
    )
    area_keys = when(country.isin(INDIA, US), array(world_key, national_key))
    return (
        names.rename_places(read_table(spark, data_dir, "global_cases"))
        .withColumnRenamed("report_date", "date")
        .transform(daily_series, PLACE, "date", CASE_COUNTS)
        .transform(as_changes, PLACE, "date", CASE_COUNTS)
        .select(inline(area_keys.otherwise(array(world_key))), "date", *CASE_COUNTS)
    )


def _vaccination_changes(
    spark: SparkSession, data_dir: str, names: PlaceNames, areas: DataFrame
) -> DataFrame:
    """Return deltas per area, excluding aggregates such as continents to avoid double counting."""
    national = (
        read_state_vaccinations(spark, data_dir)
        .withColumnsRenamed({"country_region": "dashboard", "province_state": "area"})
        .transform(names.usual, "area")
    )
    worldwide = (
        where_present(
            read_table(spark, data_dir, "country_vaccinations"), "location", "date"
        )
        .withColumnRenamed("total_vaccinations", "total_doses")
        .transform(_with_world_dashboard_area, names)
    )
    is_dashboard_total = col("area").isin(
        col("dashboard"), to_vaccination_location("dashboard")
    )
    return (
        union_by_name([national, worldwide])
        .filter(~is_dashboard_total)
        .transform(group_max, [*_AREA_KEY, "date"], _VACCINATION_TOTALS)
        .join(areas.filter("overlaps"), list(_AREA_KEY), "left_anti")
        .transform(as_changes, _AREA_KEY, "date", _VACCINATION_TOTALS)
    )


def _read_dashboard_areas(
    spark: SparkSession, data_dir: str, names: PlaceNames, country_codes: Sequence[str]
) -> DataFrame:
    """Read each dashboard area's code, population and overlap flag from the reference tables."""
    states = (
        read_table(spark, data_dir, "state_codes")
        .filter(col("country_region").isin(INDIA, US))
        .withColumnsRenamed({"country_region": "dashboard", "province_state": "area"})
        .transform(names.usual, "area")
    )
    is_aggregate = is_aggregate_code("iso_code", country_codes)
    locations = (
        read_table(spark, data_dir, "location_population")
        .withColumns({"code": col("iso_code"), "overlaps": is_aggregate})
        .transform(_with_world_dashboard_area, names)
    )
    return group_max(
        union_by_name([states, locations]),
        _AREA_KEY,
        ["code", "population", "overlaps"],
    )


def _with_world_dashboard_area(rows: DataFrame, names: PlaceNames) -> DataFrame:
    key_columns = {"dashboard": lit(WORLD), "area": to_vaccination_location("location")}
    return names.current_country(rows, "location").withColumns(key_columns)
