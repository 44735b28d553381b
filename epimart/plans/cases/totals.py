"""Case count aggregations at the state, country, region and world levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from epimart.functions.locations import COUNTRIES_WITH_PREFIX, is_aggregate_code
from epimart.functions.ratios import per_capita, ratio_metric
from epimart.operators.aggregates import (
    greatest_row,
    group_max,
    max_columns,
    region_rollup,
    sum_columns,
    sum_columns_or_zero,
)
from epimart.operators.columns import where_present
from epimart.operators.joins import lookup_left
from epimart.operators.ordering import top_regions_by_day
from epimart.operators.series import (
    carried_totals,
    daily_change_raw,
    daily_series,
    smooth_7day,
    weekly_changes,
)
from epimart.plans.shared import (
    confirmed_by_area,
    confirmed_by_place,
    read_country_attributes,
    get_latest_reports,
    last_report_date,
    read_state_populations,
)
from epimart.schemas import COUNTRY, PLACE, STATE
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_feed, read_table
from epimart.storage.warehouse import Warehouse


def country_daily_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the serving table of cumulative, new and smoothed counts per country and calendar day.

    Missing reports are forward-filled per place so that case and death totals don't dip.
    """
    reports = where_present(
        read_table(spark, data_dir, "global_cases"), "country_region"
    )
    count_cols = ["confirmed", "deaths"]
    daily_totals = (
        daily_series(
            reports.withColumnRenamed("report_date", "date"), PLACE, "date", count_cols
        )
        .transform(
            carried_totals,
            PLACE,
            COUNTRY,
            "date",
            count_cols,
            until=last_report_date(reports),
        )
        .transform(daily_change_raw, COUNTRY, "date", "confirmed", into="new_confirmed")
        .transform(daily_change_raw, COUNTRY, "date", "deaths", into="new_deaths")
        .transform(
            smooth_7day, COUNTRY, "date", "new_confirmed", into="new_confirmed_7day"
        )
    )
    return replace_table_as(
        daily_totals, Warehouse(spark, output_dir).serving("country_daily_cases")
    )


def world_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each place's latest report into country, region and world totals.

    Countries without a region in the lookup default to ``Unknown``, so all levels reconcile.
    """
    reports = where_present(
        read_table(spark, data_dir, "global_cases"), "country_region"
    )
    regions = read_country_attributes(spark, data_dir).select(
        "country_region", "region"
    )
    country_totals = aggregate_by_country(get_latest_reports(reports, "deaths"))
    levels = {
        "country": ["region", "country_region"],
        "region": ["region"],
        "world": [],
    }
    return region_rollup(
        lookup_left(country_totals, regions, COUNTRY, default="Unknown"),
        levels,
        *sum_columns("places", "confirmed", "deaths"),
        *max_columns("last_update"),
    )


def continent_world_cases(
    spark: SparkSession,
    data_dir: str,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
) -> DataFrame:
    """Roll up the combined table's daily new cases and deaths into continent and world totals.

    Only countries are summed, since the table's other locations would double-count them.
    """
    count_cols = ["new_cases", "new_deaths"]
    reports = where_present(
        read_table(spark, data_dir, "combined_daily"), "location", "date"
    )
    country_reports = reports.filter(~is_aggregate_code("iso_code", country_codes))
    daily_counts = group_max(
        country_reports, ["continent", "location", "date"], count_cols
    )
    levels = {"continent": ["continent", "date"], "world": ["date"]}
    return region_rollup(daily_counts, levels, *sum_columns(*count_cols))


def top_states_by_day(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top states by confirmed cases per country and day, for a bar chart race."""
    state_totals = confirmed_by_area(read_table(spark, data_dir, "global_cases"), STATE)
    partition_cols = ["country_region", "report_date"]
    return top_regions_by_day(
        state_totals, partition_cols, "province_state", "confirmed", count
    )


def top_countries_by_day(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top countries by confirmed cases per day, for a bar chart race."""
    country_totals = confirmed_by_area(
        read_table(spark, data_dir, "global_cases"), COUNTRY
    )
    return top_regions_by_day(
        country_totals, ["report_date"], "country_region", "confirmed", count
    )


def case_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths as a percentage of confirmed cases, per state and day.

    Both counts for a place come from its latest report of that day.
    """
    reports = where_present(
        read_table(spark, data_dir, "global_cases"), "confirmed", "deaths"
    )
    return (
        greatest_row(
            reports, [*PLACE, "report_date"], ["last_update", "confirmed", "deaths"]
        )
        .groupBy(*STATE, "report_date")
        .agg(*sum_columns("confirmed", "deaths"))
        .withColumn("case_fatality_ratio", ratio_metric("deaths", "confirmed", 100))
    )


def state_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly new cases per state, as a count and per 100,000 people.

    Deltas are computed per place, so a place that starts or stops reporting causes no jump.
    """
    reports = where_present(read_table(spark, data_dir, "global_cases"), *STATE)
    return (
        confirmed_by_place(reports)
        .transform(
            weekly_changes, PLACE, STATE, "report_date", {"confirmed": "new_cases"}
        )
        .transform(lookup_left, read_state_populations(spark, data_dir), STATE)
        .withColumn("cases_per_100k", per_capita("new_cases", 100_000))
    )


def us_test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly new cases, new tests and positivity per US state from the staged files."""
    state_key = ["province_state"]
    delta_names = {"confirmed": "new_cases", "total_test_results": "new_tests"}
    return (
        where_present(
            read_feed(spark, data_dir, feeds.US_CASES),
            *state_key,
            "last_update",
            *delta_names,
        )
        .withColumn("day", to_date("last_update"))
        .transform(group_max, [*state_key, "day"], list(delta_names))
        .transform(weekly_changes, state_key, state_key, "day", delta_names)
        .withColumn("positivity", ratio_metric("new_cases", "new_tests"))
    )


def place_total_aggregates() -> list[Column]:
    """Return aggregates for place count, cases and deaths, given one report per place. Nulls count as 0."""
    return [F.count("*").alias("places"), *sum_columns_or_zero("confirmed", "deaths")]


def aggregate_by_country(place_reports: DataFrame) -> DataFrame:
    """Aggregate one report per place into country totals, with the latest update time."""
    return place_reports.groupBy(*COUNTRY).agg(
        *place_total_aggregates(), *max_columns("last_update")
    )
