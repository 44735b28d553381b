"""State-level serving tables for the India and US maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epimart.functions.locations import INDIA, US
from epimart.functions.ratios import per_capita
from epimart.operators.aggregates import greatest_row, sum_columns
from epimart.operators.columns import slice_by_key, union_labelled, where_present
from epimart.operators.joins import latest_per_key, lookup_left
from epimart.plans.shared import (
    get_latest_reports,
    read_state_populations,
    with_state_codes,
)
from epimart.schemas import STATE
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_loadable_lines, read_table, table_scan
from epimart.storage.warehouse import Warehouse

SNAPSHOT_COLUMNS = ("last_update", "deaths", "recovered", "active", "confirmed")


def india_latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest case counts for each Indian state, with its map code and population.

    All reports tied for a state's latest timestamp are kept.
    """
    warehouse = Warehouse(spark, output_dir)
    reports = table_scan(warehouse, data_dir, "global_cases")
    snapshot = _build_latest_snapshot(reports, data_dir, INDIA, ["province_state"])
    return replace_table_as(snapshot, warehouse.serving("india_latest_snapshot"))


def latest_regional_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, country: str = US
) -> DataFrame:
    """Write the latest counts for each district of a country, with its state's code and population.

    Use this snapshot for countries whose districts report separately and at different times.
    """
    reports = read_table(spark, data_dir, "global_cases")
    snapshot = _build_latest_snapshot(
        reports, data_dir, country, ["province_state", "admin2"]
    )
    return replace_table_as(
        snapshot, Warehouse(spark, output_dir).serving("regional_snapshot")
    )


def india_vaccination_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload India's state vaccination file and write a mart with state code and population.

    Rows without a code, such as national totals, stay in the loaded table but not in the mart.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.INDIA_VACCINATIONS
    reports = FeedLoader(warehouse, feed, feed.name).reload(
        read_loadable_lines(spark, data_dir, feed.name)
    )
    mart = with_state_codes(reports, data_dir, INDIA, "state")
    return replace_table_as(mart, warehouse.serving("india_vaccination_mart"))


def us_vaccination_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the US state vaccination file and write a mart with state code and population.

    Rows without a code, such as federal agencies, stay in the loaded table but not in the mart.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.US_VACCINATIONS
    reports = FeedLoader(warehouse, feed, feed.name).reload(
        read_loadable_lines(spark, data_dir, feed.name)
    )
    mart = with_state_codes(reports, data_dir, US, "location")
    return replace_table_as(mart, warehouse.serving("us_vaccination_mart"))


def state_dashboard_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest cases, doses and per-capita rates for every listed Indian and US state.

    States with no reports are kept, with null metrics.
    """
    is_dashboard_country = col("country_region").isin(INDIA, US)
    reports = read_table(spark, data_dir, "global_cases").filter(is_dashboard_country)
    latest_cases = (
        get_latest_reports(reports).groupBy(*STATE).agg(*sum_columns("confirmed"))
    )
    dose_reports = where_present(
        read_state_vaccinations(spark, data_dir), "total_doses"
    )
    latest_doses = greatest_row(dose_reports, STATE, ["date", "total_doses"])
    state_metrics = (
        read_state_populations(spark, data_dir)
        .filter(is_dashboard_country)
        .transform(lookup_left, latest_cases, STATE)
        .transform(
            lookup_left, latest_doses.withColumnRenamed("date", "doses_date"), STATE
        )
        .withColumn("confirmed_per_100k", per_capita("confirmed", 100_000))
        .withColumn("doses_per_hundred", per_capita("total_doses", 100))
    )
    return replace_table_as(
        state_metrics, Warehouse(spark, output_dir).serving("state_board")
    )


def read_state_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union India and US vaccination reports in a common schema, dropping null states and dates."""
    india = read_table(spark, data_dir, "india_vaccinations").selectExpr(
        "state AS province_state",
        "updated_on AS date",
        "total_doses_administered AS total_doses",
        "total_individuals_vaccinated AS people_vaccinated",
        "second_dose_administered AS people_fully_vaccinated",
        "male_individuals_vaccinated AS men_vaccinated",
        "female_individuals_vaccinated AS women_vaccinated",
        "total_covaxin_administered AS covaxin_doses",
        "total_covishield_administered AS covishield_doses",
    )
    us = read_table(spark, data_dir, "us_vaccinations").selectExpr(
        "location AS province_state",
        "date",
        "total_vaccinations AS total_doses",
        "people_vaccinated",
        "people_fully_vaccinated",
        "total_distributed AS doses_shipped",
    )
    combined = union_labelled({INDIA: india, US: us}, "country_region")
    return where_present(combined, "province_state", "date")


def _build_latest_snapshot(
    reports: DataFrame, data_dir: str, country: str, keys: list[str]
) -> DataFrame:
    state_reports = where_present(
        slice_by_key(reports, "country_region", country), "province_state"
    )
    latest_reports = latest_per_key(
        state_reports, keys, "last_update", keep_null_keys=True
    )
    snapshot = latest_reports.select(*keys, *SNAPSHOT_COLUMNS)
    return with_state_codes(snapshot, data_dir, country, "province_state")
