"""Cleaned views of the input tables, shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from epimart.operators.aggregates import greatest_row, group_max, sum_columns
from epimart.operators.columns import slice_by_key, where_present
from epimart.operators.joins import enrich_inner, lookup_left
from epimart.operators.series import daily_max, daily_series
from epimart.schemas import LOCATION, PLACE, STATE, VACCINATION_COUNTS
from epimart.sources.inputs import read_table


def confirmed_by_place(reports: DataFrame) -> DataFrame:
    """Return the maximum ``confirmed`` per place and ``report_date``, dropping null counts."""
    return daily_series(
        where_present(reports, "confirmed"), PLACE, "report_date", ["confirmed"]
    )


def confirmed_by_area(reports: DataFrame, area_keys: Sequence[str]) -> DataFrame:
    """Sum ``confirmed`` per non-null area and ``report_date`` over the places that reported."""
    valid_reports = where_present(reports, *area_keys, "confirmed")
    by_place = daily_max(valid_reports, PLACE, "report_date", ["confirmed"])
    return by_place.groupBy(*area_keys, "report_date").agg(*sum_columns("confirmed"))


def get_latest_reports(reports: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each place's latest report with a timestamp and count; break ties by highest count."""
    valid_reports = where_present(reports, "last_update", "confirmed")
    return greatest_row(
        valid_reports, PLACE, ["last_update", "confirmed", *tie_breakers]
    )


def last_report_date(reports: DataFrame) -> Column:
    """Return the maximum ``report_date`` as a scalar subquery."""
    return reports.agg(F.max("report_date")).scalar()


def read_confirmed_series(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    """Read wide-format confirmed cases: ``global`` by state or country, or ``us`` by county."""
    series = slice_by_key(
        read_table(spark, data_dir, "case_series"), "metric", "confirmed"
    )
    return slice_by_key(series, "series_scope", scope)


def read_country_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``country_region`` of the lookup, with its first entry's region and image URL."""
    first_entry = min_by(struct("region", "image_url"), "row_no").alias("entry")
    return (
        read_table(spark, data_dir, "country_lookup")
        .groupBy(col("country_name").alias("country_region"))
        .agg(first_entry)
        .select("country_region", "entry.*")
    )


def observations(
    reports: DataFrame, counts: Sequence[str] = VACCINATION_COUNTS
) -> DataFrame:
    """Deduplicate by non-null ``location`` and ``date``, taking the maximum of each count."""
    return group_max(
        where_present(reports, "location", "date"), ["location", "date"], counts
    )


def non_null_observations(
    reports: DataFrame, count_column: str = "total_vaccinations"
) -> DataFrame:
    """Return ``observations`` for one count column, excluding dates where it is null."""
    return observations(where_present(reports, count_column), [count_column])


def with_location_facts(
    rows: DataFrame, data_dir: str, *facts: str, hot_keys: bool = False
) -> DataFrame:
    """Left join columns from ``location_population``; unmatched locations get nulls."""
    locations = read_table(rows.sparkSession, data_dir, "location_population")
    return lookup_left(
        rows, locations.select("location", *facts), LOCATION, hot_keys=hot_keys
    )


def read_state_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the maximum population per country and state from ``state_codes``."""
    codes = where_present(read_table(spark, data_dir, "state_codes"), "province_state")
    return group_max(codes, STATE, ["population"])


def with_state_population(
    rows: DataFrame, data_dir: str, country: str, state: str
) -> DataFrame:
    """Left join a country's state populations on the join key ``state``; null if unmatched."""
    states = slice_by_key(
        read_state_populations(rows.sparkSession, data_dir), "country_region", country
    )
    return lookup_left(rows, states.withColumnRenamed("province_state", state), [state])


def read_country_state_codes(
    spark: SparkSession, data_dir: str, country: str
) -> DataFrame:
    """Read a country's rows from ``state_codes`` without deduplicating."""
    return slice_by_key(
        read_table(spark, data_dir, "state_codes"), "country_region", country
    )


def with_state_codes(
    rows: DataFrame, data_dir: str, country: str, state: str
) -> DataFrame:
    """Inner join rows to their state's ``code`` and ``population``, dropping unmatched rows."""
    codes = read_country_state_codes(rows.sparkSession, data_dir, country)
    return enrich_inner(rows, codes, state, "province_state")
