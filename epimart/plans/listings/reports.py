"""Simple views of the reports for drilling down into dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epimart.functions.locations import INDIA, US, US_LOCATION
from epimart.functions.ratios import per_capita, ratio_metric
from epimart.operators.aggregates import group_max, group_sum_wide, table_sizes
from epimart.operators.columns import (
    drop_columns,
    harmonize_columns,
    rename_columns,
    slice_by_key,
    union_labelled,
)
from epimart.operators.joins import latest_per_key
from epimart.operators.ordering import sort_by_key
from epimart.operators.reshape import day_columns
from epimart.schemas import CASE_COUNTS, INPUT_TABLES, LOCATION, PLACE, STATE
from epimart.sources.inputs import read_table

# Maps India's column names to their equivalents in the other vaccination feeds.
INDIA_TO_COMMON_NAMES = {
    "updated_on": "date",
    "state": "location",
    "total_doses_administered": "total_vaccinations",
    "second_dose_administered": "people_fully_vaccinated",
    "total_individuals_vaccinated": "people_vaccinated",
}


def input_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    return table_sizes(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    )


def country_case_reports(
    spark: SparkSession, data_dir: str, country: str = INDIA
) -> DataFrame:
    """Return all case reports for one country. The name must match the table exactly."""
    return read_table(spark, data_dir, "global_cases").filter(
        col("country_region") == country
    )


def reported_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the place, report date and four count columns from each case report."""
    return read_table(spark, data_dir, "global_cases").select(
        *PLACE, "report_date", *CASE_COUNTS
    )


def reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct places in the case reports, including every spelling variant."""
    return read_table(spark, data_dir, "global_cases").select(*PLACE).distinct()


def state_last_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest case update time across each state's places."""
    return group_max(
        read_table(spark, data_dir, "global_cases"), STATE, ["last_update"]
    )


def series_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop latitude and longitude from the wide series so that every numeric column is a count."""
    return drop_columns(read_table(spark, data_dir, "case_series"), ["lat", "long_"])


def country_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the global wide series by metric and country. A day with only nulls sums to 0."""
    series = slice_by_key(
        read_table(spark, data_dir, "case_series"), "series_scope", "global"
    )
    return group_sum_wide(
        series, ["metric", "country_region"], list(day_columns(series))
    )


def location_daily_figures(
    spark: SparkSession, data_dir: str, location: str = US_LOCATION
) -> DataFrame:
    """Filter the combined table to one location, returning all other columns."""
    return slice_by_key(
        read_table(spark, data_dir, "combined_daily"), "location", location
    )


def hospital_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital and ICU patients per 100,000 people for each row of the combined table."""
    count_cols = ("hosp_patients", "icu_patients")
    rates = (per_capita(name, 100_000).alias(f"{name}_per_100k") for name in count_cols)
    return read_table(spark, data_dir, "combined_daily").select(
        "location", "date", *rates
    )


def us_course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of vaccinated people who are fully vaccinated for each US report."""
    share = ratio_metric("people_fully_vaccinated", "people_vaccinated").alias(
        "completion_share"
    )
    return read_table(spark, data_dir, "us_vaccinations").select(
        "location", "date", share
    )


def us_vaccinations_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US vaccination reports sorted by state and date."""
    return sort_by_key(
        read_table(spark, data_dir, "us_vaccinations"), "location", "date"
    )


def us_vaccinations_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both country name variants to the US reports as join keys for either naming scheme."""
    country_cols = {"country_region": lit(US), "parent_location": lit(US_LOCATION)}
    return read_table(spark, data_dir, "us_vaccinations").withColumns(country_cols)


def india_vaccinations_in_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of India's vaccination reports to match the other feeds."""
    return rename_columns(
        read_table(spark, data_dir, "india_vaccinations"), INDIA_TO_COMMON_NAMES
    )


def india_people_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of vaccinated individuals per India report, falling back to first doses."""
    column_aliases = {
        "people_vaccinated": ["total_individuals_vaccinated", "first_dose_administered"]
    }
    reports = harmonize_columns(
        read_table(spark, data_dir, "india_vaccinations"), column_aliases
    )
    return reports.select("state", "updated_on", "people_vaccinated")


def all_vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the worldwide, US and India reports. Columns missing from a feed are null."""
    tables = {
        "country_vaccinations": read_table(spark, data_dir, "country_vaccinations"),
        "us_vaccinations": read_table(spark, data_dir, "us_vaccinations"),
        "india_vaccinations": india_vaccinations_in_common_terms(spark, data_dir),
    }
    return union_labelled(tables, "source_table")


def latest_vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's reports for its latest date, keeping ties."""
    return latest_per_key(
        read_table(spark, data_dir, "country_vaccinations"), LOCATION, "date"
    )
