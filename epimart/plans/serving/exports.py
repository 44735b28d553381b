"""File exports for consumers outside Spark: extracts, public datasets and animated chart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from epimart.functions.locations import INDIA, US_LOCATION
from epimart.operators.aggregates import group_sum_wide
from epimart.operators.columns import (
    drop_columns,
    rename_columns,
    union_labelled,
    where_present,
)
from epimart.operators.joins import lookup_left
from epimart.operators.recoding import build_recode_rules, recode_values
from epimart.operators.reshape import day_columns
from epimart.plans.shared import (
    read_confirmed_series,
    read_country_attributes,
    observations,
    with_location_facts,
)
from epimart.schemas import VACCINATION_COUNTS
from epimart.sinks.exports import csv_export, export_json, export_with_extracts
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse

# Columns of the combined table that no chart uses, in schema order.
UNUSED_COLUMNS = (
    "iso_code",
    "continent",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_deaths_smoothed_per_million",
    "total_tests_per_thousand",
    "new_tests_per_thousand",
    "new_tests_smoothed",
    "new_tests_smoothed_per_thousand",
    "tests_units",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "new_vaccinations_smoothed",
    "new_vaccinations_smoothed_per_million",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "reproduction_rate",
    "stringency_index",
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
    "excess_mortality",
)

EXTRACTS = {"india": INDIA, "us": US_LOCATION}


def country_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the slimmed combined table as CSV: whole, for India and for the United States.

    Returns the rows of all three, labelled by ``extract_name``. The job fails if a column that it
    drops is absent, because then the publisher has changed the layout.
    """
    pruned = drop_columns(read_table(spark, data_dir, "combined_daily"), UNUSED_COLUMNS)
    extracts = export_with_extracts(
        pruned, Warehouse(spark, output_dir), "combined", "location", EXTRACTS
    )
    return union_labelled(extracts, "extract_name")


def country_chart_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unknown: str | None = None,
    recode: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Export confirmed cases for a bar chart race: a row per non-null country, a column per day.

    Days with no counts are 0. Missing ``region`` and ``image_url`` lookup values default to
    ``unknown``, and countries without a region are written to an audit table. If ``recode`` is set,
    country names are first mapped through ``country_recodes``. A ``date_format`` such as
    ``%d %b %Y`` formats the day column headers, which the chart uses as frame labels.
    """
    warehouse = Warehouse(spark, output_dir)
    series = read_confirmed_series(spark, data_dir, "global")
    if recode:
        rules = build_recode_rules(read_table(spark, data_dir, "country_recodes"))
        series = recode_values(series, "country_region", rules)
    totals = _sum_day_columns(series, "country_region")
    chart = lookup_left(
        totals, read_country_attributes(spark, data_dir), ["country_region"], unknown
    )
    exported = csv_export(
        _with_day_labels(chart, date_format), warehouse, "country_chart"
    )
    missing_region = exported.filter(col("region").eqNullSafe(unknown)).select(
        "country_region"
    )
    replace_table_as(missing_region, warehouse.audit("countries_without_region"))
    return exported


def state_chart_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Export confirmed cases summed over counties: a row per non-null US state, a column per day.

    A ``date_format`` such as ``%d %b %Y`` formats the day column headers as readable labels.
    """
    totals = _sum_day_columns(
        read_confirmed_series(spark, data_dir, "us"), "province_state"
    )
    chart = _with_day_labels(totals, date_format)
    return csv_export(chart, Warehouse(spark, output_dir), "state_chart")


def export_vaccinations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the vaccination table as CSV, sorted by location and date, and read it back.

    All values round-trip except empty strings, which are written as null because few CSV readers
    distinguish the two.
    """
    reports = read_table(spark, data_dir, "country_vaccinations").replace("", None)
    return csv_export(
        reports, Warehouse(spark, output_dir), "vaccinations", ["location", "date"]
    )


def export_vaccinations_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per location, with one observation per date, and read it back."""
    documents = location_documents(
        read_table(spark, data_dir, "country_vaccinations"), data_dir
    )
    return export_json(documents, Warehouse(spark, output_dir), "vaccination_documents")


def location_documents(reports: DataFrame, data_dir: str) -> DataFrame:
    """Build one document per location from vaccination reports, for the JSON export."""
    observation = struct("date", *VACCINATION_COUNTS)
    return (
        observations(reports)
        .groupBy("location")
        .agg(sort_array(collect_list(observation)).alias("observations"))
        .transform(with_location_facts, data_dir, "iso_code")
        .select("location", "iso_code", "observations")
    )


def _sum_day_columns(series: DataFrame, key: str) -> DataFrame:
    return group_sum_wide(where_present(series, key), [key], list(day_columns(series)))


def _with_day_labels(chart: DataFrame, date_format: str | None) -> DataFrame:
    if not date_format:
        return chart
    labels = {
        name: day.strftime(date_format) for name, day in day_columns(chart).items()
    }
    return rename_columns(chart, labels)
