"""Enrich and check reports against the manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.functions.locations import INDIA
from epimart.operators.aggregates import count_rows, group_concat
from epimart.operators.joins import lookup_left, unmatched_rows
from epimart.operators.recoding import build_recode_rules, recode_values
from epimart.plans.shared import read_country_attributes, with_state_codes
from epimart.schemas import COUNTRY
from epimart.sources.inputs import read_table


def coded_india_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add state code and population to India's loaded vaccination history, as in the mart."""
    reports = read_table(spark, data_dir, "india_vaccinations")
    return with_state_codes(reports, data_dir, INDIA, "state")


def case_reports_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country's region and flag to each case report, or null where unknown."""
    reports = read_table(spark, data_dir, "global_cases")
    return lookup_left(
        reports, read_country_attributes(spark, data_dir), COUNTRY, hot_keys=True
    )


def case_reports_of_unlisted_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case reports whose country is null or missing from the lookup."""
    reports = read_table(spark, data_dir, "global_cases")
    lookup = read_table(spark, data_dir, "country_lookup")
    return unmatched_rows(reports, lookup, "country_region", "country_name")


def country_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count and ordered lookup entries for each reporting country in the lookup.

    A country that is listed twice shows both regions and both flags, separated by `` | ``.
    """
    lookup = read_table(spark, data_dir, "country_lookup")
    entries = group_concat(
        lookup, ["country_name"], ["region", "image_url"], "row_no", " | "
    )
    report_counts = count_rows(read_table(spark, data_dir, "global_cases"), *COUNTRY)
    return report_counts.join(
        entries.withColumnRenamed("country_name", *COUNTRY), *COUNTRY
    )


def recoded_vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize location names in the vaccination reports using the recode table."""
    rules = build_recode_rules(read_table(spark, data_dir, "country_recodes"))
    return recode_values(
        read_table(spark, data_dir, "country_vaccinations"), "location", rules
    )
