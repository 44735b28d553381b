"""Jobs that materialize working copies of the input data as tables and files."""

from pyspark.sql import DataFrame, SparkSession

from epimart.functions.locations import INDIA, US
from epimart.operators.columns import union_labelled
from epimart.plans.listings.reports import country_case_reports
from epimart.schemas import US_VACCINATIONS
from epimart.sinks.exports import csv_export, export_with_extracts
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import ensure_table, replace_table_as, truncate_reload
from epimart.sources import feeds
from epimart.sources.inputs import read_landed_lines, read_table, table_scan
from epimart.sources.stage import Stage
from epimart.storage.warehouse import Warehouse


def published_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "country_vaccinations",
) -> DataFrame:
    """Register an input table in the catalog for SQL clients and read it by its catalog name."""
    return table_scan(Warehouse(spark, output_dir), data_dir, table)


def india_case_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the India case report table, which lets consumers avoid a global table scan."""
    table = Warehouse(spark, output_dir).curated("india_cases")
    return replace_table_as(country_case_reports(spark, data_dir, INDIA), table)


def us_history_in_feed_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate and reload the US vaccination history table, using the full US feed schema."""
    table = Warehouse(spark, output_dir).curated("us_vaccination_history")
    ensure_table(table, feeds.US_VACCINATIONS.schema)
    truncate_reload(read_table(spark, data_dir, "us_vaccinations"), table)
    return table.read()


def us_history_with_staged_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged US vaccination reports to a copy of the history.

    The history is copied once, each file is appended once, and rejected lines are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "us_vaccinations_to_date"
    if not warehouse.loaded(name).newest():
        replace_table_as(
            read_table(spark, data_dir, "us_vaccinations"), warehouse.loaded(name)
        )
    return FeedLoader(
        warehouse, feeds.US_VACCINATIONS, name, US_VACCINATIONS
    ).append_from(data_dir)


def export_case_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all case reports as CSV with a header, and read them back."""
    reports = read_table(spark, data_dir, "global_cases")
    return csv_export(reports, Warehouse(spark, output_dir), "case_reports")


def export_state_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full state code lookup, plus India and US extracts, for its maintainers."""
    warehouse = Warehouse(spark, output_dir)
    countries = {"india": INDIA, "us": US}
    codes = read_table(spark, data_dir, "state_codes")
    extracts = export_with_extracts(
        codes, warehouse, "state_codes", "country_region", countries
    )
    return union_labelled(extracts, "extract_name")


def restage_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clear the staging area, stage the global daily files, and return the staged lines."""
    stage = Stage(Warehouse(spark, output_dir).stages / "case_files")
    stage.reset()
    stage.land(read_landed_lines(spark, data_dir, feeds.GLOBAL_CASES.name))
    return stage.read()
