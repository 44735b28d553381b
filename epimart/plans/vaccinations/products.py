"""Vaccine usage by location. Collected sets are bounded by the number of vaccine products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, row_number, struct

from epimart.functions.lists import concat_distinct
from epimart.functions.ratios import ratio_metric
from epimart.operators.aggregates import greatest_row
from epimart.operators.columns import where_present
from epimart.operators.reshape import explode_list
from epimart.operators.series import timeline
from epimart.plans.shared import with_location_facts
from epimart.schemas import LOCATION
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_feed, read_table
from epimart.storage.warehouse import Warehouse


def vaccines_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location and reported vaccine, with its period of use."""
    return (
        explode_list(_read_dated_reports(spark, data_dir), "vaccine")
        .groupBy("location", "vaccine")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_distinct("date").alias("days_listed"),
        )
    )


def location_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a serving table of vaccines used and the latest report date and source per location."""
    summary = summarize_locations(
        read_table(spark, data_dir, "country_vaccinations"), data_dir
    )
    return replace_table_as(
        summary, Warehouse(spark, output_dir).serving("location_summary")
    )


def summarize_locations(reports: DataFrame, data_dir: str) -> DataFrame:
    """Compute the output rows of ``location_summary`` from the given reports."""
    latest_report = F.max(struct("date", "source_url"))
    return (
        explode_list(
            where_present(reports, "location", "date"), "vaccine", keep_empty=True
        )
        .groupBy("location")
        .agg(
            concat_distinct("vaccine").alias("vaccines"),
            latest_report["date"].alias("last_observation_date"),
            latest_report["source_url"].alias("source_website"),
        )
        .transform(with_location_facts, data_dir, "iso_code")
        .select(
            "location",
            "iso_code",
            "vaccines",
            "last_observation_date",
            "source_website",
        )
    )


def vaccine_list_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each location's set of vaccines, with one version per change.

    ``valid_to`` is the start date of the next version, or null for the current version.
    """
    window = timeline(LOCATION, "valid_from")
    history = (
        explode_list(_read_dated_reports(spark, data_dir), "vaccine")
        .groupBy("location", col("date").alias("valid_from"))
        .agg(concat_distinct("vaccine").alias("vaccines"))
        .withColumn("previous", lag("vaccines").over(window))
        .filter(~col("vaccines").eqNullSafe(col("previous")))
        .select(
            "location",
            row_number().over(window).alias("version"),
            "vaccines",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )
    return replace_table_as(
        history, Warehouse(spark, output_dir).curated("vaccine_list_history")
    )


def manufacturer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vaccine's latest dose total and share per location, from the staged feed."""
    feed = feeds.BY_MANUFACTURER
    return (
        where_present(read_feed(spark, data_dir, feed), *feed.schema.names)
        .withColumnRenamed("date", "last_date")
        .transform(
            greatest_row, ["location", "vaccine"], ["last_date", "total_vaccinations"]
        )
        .withColumn(
            "all_products",
            F.sum("total_vaccinations").over(Window.partitionBy(*LOCATION)),
        )
        .withColumn("share", ratio_metric("total_vaccinations", "all_products"))
        .drop("all_products")
    )


def vaccine_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations using each vaccine, based on the staged location metadata."""
    return (
        where_present(read_feed(spark, data_dir, feeds.LOCATIONS), "location")
        .withColumnRenamed("vaccines", "vaccine")
        .transform(explode_list, "vaccine")
        .groupBy("vaccine")
        .agg(count_distinct("location").alias("locations"))
    )


def _read_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return where_present(
        read_table(spark, data_dir, "country_vaccinations"), "location", "date"
    )
