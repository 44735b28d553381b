"""Daily metrics derived from cumulative dose totals reported at irregular intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from epimart.functions.locations import US
from epimart.functions.ratios import per_capita, per_hundred_columns, ratio_metric
from epimart.operators.series import daily_change_raw, smooth_7day, spread_over_gaps
from epimart.plans.shared import (
    non_null_observations,
    observations,
    with_location_facts,
    with_state_population,
)
from epimart.schemas import LOCATION, VACCINATION_COUNTS
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse


def daily_vaccinations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change in doses per location, only for reports on consecutive days."""
    return _with_raw_change(
        non_null_observations(read_table(spark, data_dir, "country_vaccinations"))
    )


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete daily dose series per location, spreading changes evenly over date gaps."""
    return _with_daily_doses(
        non_null_observations(read_table(spark, data_dir, "country_vaccinations"))
    )


def smoothed_daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day average of gap-filled daily doses per location."""
    totals = non_null_observations(read_table(spark, data_dir, "country_vaccinations"))
    return _with_smoothed_doses(totals).select("location", "date", "daily_vaccinations")


def us_daily_vaccinations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change in doses per US state, only for reports on consecutive days."""
    return _with_raw_change(
        non_null_observations(read_table(spark, data_dir, "us_vaccinations"))
    )


def us_smoothed_daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day average of daily doses per US state, filling gaps such as holidays."""
    totals = non_null_observations(read_table(spark, data_dir, "us_vaccinations"))
    return _with_smoothed_doses(totals).select("location", "date", "daily_vaccinations")


def build_vaccinations_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vaccinations serving table with daily, smoothed and per-capita metrics.

    The columns match the published feed but are derived from the raw observations. Each location
    has one row per day from its first non-null dose total to its last.
    """
    metrics = vaccination_table(
        read_table(spark, data_dir, "country_vaccinations"), data_dir
    )
    return replace_table_as(
        metrics, Warehouse(spark, output_dir).serving("vaccinations")
    )


def build_us_vaccinations_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the US serving table with daily, smoothed, per-capita and supply metrics per state.

    Each state has one row per day from its first report to its last, even if those reports have
    null counts. Federal agencies have no population, so their per-capita rates are null.
    """
    count_cols = (*VACCINATION_COUNTS, "total_distributed")
    totals = observations(read_table(spark, data_dir, "us_vaccinations"), count_cols)
    metrics = (
        _with_smoothed_doses(totals, trim=False)
        .transform(_with_raw_change)
        .transform(with_state_population, data_dir, US, "location")
        .withColumns(_per_capita_columns(count_cols))
        .withColumn(
            "share_doses_used", ratio_metric("total_vaccinations", "total_distributed")
        )
        .select(*feeds.US_VACCINATIONS.schema.names)
    )
    return replace_table_as(
        metrics, Warehouse(spark, output_dir).serving("us_vaccinations")
    )


def vaccination_table(reports: DataFrame, data_dir: str) -> DataFrame:
    """Compute the output rows of ``build_vaccinations_table`` from the given reports."""
    return (
        _with_smoothed_doses(observations(reports))
        .transform(_with_raw_change)
        .transform(with_location_facts, data_dir, "iso_code", "population")
        .withColumns(_per_capita_columns(VACCINATION_COUNTS))
        .select(*feeds.VACCINATIONS.schema.names)
    )


def _per_capita_columns(count_cols: Sequence[str]) -> dict[str, Column]:
    per_million = per_capita("daily_vaccinations", 1_000_000)
    return {
        **per_hundred_columns(*count_cols),
        "daily_vaccinations_per_million": per_million,
    }


def _with_raw_change(totals: DataFrame) -> DataFrame:
    return daily_change_raw(
        totals, LOCATION, "date", "total_vaccinations", into="daily_vaccinations_raw"
    )


def _with_daily_doses(totals: DataFrame, trim: bool = True) -> DataFrame:
    return spread_over_gaps(
        totals, LOCATION, "date", "total_vaccinations", "daily_doses", trim
    )


def _with_smoothed_doses(totals: DataFrame, trim: bool = True) -> DataFrame:
    smoothed = smooth_7day(
        _with_daily_doses(totals, trim), LOCATION, "date", "daily_doses", "mean"
    )
    return smoothed.withColumn(
        "daily_vaccinations", expr("if(daily_doses IS NULL, NULL, mean)")
    )
