"""Reshape and reconcile the revised wide time series (one column per day) and the daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, posexplode, when

from epimart.operators.aggregates import sum_columns
from epimart.operators.columns import where_present
from epimart.operators.reshape import day_columns, distinct_days, to_long, to_wide
from epimart.plans.shared import (
    confirmed_by_area,
    confirmed_by_place,
    read_confirmed_series,
)
from epimart.schemas import COUNTRY, PLACE, SERIES
from epimart.sources.inputs import read_table

METRICS = ("confirmed", "deaths", "recovered")


def wide_series_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per series and day, with confirmed, deaths and recovered columns.

    Rows are aggregated and metrics aligned before unpivoting, so each series key is shuffled once
    rather than once per day.
    """
    wide_series = read_table(spark, data_dir, "case_series")
    dates_by_column = day_columns(wide_series)
    daily_sums = expr(f"array({', '.join(f'sum({name})' for name in dates_by_column)})")
    metric_aggregates = [
        F.max(when(col("metric") == name, col("counts"))).alias(name)
        for name in METRICS
    ]
    dates = expr(
        "array(" + ", ".join(f"DATE '{day}'" for day in dates_by_column.values()) + ")"
    )
    return (
        wide_series.groupBy(*SERIES, "metric")
        .agg(daily_sums.alias("counts"))
        .groupBy(*SERIES)
        .agg(*metric_aggregates)
        .select("*", posexplode(dates).alias("day_no", "date"))
        .select(
            *SERIES,
            "date",
            *(get(metric, "day_no").alias(metric) for metric in METRICS),
        )
    )


def reports_to_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily reports' confirmed cases to one row per place and one column per day."""
    reports = where_present(read_table(spark, data_dir, "global_cases"), "confirmed")
    report_dates = distinct_days(reports, "report_date")
    return to_wide(
        confirmed_by_place(reports), PLACE, "report_date", "confirmed", report_dates
    )


def reconcile_series_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's confirmed cases in the revised series with its raw daily reports."""
    series_totals = (
        where_present(read_confirmed_series(spark, data_dir, "global"), *COUNTRY)
        .transform(to_long, COUNTRY, "date", "series_confirmed")
        .transform(where_present, "series_confirmed")
        .groupBy(*COUNTRY, "date")
        .agg(*sum_columns("series_confirmed"))
    )
    report_totals = confirmed_by_area(
        read_table(spark, data_dir, "global_cases"), COUNTRY
    )
    report_totals = report_totals.toDF(*COUNTRY, "date", "reported_confirmed")
    series_confirmed = col("series_confirmed")
    reported_confirmed = col("reported_confirmed")
    status = (
        when(reported_confirmed.isNull(), "series_only")
        .when(series_confirmed.isNull(), "reports_only")
        .when(series_confirmed == reported_confirmed, "equal")
        .otherwise("differs")
    )
    return series_totals.join(report_totals, [*COUNTRY, "date"], "full").withColumns(
        {"difference": series_confirmed - reported_confirmed, "status": status}
    )
