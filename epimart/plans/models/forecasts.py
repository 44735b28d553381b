"""Short-term forecasts, fitted per place or location using only aggregate functions."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from epimart.operators.joins import join_null_safe
from epimart.operators.series import (
    drop_isolated_errors,
    lower_to_later_values,
    cumulative_window,
    spread_over_gaps,
    timeline,
    estimate_window_partitions,
)
from epimart.plans.shared import confirmed_by_place, non_null_observations
from epimart.schemas import PLACE
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse

# Fraction of the latest weekly growth rate to extrapolate, since epidemic trends reverse.
DAMPING = 0.5
# A weekly change beyond this factor is more likely a backlog or data entry error than a trend.
MAX_WEEKLY_FACTOR = 3.0


def forecast_confirmed_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: datetime.date = datetime.date(2021, 3, 24),
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast confirmed cases for each place that reported on ``last_day``.

    Later reports are held out for evaluation. The median absolute errors of the forecast and of a
    naive no-change baseline are written to an audit table.
    """
    warehouse = Warehouse(spark, output_dir)
    reports = read_table(spark, data_dir, "global_cases")
    forecast = replace_table_as(
        damped_trend_forecast(reports, last_day, horizon_days),
        warehouse.curated("case_forecast"),
    )
    date = col("report_date")
    horizon_end = last_day + datetime.timedelta(days=horizon_days)
    holdout = reports.filter((date > last_day) & (date <= horizon_end))
    actuals = confirmed_by_place(holdout).withColumnRenamed(
        "report_date", "forecast_date"
    )
    num_partitions = max(
        estimate_window_partitions(forecast), estimate_window_partitions(holdout)
    )
    joined = join_null_safe(
        forecast, actuals, [*PLACE, "forecast_date"], "inner", num_partitions
    )
    metrics = joined.selectExpr(
        "count(*) AS tested_rows",
        "percentile_approx(abs(predicted_confirmed - confirmed), 0.5) AS median_error",
        "percentile_approx(double(abs(last_confirmed - confirmed)), 0.5) AS no_change_median_error",
    )
    replace_table_as(metrics, warehouse.audit("case_forecast"))
    return forecast


def damped_trend_forecast(
    reports: DataFrame, last_day: datetime.date, days: int
) -> DataFrame:
    """Extrapolate each place's latest 7-day average of new cases with damped weekly growth.

    Growth compares the last two weeks. Their daily rates use the last report before that period
    as a baseline, regardless of its age.
    """
    age = datediff(lit(last_day), "report_date")
    last_confirmed = F.max(when(age == 0, col("confirmed"))).over(
        Window.partitionBy(*PLACE)
    )
    daily_rates = (
        confirmed_by_place(reports.filter(col("report_date") <= last_day))
        .withColumn("last_confirmed", last_confirmed)
        .filter(col("last_confirmed").isNotNull())
        .transform(drop_isolated_errors, PLACE, "report_date", "confirmed")
        .withColumn("next_age", lead(age, 1, 0).over(timeline(PLACE, "report_date")))
        .filter(col("next_age") < 14)
        .transform(
            lower_to_later_values, PLACE, "report_date", "confirmed", into="confirmed"
        )
        .transform(
            spread_over_gaps, PLACE, "report_date", "confirmed", into="new_cases"
        )
        .groupBy(*PLACE)
        .agg(
            F.max("last_confirmed").alias("last_confirmed"),
            avg(when(age < 7, col("new_cases"))).alias("last_week"),
            avg(when(age.between(7, 13), col("new_cases"))).alias("week_before"),
        )
    )
    # Add-one smoothing of both weeks' daily rates keeps small counts from producing steep trends.
    previous_rate = coalesce("week_before", "last_week", lit(0.0)) + 1
    current_rate = least(
        coalesce("last_week", lit(0.0)), previous_rate * MAX_WEEKLY_FACTOR
    )
    weekly_factor = greatest(
        (current_rate + 1) / previous_rate, lit(1 / MAX_WEEKLY_FACTOR)
    )
    # The 7-day average represents the week's midpoint, three days before last_day.
    new_cases = current_rate * F.pow(weekly_factor, DAMPING * (col("ahead") + 3) / 7)
    predicted = col("last_confirmed") + F.sum(new_cases).over(
        cumulative_window(PLACE, "ahead")
    )
    return daily_rates.withColumn("ahead", explode(sequence(lit(1), lit(days)))).select(
        *PLACE,
        date_add(lit(last_day), "ahead").alias("forecast_date"),
        "last_confirmed",
        predicted.alias("predicted_confirmed"),
    )


def project_vaccination_trend(
    spark: SparkSession, data_dir: str, fit_days: int = 28, horizon_days: int = 30
) -> DataFrame:
    """Project people vaccinated per location from a linear fit over its last ``fit_days`` days.

    The slope and projection are null for a location with only one observation in that window.
    """
    day_offset = datediff("date", "last_date")
    slope = regr_slope("people_vaccinated", day_offset)
    projection = regr_intercept("people_vaccinated", day_offset) + slope * horizon_days
    return (
        non_null_observations(
            read_table(spark, data_dir, "country_vaccinations"), "people_vaccinated"
        )
        .withColumn("last_date", F.max("date").over(Window.partitionBy("location")))
        .filter(day_offset > -fit_days)
        .groupBy("location", "last_date")
        .agg(
            count("*").alias("points"),
            slope.alias("people_per_day"),
            projection.alias("projected_people"),
        )
    )
