"""Estimation of the effective reproduction number (Rt), the mean secondary infections per case.

Uses the method of Cori et al., "A New Framework and Software to Estimate Time-Varying
Reproduction Numbers During Epidemics" (2013), which requires only windowed sums.
"""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from epimart.operators.aggregates import sum_columns
from epimart.operators.columns import where_present
from epimart.operators.series import (
    date_range_window,
    complete_calendar,
    drop_isolated_errors,
    lower_to_later_values,
    spread_over_gaps,
    timeline,
    estimate_window_partitions,
)
from epimart.plans.shared import confirmed_by_place
from epimart.schemas import PLACE, STATE
from epimart.sources.inputs import read_table

# The serial interval distribution is truncated at this cumulative probability.
SERIAL_INTERVAL_COVERAGE = 0.99
WINDOW_DAYS = 7
# Gamma prior with mean 5 and standard deviation 5, weak enough for a dozen cases to outweigh it.
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2


def state_reproduction_number(
    spark: SparkSession,
    data_dir: str,
    interval_mean: float = 4.7,
    interval_deviation: float = 2.9,
    min_cases: int = 12,
) -> DataFrame:
    """Estimate each state's daily Rt over a trailing week; Rt above 1 means cases are growing.

    The serial interval is the number of days between a case and its secondary cases. A state has
    rows once its history covers the full interval distribution plus a week, three weeks by default.
    Rt is null if the week's total infectiousness is below ``min_cases``, since the prior would
    dominate the estimate.
    """
    reports = where_present(read_table(spark, data_dir, "global_cases"), *STATE)
    new_cases = (
        confirmed_by_place(reports)
        .withColumnRenamed("report_date", "date")
        .transform(drop_isolated_errors, PLACE, "date", "confirmed")
        .transform(lower_to_later_values, PLACE, "date", "confirmed", into="confirmed")
        .transform(spread_over_gaps, PLACE, "date", "confirmed", into="new_cases")
        .transform(where_present, "new_cases")
        .groupBy(*STATE, "date")
        .agg(*sum_columns("new_cases"))
        .repartition(estimate_window_partitions(reports), *STATE)
        .transform(complete_calendar, STATE, "date")
        .fillna(0, ["new_cases"])
    )
    by_date = timeline(STATE, "date")
    week = date_range_window(STATE, "date", 1 - WINDOW_DAYS, 0)
    weights = enumerate(serial_interval(interval_mean, interval_deviation), start=1)
    infectiousness = sum(
        F.lag("new_cases", lag).over(by_date) * weight for lag, weight in weights
    )
    shape = col("weekly_cases") + PRIOR_SHAPE
    rate = when(
        col("weekly_infectious") >= min_cases, col("weekly_infectious") + PRIOR_RATE
    )
    return (
        where_present(new_cases.withColumn("infectious", infectiousness), "infectious")
        .withColumns(
            {
                "days": count("*").over(week),
                "weekly_cases": F.sum("new_cases").over(week),
                "weekly_infectious": F.sum("infectious").over(week),
            }
        )
        .filter(col("days") == WINDOW_DAYS)
        .select(
            *STATE,
            "date",
            "weekly_cases",
            (shape / rate).alias("reproduction_number"),
            (sqrt(shape) / rate).alias("standard_error"),
        )
    )


def serial_interval(mean: float, stddev: float) -> list[float]:
    """Return serial interval weights for lags of 1, 2, ... days from a discretized gamma PDF."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    lags = range(1, math.ceil(mean + 10 * stddev) + 1)
    log_densities = [(shape - 1) * math.log(lag) - lag / scale for lag in lags]
    pdf = [math.exp(log_density - max(log_densities)) for log_density in log_densities]
    pdf = pdf[
        : bisect_left(list(accumulate(pdf)), SERIAL_INTERVAL_COVERAGE * sum(pdf)) + 1
    ]
    return [density / sum(pdf) for density in pdf]
