"""Case trends: growth rates, surges and the lag between cases and deaths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    explode,
    log2,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from epimart.functions.ratios import ratio_metric
from epimart.operators.columns import where_present
from epimart.operators.series import (
    date_range_window,
    daily_change_raw,
    has_previous_day,
    number_runs,
)
from epimart.plans.shared import confirmed_by_place, observations
from epimart.schemas import COUNTRY, LOCATION, PLACE
from epimart.sources.inputs import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def case_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's case growth factor over exactly seven days and doubling time in days."""
    confirmed_week_before = F.max("confirmed").over(
        date_range_window(PLACE, "report_date", -7, -7)
    )
    growth_factor = col("growth_factor")
    return (
        confirmed_by_place(read_table(spark, data_dir, "global_cases"))
        .withColumn("confirmed_week_before", confirmed_week_before)
        .withColumn("growth_factor", ratio_metric("confirmed", "confirmed_week_before"))
        .withColumn("doubling_days", when(growth_factor > 1, 7 / log2(growth_factor)))
    )


def surge_episodes(
    spark: SparkSession, data_dir: str, min_rate: float = 150, min_days: int = 7
) -> DataFrame:
    """Find each location's runs of consecutive days with high smoothed incidence, and their peaks.

    ``min_rate`` is in daily cases per million. A day with a missing rate ends a run.
    """
    rate = col("rate")
    high_incidence_days = (
        read_table(spark, data_dir, "combined_daily")
        .withColumnRenamed("new_cases_smoothed_per_million", "rate")
        .filter((rate >= min_rate) & (rate < float("inf")))
        .transform(observations, ["rate"])
    )
    return (
        number_runs(
            high_incidence_days,
            LOCATION,
            "date",
            has_previous_day(LOCATION, "date"),
            into="episode",
        )
        .groupBy("location", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("length_days"),
            min_by("date", struct(-rate, "date")).alias("peak_date"),
            F.max(rate).alias("peak_rate"),
        )
        .filter(col("length_days") >= min_days)
        .drop("episode")
    )


def case_death_lag(
    spark: SparkSession, data_dir: str, max_lag_days: int = 21, min_pairs: int = 14
) -> DataFrame:
    """Correlate new cases with subsequent new deaths, per location and lag in days.

    The correlation is null if either series is constant.
    """
    daily_counts = observations(
        read_table(spark, data_dir, "combined_daily"), ["new_cases", "new_deaths"]
    )
    dated_deaths = when(col("new_deaths").isNotNull(), struct("date", "new_deaths"))
    future_deaths = collect_list(dated_deaths).over(
        date_range_window(LOCATION, "date", 0, max_lag_days)
    )
    x = col("new_cases")
    y = col("later.new_deaths")
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Spark's built-in corr divides by zero when either series is constant.
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return (
        where_present(daily_counts.withColumn("following", future_deaths), "new_cases")
        .withColumn("later", explode("following"))
        .groupBy("location", datediff("later.date", "date").alias("lag_days"))
        .agg(
            count("*").alias("pairs"),
            when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily new cases across each country's places, for a map colour scale.

    The quantiles come from mergeable sketches, so a large country is never sorted in one task.
    """
    reports = where_present(read_table(spark, data_dir, "global_cases"), *COUNTRY)
    quantiles = percentile_approx("change", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        daily_change_raw(
            confirmed_by_place(reports), PLACE, "report_date", "confirmed", "change"
        )
        .transform(where_present, "change")
        .groupBy(*COUNTRY)
        .agg(
            count("*").alias("change_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
