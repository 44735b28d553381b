"""Freshness, gap and spike checks for each place's case reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    size,
    to_date,
)

from epimart.functions.lists import array_median
from epimart.operators.series import (
    date_range_window,
    daily_change_raw,
    daily_max,
    daily_series,
    timeline,
)
from epimart.plans.shared import confirmed_by_place, last_report_date
from epimart.schemas import PLACE
from epimart.sources.inputs import read_table

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7


def place_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's last update time and its lag in days behind the latest update overall."""
    reports = read_table(spark, data_dir, "global_cases")
    latest_update_date = reports.agg(to_date(F.max("last_update"))).scalar()
    return (
        daily_max(reports, PLACE, "report_date", ["last_update"])
        .groupBy(*PLACE)
        .agg(
            F.max("last_update").alias("last_update"),
            F.max("report_date").alias("last_report_date"),
            count("*").alias("days_reported"),
        )
        .withColumn("days_behind", datediff(latest_update_date, to_date("last_update")))
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's date ranges with no reports; open gaps end on the dataset's last date."""
    reports = read_table(spark, data_dir, "global_cases")
    return (
        daily_series(reports, PLACE, "report_date", [])
        .withColumn(
            "next_report", lead("report_date").over(timeline(PLACE, "report_date"))
        )
        .withColumn("gap_start", date_add("report_date", 1))
        .withColumn(
            "gap_end", coalesce(date_sub("next_report", 1), last_report_date(reports))
        )
        .withColumn("missing_days", datediff("gap_end", "report_date"))
        .withColumn("is_open", col("next_report").isNull())
        .filter(col("missing_days") > 0)
        .drop("report_date", "next_report")
    )


def backlog_spikes(
    spark: SparkSession, data_dir: str, min_cases: int = 50, min_factor: float = 5
) -> DataFrame:
    """Return days when a place's new cases exceed ``min_factor`` times its prior 14-day median.

    These spikes are usually reporting backlogs or data entry errors. The median keeps the baseline
    robust to earlier spikes.
    """
    baseline_window = date_range_window(PLACE, "report_date", -BASELINE_DAYS, -1)
    new_cases = col("new_cases")
    return (
        confirmed_by_place(read_table(spark, data_dir, "global_cases"))
        .transform(
            daily_change_raw, PLACE, "report_date", "confirmed", into="new_cases"
        )
        .withColumn("recent", collect_list(new_cases).over(baseline_window))
        .filter((new_cases >= min_cases) & (size("recent") >= MIN_BASELINE_DAYS))
        .withColumn("baseline", array_median(col("recent")))
        .filter(new_cases > col("baseline") * min_factor)
        .select(*PLACE, "report_date", "new_cases", "baseline")
    )
