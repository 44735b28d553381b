"""Nowcasting of recent dose counts to correct for late-arriving records."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    get,
    greatest,
    lit,
    to_date,
    when,
)

from epimart.functions.ratios import ratio_metric
from epimart.operators.columns import where_present
from epimart.plans.doses.courses import deduplicate_doses
from epimart.sources.inputs import read_table
from epimart.storage.scratch import truncate_lineage


def nowcast_daily_doses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date | None = None,
    settle_days: int = 21,
) -> DataFrame:
    """Return the doses reported by ``as_of`` and the estimated final count per location and day.

    Sites submit records late, so recent days are undercounted. Days at least ``settle_days`` old
    are used to estimate ``completeness``, the fraction of doses reported within each lag, which
    scales up the more recent counts. ``as_of`` defaults to the latest date with a dose.
    """
    records = where_present(read_table(spark, data_dir, "dose_records"), "given_at")
    date = to_date("given_at")
    delay = greatest(datediff(to_date("received_at"), date), lit(0))
    dose_counts = truncate_lineage(
        deduplicate_doses(records, "location", "given_at", "received_at")
        .groupBy("location", date.alias("date"), delay.alias("delay"))
        .agg(count("*").alias("doses"))
    )
    as_of_date = lit(as_of) if as_of else dose_counts.agg(F.max("date")).scalar()
    reported = dose_counts.withColumn("age", datediff(as_of_date, "date")).filter(
        "delay <= age"
    )
    completeness = coalesce(
        get(_completeness_by_lag(reported, settle_days), "age"), lit(1.0)
    )
    return (
        reported.groupBy("location", "date", "age")
        .agg(F.sum("doses").alias("reported_doses"))
        .withColumn("completeness", completeness)
        .withColumn("estimated_doses", ratio_metric("reported_doses", "completeness"))
        .drop("age")
    )


def _completeness_by_lag(reported: DataFrame, settle_days: int) -> Column:
    """Return an array of the cumulative fraction of doses reported, indexed by lag in days."""

    def sum_doses_within(max_lag: int) -> Column:
        return F.sum(when(col("delay") <= max_lag, col("doses")))

    ratios = (
        sum_doses_within(lag) / sum_doses_within(settle_days)
        for lag in range(settle_days)
    )
    return reported.filter(col("age") >= settle_days).agg(array(*ratios)).scalar()
