"""Imputation of the number of people vaccinated from dose totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    weekday,
    when,
)

from epimart.operators.series import timeline
from epimart.plans.shared import observations
from epimart.schemas import LOCATION
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse

WEDNESDAY = 2
# A vaccine course has only a few doses, so a lower people-per-dose ratio is a reporting error.
MIN_PEOPLE_PER_DOSE = 0.25


def impute_people_vaccinated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate people vaccinated for every dose total, including rows with no reported count.

    The people-per-dose ratio declines over a campaign. This trend is fitted across all locations,
    and each location's residual is interpolated between its adjacent reports. Wednesday counts are
    held out, and the holdout error is written to an audit table.
    """
    warehouse = Warehouse(spark, output_dir)
    doses = col("total_vaccinations")
    people = col("people_vaccinated")
    is_held_out = weekday("date") == WEDNESDAY
    reports = read_table(spark, data_dir, "country_vaccinations")
    totals = observations(reports, ["total_vaccinations", "people_vaccinated"]).filter(
        doses > 0
    )
    ratio = try_divide(people, doses)
    ratios = totals.withColumns(
        {
            "campaign_day": datediff(
                "date", F.min("date").over(Window.partitionBy("location"))
            ),
            "share": when(~is_held_out & ratio.between(MIN_PEOPLE_PER_DOSE, 1), ratio),
        }
    )
    estimated_people = (col("estimated_share") * doses).alias("estimated_people")
    estimates = replace_table_as(
        _with_estimated_share(ratios).select(*totals.columns, estimated_people),
        warehouse.curated("estimated_people_vaccinated"),
    )
    relative_error = F.abs(col("estimated_people") - people) / people
    metrics = estimates.filter(is_held_out & (people > 0)).agg(
        count("*").alias("tested_rows"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    )
    replace_table_as(metrics, warehouse.audit("estimated_people_vaccinated"))
    return estimates


def _with_estimated_share(ratios: DataFrame) -> DataFrame:
    """Add ``estimated_share``: the global trend plus a residual interpolated from other reports."""
    trend = _fit_linear_trend(ratios)
    observed = struct("date", (col("share") - trend).alias("offset"))
    window = timeline(LOCATION, "date")
    before, after = col("before"), col("after")
    weight = datediff("date", before["date"]) / datediff(after["date"], before["date"])
    interpolated = before["offset"] + (after["offset"] - before["offset"]) * weight
    residual = coalesce(interpolated, before["offset"], after["offset"], lit(0.0))
    return (
        ratios.withColumn("known", when(col("share").isNotNull(), observed))
        .withColumn("before", expr("lag(known) IGNORE NULLS").over(window))
        .withColumn("after", expr("lead(known) IGNORE NULLS").over(window))
        .withColumn(
            "estimated_share",
            least(greatest(trend + residual, lit(MIN_PEOPLE_PER_DOSE)), lit(1.0)),
        )
    )


def _fit_linear_trend(ratios: DataFrame) -> Column:
    """Fit people per dose as a linear function of campaign day, defaulting to 1 without data."""
    intercept, slope = ratios.selectExpr(
        "coalesce(regr_intercept(share, campaign_day), avg(share), 1)",
        "coalesce(regr_slope(share, campaign_day), 0)",
    ).first()
    return col("campaign_day") * slope + intercept
