"""Vaccination coverage metrics relative to population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct, when

from epimart.functions.locations import (
    COUNTRIES_WITH_PREFIX,
    INDIA,
    US,
    is_aggregate_code,
    to_vaccination_location,
)
from epimart.functions.ratios import per_capita, per_hundred_columns, ratio_metric
from epimart.operators.aggregates import (
    greatest_row,
    group_max,
    region_rollup,
    sum_columns,
)
from epimart.operators.columns import where_present
from epimart.operators.joins import as_of_join, join_null_safe
from epimart.operators.series import accumulate, as_changes
from epimart.plans.shared import (
    confirmed_by_area,
    non_null_observations,
    observations,
    with_location_facts,
    with_state_population,
)
from epimart.schemas import COUNTRY, LOCATION, VACCINATION_COUNTS
from epimart.sources.inputs import read_table


def vaccinations_per_hundred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vaccination report with its location's population and per-hundred rates."""
    return (
        read_table(spark, data_dir, "country_vaccinations")
        .select("location", "date", *VACCINATION_COUNTS)
        .transform(with_location_facts, data_dir, "population", hot_keys=True)
        .withColumns(per_hundred_columns(*VACCINATION_COUNTS))
    )


def flag_aggregate_rows(
    spark: SparkSession,
    data_dir: str,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
) -> DataFrame:
    """Flag subnational, continent and world reports, which must be excluded from sums.

    ``country_codes`` lists actual countries whose codes resemble those of such areas.
    """
    return (
        read_table(spark, data_dir, "country_vaccinations")
        .select("location", "date", "total_vaccinations")
        .transform(with_location_facts, data_dir, "iso_code", hot_keys=True)
        .withColumn("is_aggregate", is_aggregate_code("iso_code", country_codes))
    )


def continent_world_rollup(
    spark: SparkSession,
    data_dir: str,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
) -> DataFrame:
    """Roll up reported country counts to continent and world totals for each date.

    Values are not forward-filled; ``countries_reporting`` indicates each date's completeness.
    """
    countries = (
        observations(read_table(spark, data_dir, "country_vaccinations"))
        .transform(with_location_facts, data_dir, "iso_code", "continent")
        .filter(~is_aggregate_code("iso_code", country_codes))
    )
    levels = {"continent": ["continent", "date"], "world": ["date"]}
    reporting_count = count("*").alias("countries_reporting")
    return region_rollup(
        countries, levels, reporting_count, *sum_columns(*VACCINATION_COUNTS)
    )


def continent_world_coverage(
    spark: SparkSession,
    data_dir: str,
    country_codes: Sequence[str] = COUNTRIES_WITH_PREFIX,
) -> DataFrame:
    """Compute continent and world vaccination totals and coverage for every calendar day.

    Unlike ``continent_world_rollup``, this forward-fills each country's counts on days without a
    report. The population includes all listed countries, whether or not they report.
    """
    region_keys = ["level", "continent"]
    locations = read_table(spark, data_dir, "location_population")
    countries = locations.filter(~is_aggregate_code("iso_code", country_codes))
    populations = region_rollup(
        countries.filter(col("population") > 0),
        {"continent": ["continent"], "world": []},
        *sum_columns("population"),
    )
    reports = observations(read_table(spark, data_dir, "country_vaccinations"))
    last_dates = group_max(reports, LOCATION, ["date"]).join(countries, "location")
    deltas = region_rollup(
        as_changes(reports, LOCATION, "date", VACCINATION_COUNTS).join(
            countries, "location"
        ),
        {"continent": ["continent", "date"], "world": ["date"]},
        *sum_columns(*VACCINATION_COUNTS),
    )
    end_date = last_dates.agg(F.max("date")).scalar()
    return (
        accumulate(deltas, region_keys, "date", VACCINATION_COUNTS, end_date)
        .transform(join_null_safe, populations, region_keys, "left")
        .withColumns(per_hundred_columns(*VACCINATION_COUNTS))
    )


def vaccination_milestones(
    spark: SparkSession, data_dir: str, milestones: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Return the date each location first reached each coverage percentage and the days taken."""
    people_vaccinated = col("people_vaccinated").cast("decimal(20)")
    population = col("population").cast("decimal(20)")

    def build_milestone(percent: int) -> Column:
        reached_on = F.min(
            when(people_vaccinated * 100 >= population * percent, col("date"))
        )
        return struct(lit(percent).alias("milestone"), reached_on.alias("reached_on"))

    return (
        non_null_observations(
            read_table(spark, data_dir, "country_vaccinations"), "people_vaccinated"
        )
        .transform(with_location_facts, data_dir, "population")
        .filter(col("population") > 0)
        .groupBy("location")
        .agg(
            F.min("date").alias("start"),
            array(*map(build_milestone, milestones)).alias("steps"),
        )
        .select("location", "start", inline("steps"))
        .withColumn("days_taken", datediff("reached_on", "start"))
        .drop("start")
    )


def cases_with_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's daily case total to its latest vaccination coverage as of that date."""
    count_col = "people_vaccinated"
    coverage = (
        non_null_observations(
            read_table(spark, data_dir, "country_vaccinations"), count_col
        )
        .transform(with_location_facts, data_dir, "population")
        .withColumns(per_hundred_columns(count_col))
        .withColumnRenamed("date", "vaccination_date")
        .drop("population")
    )
    return (
        confirmed_by_area(read_table(spark, data_dir, "global_cases"), COUNTRY)
        .withColumn("location", to_vaccination_location("country_region"))
        .transform(as_of_join, coverage, LOCATION, "report_date", "vaccination_date")
        .drop("location")
    )


def build_us_vaccination_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute doses administered and distributed per hundred, and share used, by US state and day.

    Federal agencies have no population, so they have a usage share but null per-capita rates.
    """
    count_cols = ("total_vaccinations", "total_distributed")
    return (
        observations(read_table(spark, data_dir, "us_vaccinations"), count_cols)
        .transform(with_state_population, data_dir, US, "location")
        .withColumns(per_hundred_columns(*count_cols))
        .withColumn("share_doses_used", ratio_metric(*count_cols))
    )


def india_vaccination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage, shares and doses per session from each Indian state's latest report."""
    doses_col = "total_doses_administered"
    ratios = {
        "second_dose_share": ("second_dose_administered", doses_col),
        "covaxin_share": ("total_covaxin_administered", doses_col),
        "female_share": (
            "female_individuals_vaccinated",
            "total_individuals_vaccinated",
        ),
        "doses_per_session": (doses_col, "total_sessions_conducted"),
    }
    count_cols = sorted({column for pair in ratios.values() for column in pair})
    return (
        where_present(
            read_table(spark, data_dir, "india_vaccinations"), "updated_on", doses_col
        )
        .filter(col("state") != INDIA)
        .transform(group_max, ["state", "updated_on"], count_cols)
        .transform(greatest_row, ["state"], ["updated_on", *count_cols])
        .transform(with_state_population, data_dir, INDIA, "state")
        .withColumn("doses_per_hundred", per_capita(doses_col, 100))
        .withColumns({name: ratio_metric(*pair) for name, pair in ratios.items()})
        .select(
            "state", "updated_on", doses_col, "population", "doses_per_hundred", *ratios
        )
    )
