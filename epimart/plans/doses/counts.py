"""Dose and person counts aggregated from individual dose records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    trunc,
    when,
)

from epimart.functions.ratios import ratio_metric
from epimart.operators.aggregates import region_rollup
from epimart.operators.columns import union_by_name, where_present
from epimart.operators.series import cumulative_window
from epimart.plans.doses.courses import (
    get_course_boundary_doses,
    deduplicate_doses,
    first_dose_per_person,
    get_max_course_length,
    deduplicate_person_doses,
)
from epimart.schemas import LOCATION, VACCINATION_COUNTS
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse

# Inclusive (min, max) bounds for each age group. Any other age is a recording error.
AGE_GROUPS = {
    "0-17": (0, 17),
    "18-24": (18, 24),
    "25-49": (25, 49),
    "50-64": (50, 64),
    "65-79": (65, 79),
    "80+": (80, 120),
}

# A HyperLogLog sketch with 2**15 registers uses at most 32 KB and has a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def dose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses, people with at least one dose and fully vaccinated people per location.

    A person vaccinated in two locations is counted in each, using only the doses given there.
    """
    records = read_table(spark, data_dir, "dose_records")
    is_fully_vaccinated = col("person_id").isNotNull() & (
        col("doses") >= col("required")
    )
    return (
        deduplicate_doses(records, "location", "person_id", "doses_required")
        .groupBy("location", "person_id")
        .agg(count("*").alias("doses"), F.max("doses_required").alias("required"))
        .groupBy("location")
        .agg(
            F.sum("doses").alias("total_vaccinations"),
            count("person_id").alias("people_vaccinated"),
            count_if(is_fully_vaccinated).alias("people_fully_vaccinated"),
        )
    )


def doses_to_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dose records into the cumulative daily series that the vaccination feeds publish.

    A person counts as vaccinated at the location and date of their first dose, and as fully
    vaccinated at those of the completing dose, so nobody is double-counted worldwide.
    """
    records = where_present(
        read_table(spark, data_dir, "dose_records"), "location", "given_at"
    )
    # Dose and person counts use the same rows, including null person_ids, to reuse one shuffle.
    doses = deduplicate_doses(
        records, "person_id", "location", "given_at", "doses_required"
    )
    boundary_doses = get_course_boundary_doses(
        doses, get_max_course_length(records)
    ).drop("dose_id")
    has_person_id = col("person_id").isNotNull()
    running_total_window = cumulative_window(LOCATION, "date")
    return (
        union_by_name([doses, boundary_doses])
        .groupBy("location", to_date("given_at").alias("date"))
        .agg(
            count("dose_id").alias("total_vaccinations"),
            count_if(has_person_id & col("starts")).alias("people_vaccinated"),
            count_if(has_person_id & col("completes")).alias("people_fully_vaccinated"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_total_window)
                for name in VACCINATION_COUNTS
            }
        )
    )


def coverage_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccinated and fully vaccinated people by location and age group at first dose."""
    attribute_cols = ("location", "age", "doses_required")
    doses = deduplicate_person_doses(
        read_table(spark, data_dir, "dose_records"), *attribute_cols
    )
    is_fully_vaccinated = col("dose_count") >= col("doses_required")
    return (
        first_dose_per_person(doses, *attribute_cols)
        .groupBy("location", age_group("age").alias("age_group"))
        .agg(
            count("*").alias("people_vaccinated"),
            count_if(is_fully_vaccinated).alias("people_fully_vaccinated"),
        )
        .withColumn(
            "completion_share",
            ratio_metric("people_fully_vaccinated", "people_vaccinated"),
        )
    )


def approx_people_vaccinated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct people by location and month, by location, by month and overall.

    Distinct counts are not additive, but HLL sketches can be merged. One sketch is stored per
    location and month, and all four levels are rolled up from those without rescanning the doses.
    """
    records = read_table(spark, data_dir, "dose_records")
    sketches = (
        where_present(records, "person_id", "location", "given_at")
        .groupBy("location", trunc(to_date("given_at"), "month").alias("month_start"))
        .agg(hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    stored_sketches = replace_table_as(
        sketches, Warehouse(spark, output_dir).curated("people_sketches")
    )
    levels = {
        "location_month": ["location", "month_start"],
        "location": ["location"],
        "month": ["month_start"],
        "all": [],
    }
    estimated_people = hll_sketch_estimate(hll_union_agg("sketch")).alias("people")
    return region_rollup(stored_sketches, levels, estimated_people)


def approx_busiest_sites(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return sites that account for at least ``1 / one_in`` of dose records, including duplicates.

    An estimate would suffice, but the counts are exact: each task shuffles one partial count per
    site, which is cheaper than merging every task's frequent-items sketch on a single node.
    """
    records = where_present(read_table(spark, data_dir, "dose_records"), "site_id")
    return (
        records.groupBy("site_id")
        .agg(count("*").alias("record_count"))
        .withColumn("total_records", records.agg(count("*")).scalar())
        .filter(col("record_count") * one_in >= col("total_records"))
    )


def age_group(age_col: str) -> Column:
    """Map an age to its age group label, or ``unknown`` if no group matches."""
    group_labels = (
        when(col(age_col).between(*bounds), label)
        for label, bounds in AGE_GROUPS.items()
    )
    return coalesce(*group_labels, lit("unknown"))
