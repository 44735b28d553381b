"""Row-level data quality checks for the case and vaccination feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
)

from epimart.operators.aggregates import max_columns
from epimart.operators.columns import where_present
from epimart.operators.joins import join_spread
from epimart.operators.series import change_since_previous
from epimart.plans.shared import with_location_facts
from epimart.schemas import CASE_COUNTS, LOCATION, PLACE, VACCINATION_COUNTS
from epimart.sinks.tables import RowCountError, replace_table_as, written_by_outcome
from epimart.sources.inputs import read_table
from epimart.storage.scratch import checkpoint_result
from epimart.storage.warehouse import Warehouse

_REPORT_VERSION_KEY = (*PLACE, "last_update")

# Maps each case report rule to its failure condition. A condition that evaluates to null passes.
CASE_RULES = {
    "missing_field": "country_region IS NULL OR last_update IS NULL OR confirmed IS NULL",
    "negative_count": f"least({', '.join(CASE_COUNTS)}) < 0",
    "deaths_over_confirmed": "deaths > confirmed",
    "unbalanced": "confirmed <> CAST(deaths AS DECIMAL(20)) + recovered + active",
    "stale": "to_date(last_update) < report_date",
    "conflict": "is_contested AND confirmed IS NOT NULL",
}


def validate_case_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split case reports into valid and quarantined rows, and count failures per country and rule.

    Each quarantined row is stored once, with all the rules it violates. One scan finds conflicts
    and counts the input rows; a second flags the rows and writes both tables.
    """
    warehouse = Warehouse(spark, output_dir)
    reports = read_table(spark, data_dir, "global_cases")
    key_counts = checkpoint_result(_count_by_conflicting_key(reports))
    conflicting_keys = key_counts.filter("issue IS NOT NULL").selectExpr(
        "issue.*", "true AS is_contested"
    )
    violations = array(
        *(when(expr(condition), name) for name, condition in CASE_RULES.items())
    )
    flagged = (
        join_spread(
            reports, conflicting_keys, _REPORT_VERSION_KEY, "left", null_safe=True
        )
        .select(*reports.columns, array_compact(violations).alias("broken_rules"))
        .withColumn("outcome", expr("if(size(broken_rules) = 0, 'passed', 'failed')"))
    )
    quarantine_schema = flagged.drop("outcome").schema
    with written_by_outcome(flagged, warehouse.root) as staged:
        failure_counts = checkpoint_result(_count_failures(staged.rows))
        expected, actual = (
            df.agg(F.sum("rows_checked")).first()[0]
            for df in (key_counts, failure_counts)
        )
        if actual != expected:
            raise RowCountError(f"{actual} of {expected} reports are accounted for")
        staged.replace(
            warehouse.quarantine("case_reports"), quarantine_schema, "failed"
        )
        staged.replace(
            warehouse.curated("valid_case_reports"), reports.schema, "passed"
        )
    return failure_counts.unpivot(
        ["country_region", "rows_checked"], list(CASE_RULES), "rule_name", "rows_failed"
    ).select("country_region", "rule_name", "rows_checked", "rows_failed")


def validate_vaccination_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit observations for internal consistency and against the population and previous report.

    Each finding is written with ``excess``, the amount by which a value exceeds its expected bound.
    """
    doses, people_vaccinated, fully_vaccinated = map(col, VACCINATION_COUNTS)
    population = col("population")
    excess_by_rule = {
        "people_over_doses": people_vaccinated - doses,
        "fully_over_people": fully_vaccinated - people_vaccinated,
        "people_over_population": when(population > 0, people_vaccinated - population),
        "total_fell": -change_since_previous(LOCATION, "date", "total_vaccinations"),
        "conflicting_totals": doses - col("smallest_total"),
    }
    findings = (
        where_present(
            read_table(spark, data_dir, "country_vaccinations"), "location", "date"
        )
        .groupBy("location", "date")
        .agg(*max_columns(*VACCINATION_COUNTS), F.min(doses).alias("smallest_total"))
        .transform(with_location_facts, data_dir, "population")
        .withColumns(excess_by_rule)
        .unpivot(["location", "date"], list(excess_by_rule), "rule_name", "excess")
        .filter(col("excess") > 0)
    )
    return replace_table_as(
        findings, Warehouse(spark, output_dir).audit("vaccination_findings")
    )


def _count_by_conflicting_key(reports: DataFrame) -> DataFrame:
    """Count rows per place and update time with conflicting counts; group the rest under null."""
    has_conflict = col("last_update").isNotNull() & (
        F.min("confirmed") < F.max("confirmed")
    )
    return (
        reports.groupBy(*_REPORT_VERSION_KEY)
        .agg(
            when(has_conflict, struct(*_REPORT_VERSION_KEY)).alias("issue"),
            count("*").alias("rows"),
        )
        .groupBy("issue")
        .agg(F.sum("rows").alias("rows_checked"))
    )


def _count_failures(flagged: DataFrame) -> DataFrame:
    failure_counts = (
        count_if(array_contains("broken_rules", rule)).alias(rule)
        for rule in CASE_RULES
    )
    return flagged.groupBy("country_region").agg(
        count("*").alias("rows_checked"), *failure_counts
    )
