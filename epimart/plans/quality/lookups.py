"""Referential integrity checks for the manually maintained country and state lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from epimart.functions.locations import INDIA, US
from epimart.operators.aggregates import count_rows
from epimart.operators.columns import slice_by_key, union_labelled, where_present
from epimart.operators.graphs import resolve_chains
from epimart.operators.joins import lookup_left, missing_keys
from epimart.operators.recoding import suggest_nearest_names, build_recode_rules
from epimart.schemas import COUNTRY, STATE
from epimart.sources.inputs import read_table


def countries_missing_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country names in the case tables with no lookup match, and so no region or flag."""
    lookup = read_table(spark, data_dir, "country_lookup")
    series = read_table(spark, data_dir, "case_series")
    sources = {
        "case_series": slice_by_key(series, "series_scope", "global"),
        "global_cases": read_table(spark, data_dir, "global_cases"),
    }
    unmatched_by_source = {
        name: missing_keys(df, lookup, "country_region", "country_name")
        for name, df in sources.items()
    }
    return union_labelled(unmatched_by_source, "source_table")


def locations_missing_from_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vaccination locations with no population match, and so no per-capita metrics."""
    reports = read_table(spark, data_dir, "country_vaccinations")
    return missing_keys(
        reports, read_table(spark, data_dir, "location_population"), "location"
    )


def states_missing_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states the serving tables would drop (no state code) or duplicate (multiple codes)."""

    def read_states(table: str, country: str, state_col: str) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .select(lit(country), state_col)
            .toDF(*STATE)
        )

    cases = read_table(spark, data_dir, "global_cases").select(*STATE)
    sources = {
        "global_cases": cases.filter(col("country_region") == INDIA),
        "india_vaccinations": read_states("india_vaccinations", INDIA, "state"),
        "us_vaccinations": read_states("us_vaccinations", US, "location"),
    }
    counts = count_rows(read_table(spark, data_dir, "state_codes"), *STATE).toDF(
        *STATE, "matches"
    )
    return (
        count_rows(union_labelled(sources, "source_table"), "source_table", *STATE)
        .transform(lookup_left, counts, STATE)
        .fillna({"matches": 0})
        .filter(col("matches") != 1)
        .selectExpr(
            "source_table", "province_state AS state_name", "matches", "row_count"
        )
    )


def suggest_country_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest recode rules by fuzzy matching unmatched country names against the lookup table."""
    lookup_names = read_table(spark, data_dir, "country_lookup").select("country_name")
    reports = read_table(spark, data_dir, "global_cases")
    unmatched = missing_keys(reports, lookup_names, "country_region", "country_name")
    return suggest_nearest_names(unmatched, "country_region", lookup_names)


def resolve_recode_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported country to its canonical name by applying recode rules transitively.

    The ``outcome`` is ``resolved``, ``ambiguous`` (the chain reaches a name with multiple targets)
    or ``cycle``. ``canonical_name`` and ``hops`` are null unless the name is resolved.
    """
    rules = build_recode_rules(read_table(spark, data_dir, "country_recodes"))
    edges = where_present(rules, "new_name").selectExpr(
        "old_name AS node", "new_name AS target"
    )
    chains = (
        resolve_chains(edges)
        .select("node", struct("target", "hops"))
        .toDF(*COUNTRY, "end")
    )
    default = struct(
        col("country_region").alias("target"), lit(0).cast("long").alias("hops")
    )
    forks = rules.filter(col("choices") > 1).selectExpr(
        "old_name AS target", "true AS is_fork"
    )
    outcome = when(col("target").isNull(), "cycle").when(col("is_fork"), "ambiguous")
    is_resolved = col("outcome") == "resolved"
    reports = where_present(read_table(spark, data_dir, "global_cases"), *COUNTRY)
    return (
        lookup_left(count_rows(reports, *COUNTRY), chains, COUNTRY)
        .withColumn("end", coalesce("end", default))
        .select(*COUNTRY, "row_count", "end.*")
        .transform(lookup_left, forks, ["target"])
        .withColumn("outcome", outcome.otherwise("resolved"))
        .select(
            *COUNTRY,
            "row_count",
            "outcome",
            when(is_resolved, col("target")).alias("canonical_name"),
            when(is_resolved, col("hops").cast("int")).alias("hops"),
        )
    )
