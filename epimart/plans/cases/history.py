"""Case history maintenance: upserting corrections, compaction, repair and recoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from epimart.concurrency import run_concurrently
from epimart.operators.aggregates import greatest_row
from epimart.operators.columns import union_by_name
from epimart.operators.joins import join_spread
from epimart.operators.recoding import (
    build_recode_rules,
    recode_values,
    find_spelling_variants,
)
from epimart.operators.reshape import distinct_days
from epimart.operators.series import change_since_previous, lower_to_later_values
from epimart.plans.shared import confirmed_by_place
from epimart.schemas import CASE_COUNTS, GLOBAL_CASES, PLACE
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import RowCountError, replace_partitions, replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_loadable_lines, read_feed, read_table
from epimart.storage.warehouse import Warehouse

REPORT_KEY = ("report_date", *PLACE)
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def upsert_restated_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged daily files into a table with one row per day and place.

    The first run initializes the table from the loaded history. The table is partitioned by day,
    and only the partitions covered by the staged files are read and overwritten.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.GLOBAL_CASES
    target = warehouse.curated("cases_by_place_and_day")

    def initialize_target() -> None:
        if target.newest():
            return
        history = read_table(spark, data_dir, "global_cases")
        deduped_df = greatest_row(history, REPORT_KEY, ["last_update", *CASE_COUNTS])
        replace_table_as(
            _repartition_by_day(deduped_df.withColumn("action", lit(KEPT))),
            target,
            "report_date",
        )

    def load_staged_files() -> DataFrame:
        loader = FeedLoader(warehouse, feed, "restated_reports", GLOBAL_CASES)
        return loader.reload(read_loadable_lines(spark, data_dir, feed.name))

    _, staged_df = run_concurrently(spark, [initialize_target, load_staged_files])
    days = [day.isoformat() for day in distinct_days(staged_df, "report_date")]
    merged_df = merge_reports(target.read(days), staged_df)
    replace_partitions(_repartition_by_day(merged_df), target, "report_date", days)
    return target.read()


def merge_reports(target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Merge to one row per day and place, preferring latest, then staged, then highest counts.

    ``action`` records how each row relates to the loaded history, which is the only state a later
    merge needs. The merge is idempotent.
    """
    action = col("action")
    candidates = union_by_name(
        [target_df, staged_df.withColumn("action", lit(INSERTED))]
    )
    precedence = struct(
        "last_update", (action != KEPT).alias("is_staged"), *CASE_COUNTS
    )
    merge_action = when(~col("was_loaded"), INSERTED).when(col("is_staged"), UPDATED)
    return (
        candidates.groupBy(*REPORT_KEY)
        .agg(
            F.max(precedence).alias("winner"),
            bool_or(action != INSERTED).alias("was_loaded"),
        )
        .select(*REPORT_KEY, "winner.*", "was_loaded")
        .withColumn("action", merge_action.otherwise(KEPT))
        .select(*target_df.columns)
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how upserting the staged files would change each country's daily counts.

    This is a dry run of ``upsert_restated_reports``, to catch a bad file before it affects the
    charts. History is read only for the days covered by the staged files.
    """
    feed = feeds.GLOBAL_CASES
    days = distinct_days(read_loadable_lines(spark, data_dir, feed.name), "file_date")
    loaded_df = read_table(spark, data_dir, "global_cases").filter(
        col("report_date").isin(days)
    )
    staged_df = read_feed(spark, data_dir, feed, "file_date").withColumns(
        {"report_date": col("file_date"), "is_staged": lit(True)}
    )
    report = struct("last_update", "is_staged", *CASE_COUNTS)
    loaded_report = when(~col("is_staged"), report)

    def sum_deltas(metric: str) -> Column:
        after, before = (zeroifnull(f"{side}.{metric}") for side in ("after", "before"))
        return F.sum(after - before).alias(f"{metric}_change")

    return (
        union_by_name([loaded_df.withColumn("is_staged", lit(False)), staged_df])
        .groupBy(*REPORT_KEY)
        .agg(F.max(report).alias("after"), F.max(loaded_report).alias("before"))
        .filter("after.is_staged")
        .groupBy("report_date", "country_region")
        .agg(
            count_if(col("before").isNull()).alias("places_inserted"),
            count("before").alias("places_updated"),
            sum_deltas("confirmed"),
            sum_deltas("deaths"),
        )
    )


def compact_case_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the case table without exact duplicates, partitioned by day.

    ``copies`` records how often each row occurred. The new version is committed only after
    validating that ``copies`` sums to the input row count.
    """
    reports = read_table(spark, data_dir, "global_cases")

    def validate_row_count(written_df: DataFrame) -> None:
        expected = reports.count()
        actual = written_df.agg(F.sum("copies")).first()[0] or 0
        if actual != expected:
            raise RowCountError(
                f"the compacted table stands for {actual} of {expected} rows"
            )

    deduped_df = reports.groupBy(*reports.columns).agg(count("*").alias("copies"))
    table = Warehouse(spark, output_dir).curated("compact_case_history")
    return replace_table_as(
        _repartition_by_day(deduped_df),
        table,
        partition_by="report_date",
        check=validate_row_count,
    )


def repair_cumulative_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make each place's cumulative cases non-decreasing, treating later reports as authoritative.

    Each value is replaced by the minimum reported on or after that day.
    """
    delta = change_since_previous(
        PLACE, "report_date", "repaired_confirmed", newest_first=True
    )
    series = (
        confirmed_by_place(read_table(spark, data_dir, "global_cases"))
        .transform(
            lower_to_later_values,
            PLACE,
            "report_date",
            "confirmed",
            "repaired_confirmed",
        )
        .withColumn("new_confirmed", delta)
        .withColumnRenamed("confirmed", "reported_confirmed")
    )
    return replace_table_as(
        series, Warehouse(spark, output_dir).curated("repaired_cases")
    )


def recode_country_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recode outdated country names in the case reports, keeping the ``original_name``.

    Rules are not chained. Names with ambiguous mappings are left unchanged and written to a
    quarantine table.
    """
    rules = build_recode_rules(read_table(spark, data_dir, "country_recodes"))
    ambiguous_df = rules.filter(col("choices") > 1).select("old_name", "choices")
    replace_table_as(
        ambiguous_df, Warehouse(spark, output_dir).quarantine("ambiguous_recodes")
    )
    reports = read_table(spark, data_dir, "global_cases")
    with_original_df = reports.withColumn("original_name", col("country_region"))
    return recode_values(with_original_df, "country_region", rules)


def unify_place_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize each place name in the case reports to its most frequent spelling.

    Names that differ in case, spaces or Unicode form would otherwise be treated as separate places,
    double-counting their cases. Replaced spellings are written to an audit table.
    """
    reports = read_table(spark, data_dir, "global_cases")
    audit_table = Warehouse(spark, output_dir).audit("place_spellings")
    variants = replace_table_as(find_spelling_variants(reports, PLACE), audit_table)
    return (
        join_spread(reports, variants, PLACE, "left", null_safe=True)
        .withColumns({name: coalesce(f"usual.{name}", name) for name in PLACE})
        .select(*reports.columns)
    )


def _repartition_by_day(reports: DataFrame) -> DataFrame:
    """Rebalance by date, so a small day is written to one file and a large day is split up."""
    return reports.hint("rebalance", "report_date")
