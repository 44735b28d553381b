"""Release of the public vaccination dataset, whose three outputs must always be consistent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, size, struct

from epimart.concurrency import run_concurrently
from epimart.operators.joins import join_spread
from epimart.plans.loads.vaccination_feeds import consolidate_country_files
from epimart.plans.serving.exports import location_documents
from epimart.plans.vaccinations.daily import vaccination_table
from epimart.plans.vaccinations.products import summarize_locations
from epimart.sources.inputs import read_table
from epimart.storage.export import Export, replacing
from epimart.storage.formats import CSV, JSON_LINES
from epimart.storage.scratch import checkpoint_result, temporary_copy
from epimart.storage.warehouse import Warehouse

RELEASE = "vaccination_release"
# Maps each release directory to its file format and the function that builds it from the reports.
OUTPUTS = {
    "locations": (CSV, summarize_locations),
    "series": (JSON_LINES, location_documents),
    "vaccinations": (CSV, vaccination_table),
}
_LATEST_METRICS = (
    "total_vaccinations",
    "total_vaccinations_per_hundred",
    "daily_vaccinations",
)


def publish_vaccination_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the per-country files and publish the vaccination table, JSON series and metadata.

    Incoming rows override historical rows with the same location and date. All three outputs are
    built from one snapshot of the merged reports, and replace the previous release together once
    they are complete. Returns an overview of each location, read from the published files.
    """
    warehouse = Warehouse(spark, output_dir)
    merge_keys = ["location", "date"]
    history = read_table(spark, data_dir, "country_vaccinations")
    incoming = consolidate_country_files(spark, data_dir, warehouse.root.uri).select(
        *history.columns
    )
    unmatched_history = join_spread(
        history,
        checkpoint_result(incoming.select(*merge_keys).distinct()),
        merge_keys,
        "left_anti",
    )
    release_dir = warehouse.exports / RELEASE
    with temporary_copy(incoming.union(unmatched_history), spark) as reports, replacing(
        release_dir
    ) as staging_dir:
        datasets = {
            name: build(reports, data_dir) for name, (_, build) in OUTPUTS.items()
        }
        staged_exports = {
            name: Export(staging_dir / name, fmt) for name, (fmt, _) in OUTPUTS.items()
        }
        run_concurrently(
            spark,
            (partial(staged_exports[name].create, datasets[name]) for name in OUTPUTS),
        )
    published = (
        Export(release_dir / name, fmt).read(datasets[name].schema)
        for name, (fmt, _) in OUTPUTS.items()
    )
    return _build_overview(*published)


def _build_overview(
    locations: DataFrame, series: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    latest = max_by(struct(*_LATEST_METRICS), "date").alias("latest")
    table_stats = vaccinations.groupBy("location").agg(
        count("*").alias("table_days"), latest
    )
    observation_counts = series.select(
        "location", size("observations").cast("long").alias("observed_days")
    )
    return (
        locations.join(observation_counts, "location", "left")
        .join(table_stats, "location", "left")
        .fillna({"table_days": 0})
        .select(
            "location",
            "vaccines",
            "last_observation_date",
            "observed_days",
            "table_days",
            "latest.*",
        )
    )
