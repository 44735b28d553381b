"""Load jobs for the global and per-country vaccination feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epimart.concurrency import run_concurrently
from epimart.operators.columns import union_by_name
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.feeds import Feed
from epimart.sources.inputs import resolve_input_folders, read_loadable_lines
from epimart.sources.lines import files_with_unknown_columns, join_by_file
from epimart.storage.formats import GZIPPED_CSV
from epimart.storage.warehouse import Warehouse


def load_global_vaccinations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files from the global vaccination feed, keeping its rates as published."""
    return _append_through_stage(spark, data_dir, output_dir, feeds.VACCINATIONS)


def load_vaccinations_by_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files from the feed of vaccination coverage by age group."""
    return _append_through_stage(spark, data_dir, output_dir, feeds.BY_AGE)


def load_vaccinations_by_manufacturer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files from the feed of dose totals by vaccine product."""
    return _append_through_stage(spark, data_dir, output_dir, feeds.BY_MANUFACTURER)


def load_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new location metadata snapshots, normalizing dates and leaving list fields unsplit.

    The cleaned rows are also exported as gzipped CSV with ISO dates.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.LOCATIONS
    export_target = warehouse.export("cleaned_locations", GZIPPED_CSV)
    loader = FeedLoader(warehouse, feed, feed.name, copy_to=export_target)
    return loader.append_from(data_dir)


def load_vaccination_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the four global vaccination tables, and return per-file line counts."""
    warehouse = Warehouse(spark, output_dir)
    jobs = {
        feeds.VACCINATIONS.name: load_global_vaccinations,
        feeds.BY_AGE.name: load_vaccinations_by_age,
        feeds.BY_MANUFACTURER.name: load_vaccinations_by_manufacturer,
        feeds.LOCATIONS.name: load_locations,
    }
    root_uri = warehouse.root.uri
    run_concurrently(
        spark, (partial(job, spark, data_dir, root_uri) for job in jobs.values())
    )
    return union_by_name(warehouse.audit(name).read() for name in jobs)


def consolidate_country_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the per-country files by column name into one CSV export and one table.

    The output must be outside the input directory, or a later run could read it as input.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.COUNTRY_DATA
    if any(map(warehouse.root.is_inside, resolve_input_folders(spark, data_dir))):
        raise ValueError(
            f"the output {warehouse.root} lies inside the input folder {data_dir}"
        )
    loader = FeedLoader(
        warehouse, feed, "countries", copy_to=warehouse.export("countries")
    )
    return loader.append_from(data_dir)


def reload_country_vaccinations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-country vaccination table, rejecting files with columns not in its schema.

    Loading these files would silently drop data, so they are listed in a quarantine table instead.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.COUNTRY_VACCINATIONS
    loader = FeedLoader(warehouse, feed, "country_vaccinations")
    lines = read_loadable_lines(spark, data_dir, feed.name)
    rejected_files = replace_table_as(
        files_with_unknown_columns(lines, feed),
        warehouse.quarantine("refused_country_files"),
    )
    return loader.reload(join_by_file(lines, rejected_files, "left_anti"))


def _append_through_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    loader = FeedLoader(Warehouse(spark, output_dir), feed, feed.name)
    return loader.append_from(data_dir, staged=True)
