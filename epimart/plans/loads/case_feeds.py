"""Load jobs for the daily case report feeds."""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from epimart.concurrency import run_concurrently
from epimart.operators.columns import union_by_name
from epimart.schemas import GLOBAL_CASES, SMALL_COUNT, TEXT, schema_of
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import replace_table_as
from epimart.sources import feeds
from epimart.sources.inputs import read_landed_lines, read_loadable_lines, read_table
from epimart.sources.lines import LOADED, join_by_file
from epimart.storage.warehouse import Warehouse

GLOBAL_CASES_TABLE = "global_cases"
GLOBAL_REPORTS_TABLE = "global_daily_reports"
INDIA_REPORTS_TABLE = "india_daily_reports"
US_REPORTS_TABLE = "us_daily_reports"

US_BACKFILL_CUTOFF = datetime.datetime(2021, 4, 15)


def reload_global_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the global daily report table from all staged files.

    Fields are mapped by position, and missing or extra fields are tolerated. Each row takes its
    report date from its source file.
    """
    feed = feeds.GLOBAL_CASES
    loader = FeedLoader(
        Warehouse(spark, output_dir), feed, GLOBAL_REPORTS_TABLE, GLOBAL_CASES
    )
    return loader.reload(read_landed_lines(spark, data_dir, feed.name), staged=True)


def replay_quarantined_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_words: Sequence[str] = ("unknown", "pending", "-"),
    grouped_digits: bool = True,
    reload: bool = True,
) -> DataFrame:
    """Reprocess quarantined global daily reports with a more permissive CSV format.

    ``null_words`` are parsed as null in time and numeric fields, and ``grouped_digits`` allows
    thousands separators, as in ``1,204``. Recovered lines move to the table written by
    ``reload_global_cases``, which runs first unless ``reload`` is false. Returns every line that
    was quarantined, with its ``outcome``.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.GLOBAL_CASES
    if reload:
        reload_global_cases(spark, data_dir, warehouse.root.uri)
    lenient = replace(
        feed.csv_format, null_words=tuple(null_words), grouped_digits=grouped_digits
    )
    loader = FeedLoader(warehouse, feed, GLOBAL_REPORTS_TABLE, GLOBAL_CASES)
    is_recovered = col("verdict") == LOADED
    return loader.replay(replace(feed, csv_format=lenient)).select(
        "file_path",
        "line_no",
        when(is_recovered, "recovered").otherwise(col("verdict")).alias("outcome"),
        col("file_date").alias("report_date"),
        *(when(is_recovered, col(name)).alias(name) for name in feed.schema.names),
    )


def append_global_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new daily files into the global case table.

    The first run seeds the table from the history in ``global_cases``. Restatements are appended
    alongside the rows they correct; ``upsert_restated_reports`` resolves them.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = feeds.GLOBAL_CASES
    target = warehouse.loaded(GLOBAL_CASES_TABLE)
    if not target.newest():
        replace_table_as(read_table(spark, data_dir, "global_cases"), target)
    loader = FeedLoader(warehouse, feed, GLOBAL_CASES_TABLE, GLOBAL_CASES)
    return loader.append_from(data_dir, staged=True)


def reload_india_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the India report table from files that use state codes and day-first timestamps."""
    loader = FeedLoader(
        Warehouse(spark, output_dir), feeds.INDIA_CASES, INDIA_REPORTS_TABLE
    )
    return loader.reload(
        read_landed_lines(spark, data_dir, loader.feed.name), staged=True
    )


def reload_us_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the US state report table, mapping columns by each file's header.

    This handles schema drift: columns have been renamed, reordered, added and dropped over time.
    """
    loader = FeedLoader(Warehouse(spark, output_dir), feeds.US_CASES, US_REPORTS_TABLE)
    return loader.reload(read_loadable_lines(spark, data_dir, loader.feed.name))


def append_us_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_cutoff: datetime.datetime = US_BACKFILL_CUTOFF,
) -> DataFrame:
    """Incrementally load new US daily files, tagging each row with its source file and load run.

    Files that landed before ``backfill_cutoff`` are loaded in one run and the rest in the next.
    Files are tracked by path, so late-arriving files are picked up regardless of report date.
    """
    feed = feeds.US_CASES
    schema = schema_of(schema_of(file_path=TEXT, load_run=SMALL_COUNT), feed.schema)
    loader = FeedLoader(Warehouse(spark, output_dir), feed, "us_cases", schema)
    backfill_lines = _files_landed_before(loader.new_lines(data_dir), backfill_cutoff)
    loader.append_new_files(backfill_lines, staged=True)
    return loader.append_from(data_dir, staged=True)


def load_daily_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the global, India and US report tables, and return per-file line counts."""
    warehouse = Warehouse(spark, output_dir)
    jobs = (reload_global_cases, reload_india_cases, reload_us_cases)
    run_concurrently(
        spark, (partial(job, spark, data_dir, warehouse.root.uri) for job in jobs)
    )
    tables = (GLOBAL_REPORTS_TABLE, INDIA_REPORTS_TABLE, US_REPORTS_TABLE)
    return union_by_name(warehouse.audit(name).read() for name in tables)


def _files_landed_before(lines: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Return all lines from files whose earliest line landed before the cutoff."""
    is_before_cutoff = col("landed_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    files_before_cutoff = lines.filter(is_before_cutoff).select("file_path").distinct()
    return join_by_file(lines, files_before_cutoff, "left_semi")
