"""Streaming jobs for case reports. Results are independent of arrival order and batching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart.functions.locations import INDIA
from epimart.operators.aggregates import group_max, max_columns, sum_columns
from epimart.operators.columns import slice_by_key, union_by_name, where_present
from epimart.operators.joins import latest_per_key
from epimart.plans.cases.totals import aggregate_by_country
from epimart.plans.shared import get_latest_reports
from epimart.schemas import (
    COUNT,
    COUNTRY,
    DATE,
    GLOBAL_CASES,
    PLACE,
    TEXT,
    TIME,
    schema_of,
)
from epimart.sinks.loader import FeedLoader
from epimart.sources import feeds
from epimart.sources.feeds import Feed
from epimart.sources.inputs import read_landed_lines, stream_table
from epimart.storage.warehouse import Warehouse
from epimart.streaming.keyed_table import KeyedTable
from epimart.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stateful_stream,
    run_stream,
)

_METRICS_SCHEMA = schema_of(confirmed=COUNT, deaths=COUNT, last_update=TIME)
PLACE_METRICS = schema_of(schema_of(**dict.fromkeys(PLACE, TEXT)), _METRICS_SCHEMA)
COUNTRY_TOTALS = schema_of(
    schema_of(country_region=TEXT, places=COUNT), _METRICS_SCHEMA
)
CASES_WITH_DOSES = schema_of(
    state=TEXT, date=DATE, confirmed=COUNT, total_doses_administered=COUNT
)


def stream_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each global daily file exactly once as it lands in the staging area."""
    return stream_feed(
        spark, data_dir, output_dir, feeds.GLOBAL_CASES, GLOBAL_CASES, pace
    )


def stream_india_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each file of India's coded state reports exactly once as it lands in staging."""
    feed = feeds.INDIA_CASES
    return stream_feed(spark, data_dir, output_dir, feed, feed.schema, pace)


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    schema: StructType,
    pace: TriggerConfig,
) -> DataFrame:
    """Stage a feed's new files and stream them into a table with an added ``file_path`` column."""
    if feed.csv_format.header_names:
        raise ValueError(
            "the parts of a file may fall in different batches, away from its header"
        )
    warehouse = Warehouse(spark, output_dir)
    name = f"streamed_{feed.name}"
    loader = FeedLoader(
        warehouse, feed, name, schema_of(schema_of(file_path=TEXT), schema)
    )

    def stage_new_files() -> None:
        loader.stage.land(
            read_landed_lines(spark, data_dir, feed.name, loader.stage.file_paths())
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.append(loader.stage.with_source_paths(batch_df), batch_id)

    stage_new_files()
    lines = loader.stage.stream(pace.files_per_batch)
    run_stream(
        lines, write_batch, warehouse, name, pace, every_interval=stage_new_files
    )
    return loader.target.read()


def stream_latest_per_place(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest case reports per place, including ties. Stale reports are ignored."""
    reports = stream_table(spark, data_dir, "global_cases", pace.files_per_batch)
    warehouse = Warehouse(spark, output_dir)
    return stream_latest_per_key(
        reports, PLACE, "last_update", warehouse, "latest_per_place", pace
    )


def stream_latest_india_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest reports with a non-null dose total per Indian state, including ties."""
    reports = stream_table(spark, data_dir, "india_vaccinations", pace.files_per_batch)
    valid_reports = where_present(reports, "state", "total_doses_administered")
    warehouse = Warehouse(spark, output_dir)
    name = "latest_india_doses"
    return stream_latest_per_key(
        valid_reports, ["state"], "updated_on", warehouse, name, pace
    )


def stream_latest_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    warehouse: Warehouse,
    name: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Maintain and return the serving table ``name`` with the latest rows per key, including ties.

    The snapshot table acts as the state, because an unbounded number of tied rows cannot be held
    in a single state store value.
    """
    snapshot = KeyedTable(warehouse.serving(name), stream.schema, time_col, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys = batch_df.select(*keys).distinct()
        candidates = snapshot.rows_for(changed_keys).unionByName(batch_df)
        latest_df = latest_per_key(candidates, keys, time_col, keep_null_keys=True)
        snapshot.upsert(changed_keys, latest_df, batch_id)

    run_stream(where_present(stream, time_col), write_batch, warehouse, name, pace)
    return snapshot.read()


def stream_country_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain country totals aggregated from the latest report for each place."""
    warehouse = Warehouse(spark, output_dir)
    places = KeyedTable(
        warehouse.curated("place_figures"), PLACE_METRICS, "last_update", COUNTRY
    )
    totals = KeyedTable(
        warehouse.serving("country_totals"), COUNTRY_TOTALS, "last_update", COUNTRY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        places.upsert(batch_df.select(*PLACE), batch_df, batch_id)
        countries = batch_df.select(*COUNTRY).distinct()
        totals.upsert(
            countries, aggregate_by_country(places.rows_for(countries)), batch_id
        )

    reports = stream_table(spark, data_dir, "global_cases", pace.files_per_batch)
    latest_reports = get_latest_reports(where_present(reports, *COUNTRY), "deaths")
    run_stateful_stream(latest_reports, write_batch, warehouse, "country_totals", pace)
    return totals.read()


def stream_india_cases_with_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match India's case and vaccination streams on state and date, regardless of arrival order.

    The streams are unioned and aggregated to one row per state, date and district. A stream-stream
    join would keep every raw row in state indefinitely and fan out on duplicates.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "india_cases_with_doses"
    keys = ["state", "date"]
    metrics = ["confirmed", "total_doses_administered"]
    district_schema = schema_of(CASES_WITH_DOSES, admin2=TEXT)
    districts = KeyedTable(
        warehouse.curated("india_district_days"), district_schema, "date"
    )
    matches = KeyedTable(warehouse.serving(name), CASES_WITH_DOSES, "date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        districts.upsert(batch_df.select(*keys, "admin2"), batch_df, batch_id)
        changed_keys = batch_df.select(*keys).distinct()
        totals = (
            districts.rows_for(changed_keys)
            .groupBy(*keys)
            .agg(*sum_columns(metrics[0]), *max_columns(metrics[1]))
        )
        matches.upsert(changed_keys, where_present(totals, *metrics), batch_id)

    cases = stream_table(spark, data_dir, "global_cases", pace.files_per_batch)
    doses = stream_table(spark, data_dir, "india_vaccinations", pace.files_per_batch)
    streams = [
        slice_by_key(cases, "country_region", INDIA).selectExpr(
            "province_state AS state", "report_date AS date", "admin2", "confirmed"
        ),
        doses.selectExpr("state", "updated_on AS date", "total_doses_administered"),
    ]
    merged = group_max(
        where_present(union_by_name(streams), *keys), [*keys, "admin2"], metrics
    )
    run_stateful_stream(merged, write_batch, warehouse, name, pace)
    return matches.read()
