"""Streaming jobs for vaccination reports. Results are independent of arrival order and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lag

from epimart.functions.locations import US
from epimart.operators.joins import enrich_inner, unmatched_rows
from epimart.operators.series import change_since_previous, timeline
from epimart.plans.shared import read_country_state_codes, non_null_observations
from epimart.schemas import COUNT, DATE, LOCATION, TEXT, US_VACCINATIONS, schema_of
from epimart.sinks.tables import append_by_name, ensure_table
from epimart.sources.inputs import stream_table
from epimart.storage.warehouse import Warehouse
from epimart.streaming.keyed_table import KeyedTable
from epimart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

CODED_US_VACCINATIONS = schema_of(US_VACCINATIONS, code=TEXT, population=COUNT)
VACCINATION_CHANGES = schema_of(
    location=TEXT,
    date=DATE,
    total_vaccinations=COUNT,
    previous_date=DATE,
    new_doses=COUNT,
)


def stream_us_vaccination_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream US vaccination rows into a serving table, enriched with state code and population.

    Rows whose location has no state code, such as federal agencies, are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "streamed_us_vaccinations"
    mart = warehouse.serving(name)
    quarantine = warehouse.quarantine(name)
    ensure_table(mart, CODED_US_VACCINATIONS)
    ensure_table(quarantine, US_VACCINATIONS)
    state_codes = read_country_state_codes(spark, data_dir, US)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ("location", "province_state")
        append_by_name(
            unmatched_rows(batch_df, state_codes, *join_keys), quarantine, batch_id
        )
        append_by_name(enrich_inner(batch_df, state_codes, *join_keys), mart, batch_id)

    reports = stream_table(spark, data_dir, "us_vaccinations", pace.files_per_batch)
    run_stream(reports, write_batch, warehouse, name, pace)
    return mart.read()


def stream_vaccination_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the number of new doses since each location's previous observation.

    A late or corrected observation also affects the next one, so a location's deltas are
    recomputed from its stored totals whenever it appears in a batch.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "vaccination_changes"
    changes = KeyedTable(warehouse.serving(name), VACCINATION_CHANGES, "date", LOCATION)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        locations = batch_df.select(*LOCATION).distinct()
        existing_df = changes.rows_for(locations).select(*batch_df.columns)
        updated_df = non_null_observations(existing_df.union(batch_df)).withColumns(
            {
                "previous_date": lag("date").over(timeline(LOCATION, "date")),
                "new_doses": change_since_previous(
                    LOCATION, "date", "total_vaccinations"
                ),
            }
        )
        changes.upsert(locations, updated_df, batch_id)

    reports = stream_table(
        spark, data_dir, "country_vaccinations", pace.files_per_batch
    )
    totals = reports.select("location", "date", "total_vaccinations")
    run_stream(totals, write_batch, warehouse, name, pace)
    return changes.read()
