"""Streaming jobs for dose records, which may be duplicated or arrive weeks late.

No watermark is used, because late doses must not be dropped and duplicates must be removed however
far apart they arrive. The trade-off is one state entry per dose.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, hour, lag, to_date

from epimart.operators.aggregates import sum_columns
from epimart.operators.columns import where_present
from epimart.operators.series import number_runs, timeline
from epimart.plans.doses.courses import get_course_boundary_doses, get_max_course_length
from epimart.schemas import COUNT, DATE, SMALL_COUNT, TEXT, TIME, schema_of
from epimart.sources.inputs import stream_table
from epimart.storage.scratch import checkpoint_result, temporary_copy
from epimart.storage.warehouse import Warehouse
from epimart.streaming.keyed_table import KeyedTable
from epimart.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stateful_stream

LATE_AFTER = "INTERVAL 72 HOURS"
SESSION_GAP = "INTERVAL 60 MINUTES"

PERSON, SITE = ("person_id",), ("site_id",)
PERSONAL_DOSES = schema_of(
    dose_id=COUNT,
    person_id=COUNT,
    given_at=TIME,
    location=TEXT,
    vaccine=TEXT,
    doses_required=SMALL_COUNT,
)
DAILY_DOSES = schema_of(location=TEXT, date=DATE, doses=COUNT, late_doses=COUNT)
COMPLETIONS = schema_of(
    person_id=COUNT,
    vaccine=TEXT,
    started_at=TIME,
    location=TEXT,
    completed_at=TIME,
    days_taken=SMALL_COUNT,
)
SITE_HOURS = schema_of(
    site_id=COUNT, date=DATE, hour=SMALL_COUNT, first_at=TIME, last_at=TIME, doses=COUNT
)
SESSIONS = schema_of(site_id=COUNT, session_start=TIME, session_end=TIME, doses=COUNT)


def stream_daily_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count total and late-arriving (over 72 hours) doses per location and administration date."""
    warehouse = Warehouse(spark, output_dir)
    name = "daily_doses"
    daily_doses = KeyedTable(warehouse.serving(name), DAILY_DOSES, "date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_doses.upsert(batch_df.select("location", "date"), batch_df, batch_id)

    is_late = col("received_at") > col("given_at") + expr(LATE_AFTER)
    counts = (
        _stream_deduplicated_doses(spark, data_dir, pace, "given_at")
        .groupBy("location", to_date("given_at").alias("date"))
        .agg(count("*").alias("doses"), count_if(is_late).alias("late_doses"))
    )
    run_stateful_stream(counts, write_batch, warehouse, name, pace)
    return daily_doses.read()


def stream_course_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per person with a completed course, including completion time and location.

    A late-arriving dose can become the first dose and change the course length, so every dose is
    logged, and the row for each person in a batch is recomputed or deleted.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "course_completions"
    dose_log = KeyedTable(
        warehouse.curated("personal_doses"), PERSONAL_DOSES, "given_at", PERSON
    )
    completions = KeyedTable(
        warehouse.serving(name), COMPLETIONS, "completed_at", PERSON
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dose_log.append(batch_df, batch_id)
        person_ids = checkpoint_result(batch_df.select(*PERSON).distinct())
        with temporary_copy(dose_log.rows_for(person_ids), spark) as dose_history:
            completions.upsert(person_ids, completed_courses(dose_history), batch_id)

    doses = _stream_deduplicated_doses(
        spark, data_dir, pace, "person_id", "given_at"
    ).select(*PERSONAL_DOSES.names)
    run_stateful_stream(doses, write_batch, warehouse, name, pace)
    return completions.read()


def stream_site_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain vaccination sessions per site, where consecutive doses are at most an hour apart.

    Doses in the same clock hour always share a session, so the stream pre-aggregates by site and
    hour. Only these hourly rows are sorted, regardless of a site's dose volume.
    """
    warehouse = Warehouse(spark, output_dir)
    name = "site_sessions"
    site_hours = KeyedTable(warehouse.curated("site_hours"), SITE_HOURS, "date", SITE)
    sessions = KeyedTable(warehouse.serving(name), SESSIONS, "session_start", SITE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        site_hours.upsert(
            batch_df.select("site_id", "date", "hour"), batch_df, batch_id
        )
        site_ids = batch_df.select("site_id").distinct()
        sessions.upsert(
            site_ids, sessionize_site_hours(site_hours.rows_for(site_ids)), batch_id
        )

    hourly_doses = (
        _stream_deduplicated_doses(spark, data_dir, pace, "site_id", "given_at")
        .groupBy(
            "site_id", to_date("given_at").alias("date"), hour("given_at").alias("hour")
        )
        .agg(
            F.min("given_at").alias("first_at"),
            F.max("given_at").alias("last_at"),
            count("*").alias("doses"),
        )
    )
    run_stateful_stream(hourly_doses, write_batch, warehouse, name, pace)
    return sessions.read()


def completed_courses(doses: DataFrame) -> DataFrame:
    """Return one row per person whose distinct doses complete a vaccination course."""
    final_doses = get_course_boundary_doses(doses, get_max_course_length(doses)).filter(
        "completes"
    )
    return final_doses.selectExpr(
        "person_id",
        "first.vaccine AS vaccine",
        "first.given_at AS started_at",
        "location",
        "given_at AS completed_at",
        "datediff(to_date(given_at), to_date(first.given_at)) AS days_taken",
    )


def sessionize_site_hours(hourly_doses: DataFrame) -> DataFrame:
    """Merge each site's hourly aggregates into sessions, splitting on gaps over ``SESSION_GAP``."""
    previous_end = lag("last_at").over(timeline(SITE, "first_at"))
    is_same_session = col("first_at") <= previous_end + expr(SESSION_GAP)
    return (
        number_runs(hourly_doses, SITE, "first_at", is_same_session, into="session")
        .groupBy(*SITE, "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            *sum_columns("doses"),
        )
        .drop("session")
    )


def _stream_deduplicated_doses(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, *required_cols: str
) -> DataFrame:
    """Stream dose records with non-null ``required_cols``, deduplicated by ``dose_id``."""
    records = stream_table(spark, data_dir, "dose_records", pace.files_per_batch)
    return where_present(records, *required_cols).dropDuplicates(["dose_id"])
