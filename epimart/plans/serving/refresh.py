"""Entry point that loads the staged reports and rebuilds all dashboard tables."""

import datetime
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from epimart.concurrency import run_concurrently
from epimart.plans.loads.case_feeds import GLOBAL_CASES_TABLE, append_global_cases
from epimart.plans.serving.exports import (
    country_chart_table,
    country_extracts,
    state_chart_table,
)
from epimart.plans.serving.states import (
    india_latest_snapshot,
    india_vaccination_mart,
    us_vaccination_mart,
)
from epimart.schemas import COUNT, GLOBAL_CASES, TEXT, schema_of
from epimart.sinks.tables import check_schema
from epimart.sources import feeds
from epimart.sources.inputs import check_input
from epimart.storage.paths import SharedPath
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STARTED = "started"
DONE = "done"
FAILED = "failed"
BLOCKED = "blocked"
_EVENT_SCHEMA = schema_of(job_name=TEXT, status=TEXT, row_count=COUNT)


@dataclass(frozen=True)
class Step:
    """A refresh job, with its input tables and optional upstream dependency."""

    run: Callable[[SparkSession, str, str], DataFrame]
    inputs: tuple[str, ...]
    after: str | None = None


def _snapshot_of_loaded_cases(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    cases = Warehouse(spark, output_dir).loaded(GLOBAL_CASES_TABLE)
    return india_latest_snapshot(spark, f"{cases.path.parent},{data_dir}", output_dir)


# Listed in start order.
STEPS = {
    "append_global_cases": Step(append_global_cases, ("global_cases", "staged_lines")),
    "india_latest_snapshot": Step(
        _snapshot_of_loaded_cases, ("state_codes",), after="append_global_cases"
    ),
    "india_vaccination_mart": Step(
        india_vaccination_mart, ("staged_lines", "state_codes")
    ),
    "us_vaccination_mart": Step(us_vaccination_mart, ("staged_lines", "state_codes")),
    "country_chart_table": Step(country_chart_table, ("case_series", "country_lookup")),
    "state_chart_table": Step(state_chart_table, ("case_series",)),
    "country_extracts": Step(country_extracts, ("combined_daily",)),
}

# Steps that load into a table whose schema persists across runs.
LOADED_TABLES = {
    "append_global_cases": (GLOBAL_CASES_TABLE, GLOBAL_CASES),
    "india_vaccination_mart": (
        feeds.INDIA_VACCINATIONS.name,
        feeds.INDIA_VACCINATIONS.schema,
    ),
    "us_vaccination_mart": (feeds.US_VACCINATIONS.name, feeds.US_VACCINATIONS.schema),
}


@dataclass(frozen=True)
class RefreshConfig:
    """Refresh settings: input and output directories, job selection, parallelism and retries."""

    data_dir: str
    output_dir: str | None = None
    jobs: Sequence[str] = tuple(STEPS)
    parallel_jobs: int = 1
    retries: int = 1
    retry_delay_seconds: float = 300

    def __post_init__(self) -> None:
        if not self.jobs or not set(self.jobs) <= STEPS.keys():
            raise ValueError(
                f"jobs must be some of {', '.join(STEPS)}, not {list(self.jobs)}"
            )


def read_config(path: str) -> RefreshConfig:
    """Read a TOML file whose keys are the fields of ``RefreshConfig``."""
    with open(path, "rb") as file:
        return RefreshConfig(**tomllib.load(file))


class RefreshError(RuntimeError):
    """Raised when jobs fail after all retries. Rerunning the refresh resumes from those jobs."""


class RunLog:
    """Event log for one refresh, stored as one JSON file per event in ``runs/<number>/``.

    Resumes the latest run if it is unfinished and has the same input and jobs. Otherwise starts a
    new run.
    """

    def __init__(self, runs: SharedPath, data_dir: str, jobs: list[str]):
        self._lock = Lock()
        request = {"data_dir": data_dir, "jobs": jobs}
        last_run_number = max(map(int, runs.names()), default=0)
        self.folder = runs / f"{last_run_number:06d}"
        self.events = [
            json.loads((self.folder / name).read_text()) for name in self.folder.names()
        ]
        is_same_request = self.events and self.events[0]["request"] == request
        if not is_same_request or all(map(self.is_done, jobs)):
            self.folder = runs / f"{last_run_number + 1:06d}"
            self.events = []
            self.record(None, STARTED, request=request)

    def record(self, job: str | None, status: str, **details: object) -> None:
        now = datetime.datetime.now(datetime.UTC).isoformat()
        event = {"at": now, "job_name": job, "status": status, **details}
        with self._lock:
            self.folder.publish_text(json.dumps(event), f"{len(self.events):06d}.json")
            self.events.append(event)
        log.info("%s %s %s", job or "refresh", status, details or "")

    def is_done(self, job: str) -> bool:
        return any(
            (event["job_name"], event["status"]) == (job, DONE) for event in self.events
        )

    def summary(self) -> DataFrame:
        """Return one row per completed job, with its output row count and number of attempts."""
        status = col("status")
        return (
            self.folder.spark.read.json(self.folder.uri, _EVENT_SCHEMA)
            .groupBy("job_name")
            .agg(
                F.max("row_count").alias("row_count"),
                F.max(when(status == DONE, status)).alias("status"),
                count_if(status == STARTED).cast("int").alias("attempts"),
            )
            .filter(status == DONE)
        )


def refresh_serving_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load staged case reports and rebuild all dashboard tables, resuming an interrupted run."""
    return refresh(spark, RefreshConfig(data_dir, output_dir, parallel_jobs=len(STEPS)))


def refresh(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    """Run the selected jobs not yet completed in the current run, and return the run summary.

    A job that exhausts its retries blocks only its downstream jobs. The others still run before
    ``RefreshError`` is raised.
    """
    warehouse = Warehouse(spark, config.output_dir)
    jobs = [name for name in STEPS if name in config.jobs]
    _check_inputs_and_targets(spark, config.data_dir, warehouse, jobs)
    run_log = RunLog(warehouse.runs, str(config.data_dir), jobs)

    def run_with_downstream(name: str) -> None:
        upstream = STEPS[name].after
        if upstream in jobs and not run_log.is_done(upstream):
            run_log.record(name, BLOCKED, by=upstream)
        elif not run_log.is_done(name):
            _run_with_retries(spark, config, warehouse, run_log, name)
        for downstream in jobs:
            if STEPS[downstream].after == name:
                run_with_downstream(downstream)

    root_jobs = [name for name in jobs if STEPS[name].after not in jobs]
    run_concurrently(
        spark,
        (partial(run_with_downstream, name) for name in root_jobs),
        config.parallel_jobs,
    )
    if unfinished := [name for name in jobs if not run_log.is_done(name)]:
        raise RefreshError(
            f"not finished: {', '.join(unfinished)}; see {run_log.folder}"
        )
    return run_log.summary()


def _check_inputs_and_targets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, jobs: list[str]
) -> None:
    for table in sorted({table for name in jobs for table in STEPS[name].inputs}):
        check_input(spark, data_dir, table)
    unselected_upstream = {STEPS[name].after for name in jobs} - set(jobs)
    for name, (table, schema) in LOADED_TABLES.items():
        target = warehouse.loaded(table)
        if name in unselected_upstream or (name in jobs and target.newest()):
            check_schema(target, schema)


def _run_with_retries(
    spark: SparkSession,
    config: RefreshConfig,
    warehouse: Warehouse,
    run_log: RunLog,
    name: str,
) -> None:
    for attempt in range(config.retries + 1):
        if attempt:
            sleep(config.retry_delay_seconds)
        run_log.record(name, STARTED)
        try:
            row_count = (
                STEPS[name].run(spark, config.data_dir, warehouse.root.uri).count()
            )
        except Exception as error:
            log.exception("%s failed", name)
            run_log.record(name, FAILED, error=f"{type(error).__name__}: {error}")
        else:
            run_log.record(name, DONE, row_count=row_count)
            return
