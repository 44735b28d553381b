"""Tests for refresh validation, retries and resuming after a failure."""

import json
import threading
from dataclasses import replace
from functools import partialmethod
from pathlib import Path

import pytest

from epimart.plans.serving import refresh as refreshing
from epimart.plans.serving.refresh import (
    STEPS,
    RefreshConfig,
    RefreshError,
    read_config,
    refresh,
)
from epimart.schemas import TEXT, SchemaError, schema_of
from epimart.sinks.tables import ensure_table
from epimart.sql_definitions import load_sql_definition
from epimart.storage.export import Export
from epimart.storage.table import MissingTableError, Table
from tests.support import collect_sorted_rows, run_sql, sample_dir

LOAD, SNAPSHOT, EXTRACTS = JOBS = (
    "append_global_cases",
    "india_latest_snapshot",
    "country_extracts",
)


@pytest.fixture
def config(output_dir):
    return RefreshConfig(sample_dir("sf0.001"), output_dir, jobs=JOBS[::-1])


@pytest.fixture
def stand_ins(monkeypatch):
    """Return a helper that stubs jobs to fail a set number of times, recording calls and delays."""

    def install_stubs(failure_counts):
        calls, retry_delays = [], []

        def make_stub_job(name):
            def stub_job(spark, *dirs):
                calls.append(name)
                if calls.count(name) <= failure_counts.get(name, 0):
                    raise OSError("simulated failure")
                return spark.range(4)

            return stub_job

        for name, step in STEPS.items():
            monkeypatch.setitem(STEPS, name, replace(step, run=make_stub_job(name)))
        monkeypatch.setattr(refreshing, "sleep", retry_delays.append)
        return calls, retry_delays

    return install_stubs


def test_failed_job_is_retried_once_after_five_minutes(spark, config, stand_ins):
    calls, retry_delays = stand_ins({LOAD: 1})
    summary_df = refresh(spark, config)
    assert calls == [LOAD, LOAD, SNAPSHOT, EXTRACTS]
    assert retry_delays == [300]
    assert collect_sorted_rows(summary_df) == [
        (LOAD, 4, "done", 2),
        (EXTRACTS, 4, "done", 1),
        (SNAPSHOT, 4, "done", 1),
    ]


def test_failure_blocks_only_downstream_jobs_and_next_run_resumes(
    spark, config, stand_ins
):
    calls, _ = stand_ins({LOAD: 2})
    with pytest.raises(RefreshError, match=f"{LOAD}, {SNAPSHOT};"):
        refresh(spark, config)
    assert calls == [LOAD, LOAD, EXTRACTS]
    events = [
        json.loads(path.read_text())
        for path in sorted(Path(config.output_dir).glob("runs/*/*.json"))
    ]
    assert [event["status"] for event in events[1:6]] == ["started", "failed"] * 2 + [
        "blocked"
    ]
    assert collect_sorted_rows(refresh(spark, config), "job_name", "attempts")[0] == (
        LOAD,
        3,
    )
    assert calls[3:] == [LOAD, SNAPSHOT]
    assert collect_sorted_rows(refresh(spark, config), "attempts") == [(1,)] * 3
    assert calls[5:] == list(JOBS)


def test_retry_delay_blocks_only_downstream_jobs(spark, config, stand_ins, monkeypatch):
    calls, _ = stand_ins({LOAD: 1})
    barrier = threading.Barrier(2, timeout=30)
    extract = STEPS[EXTRACTS].run

    def extract_during_retry_delay(*args):
        barrier.wait()
        return extract(*args)

    monkeypatch.setitem(
        STEPS, EXTRACTS, replace(STEPS[EXTRACTS], run=extract_during_retry_delay)
    )
    monkeypatch.setattr(refreshing, "sleep", lambda seconds: barrier.wait())
    summary_df = refresh(spark, replace(config, parallel_jobs=2))
    assert [name for name in calls if name != EXTRACTS] == [LOAD, LOAD, SNAPSHOT]
    assert collect_sorted_rows(summary_df, "job_name", "attempts") == [
        (LOAD, 2),
        (EXTRACTS, 1),
        (SNAPSHOT, 1),
    ]


def test_nothing_is_written_if_input_or_target_is_invalid(
    spark, config, data_dir, warehouse
):
    with pytest.raises(MissingTableError, match="input"):
        refresh(spark, replace(config, data_dir=str(data_dir)))
    with pytest.raises(MissingTableError, match="global_cases"):
        refresh(spark, replace(config, jobs=(SNAPSHOT,)))
    assert not warehouse.root.exists()
    ensure_table(warehouse.loaded("global_cases"), schema_of(other=TEXT))
    with pytest.raises(SchemaError):
        refresh(spark, config)
    assert warehouse.root.names() == ["loaded"]


def test_refresh_after_repeated_crashes_matches_uninterrupted_run(
    spark, config, monkeypatch
):
    config = replace(config, jobs=tuple(STEPS))
    crash_points = {
        "audit/global_cases",
        "serving/india_vaccination_mart",
        "exports/combined_india",
    }

    def write_then_crash(output, write, *args):
        result = write(output, *args)
        name = f"{output.path.parent.name}/{output.path.name}"
        if name in crash_points:
            crash_points.remove(name)
            raise SystemExit
        return result

    monkeypatch.setattr(Table, "commit", partialmethod(write_then_crash, Table.commit))
    monkeypatch.setattr(
        Export, "replace", partialmethod(write_then_crash, Export.replace)
    )
    while crash_points:
        with pytest.raises(SystemExit):
            refresh(spark, config)
    summary = refresh(spark, config).toArrow()
    expected = run_sql(load_sql_definition("refresh_serving_tables"), config.data_dir)
    assert collect_sorted_rows(summary.drop_columns("attempts")) == collect_sorted_rows(
        expected.drop_columns("attempts")
    )
    assert sum(summary["attempts"].to_pylist()) == len(STEPS) + 3


def test_config_is_read_from_toml_file(tmp_path):
    path = tmp_path / "refresh.toml"
    path.write_text(
        f'data_dir = "in"\noutput_dir = "out"\njobs = ["{LOAD}"]\nretry_delay_seconds = 1'
    )
    assert read_config(str(path)) == RefreshConfig(
        "in", "out", [LOAD], retry_delay_seconds=1
    )
    with pytest.raises(ValueError, match="no_such_job"):
        RefreshConfig("in", jobs=("no_such_job",))
