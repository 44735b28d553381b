"""Tests that streams produce the same tables regardless of arrival order, batching or restarts."""

import random
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epimart.jobs import JOBS
from epimart.storage.table import Table
from epimart.streaming.cases import stream_case_files, stream_latest_per_place
from epimart.streaming.doses import (
    stream_course_completions,
    stream_daily_doses,
    stream_site_sessions,
)
from epimart.streaming.runner import TriggerConfig
from epimart.streaming.vaccinations import stream_vaccination_changes
from tests.support import (
    add_rows,
    day,
    make_staged_lines,
    make_timestamp,
    collect_sorted_rows,
    sample_dir,
)

STREAMED_TABLES = {
    "stream_case_files": ["staged_lines"],
    "stream_latest_per_place": ["global_cases"],
    "stream_country_totals": ["global_cases"],
    "stream_india_cases_with_doses": ["global_cases", "india_vaccinations"],
    "stream_us_vaccination_mart": ["us_vaccinations"],
    "stream_vaccination_changes": ["country_vaccinations"],
    "stream_daily_doses": ["dose_records"],
    "stream_course_completions": ["dose_records"],
    "stream_site_sessions": ["dose_records"],
}


def read_sample_rows(table):
    return pq.read_table(Path(sample_dir("sf0.001"), f"{table}.parquet")).to_pylist()


def split_into_random_batches(table):
    """Split a table's sample rows into three random batches.

    Lines of a staged file stay in the same batch; rows of other tables may be duplicated.
    """
    rows, rng = read_sample_rows(table), random.Random(table)
    if table == "staged_lines":
        batch_by_path = {row["file_path"]: rng.randrange(3) for row in rows}
        return [
            [row for row in rows if batch_by_path[row["file_path"]] == n]
            for n in range(3)
        ]
    rows += rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)
    return [rows[n::3] for n in range(3)]


def test_latest_per_place_keeps_ties_across_batches(spark, data_dir, output_dir):
    for update_day, confirmed in [(1, 1), (2, 5), (2, 5), (1, 9)]:
        report = {
            "report_date": day(1),
            "last_update": make_timestamp(update_day),
            "confirmed": confirmed,
        }
        add_rows(data_dir, "global_cases", [report])
    stream_latest_per_place(
        spark, data_dir, output_dir, TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(
        spark.table("mart_serving.latest_per_place"), "confirmed"
    ) == [(5,), (5,)]


def test_late_arriving_dose_merges_sessions_across_midnight(
    spark, data_dir, output_dir
):
    evening = make_timestamp(31, 23)
    midnight = make_timestamp(32)
    night = make_timestamp(32, 1)
    after_gap = make_timestamp(32, 2, 1)
    event_times = [evening, night, after_gap, midnight]
    doses = [
        {"dose_id": n, "site_id": 1, "given_at": ts} for n, ts in enumerate(event_times)
    ]
    add_rows(data_dir, "dose_records", doses[:3])
    assert stream_site_sessions(spark, data_dir, output_dir).count() == 3
    add_rows(data_dir, "dose_records", doses[2:])
    sessions_df = stream_site_sessions(spark, data_dir, output_dir)
    assert collect_sorted_rows(sessions_df) == [
        (1, evening, night, 3),
        (1, after_gap, after_gap, 1),
    ]


def test_out_of_order_dose_retracts_completion(spark, data_dir, output_dir):
    def ingest_dose(day_number, doses_required):
        dose = {
            "dose_id": day_number,
            "person_id": 1,
            "given_at": make_timestamp(day_number),
            "doses_required": doses_required,
        }
        add_rows(data_dir, "dose_records", [dose])
        completions_df = stream_course_completions(spark, data_dir, output_dir)
        return collect_sorted_rows(completions_df, "completed_at", "days_taken")

    assert ingest_dose(day_number=20, doses_required=1) == [(make_timestamp(20), 0)]
    assert ingest_dose(day_number=5, doses_required=3) == []
    assert ingest_dose(day_number=50, doses_required=None) == [(make_timestamp(50), 45)]


def test_unchanged_month_partitions_are_not_rewritten(
    spark, data_dir, warehouse, output_dir
):
    def ingest_totals(*totals):
        rows = [
            {"location": "A", "date": day(d), "total_vaccinations": n}
            for d, n in totals
        ]
        add_rows(data_dir, "country_vaccinations", rows)
        changes_df = stream_vaccination_changes(spark, data_dir, output_dir)
        partition_dirs = warehouse.serving("vaccination_changes").current().folders
        dirs_by_month = {
            label.partition("_")[0]: path for label, path in partition_dirs.items()
        }
        return collect_sorted_rows(changes_df, "date", "new_doses"), dirs_by_month

    _, dirs_before = ingest_totals((1, 10), (70, 40))
    changes, dirs_after = ingest_totals((40, 25), (1, 3))
    assert changes == [(day(1), None), (day(40), 15), (day(70), 15)]
    assert dirs_after["2021-01-01"] == dirs_before["2021-01-01"]
    assert dirs_after["2021-03-01"] != dirs_before["2021-03-01"]


def test_batch_reads_only_affected_month_partitions_of_daily_table(
    spark, data_dir, output_dir, monkeypatch
):
    def ingest_dose(day_number):
        dose = {
            "dose_id": day_number,
            "given_at": make_timestamp(day_number),
            "received_at": make_timestamp(day_number),
        }
        add_rows(data_dir, "dose_records", [dose])
        return stream_daily_doses(spark, data_dir, output_dir)

    def spy_read(table, months=None, original_read=Table.read):
        reads.append(months)
        return original_read(table, months)

    ingest_dose(1)
    reads = []
    monkeypatch.setattr(Table, "read", spy_read)
    assert collect_sorted_rows(ingest_dose(40), "date", "doses") == [
        (day(1), 1),
        (day(40), 1),
    ]
    *batch_reads, _result_read = reads
    assert batch_reads == [["2021-02-01"]]


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("stream_latest_per_place", "global_cases", "admin2"),
        ("stream_latest_india_doses", "india_vaccinations", "state"),
        ("stream_country_totals", "global_cases", "country_region"),
        ("stream_vaccination_changes", "country_vaccinations", "location"),
        ("stream_course_completions", "dose_records", "person_id"),
        ("stream_site_sessions", "dose_records", "site_id"),
    ],
)
def test_single_key_batch_reads_one_bucket(
    spark, data_dir, output_dir, monkeypatch, name, table, key
):
    def ingest_batch(key_values, day_number):
        base_row = {
            **dict.fromkeys(("report_date", "date", "updated_on"), day(day_number)),
            **dict.fromkeys(("last_update", "given_at"), make_timestamp(day_number)),
            **dict.fromkeys(
                ("confirmed", "total_vaccinations", "total_doses_administered"),
                day_number,
            ),
            "doses_required": 1,
        }
        key_type = int if key.endswith("_id") else str
        rows = [
            {**base_row, "dose_id": 100 * day_number + n, key: key_type(n)}
            for n in key_values
        ]
        add_rows(data_dir, table, rows)
        return JOBS[name](spark, data_dir, output_dir)

    def spy_read(table, labels=None, original_read=Table.read):
        reads.append(labels)
        return original_read(table, labels)

    assert len(ingest_batch(range(30), 1).inputFiles()) > 4
    reads = []
    monkeypatch.setattr(Table, "read", spy_read)
    assert ingest_batch([7], 2).select(key).distinct().count() == 30
    *batch_reads, _result_read = reads
    assert len({label.split("_")[1] for labels in batch_reads for label in labels}) == 1


def test_running_stream_picks_up_new_files(spark, data_dir, warehouse, output_dir):
    target = warehouse.loaded("streamed_global_cases")

    def add_file_and_wait(file_number):
        add_rows(
            data_dir,
            "staged_lines",
            make_staged_lines(f"global_cases/{file_number}.csv", ["header", "A"]),
        )
        deadline = time.monotonic() + 90
        while not (target.newest() and target.read().count() == file_number):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    add_rows(data_dir, "staged_lines", [])
    args = (spark, data_dir, output_dir, TriggerConfig(interval_seconds=1))
    stream_thread = threading.Thread(target=stream_case_files, args=args)
    stream_thread.start()
    try:
        add_file_and_wait(1)
        add_file_and_wait(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
