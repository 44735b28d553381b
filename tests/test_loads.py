"""Tests for load job idempotency and failure recovery. Malformed lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from epimart.plans.cases.history import compact_case_history, upsert_restated_reports
from epimart.plans.listings.working_tables import us_history_with_staged_reports
from epimart.plans.loads.case_feeds import (
    append_global_cases,
    append_us_cases,
    reload_global_cases,
    replay_quarantined_lines,
)
from epimart.plans.loads.vaccination_feeds import (
    consolidate_country_files,
    load_locations,
    reload_country_vaccinations,
)
from epimart.plans.serving.states import us_vaccination_mart
from epimart.schemas import COUNT, STAGED_LINES, SchemaError, schema_of
from epimart.sinks.loader import FeedLoader
from epimart.sinks.tables import RowCountError, ensure_table
from epimart.sources.feeds import STRICT, Feed
from epimart.storage.table import Table
from epimart.streaming.cases import stream_case_files
from tests.support import (
    add_rows,
    day,
    make_staged_lines,
    make_df,
    make_timestamp,
    collect_sorted_rows,
)

NUMBERS_FEED = Feed("numbers", schema_of(n=COUNT), STRICT)


def make_number_files(spark, *numbers):
    files = [
        make_staged_lines(f"numbers/{n}.csv", ["n", str(n), "junk"]) for n in numbers
    ]
    return make_df(spark, STAGED_LINES, [row for file in files for row in file])


def make_case_file(file_name, *reports, file_date=day(1, month=4)):
    lines = [
        f",{state},X,2021-04-{update_day:02d} 00:00:00,,,{confirmed}"
        for state, update_day, confirmed in reports
    ]
    return make_staged_lines(
        f"global_cases/s/{file_name}", ["header", *lines], file_date
    )


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_append_loads_each_file_exactly_once(
    spark, warehouse, stopped_at_commit, commit
):
    loader = FeedLoader(warehouse, NUMBERS_FEED, "numbers")
    loader.append_new_files(make_number_files(spark, 1))
    with stopped_at_commit(commit, after=True):
        loader.append_new_files(make_number_files(spark, 1, 2))
    assert collect_sorted_rows(
        loader.append_new_files(make_number_files(spark, 1, 2, 3))
    ) == [(1,), (2,), (3,)]
    expected_paths = [(f"numbers/{n}.csv",) for n in (1, 2, 3)]
    assert collect_sorted_rows(loader.audit.read(), "file_path") == expected_paths
    assert collect_sorted_rows(loader.quarantine.read(), "file_path") == expected_paths


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_append_after_interrupted_reload_creates_no_duplicates(
    spark, warehouse, stopped_at_commit, commit
):
    loader = FeedLoader(warehouse, NUMBERS_FEED, "numbers")
    loader.append_new_files(make_number_files(spark, 1))
    with stopped_at_commit(commit, after=True):
        loader.reload(make_number_files(spark, 1, 2))
    assert collect_sorted_rows(
        loader.append_new_files(make_number_files(spark, 1, 2, 3))
    ) == [(1,), (2,), (3,)]
    assert loader.audit.read().count() == loader.quarantine.read().count() == 3


def test_reload_overwrites_target_and_quarantine(
    spark, tmp_path, warehouse, output_dir
):
    add_rows(
        tmp_path / "old",
        "staged_lines",
        make_case_file("1.csv", ("A", 2, 1), ("A", 2, "x")),
    )
    add_rows(tmp_path / "new", "staged_lines", make_case_file("1.csv", ("B", 2, 2)))
    add_rows(tmp_path / "new", "staged_lines", make_case_file("2.csv.tmp", ("C", 2, 3)))
    reload_global_cases(spark, tmp_path / "old", output_dir)
    quarantine = warehouse.quarantine("global_daily_reports")
    assert collect_sorted_rows(quarantine.read(), "line_no", "reason") == [
        (3, "bad_value")
    ]
    loaded_df = reload_global_cases(spark, tmp_path / "new", output_dir)
    assert collect_sorted_rows(
        loaded_df, "report_date", "province_state", "confirmed"
    ) == [(day(1, 4), "B", 2)]
    assert quarantine.read().isEmpty()


def test_append_copies_history_once_and_loads_resent_file_as_new(
    spark, data_dir, output_dir
):
    add_rows(data_dir, "global_cases", [{"report_date": day(1), "confirmed": 1}] * 2)
    add_rows(data_dir, "staged_lines", make_case_file("1.csv", ("A", 2, 5)))
    append_global_cases(spark, data_dir, output_dir)
    add_rows(data_dir, "staged_lines", make_case_file("1-resent.csv", ("A", 2, 5)))
    for _ in range(2):
        loaded_df = append_global_cases(spark, data_dir, output_dir)
        assert collect_sorted_rows(loaded_df, "confirmed") == [(1,), (1,), (5,), (5,)]


def test_append_raises_on_target_schema_mismatch(
    spark, data_dir, warehouse, output_dir
):
    ensure_table(warehouse.loaded("global_cases"), NUMBERS_FEED.schema)
    with pytest.raises(SchemaError):
        append_global_cases(spark, data_dir, output_dir)


def test_late_arriving_file_loads_in_later_run_regardless_of_file_date(
    spark, data_dir, output_dir
):
    def make_us_case_file(confirmed, arrival_day):
        lines = ["Confirmed", str(confirmed)]
        return make_staged_lines(
            f"us_cases/s/{confirmed}.csv",
            lines,
            day(1, 4),
            make_timestamp(arrival_day, month=4),
        )

    add_rows(data_dir, "staged_lines", make_us_case_file(20, arrival_day=15))
    assert collect_sorted_rows(
        append_us_cases(spark, data_dir, output_dir), "load_run", "confirmed"
    ) == [(2, 20)]
    add_rows(data_dir, "staged_lines", make_us_case_file(30, arrival_day=20))
    loaded_df = append_us_cases(spark, data_dir, output_dir)
    assert collect_sorted_rows(loaded_df, "load_run", "confirmed") == [(2, 20), (3, 30)]


def test_country_files_are_consolidated_or_quarantined(
    spark, data_dir, warehouse, output_dir
):
    standard_file = make_staged_lines(
        "country_data/s/a.csv", ["date,location", "2/1/2021,A"]
    )
    extra_column_file = make_staged_lines(
        "country_data/s/b.csv", ["location,total_boosters", "B,6.0"]
    )
    add_rows(data_dir, "staged_lines", standard_file + extra_column_file)
    for _ in range(2):
        consolidated_df = consolidate_country_files(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        consolidated_df, "location", "date", "total_boosters"
    ) == [
        ("A", day(2), None),
        ("B", None, 6),
    ]
    assert collect_sorted_rows(
        warehouse.export("countries").read(consolidated_df.schema)
    ) == collect_sorted_rows(consolidated_df)
    assert collect_sorted_rows(
        reload_country_vaccinations(spark, data_dir, output_dir), "location"
    ) == [("A",)]
    quarantined_df = warehouse.quarantine("refused_country_files").read()
    assert collect_sorted_rows(quarantined_df) == [
        ("country_data/s/b.csv", ["total_boosters"])
    ]


def test_consolidation_rejects_output_dir_inside_input_dir(spark, data_dir):
    add_rows(data_dir, "staged_lines", [])
    with pytest.raises(ValueError, match="inside the input folder"):
        consolidate_country_files(spark, data_dir, f"{data_dir}/../inputs/combined")
    assert not (data_dir / "combined").exists()


def test_cleaned_locations_are_written_with_iso_dates(spark, data_dir, output_dir):
    lines = ["location,last_observation_date,vaccines", 'A,2/1/2021,"X, Y"']
    add_rows(data_dir, "staged_lines", make_staged_lines("locations/s/1.csv", lines))
    load_locations(spark, data_dir, output_dir)
    csv_contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(output_dir).rglob("*.csv.gz")
    ]
    assert b'\nA,,"X, Y",2021-01-02,,\n' in b"".join(csv_contents)


def test_cleaned_table_retains_rows_excluded_from_mart(
    spark, data_dir, warehouse, output_dir
):
    lines = ["location,date", "A,1/2/2021", "Federal body,2021-01-03"]
    add_rows(
        data_dir, "staged_lines", make_staged_lines("us_vaccinations/s/1.csv", lines)
    )
    add_rows(
        data_dir, "state_codes", [{"country_region": "US", "province_state": "A"}] * 2
    )
    for _ in range(2):
        us_vaccination_mart(spark, data_dir, output_dir)
    mart_df = spark.table("mart_serving.us_vaccination_mart")
    assert collect_sorted_rows(mart_df, "location", "date") == [("A", day(2))] * 2
    assert warehouse.loaded("us_vaccinations").read().count() == 2


def test_upsert_is_idempotent_and_does_not_rewrite_unaffected_partitions(
    spark, data_dir, warehouse, output_dir, stopped_at_commit
):
    def make_existing_row(report_date, state):
        place = {"country_region": "X", "province_state": state}
        return {
            **place,
            "report_date": report_date,
            "last_update": make_timestamp(2, month=4),
            "confirmed": 10,
        }

    restated_date = day(1, month=4)
    add_rows(
        data_dir,
        "global_cases",
        [
            make_existing_row(day(1), "A"),
            *(make_existing_row(restated_date, state) for state in "ABC"),
        ],
    )
    corrections = [("A", 3, 7), ("B", 2, 8), ("C", 1, 99), ("D", 1, 1), ("D", 1, 2)]
    add_rows(data_dir, "staged_lines", make_case_file("1.csv", *corrections))
    with stopped_at_commit(6):
        upsert_restated_reports(spark, data_dir, output_dir)
    target = warehouse.curated("cases_by_place_and_day")
    assert collect_sorted_rows(target.read(), "confirmed") == [(10,)] * 4
    unaffected_partition = target.current().folders["2021-01-01"]
    for _ in range(2):
        merged_df = upsert_restated_reports(spark, data_dir, output_dir)
        assert collect_sorted_rows(
            merged_df, "report_date", "province_state", "confirmed", "action"
        ) == [
            (day(1), "A", 10, "kept"),
            (restated_date, "A", 7, "updated"),
            (restated_date, "B", 8, "updated"),
            (restated_date, "C", 10, "kept"),
            (restated_date, "D", 2, "inserted"),
        ]
    assert target.current().folders["2021-01-01"] == unaffected_partition


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, data_dir, warehouse, output_dir, monkeypatch
):
    add_rows(
        data_dir,
        "global_cases",
        [{"report_date": day(day_number)} for day_number in (1, 1, 2)],
    )
    compact_case_history(spark, data_dir, output_dir)
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df, partition_by: original_write(
            table, df.limit(1), partition_by
        ),
    )
    with pytest.raises(RowCountError):
        compact_case_history(spark, data_dir, output_dir)
    table = warehouse.curated("compact_case_history")
    assert collect_sorted_rows(table.read(), "report_date", "copies") == [
        (day(1), 2),
        (day(2), 1),
    ]
    assert sorted(table.current().folders) == ["2021-01-01", "2021-01-02"]


def test_loaded_rows_are_retained_after_source_file_is_archived(
    spark, tmp_path, warehouse, output_dir
):
    for name in "AB":
        add_rows(tmp_path / name, "us_vaccinations", [{"location": "History"}])
        lines = ["date,location", f"1/2/2021,{name}", f"never,{name}"]
        add_rows(
            tmp_path / name,
            "staged_lines",
            make_staged_lines(f"us_vaccinations/{name}.csv", lines),
        )
    for name in "ABB":
        history_df = us_history_with_staged_reports(spark, tmp_path / name, output_dir)
    assert collect_sorted_rows(history_df, "location", "date") == [
        ("A", day(2)),
        ("B", day(2)),
        ("History", None),
    ]
    quarantined_df = warehouse.quarantine("us_vaccinations_to_date").read()
    assert collect_sorted_rows(quarantined_df, "line_text") == [
        ("never,A",),
        ("never,B",),
    ]


@pytest.mark.parametrize("job", [append_global_cases, stream_case_files])
def test_already_loaded_raw_file_is_not_reread(spark, data_dir, output_dir, job):
    add_rows(data_dir, "global_cases", [])
    landing_dir = data_dir / "landing" / "global_cases"
    landing_dir.mkdir(parents=True)
    first_file = landing_dir / "04-01-2021.csv"
    second_file = landing_dir / "late [2] {a,b} 50%+.csv"
    first_file.write_text("header\nA\n")
    job(spark, data_dir, output_dir)
    # Write an invalid checksum sidecar so that any attempt to reread the file fails.
    (landing_dir / f".{first_file.name}.crc").write_bytes(b"crc\0\0\0\2\0bad!")
    second_file.write_text("header\nB\n")
    for _ in range(2):
        assert collect_sorted_rows(job(spark, data_dir, output_dir), "admin2") == [
            ("A",),
            ("B",),
        ]
    with pytest.raises(Exception, match="Checksum"):
        spark.read.text(str(first_file)).collect()


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_interrupted_quarantine_replay_moves_each_line_exactly_once(
    spark, data_dir, warehouse, output_dir, stopped_at_commit, commit
):
    raw_counts = [1, '"1,204"', "pending", '"12,04"', '"5', "Unknown"]
    add_rows(
        data_dir,
        "staged_lines",
        make_case_file("1.csv", *(("-", 2, count) for count in raw_counts)),
    )
    reload_global_cases(spark, data_dir, output_dir)
    with stopped_at_commit(commit, after=True):
        replay_quarantined_lines(spark, data_dir, output_dir, reload=False)
    replay_quarantined_lines(spark, data_dir, output_dir, reload=False)
    table_name = "global_daily_reports"
    loaded_rows = collect_sorted_rows(
        warehouse.loaded(table_name).read(), "province_state", "confirmed"
    )
    assert loaded_rows == [("-", None), ("-", 1), ("-", 1204)]
    quarantined_rows = collect_sorted_rows(
        warehouse.quarantine(table_name).read(), "line_no", "reason"
    )
    assert quarantined_rows == [(5, "bad_value"), (6, "bad_quote"), (7, "bad_value")]
    assert collect_sorted_rows(
        warehouse.audit(table_name).read().drop("file_path", "feed")
    ) == [(6, 3, 1, 0, 2)]
