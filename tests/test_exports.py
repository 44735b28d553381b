"""Tests for the content and layout of exported files."""

import csv
import json
from pathlib import Path

import pytest

from epimart.plans.serving.exports import (
    country_chart_table,
    country_extracts,
    export_vaccinations_csv,
    export_vaccinations_json,
)
from epimart.plans.serving.release import publish_vaccination_dataset
from epimart.schemas import SchemaError
from epimart.sinks.exports import csv_export
from epimart.storage.export import Export
from tests.support import (
    add_rows,
    arrow_schema,
    day,
    make_staged_lines,
    sort_rows,
    collect_sorted_rows,
    sample_dir,
)

# Synthetic values that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = [
    *(
        "a,b",
        '"',
        '""',
        '"a"',
        'a""b',
        '",',
        "\\",
        '\\"',
        "a\\",
        "\\n",
        " a ",
        " ",
        "\t",
        "#a",
    ),
    *(
        "\n",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\ra",
        "\n\n",
        "NA",
        "null",
        "é区😀",
        "\ufeffa",
        "a\x00b",
    ),
    "\ufdd0",
    "https://health.example/?q=" + 'x,"\\' * 5000,
]


def current_files(export):
    """List the CSV files visible to a consumer that only knows the export path."""
    return sorted(Path(export.path.uri.removeprefix("file:")).rglob("*.csv"))


def read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_csv_round_trip_preserves_all_values_except_empty_strings(
    spark, data_dir, warehouse, output_dir
):
    rows = [
        {"location": text, "source_url": text}
        for text in [*EDGE_CASE_STRINGS, "", None]
    ]
    add_rows(data_dir, "country_vaccinations", rows)
    exported_df = export_vaccinations_csv(spark, data_dir, output_dir)
    expected = sort_rows((text, text) for text in [*EDGE_CASE_STRINGS, None, None])
    assert collect_sorted_rows(exported_df, "location", "source_url") == expected
    records = [
        r
        for path in current_files(warehouse.export("vaccinations"))
        for r in read_csv_records(path)
    ]
    assert [record["source_url"] for record in records] == [
        "",
        "",
        *sorted(EDGE_CASE_STRINGS),
    ]


def test_csv_rows_are_sorted_across_part_files(spark, warehouse, output_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_vaccinations_csv(spark, sample_dir("sf0.001"), output_dir)
    exported_df = export_vaccinations_csv(spark, sample_dir("sf0.01"), output_dir)
    files = current_files(warehouse.export("vaccinations"))
    records = [record for path in files for record in read_csv_records(path)]
    keys = [(record["location"], record["date"]) for record in records]
    assert len(files) > 1
    assert keys == sorted(keys)
    assert len(keys) == exported_df.count()
    assert not any("." in record["total_vaccinations"] for record in records)


def test_json_export_writes_one_line_per_location(
    spark, data_dir, warehouse, output_dir
):
    reports = [(2, None), (1, 5), (1, 7)]
    rows = [
        {"location": "A\nB", "date": day(d), "total_vaccinations": n}
        for d, n in reports
    ]
    add_rows(data_dir, "country_vaccinations", rows)
    add_rows(data_dir, "location_population", [])
    [uri] = export_vaccinations_json(spark, data_dir, output_dir).inputFiles()
    [line] = Path(uri.removeprefix("file://")).read_text().splitlines()
    assert json.loads(line) == {
        "location": "A\nB",
        "observations": [
            {"date": "2021-01-01", "total_vaccinations": 7},
            {"date": "2021-01-02"},
        ],
    }


def test_country_extracts_have_no_location_column(
    spark, data_dir, warehouse, output_dir
):
    add_rows(
        data_dir, "combined_daily", [{"location": name} for name in ("India", "", None)]
    )
    for _ in range(2):
        extracts_df = country_extracts(spark, data_dir, output_dir)
    expected = [("all", None), ("all", ""), ("all", "India"), ("india", None)]
    assert collect_sorted_rows(extracts_df, "extract_name", "location") == expected
    [record] = read_csv_records(current_files(warehouse.export("combined_india"))[0])
    assert len(record) == 15
    assert "location" not in record


def test_country_extracts_fail_on_schema_drift(spark, data_dir, output_dir):
    drifted_table = (
        arrow_schema("combined_daily").empty_table().drop_columns("median_age")
    )
    add_rows(data_dir, "combined_daily", drifted_table)
    with pytest.raises(SchemaError, match="median_age"):
        country_extracts(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("unknown", [None, "0"])
def test_chart_table_sums_states_and_keeps_unmatched_countries(
    spark, data_dir, warehouse, output_dir, unknown
):
    base_row = {"series_scope": "global", "metric": "confirmed"}
    series = [("X", 1, None), ("X", 2, None), ("Y", 5, 6), (None, 9, 9)]
    columns = ("country_region", "d20201201", "d20201202")
    add_rows(
        data_dir, "case_series", [base_row | dict(zip(columns, row)) for row in series]
    )
    lookup_rows = [
        {"row_no": n, "country_name": "X", "region": r}
        for n, r in [(2, "Late"), (1, "First")]
    ]
    add_rows(data_dir, "country_lookup", lookup_rows)
    chart_df = country_chart_table(spark, data_dir, output_dir, unknown)
    assert collect_sorted_rows(chart_df, *columns, "region") == [
        ("X", 3, 0, "First"),
        ("Y", 5, 6, unknown),
    ]
    assert collect_sorted_rows(warehouse.audit("countries_without_region").read()) == [
        ("Y",)
    ]


def test_chart_table_recodes_countries_and_formats_date_headers(
    spark, data_dir, output_dir
):
    base_row = {"series_scope": "global", "metric": "confirmed", "d20201201": 2}
    add_rows(
        data_dir,
        "case_series",
        [base_row | {"country_region": name} for name in ("Old", "New")],
    )
    add_rows(data_dir, "country_recodes", [{"old_name": "Old", "new_name": "New"}])
    add_rows(
        data_dir,
        "country_lookup",
        [{"row_no": 1, "country_name": "New", "region": "R"}],
    )
    chart_df = country_chart_table(
        spark, data_dir, output_dir, recode=True, date_format="%d.%m.%Y"
    )
    assert collect_sorted_rows(chart_df, "country_region", "01.12.2020", "region") == [
        ("New", 4, "R")
    ]


def test_failed_write_preserves_previous_export(spark, warehouse):
    for count in (3, 2):
        csv_export(spark.range(count), warehouse, "numbers", ["id"])
    with pytest.raises(Exception, match="half way"):
        failing_df = spark.range(99).filter("assert_true(id < 50, 'half way') IS NULL")
        csv_export(failing_df, warehouse, "numbers")
    files = current_files(warehouse.export("numbers"))
    assert [record["id"] for path in files for record in read_csv_records(path)] == [
        "0",
        "1",
    ]
    [superseded_path] = warehouse.superseded_exports()
    assert spark.read.csv(superseded_path.uri, header=True).count() == 3


def test_release_is_replaced_atomically(spark, data_dir, output_dir, monkeypatch):
    def stage_file(file_number, line):
        lines = ["total_vaccinations,location,date,vaccine", line]
        add_rows(
            data_dir,
            "staged_lines",
            make_staged_lines(f"country_data/{file_number}.csv", lines),
        )

    def read_published_files():
        files = Path(output_dir, "exports", "vaccination_release").rglob("part-*")
        return {path: path.read_text() for path in files}

    def failing_create(export, df, original_create=Export.create):
        if export.path.name == "series":
            raise OSError("simulated stop")
        original_create(export, df)

    history = [
        ("A", day(1), 10, "X"),
        ("A", day(3), 99, "Y"),
        ("B", day(2), None, None),
    ]
    columns = ("location", "date", "total_vaccinations", "vaccine")
    add_rows(
        data_dir, "country_vaccinations", [dict(zip(columns, row)) for row in history]
    )
    add_rows(data_dir, "location_population", [{"location": "A", "population": 200}])
    stage_file(1, "30,A,3/1/2021,Z")
    assert collect_sorted_rows(
        publish_vaccination_dataset(spark, data_dir, output_dir)
    ) == [
        ("A", "X, Z", day(3), 2, 3, 30, 15, 10),
        ("B", "", day(2), 1, 0, None, None, None),
    ]
    before = read_published_files()
    stage_file(2, "50,A,4/1/2021,")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(Export, "create", failing_create)
        publish_vaccination_dataset(spark, data_dir, output_dir)
    assert read_published_files() == before
    overview_df = publish_vaccination_dataset(spark, data_dir, output_dir)
    assert collect_sorted_rows(overview_df, "table_days", "total_vaccinations") == [
        (0, None),
        (4, 50),
    ]
    assert not read_published_files().keys() & before.keys()
