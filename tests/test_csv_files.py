"""Tests for reading raw CSV files."""

import gzip
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epimart.jobs import JOBS
from epimart.schemas import COUNT, TEXT, SchemaError, schema_of
from epimart.sources.csv_files import csv_glob_scan, csv_scan, load_csv, read_lines
from epimart.sources.feeds import STRICT, Feed
from epimart.sources.inputs import check_input, read_landed_lines
from epimart.sql_definitions import load_sql_definition
from epimart.storage.table import MissingTableError
from tests.support import (
    add_rows,
    arrow_schema,
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def test_csv_scan_infers_types_and_unescapes_quotes(spark, tmp_path):
    write(tmp_path / "a.csv", 'name,n,on\n"say ""hi"", you",1,2021-01-02\n')
    df = csv_scan(spark, str(tmp_path / "a.csv"))
    assert collect_sorted_rows(df) == [('say "hi", you', 1, day(2))]


def test_csv_scan_reads_multiline_quoted_fields(spark, tmp_path):
    write(tmp_path / "a.csv", '\ufeffname,n\r\n"two\nlines",1\r\n')
    assert collect_sorted_rows(
        csv_scan(spark, str(tmp_path / "a.csv")), "name", "n"
    ) == [("two\nlines", 1)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("a.csv", "sub/b.csv", "c.csv.gz"):
        write(tmp_path / name, "".join(f"{line_no}\n" for line_no in range(1, 1001)))
    lines = collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert lines == sorted([(line_no, str(line_no)) for line_no in range(1, 1001)] * 3)


def test_line_numbering_stays_correct_or_fails_when_partitioning_changes(
    spark, tmp_path, configure
):
    for name in "abcdef":
        write(
            tmp_path / f"{name}.csv",
            "".join(f"{line_no}\n" for line_no in range(1, 50)),
        )
    lines_df = read_lines(spark, str(tmp_path))
    configure({"spark.sql.leafNodeDefaultParallelism": "1"})
    assert lines_df.filter("line_no = int(line_text)").count() == 6 * 49
    configure({"spark.sql.files.maxPartitionBytes": "50"})
    with pytest.raises(Exception, match="read differently"):
        collect_sorted_rows(lines_df.select("line_no"))


def test_load_csv_matches_pattern_against_full_path(spark, tmp_path):
    for name in ("a.csv.gz", "b.csv", "c.csv.gz.bak"):
        write(tmp_path / name, f"name,n\n{name},1\nbroken\n")
    feed = Feed("names", schema_of(name=TEXT, n=COUNT), STRICT)
    parsed_df = load_csv(spark, str(tmp_path), feed, r".*\.csv\.gz")
    assert collect_sorted_rows(parsed_df, "line_no", "verdict") == [
        (1, "skipped"),
        (2, "loaded"),
        (3, "bad_field_count"),
    ]


def test_glob_scan_unions_files_by_column_name(spark, tmp_path):
    write(tmp_path / "1.csv", "a,b\n1,2\n")
    write(tmp_path / "2.csv", "\ufeffb,60+ (Age.),a\r\n20,x,10\r\n")
    write(tmp_path / "notes.txt", "not,a,table\n")
    union_df = csv_glob_scan(spark, str(tmp_path / "*.csv"))
    assert union_df.columns == ["60+ (Age.)", "a", "b"]
    assert collect_sorted_rows(union_df) == [(None, "1", "2"), ("x", "10", "20")]
    typed_df = csv_glob_scan(
        spark, str(tmp_path / "*.csv"), schema_of(a=COUNT, b=COUNT)
    )
    assert collect_sorted_rows(typed_df) == [(1, 2), (10, 20)]


def test_glob_scan_allows_headers_matching_internal_column_names(spark, tmp_path):
    write(tmp_path / "1.csv", "verdict,feed,line_no\nx,y,z\n")
    assert collect_sorted_rows(csv_glob_scan(spark, str(tmp_path / "*.csv"))) == [
        ("y", "z", "x")
    ]


def test_glob_scan_error_identifies_malformed_line(spark, tmp_path):
    write(tmp_path / "1.csv", "a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match=r"bad_field_count in line 3 of .*1\.csv"):
        csv_glob_scan(spark, str(tmp_path / "*.csv")).count()


def test_file_date_is_parsed_from_landed_file_name(spark, data_dir):
    write(data_dir / "landing/cases/a+b c/04-02-2021-resent.csv", "x\n")
    write(data_dir / "landing/places/é/places-2021-04-06.csv", "y\n")
    assert collect_sorted_rows(
        read_landed_lines(spark, data_dir), "feed", "file_path", "file_date"
    ) == [
        ("cases", "cases/a+b c/04-02-2021-resent.csv", day(2, month=4)),
        ("places", "places/é/places-2021-04-06.csv", day(6, month=4)),
    ]
    assert collect_sorted_rows(
        read_landed_lines(spark, data_dir, "places"), "line_text"
    ) == [("y",)]


@pytest.mark.parametrize(
    "name", ["reload_global_cases", "reload_us_cases", "load_audit"]
)
def test_jobs_reading_landed_files_match_sql_definitions(spark, data_dir, name):
    source_dir = sample_dir("sf0.001")
    file_contents = defaultdict(str)
    for line in (
        pq.read_table(Path(source_dir, "staged_lines.parquet"))
        .sort_by("line_no")
        .to_pylist()
    ):
        file_contents[line["file_path"]] += line["line_text"] + "\n"
    for path, text in file_contents.items():
        write(data_dir / "landing" / path, text)
    check_input(spark, data_dir, "staged_lines")
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        run_sql(load_sql_definition(name), source_dir),
    )


def test_check_input_rejects_missing_table_or_column(spark, data_dir):
    with pytest.raises(MissingTableError):
        check_input(spark, data_dir, "state_codes")
    add_rows(
        data_dir,
        "state_codes",
        arrow_schema("state_codes").empty_table().drop_columns("code"),
    )
    with pytest.raises(SchemaError, match="code:string"):
        check_input(spark, data_dir, "state_codes")
