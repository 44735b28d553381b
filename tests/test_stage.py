"""Tests for staging files as gzip and reading them back."""

import gzip
import random
import subprocess
import sys
from pathlib import Path

import pytest

from epimart.plans.feeds.inspection import stage_gzip_files
from epimart.schemas import STAGED_LINES
from epimart.sources.stage import ANY_PATH_PATTERN, Stage, WholeFileStage
from epimart.sql_definitions import load_sql_definition
from epimart.storage.paths import SharedPath
from epimart.streaming.cases import stream_case_files
from tests.support import (
    add_rows,
    assert_same_rows,
    make_staged_lines,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

COLUMNS = ("feed", "file_path", "file_date", "line_no", "line_text")
# Synthetic lines covering everything that a text writer or reader might strip or normalize.
EDGE_CASE_LINES = ["\ufeffa,b\r", "", ' x ,"é\\', "mid\rdle", "\r", ""]


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(SharedPath(spark, str(tmp_path / "stage")))


def stored_files(stage):
    return list(Path(stage.path.uri).glob("generation=*/landing=*/**/*.gz"))


def lines_to_bytes(lines):
    return "".join(line + "\n" for line in lines).encode()


def test_decompressed_file_matches_source_byte_for_byte(spark, stage):
    stage.land(
        make_df(
            spark, STAGED_LINES, make_staged_lines("f/s/a.csv", EDGE_CASE_LINES)[::-1]
        )
    )
    [gzip_file] = stored_files(stage)
    assert gzip.decompress(gzip_file.read_bytes()) == lines_to_bytes(EDGE_CASE_LINES)


def test_edge_case_paths_round_trip(spark, stage):
    paths = [
        "f/s/a b+c%20~@*.csv",
        "f/../_é:=?.csv",
        "f/s/A.csv",
        "f/s/a.csv",
        "f//.csv",
        "f/",
        "f",
    ]
    rows = [row for path in paths for row in make_staged_lines(path, EDGE_CASE_LINES)]
    lines_df = make_df(spark, STAGED_LINES, rows)
    stage.land(lines_df)
    assert collect_sorted_rows(
        stage.read(ANY_PATH_PATTERN), *COLUMNS
    ) == collect_sorted_rows(lines_df, *COLUMNS)
    assert len(stored_files(stage)) == len(paths)


def test_paths_exceeding_directory_name_limit_are_staged_once_and_streamed(
    spark, stage, data_dir, output_dir
):
    paths = [
        "f/a.csv",
        "f/" + "d/" * 200 + "x.csv",
        "f/" + "長" * 60 + ".csv",
        "f/" + "n" * 400,
    ]
    lines_df = make_df(
        spark,
        STAGED_LINES,
        [row for path in paths for row in make_staged_lines(path, ["a"])],
    )
    for _ in range(2):
        stage.land(lines_df)
    assert len(stored_files(stage)) == len(paths)
    assert collect_sorted_rows(stage.read(), "file_path") == [
        (path,) for path in paths[:3]
    ]
    assert (paths[3], False) in collect_sorted_rows(
        stage.manifest(), "file_path", "loadable"
    )
    for path in paths[2:]:
        add_rows(
            data_dir,
            "staged_lines",
            make_staged_lines(f"global_cases/{path}", ["header", "A"]),
        )
    loaded_df = stream_case_files(spark, data_dir, output_dir)
    assert collect_sorted_rows(loaded_df, "file_path") == [
        (f"global_cases/{paths[2]}",)
    ]


def test_large_file_is_split_into_bounded_parts_and_round_trips(spark, stage):
    stage = Stage(stage.path, lines_per_part=40, bytes_per_part=300)
    lines = [f"{i}," + "x" * (i % 17) for i in range(150)]
    rows = make_staged_lines("f/s/big.csv", lines)
    random.Random(1).shuffle(rows)
    lines_df = make_df(spark, STAGED_LINES, rows)
    stage.land(lines_df)
    parts = sorted(
        stored_files(stage), key=lambda path: int(path.parts[-3].partition("=")[2])
    )
    assert max(len(gzip.decompress(part.read_bytes())) for part in parts) < 330
    assert gzip.decompress(
        b"".join(part.read_bytes() for part in parts)
    ) == lines_to_bytes(lines)
    assert collect_sorted_rows(stage.read(), *COLUMNS) == collect_sorted_rows(
        lines_df, *COLUMNS
    )
    assert collect_sorted_rows(stage.manifest(), "line_count", "raw_bytes") == [
        (150, len(lines_to_bytes(lines)))
    ]


def test_files_not_matching_pattern_are_never_opened(spark, stage):
    rows = make_staged_lines("f/a.csv", ["kept"]) + make_staged_lines(
        "f/a.csv.tmp", ["stray"]
    )
    stage.land(make_df(spark, STAGED_LINES, rows))
    [unmatched_file] = [path for path in stored_files(stage) if "csv.tmp" in str(path)]
    unmatched_file.write_bytes(b"corrupted on purpose")
    assert collect_sorted_rows(stage.read(), "line_text") == [("kept",)]


def test_file_is_staged_only_once_until_reset(spark, stage):
    first = make_staged_lines("f/a.csv", ["a"])
    second = make_staged_lines("f/b.csv", ["b"])
    for rows in (first, first + second, second):
        stage.land(make_df(spark, STAGED_LINES, rows))
    assert len(stored_files(stage)) == 2
    stage.reset()
    assert stage.read().isEmpty()
    stage.land(
        make_df(spark, STAGED_LINES, make_staged_lines("f/a.csv", ["corrected"]))
    )
    assert collect_sorted_rows(stage.read(), "line_text") == [("corrected",)]
    assert [directory.name for directory in stage.superseded()] == ["generation=000001"]


def test_manifest_matches_sample_files(spark, output_dir):
    source_dir = sample_dir("sf0.001")
    expected = run_sql(load_sql_definition("staged_file_sizes"), source_dir)
    for _ in range(2):
        manifest = stage_gzip_files(spark, source_dir, output_dir).toArrow()
        assert_same_rows(manifest.drop_columns("gzip_bytes"), expected)
        gzip_sizes = sorted(
            path.stat().st_size for path in Path(output_dir).rglob("*.gz")
        )
        assert sorted(manifest["gzip_bytes"].to_pylist()) == gzip_sizes


def test_job_resets_stage_on_request(spark, tmp_path, output_dir):
    add_rows(tmp_path / "monday", "staged_lines", make_staged_lines("f/a.csv", ["a"]))
    add_rows(tmp_path / "tuesday", "staged_lines", make_staged_lines("f/b.CSV", ["b"]))
    stage_gzip_files(spark, tmp_path / "monday", output_dir)
    manifest_df = stage_gzip_files(spark, tmp_path / "tuesday", output_dir, reset=True)
    assert collect_sorted_rows(manifest_df, "file_path", "loadable") == [
        ("f/b.CSV", False)
    ]


def test_whole_file_stage_concatenates_parts_byte_for_byte(spark, stage):
    stage = WholeFileStage(stage.path, lines_per_part=2)
    files = {
        "f/big é.csv": EDGE_CASE_LINES * 4,
        "f/" + "n" * 400: EDGE_CASE_LINES,
        "f/small": ["a"],
    }
    rows = [
        row for path, lines in files.items() for row in make_staged_lines(path, lines)
    ]
    stage.land(make_df(spark, STAGED_LINES, rows[::-1]))
    gzip_sizes = {
        gzip.decompress(p.read_bytes()): p.stat().st_size for p in stored_files(stage)
    }
    assert len(stored_files(stage)) == len(files)
    assert collect_sorted_rows(stage.manifest().drop("loadable")) == [
        (
            path,
            len(lines),
            len(lines_to_bytes(lines)),
            gzip_sizes[lines_to_bytes(lines)],
        )
        for path, lines in files.items()
    ]


def test_job_writes_single_gzip_file_when_source_exceeds_part_limit(
    spark, data_dir, output_dir
):
    lines = list(map(str, range(Stage.lines_per_part + 1)))
    add_rows(data_dir, "staged_lines", make_staged_lines("f/long.csv", lines))
    assert collect_sorted_rows(
        stage_gzip_files(spark, data_dir, output_dir), "line_count"
    ) == [(len(lines),)]
    [gzip_file] = Path(output_dir).rglob("*.gz")
    assert gzip.decompress(gzip_file.read_bytes()) == lines_to_bytes(lines)


SINGLE_TASK_LANDING_SCRIPT = """
import sys
from epimart.session import build_session
from epimart.sources.stage import Stage
from epimart.storage.paths import SharedPath

settings = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "1"}
spark = build_session("local[1]", settings)
lines = spark.range(600_000).selectExpr(
    "concat('f/', id % 60, '.csv') AS file_path", "id DIV 60 + 1 AS line_no", "'f' AS feed",
    "DATE '2021-01-01' AS file_date", "concat(repeat('x', 999), id) AS line_text",
)
Stage(SharedPath(spark, sys.argv[1])).land(lines)
"""


def test_single_task_stages_data_larger_than_heap(stage):
    command = [sys.executable, "-c", SINGLE_TASK_LANDING_SCRIPT, stage.path.uri]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert len(stored_files(stage)) == 60
    [first_file] = [
        path for path in stored_files(stage) if path.parent.name == "name=0.csv"
    ]
    expected = ("x" * 999 + str(i) for i in range(0, 600_000, 60))
    assert gzip.decompress(first_file.read_bytes()) == lines_to_bytes(expected)
