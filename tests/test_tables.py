"""Tests that table writes are atomic and never modify existing data files."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from epimart.schemas import COUNT, TEXT, SchemaError, schema_of
from epimart.sinks.tables import (
    append_by_name,
    create_insert_values,
    ensure_table,
    replace_partitions,
    replace_table_as,
    truncate_reload,
)
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import get_checkpoint_folder, temporary_copy
from epimart.storage.table import MissingTableError
from epimart.storage.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows

SCHEMA = schema_of(id=COUNT, name=TEXT)


@pytest.fixture
def table(warehouse):
    return warehouse.loaded("things")


def test_missing_table_and_schema_mismatch_raise(table):
    with pytest.raises(MissingTableError):
        table.read()
    ensure_table(table, SCHEMA)
    assert table.read().schema == SCHEMA
    with pytest.raises(SchemaError):
        ensure_table(table, schema_of(id=TEXT, name=TEXT))


def test_create_insert_values_is_idempotent(table):
    for _ in range(2):
        create_insert_values(table, SCHEMA, [(1, "it's"), (2, None)])
    assert collect_sorted_rows(table.read()) == [(1, "it's"), (2, None)]
    assert table.read().schema == SCHEMA


def test_replace_table_supports_self_referencing_query(spark, table):
    original_df = replace_table_as(make_df(spark, SCHEMA, [(1, "a")]), table)
    replace_table_as(table.read().selectExpr("id + 1 AS next"), table)
    assert collect_sorted_rows(table.read()) == [(2,)]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert len(table.superseded()) == 1


def test_failed_write_or_validation_preserves_previous_version(spark, table):
    replace_table_as(spark.range(1), table)
    with pytest.raises(Exception, match="half way"):
        replace_table_as(
            spark.range(99).filter(assert_true(col("id") < 50, "half way").isNull()),
            table,
        )
    with pytest.raises(ZeroDivisionError):
        replace_table_as(spark.range(0), table, check=lambda df: 1 / df.count())
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_and_reload_match_columns_by_name(spark, table):
    ensure_table(table, SCHEMA)
    append_by_name(spark.sql("SELECT 'a' AS NAME, 1 AS id"), table)
    append_by_name(spark.sql("SELECT 2 AS id"), table)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None)]
    with pytest.raises(SchemaError, match="colour"):
        truncate_reload(spark.sql("SELECT 3 AS id, 'red' AS colour"), table)
    truncate_reload(spark.sql("SELECT 'c' AS name"), table)
    assert collect_sorted_rows(table.read()) == [(None, "c")]
    assert table.read().schema == SCHEMA


def test_retried_batch_overwrites_previous_attempt(spark, table):
    for batch_id, name in [(0, "a"), (1, "first try"), (1, "b")]:
        append_by_name(make_df(spark, SCHEMA, [(batch_id, name)]), table, batch_id)
    assert collect_sorted_rows(table.read()) == [(0, "a"), (1, "b")]


def test_replaces_only_specified_partitions(spark, table):
    replace_table_as(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), table, partition_by="id"
    )
    original_files = table.read(["1"]).inputFiles()
    replace_partitions(
        make_df(spark, SCHEMA, [(2, "B"), (4, "d")]), table, "id", ["2", "3"]
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "B"), (4, "d")]
    assert table.read(["1"]).inputFiles() == original_files
    with pytest.raises(ValueError, match="not to be replaced"):
        replace_partitions(make_df(spark, SCHEMA, [(1, "A")]), table, "id", ["2"])


def test_commit_from_stale_version_fails(spark, table):
    ensure_table(table, SCHEMA)
    stale_version = table.current()
    append_by_name(spark.range(1), table)
    with pytest.raises(FileExistsError):
        table.commit(stale_version, SCHEMA, {})


def test_catalog_view_stays_in_sync_with_serving_table(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "Team's mart")).serving("things")
    ensure_table(table, SCHEMA)
    assert collect_sorted_rows(spark.table("team_s_mart_serving.things")) == []
    replace_partitions(make_df(spark, SCHEMA, [(1, "a")]), table, "id", [])
    replace_partitions(make_df(spark, SCHEMA, [(2, "b")]), table, "id", [])
    assert collect_sorted_rows(spark.table("team_s_mart_serving.things")) == [
        (1, "a"),
        (2, "b"),
    ]
    assert spark.table("team_s_mart_serving.things").dtypes == table.read().dtypes


def test_ensure_table_refreshes_stale_view(spark, warehouse):
    table = warehouse.serving("things")
    ensure_table(table, SCHEMA)
    append_by_name(spark.range(1), replace(table, view=None))
    ensure_table(table, SCHEMA)
    assert collect_sorted_rows(spark.table(table.view)) == [(0, None)]


def test_temporary_copy_removes_only_its_own_directory(spark):
    with temporary_copy(spark.range(3), spark) as copy_df:
        temp_dir = Path(copy_df.inputFiles()[0].removeprefix("file://")).parent
        assert copy_df.count() == 3
    assert not temp_dir.exists()
    assert temp_dir.parent.exists()


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        ).uri
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))


def test_finds_latest_version_with_few_filesystem_lookups(table, monkeypatch):
    ensure_table(table, SCHEMA)
    versions_dir = Path(table.path.uri.removeprefix("file:"), "_versions")
    lookups, original_exists = [], SharedPath.exists
    monkeypatch.setattr(
        SharedPath, "exists", lambda path: lookups.append(path) or original_exists(path)
    )
    monkeypatch.delattr(SharedPath, "names")
    for version in range(2, 8_641):
        (versions_dir / f"{version:08d}.json").write_text(
            (versions_dir / "00000001.json").read_text()
        )
        if version < 20 or version == 8_640:
            lookups.clear()
            assert table.newest().number == version
    assert len(lookups) < 30
