"""Tests for loading editions of the wide-format series. Places and counts are synthetic."""

from epimart.plans.cases.editions import load_series_edition
from tests.support import day, collect_sorted_rows


def test_edition_load_overwrites_atomically_and_is_idempotent(
    spark, tmp_path, warehouse, output_dir, stopped_at_commit
):
    def write_edition(name, text):
        partition_dir = tmp_path / name / "series_scope=global" / "metric=confirmed"
        partition_dir.mkdir(parents=True)
        (partition_dir / "series.csv").write_text(text)
        return tmp_path / name

    previous_dir = write_edition(
        "yesterday", "Country/Region,1/1/21\nNA,1\nNA,1\n007,\nGone,5\n"
    )
    current_dir = write_edition(
        "today", "1/2/21,Country/Region,1/1/21\n2,NA,1\n2,NA,1\n,007,3\n"
    )
    load_series_edition(spark, previous_dir, output_dir)
    with stopped_at_commit(2):
        load_series_edition(spark, current_dir, output_dir)
    table = warehouse.loaded("case_series")
    assert table.read().count() == 4 and "d20210102" not in table.read().columns
    columns = ("country_region", "date", "cases", "previous_cases", "status")
    expected_changes = [
        ("007", day(1), 3, None, "restated"),
        ("007", day(2), None, None, "added"),
        ("NA", day(2), 4, None, "added"),
    ]
    for _ in range(2):
        rows = collect_sorted_rows(
            load_series_edition(spark, current_dir, output_dir), *columns
        )
        assert rows == [
            *expected_changes[:2],
            ("NA", day(1), 2, 2, "kept"),
            expected_changes[2],
        ]
    assert (
        collect_sorted_rows(warehouse.audit("case_series_changes").read(), *columns)
        == expected_changes
    )
    assert (table.current().number, table.read().count()) == (2, 3)
