"""Tests for the CLI, including importing published CSV files."""

import pytest

from epimart.cli import main
from epimart.jobs import JOBS
from epimart.plans.serving.exports import country_chart_table, state_chart_table
from epimart.schemas import SchemaError
from epimart.sinks.tables import replace_table_as
from tests.support import collect_sorted_rows, sample_dir


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_describe_shows_parameters_and_run_rejects_unknown_ones(capsys):
    main(["describe", "outbreak_clusters"])
    assert "--set min_cases=...  (default: 50)" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            ["run", "outbreak_clusters", "--input=in", "--output=out", "--set=cases=1"]
        )
    assert "outbreak_clusters has no parameter cases" in capsys.readouterr().err


def test_sql_queries_tables_in_any_warehouse_layer(
    spark, warehouse, output_dir, capsys
):
    replace_table_as(spark.range(7), warehouse.quarantine("things"))
    main(
        [
            "sql",
            "SELECT sum(id) AS n FROM mart_quarantine.things",
            "--output",
            output_dir,
        ]
    )
    assert "|21 |" in capsys.readouterr().out


def test_run_saves_result_and_superseded_lists_previous_version(
    spark, warehouse, output_dir, capsys
):
    dir_args = ["--input", sample_dir("sf0.001"), "--output", output_dir]
    for count in (3, 2):
        main(["run", "top_countries_by_day", *dir_args, "--set", f"count={count}"])
    table = warehouse.serving("top_countries_by_day")
    assert set(collect_sorted_rows(table.read(), "position")) == {(1,), (2,)}
    capsys.readouterr()
    main(["superseded", "--output", output_dir])
    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert set(collect_sorted_rows(spark.read.parquet(superseded_dir), "position")) == {
        (1,),
        (2,),
        (3,),
    }


def test_refresh_runs_from_config_file(tmp_path, warehouse, output_dir):
    settings = {"data_dir": sample_dir("sf0.001"), "output_dir": output_dir}
    lines = [f'{name} = "{value}"' for name, value in settings.items()]
    (tmp_path / "refresh.toml").write_text(
        "\n".join([*lines, 'jobs = ["state_chart_table"]'])
    )
    main(["refresh", str(tmp_path / "refresh.toml")])
    assert warehouse.exports.names() == ["state_chart"]


def test_chart_tables_are_built_from_imported_csv_files(spark, tmp_path, data_dir):
    def import_file(table, text, *extra_args):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text(text)
        main(["import", table, str(path), "--input", str(data_dir), *extra_args])

    global_csv = "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\nA,X,1,2,1,\nB,X,1,2,2,4\n"
    counties_csv = (
        "UID,Admin2,Province_State,Lat,Long_,1/22/20,1/23/20\n84,C,S,1.5,2.5,5,6\n"
    )
    import_file(
        "case_series", global_csv, "--set=series_scope=global", "--set=metric=confirmed"
    )
    import_file(
        "case_series", counties_csv, "--set=series_scope=us", "--set=metric=confirmed"
    )
    import_file(
        "country_lookup", ',Country Name,region,Image URL\n0,X,"North, Far",x.png\n'
    )
    assert collect_sorted_rows(country_chart_table(spark, data_dir)) == [
        ("X", 3, 4, "North, Far", "x.png")
    ]
    assert collect_sorted_rows(state_chart_table(spark, data_dir)) == [("S", 5, 6)]
    restated_csv = (
        "Province/State,Country/Region,1/22/20,1/23/20,1/24/20\n007,X,2,5.0,9\n"
    )
    for _ in range(2):
        import_file(
            "case_series",
            restated_csv,
            "--set=series_scope=global",
            "--set=metric=confirmed",
        )
    assert collect_sorted_rows(country_chart_table(spark, data_dir)) == [
        ("X", 2, 5, 9, "North, Far", "x.png")
    ]
    assert collect_sorted_rows(state_chart_table(spark, data_dir)) == [("S", 5, 6, 0)]
    with pytest.raises(SchemaError, match="series_scope"):
        import_file("case_series", counties_csv)
