"""CLI entry point. Run ``python -m epimart`` or pass ``epimart/__main__.py`` to spark-submit."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from epimart.jobs import JOBS
from epimart.plans.serving.refresh import read_config, refresh
from epimart.schemas import INPUT_TABLES
from epimart.session import build_session
from epimart.sinks.tables import replace_table_as
from epimart.sources.publications import import_publication
from epimart.sources.stage import Stage
from epimart.storage.warehouse import Warehouse
from epimart.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        if unknown_params := sorted(
            dict(args.set).keys() - _get_job_parameters(args.job).keys()
        ):
            parser.error(f"{args.job} has no parameter {', '.join(unknown_params)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epimart").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]))
        for name, default in _get_job_parameters(args.job).items():
            print(f"  --set {name}=...  (default: {default})")
    else:
        args.action(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epimart", description="Case and vaccination data jobs."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    set_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    subparsers.add_parser("list", help="show every job and what it does")

    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its parameters"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="input folder, or several with commas"
    )
    run_parser.add_argument(
        "--output", required=True, help="root folder of the warehouse"
    )
    run_parser.add_argument(
        "--set", **set_kwargs, help="a parameter, such as until=2021-04-07"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="for a stream: the most files in a batch"
    )
    run_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="for a stream: keep running"
    )
    run_parser.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
    )
    run_parser.set_defaults(action=_run_job)

    refresh_parser = subparsers.add_parser(
        "refresh", help="load and rebuild the dashboard tables"
    )
    refresh_parser.add_argument(
        "config", help="TOML file with data_dir, output_dir and jobs"
    )
    refresh_parser.set_defaults(action=_run_refresh)

    import_parser = subparsers.add_parser(
        "import", help="add a published CSV file to an input table"
    )
    import_parser.add_argument("table", choices=INPUT_TABLES, metavar="TABLE")
    import_parser.add_argument(
        "csv", help="a CSV file, or a folder of files with the same header"
    )
    import_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    import_parser.add_argument(
        "--set", **set_kwargs, help="a constant column, such as metric=deaths"
    )
    import_parser.set_defaults(action=_run_import)

    sql_parser = subparsers.add_parser("sql", help="query the warehouse's tables")
    sql_parser.add_argument(
        "statement", help="such as: SELECT * FROM mart_audit.global_cases"
    )
    sql_parser.add_argument(
        "--output", required=True, help="root folder of the warehouse"
    )
    sql_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    sql_parser.set_defaults(action=_run_sql)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that are no longer used"
    )
    superseded_parser.add_argument(
        "--output", required=True, help="root folder of the warehouse"
    )
    superseded_parser.set_defaults(action=_list_superseded)
    return parser


def _parse_assignment(assignment: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, reading the value as TOML (number, boolean, date, list) or a string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def _get_job_parameters(job_name: str) -> dict[str, Any]:
    """Return the job parameters that ``--set`` can override, with their defaults."""
    signature_params = inspect.signature(JOBS[job_name]).parameters
    reserved = ("spark", "data_dir", "output_dir", "pace")
    return {
        name: signature_params[name].default
        for name in signature_params
        if name not in reserved
    }


def _run_job(spark: SparkSession, request: argparse.Namespace) -> None:
    """Run a job, saving its result to a serving table of the same name unless it writes its own."""
    job, params = JOBS[request.job], dict(request.set)
    signature_params = inspect.signature(job).parameters
    if "pace" in signature_params:
        params["pace"] = TriggerConfig(request.files_per_batch, request.every)
    if "output_dir" in signature_params:
        result_df = job(spark, request.input, request.output, **params)
    else:
        table = Warehouse(spark, request.output).serving(request.job)
        result_df = replace_table_as(job(spark, request.input, **params), table)
    result_df.show(request.show)


def _run_refresh(spark: SparkSession, request: argparse.Namespace) -> None:
    refresh(spark, read_config(request.config)).show(truncate=False)


def _run_import(spark: SparkSession, request: argparse.Namespace) -> None:
    import_publication(
        spark, request.csv, request.input, request.table, dict(request.set)
    )


def _run_sql(spark: SparkSession, request: argparse.Namespace) -> None:
    Warehouse(spark, request.output).publish()
    spark.sql(request.statement).show(request.show, truncate=False)


def _list_superseded(spark: SparkSession, request: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, request.output)
    stages = [Stage(warehouse.stages / name) for name in warehouse.stages.names()]
    folders = [
        folder
        for dataset in [*warehouse.tables(), *stages]
        for folder in dataset.superseded()
    ]
    for folder in [*folders, *warehouse.superseded_exports()]:
        print(folder)
