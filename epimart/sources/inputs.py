"""Readers for job input directories.

Each input table is stored as ``<name>.parquet``, either a file or a directory. Raw feed files are
provided either as the ``staged_lines`` table, with one row per line, or in their original form
under ``landing/<feed>/``.

``data_dir`` may be a comma-separated list of directories; each table is read from the first one
that contains it. Warehouse directories are also supported, so with ``mart/loaded,data`` a job reads
the output of the loads and falls back to ``data`` for the remaining tables.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    to_date,
    url_decode,
)

from epimart.functions.parsing import ISO_DATE, normalize_date
from epimart.schemas import INPUT_TABLES, STAGED_LINES, SchemaError
from epimart.sources.csv_files import read_lines
from epimart.sources.feeds import Feed
from epimart.sources.lines import accepted_rows, join_by_file, parse_lines
from epimart.storage.catalog import parquet_query, publish_view
from epimart.storage.paths import SharedPath
from epimart.storage.table import MissingTableError, Table, empty_frame
from epimart.storage.warehouse import Warehouse

LANDING_FOLDER = "landing"
LOADABLE_SUFFIX = ".csv"
FILE_NAME_DATE_FORMATS = ("MM-dd-yyyy", ISO_DATE)


def resolve_input_folders(spark: SparkSession, data_dir: str) -> list[SharedPath]:
    """Return the directories listed in ``data_dir``. Raise if any is missing, to catch typos."""
    folders = [SharedPath(spark, folder) for folder in str(data_dir).split(",")]
    if missing := [folder.uri for folder in folders if not folder.exists()]:
        raise MissingTableError(f"there is no input folder at {', '.join(missing)}")
    return folders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    source = _resolve_input(spark, data_dir, name)
    schema = INPUT_TABLES[name]
    if isinstance(source, Table):
        return source.read().select(*schema.names) if schema else source.read()
    if source.name == LANDING_FOLDER:
        return _read_landing_files(source)
    return (spark.read.schema(schema) if schema else spark.read).parquet(source.uri)


def table_scan(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Expose an input table to SQL clients as a view in the ``inputs`` schema, and read it."""
    spark = warehouse.root.spark
    view = warehouse.catalog_name("inputs", name)
    source = _resolve_input(spark, data_dir, name)
    if isinstance(source, Table):
        source.publish_as(view)
    else:
        query = parquet_query(
            read_table(spark, data_dir, name).schema, source.absolute()
        )
        publish_view(view, query, home=warehouse.root)
    return spark.table(view)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    source = _resolve_input(spark, data_dir, name)
    if isinstance(source, Table):
        raise ValueError(
            f"{source.path} cannot be streamed: it also holds superseded files"
        )
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a directory or a glob. A glob can also match a single file.
    return reader.parquet((source.parent / ("{" + source.name + "}")).uri)


def check_input(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate that an input exists and has its declared columns and types.

    Missing columns would otherwise be read as null.
    """
    source = _resolve_input(spark, data_dir, name)
    is_parquet = isinstance(source, SharedPath) and source.name != LANDING_FOLDER
    df = (
        spark.read.parquet(source.uri)
        if is_parquet
        else read_table(spark, data_dir, name)
    )
    actual_types = {column.name: column.dataType for column in df.schema}
    mismatched = [
        c.simpleString()
        for c in INPUT_TABLES[name] or ()
        if actual_types.get(c.name) != c.dataType
    ]
    if mismatched:
        raise SchemaError(
            f"the input table {name} lacks the columns {', '.join(mismatched)}"
        )


def read_landed_lines(
    spark: SparkSession,
    data_dir: str,
    feed_name: str | None = None,
    excluded_files: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of all landed files, including non-loadable ones, optionally for one feed.

    Files whose ``file_path`` is in ``excluded_files`` are skipped. Excluded raw files are never
    opened.
    """
    source = _resolve_input(spark, data_dir, "staged_lines")
    if isinstance(source, SharedPath) and source.name == LANDING_FOLDER:
        return _read_landing_files(source, feed_name, excluded_files)
    lines = read_table(spark, data_dir, "staged_lines")
    lines = lines.filter(col("feed") == feed_name) if feed_name else lines
    return (
        lines
        if excluded_files is None
        else join_by_file(lines, excluded_files, "left_anti")
    )


def read_loadable_lines(
    spark: SparkSession,
    data_dir: str,
    feed_name: str | None = None,
    excluded_files: DataFrame | None = None,
) -> DataFrame:
    """Like ``read_landed_lines``, but skip non-CSV files such as partial ``.csv.tmp`` uploads."""
    lines = read_landed_lines(spark, data_dir, feed_name, excluded_files)
    return lines.filter(col("file_path").endswith(LOADABLE_SUFFIX))


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, *metadata_columns: str
) -> DataFrame:
    """Return the typed rows that loading the feed would accept, without writing anything.

    ``metadata_columns`` lists source line columns to include, such as ``file_date``.
    """
    parsed = parse_lines(read_loadable_lines(spark, data_dir, feed.name), feed)
    return accepted_rows(parsed, [*metadata_columns, *feed.schema.names])


def _resolve_input(spark: SparkSession, data_dir: str, name: str) -> SharedPath | Table:
    """Resolve an input name to a Parquet path, a landing directory or a warehouse table."""
    for folder in resolve_input_folders(spark, data_dir):
        if (parquet_path := folder / f"{name}.parquet").exists():
            return parquet_path
        if name == "staged_lines" and (folder / LANDING_FOLDER).exists():
            return folder / LANDING_FOLDER
        if (table := Table(folder / name)).newest():
            return table
    raise MissingTableError(f"there is no input table {name} in {data_dir}")


def _read_landing_files(
    landing_dir: SharedPath,
    feed_name: str | None = None,
    excluded_files: DataFrame | None = None,
) -> DataFrame:
    """Read raw files as ``staged_lines``.

    ``file_date`` is parsed from the file name, falling back to the date the file landed.
    """
    spark = landing_dir.spark
    depth = len(re.split("/+", landing_dir.absolute().uri))
    root_pattern = rf"(?:[^/]+/+){{{depth}}}"

    def to_relative_path(url_column: str) -> Column:
        encoded_path = regexp_replace(url_column, rf"\A{root_pattern}", "")
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
            "file_path"
        )

    folder = landing_dir / feed_name if feed_name else landing_dir
    paths = [folder.uri] if folder.exists() else []
    if paths and excluded_files is not None:
        # Unlike the text reader, binaryFile lists files without opening them. Collecting the paths
        # is safe because Spark already keeps the file listing on the driver.
        listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file_paths = listing.select("path", to_relative_path("_metadata.file_path"))
        new_files = file_paths.join(excluded_files, "file_path", "left_anti").collect()
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in new_files]
    if not paths:
        return empty_frame(spark, STAGED_LINES)
    date_in_name = regexp_extract("file_path", r"([0-9]+-[0-9]+-[0-9]+)[^/]*\z", 1)
    file_date = coalesce(
        normalize_date(date_in_name, FILE_NAME_DATE_FORMATS), to_date("landed_at")
    )
    return (
        read_lines(spark, paths, f"{root_pattern}[^/]+/.*")
        .withColumn("file_path", to_relative_path("file_path"))
        .withColumns(
            {"feed": substring_index("file_path", "/", 1), "file_date": file_date}
        )
        .select(*STAGED_LINES.names)
    )
