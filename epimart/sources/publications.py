"""Import published CSV files, such as time series or lookup tables, into input tables."""

import datetime
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from epimart.operators.columns import (
    conform_to_schema,
    harmonize_columns,
    rename_columns,
    require_columns,
    union_by_name,
)
from epimart.operators.joins import join_spread
from epimart.operators.reshape import day_column, day_columns
from epimart.schemas import COUNT, DECIMAL, INPUT_TABLES, TEXT, schema_of
from epimart.sources.csv_files import csv_scan
from epimart.sources.inputs import read_table
from epimart.storage.export import replacing
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import checkpoint_result

# Columns whose header name varies by publisher. Spark names an unnamed first column _c0.
COLUMN_ALIASES = {"long_": ("long_", "long"), "row_no": ("row_no", "_c0")}

# Each published file contains the series for one scope and metric.
SERIES_TYPE_KEY = ("series_scope", "metric")
_SERIES_PLACE_SCHEMA = schema_of(
    series_scope=TEXT,
    metric=TEXT,
    admin2=TEXT,
    province_state=TEXT,
    country_region=TEXT,
    lat=DECIMAL,
    long_=DECIMAL,
)


def import_publication(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    table: str,
    constants: Mapping[str, Any],
) -> None:
    """Append a well-formed CSV file to an input table, creating the table if needed.

    Columns outside the table's schema are dropped, and columns missing from the file are null
    unless set in ``constants``. A wide-format series needs ``series_scope`` and ``metric`` in
    ``constants``. It replaces the existing series with that key and may add new date columns.
    """
    path = SharedPath(spark, str(data_dir)) / f"{table}.parquet"
    existing_df = read_table(spark, data_dir, table) if path.exists() else None
    if table == "case_series":
        with replacing(path) as temp_dir:
            updates_df = read_series_file(spark, csv_path, constants)
            upsert_edition(existing_df, updates_df).write.parquet(temp_dir.uri)
        return
    df = _normalize_columns(csv_scan(spark, csv_path), constants)
    schema = INPUT_TABLES[table] or df.schema
    selected_df = df.select(*(name for name in df.columns if name in schema.names))
    conform_to_schema(
        selected_df, schema if existing_df is None else existing_df.schema
    ).write.parquet(path.uri, "append")


def read_series_file(
    spark: SparkSession, path: str, constants: Mapping[str, Any]
) -> DataFrame:
    """Read a wide-format series with one column per header date. Place names stay strings."""
    string_schema = spark.read.csv(path, header=True, escape='"', multiLine=True).schema
    df = _normalize_columns(csv_scan(spark, path, string_schema), constants)
    require_columns(df, SERIES_TYPE_KEY)
    # Cast through decimal because counts may be formatted like 6.0, which an integer cast rejects.
    count_exprs = (f"CAST({name} AS DECIMAL(20)) AS {name}" for name in day_columns(df))
    place_columns = (name for name in _SERIES_PLACE_SCHEMA.names if name in df.columns)
    return conform_to_schema(
        df.selectExpr(*place_columns, *count_exprs), _series_schema(df)
    )


def upsert_edition(existing_df: DataFrame | None, updates_df: DataFrame) -> DataFrame:
    """Upsert series, replacing all existing rows for each scope and metric in ``updates_df``."""
    if existing_df is None:
        return updates_df
    updated_keys = checkpoint_result(updates_df.select(*SERIES_TYPE_KEY).distinct())
    unchanged_df = join_spread(
        existing_df, updated_keys, SERIES_TYPE_KEY, "left_anti", null_safe=True
    )
    merged_df = union_by_name([updates_df, unchanged_df])
    return conform_to_schema(merged_df, _series_schema(merged_df))


def _normalize_columns(df: DataFrame, constants: Mapping[str, Any]) -> DataFrame:
    """Normalize CSV headers to column names and add constant columns."""
    renamed_df = rename_columns(
        df, {header: _normalize_column_name(header) for header in df.columns}
    )
    literals = {name: lit(value) for name, value in constants.items()}
    return harmonize_columns(renamed_df, COLUMN_ALIASES).withColumns(literals)


def _normalize_column_name(header: str) -> str:
    """``Country/Region`` becomes ``country_region``, and ``1/22/20`` becomes ``d20200122``."""
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", header):
        return day_column(datetime.datetime.strptime(header, "%m/%d/%y"))
    return re.sub(r"\W+", "_", header.strip().lower())


def _series_schema(df: DataFrame) -> StructType:
    return schema_of(_SERIES_PLACE_SCHEMA, **dict.fromkeys(day_columns(df), COUNT))
