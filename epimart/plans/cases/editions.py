"""Loading editions of the wide series, each of which adds a day and restates earlier ones."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
    when,
)

from epimart.concurrency import run_concurrently
from epimart.operators.columns import union_by_name
from epimart.operators.joins import join_null_safe
from epimart.operators.reshape import day_columns
from epimart.schemas import PLACE
from epimart.sinks.tables import replace_table_as
from epimart.sources.publications import (
    SERIES_TYPE_KEY,
    read_series_file,
    upsert_edition,
)
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import temporary_copy
from epimart.storage.table import MissingTableError, Table, Version
from epimart.storage.warehouse import Warehouse

ADDED = "added"
RESTATED = "restated"
KEPT = "kept"
_SERIES_KEYS = (*SERIES_TYPE_KEY, *PLACE)


def load_series_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new edition of the wide series and return each value with its change status.

    ``data_dir`` holds the edition's CSV files in partition directories such as
    ``series_scope=global/metric=confirmed``. Added and restated values go to an audit table.
    Readers see the previous edition until the new one is committed. The load is idempotent:
    reloading an edition changes nothing and still compares it with the previous one.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.loaded("case_series")
    base_version = table.newest()
    existing_df = table.read() if base_version else None
    with temporary_copy(
        read_edition(SharedPath(spark, str(data_dir))), spark
    ) as edition:
        merged_df = upsert_edition(existing_df, edition)
        if base_version and _has_same_rows(existing_df, merged_df):
            return compare_editions(
                _read_previous_version(table, base_version), existing_df
            )
        folder = table.write(merged_df)
    diff_df = compare_editions(existing_df, table.read_folder(folder, merged_df.schema))
    replace_table_as(
        diff_df.filter(col("status") != KEPT), warehouse.audit("case_series_changes")
    )
    table.commit(base_version, merged_df.schema, {folder: folder})
    return diff_df


def read_edition(folder: SharedPath) -> DataFrame:
    """Read each file of an edition using its own header, and union the results by name."""

    def read_partition(*segments: str) -> DataFrame:
        partition_values = dict(unquote(segment).split("=", 1) for segment in segments)
        return read_series_file(
            folder.spark, (folder / "/".join(segments)).uri, partition_values
        )

    paths = [
        (scope, metric)
        for scope in folder.names()
        for metric in (folder / scope).names()
    ]
    if not paths:
        raise MissingTableError(f"there is no edition of the series at {folder}")
    return union_by_name(
        run_concurrently(
            folder.spark, (partial(read_partition, *path) for path in paths)
        )
    )


def compare_editions(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Return the old value, new value and ``status`` per series and day of the current edition.

    Rows with the same series key are summed. The editions are joined in wide format, so each place
    name is shuffled once rather than once per day.
    """
    days = day_columns(current)
    previous_days = {} if previous is None else day_columns(previous)

    def sum_by_series(edition: DataFrame, into: str) -> DataFrame:
        edition_days = day_columns(edition)
        sums_sql = ", ".join(
            f"sum({name})" if name in edition_days else "NULL" for name in days
        )
        return edition.groupBy(*_SERIES_KEYS).agg(
            expr(f"array({sums_sql})").alias(into)
        )

    def get_day_value(array_col: str) -> Column:
        return get(array_col, "day_no")

    previous_totals = sum_by_series(
        current.limit(0) if previous is None else previous, "old"
    )
    dates = expr("array(" + ", ".join(f"DATE '{day}'" for day in days.values()) + ")")
    new_day_indices = [i for i, name in enumerate(days) if name not in previous_days]
    status = (
        when(col("day_no").isin(new_day_indices) | col("old").isNull(), ADDED)
        .when(get_day_value("new").eqNullSafe(get_day_value("old")), KEPT)
        .otherwise(RESTATED)
    )
    return (
        join_null_safe(
            sum_by_series(current, "new"), previous_totals, _SERIES_KEYS, "left"
        )
        .select("*", posexplode(dates).alias("day_no", "date"))
        .select(
            *_SERIES_KEYS,
            "date",
            get_day_value("new").alias("cases"),
            get_day_value("old").alias("previous_cases"),
            status.alias("status"),
        )
    )


def _read_previous_version(table: Table, version: Version) -> DataFrame | None:
    return (
        table.read_version(table.version(version.number - 1))
        if version.number > 1
        else None
    )


def _has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check that both sides have the same rows, counting duplicates. Shuffles only row hashes."""
    if left.columns != right.columns:
        return False
    digest = md5(to_json(struct("*"))).alias("digest")
    signed_df = left.select(digest, lit(1).alias("sign")).union(
        right.select(digest, lit(-1))
    )
    return (
        signed_df.groupBy("digest")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
        .isEmpty()
    )
