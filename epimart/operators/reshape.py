"""Reshaping between wide (column per day) and long (row per day) formats, and exploding lists."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode_outer, expr

from epimart.functions.lists import split_distinct
from epimart.schemas import SchemaError

_DAY_COLUMN_FORMAT = "d%Y%m%d"


def day_column(day: datetime.date) -> str:
    """Return the wide-table column name for a day, such as ``d20210331``."""
    return day.strftime(_DAY_COLUMN_FORMAT)


def day_columns(wide: DataFrame) -> dict[str, datetime.date]:
    """Map the day columns of a wide table to their dates, in date order."""
    names = sorted(name for name in wide.columns if re.fullmatch(r"d[0-9]{8}", name))
    if not names:
        raise SchemaError("missing columns: at least one day, named like d20210331")
    return {
        name: datetime.datetime.strptime(name, _DAY_COLUMN_FORMAT).date()
        for name in names
    }


def distinct_days(rows: DataFrame, date: str) -> list[datetime.date]:
    """Return a column's sorted distinct dates. Their low cardinality makes them safe to collect."""
    return sorted(rows.agg(collect_set(date)).first()[0])


def to_long(wide: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Unpivot a wide table to one row per input row and day column, keeping null values."""
    stack_args = ", ".join(
        f"DATE '{day}', {name}" for name, day in day_columns(wide).items()
    )
    return wide.selectExpr(
        *keys, f"stack({len(day_columns(wide))}, {stack_args}) AS ({date}, {value})"
    )


def to_wide(
    series: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    days: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per day, summing ``value``.

    ``days`` defaults to all dates in the series.
    """
    if days is None:
        days = distinct_days(series, date)
    long_df = series.withColumn(
        "_day", expr(f"'d' || replace(CAST({date} AS STRING), '-', '')")
    )
    return (
        long_df.groupBy(*keys)
        .pivot("_day", [day_column(day) for day in days])
        .sum(value)
    )


def explode_list(
    rows: DataFrame, packed: str, separator: str = ",", keep_empty: bool = False
) -> DataFrame:
    """Explode a delimited list into distinct items. ``keep_empty`` emits null for an empty list."""
    explode = explode_outer if keep_empty else F.explode
    return rows.withColumn(packed, explode(split_distinct(packed, separator)))
