"""Aggregation operators. Each uses map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    grouping_id,
    sort_array,
    struct,
    when,
)

from epimart.functions.names import quoted
from epimart.operators.columns import union_labelled


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [expr(f"sum({name}) AS {name}") for name in map(quoted, columns)]


def sum_columns_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if all values are null."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, columns)
    ]


def max_columns(*columns: str) -> list[Column]:
    """Take the maximum of each column, keeping its name."""
    return [expr(f"max({name}) AS {name}") for name in map(quoted, columns)]


def group_max(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the maximum of each column computed independently."""
    return rows.groupBy(*keys).agg(*max_columns(*columns))


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by the ``order`` columns descending with nulls last."""
    max_row = F.max(struct(*order)).alias("best")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def group_sum_wide(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum the columns of a wide table per key, returning 0 where all values are null."""
    return rows.groupBy(*keys).agg(*sum_columns_or_zero(*columns))


def count_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` for each distinct key, including null keys."""
    return rows.groupBy(*keys).agg(count("*").alias("row_count"))


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for empty tables."""
    return union_labelled(
        {name: count_rows(rows) for name, rows in tables.items()}, "table_name"
    )


def group_concat(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str,
    separator: str = "",
) -> DataFrame:
    """Concatenate the non-null strings per key, sorted by ``order``; null if there are none.

    Each group is collected into a single value, so use this for lookup tables, not fact tables.
    """

    def concat_values(column: str) -> Column:
        entry = when(col(column).isNotNull(), struct(order, column))
        sorted_values = sort_array(collect_list(entry))[column]
        return when(count(column) > 0, array_join(sorted_values, separator)).alias(
            column
        )

    return rows.groupBy(*keys).agg(*map(concat_values, columns))


def region_rollup(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several levels in one pass. ``levels`` maps each level to its grouping columns.

    The first column, ``level``, distinguishes a subtotal from a group with a null key.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def is_level(group_cols: Sequence[str]) -> Column:
        excluded_mask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group_cols
        )
        return grouping_id() == excluded_mask

    level = coalesce(
        *(when(is_level(group_cols), name) for name, group_cols in levels.items())
    )
    grouping_sets = [list(group_cols) for group_cols in levels.values()]
    totals = rows.groupingSets(grouping_sets, *keys).agg(
        *measures, level.alias("level")
    )
    return totals.select("level", *totals.columns[:-1])
