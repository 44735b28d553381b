"""Operators for dropping, renaming and coalescing columns, and for unioning DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from epimart.functions.names import cast_to, quoted
from epimart.schemas import SchemaError


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``SchemaError`` listing all missing columns, if there are any."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column is missing."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that renames never chain. Missing columns are ignored."""
    names = [new_names.get(name, name) for name in rows.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")
    return rows.toDF(*names)


def harmonize_columns(
    rows: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Coalesce each target's aliases into one column, taking the first non-null value.

    The target takes the position of its first alias that is present, and is omitted if none is.
    """
    selected = {name: col(quoted(name)) for name in rows.columns}
    for target, names in aliases.items():
        present = [name for name in names if name in selected]
        if present:
            fallbacks = [selected.pop(name) for name in present[1:]]
            selected[present[0]] = coalesce(selected[present[0]], *fallbacks).alias(
                target
            )
    return rows.select(*selected.values())


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast to ``schema``, ignoring case. Missing columns are null; extra ones raise."""
    present = {name.lower() for name in rows.columns}
    if unknown := sorted(present - {name.lower() for name in schema.names}):
        raise SchemaError(f"the table has no columns named {', '.join(unknown)}")
    sources = (
        quoted(name) if name.lower() in present else "NULL" for name in schema.names
    )
    return rows.selectExpr(*map(cast_to, schema, sources))


def where_present(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of ``names``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def slice_by_key(rows: DataFrame, key: str, value: Any) -> DataFrame:
    """Filter to rows where ``key`` equals ``value`` and drop the key column."""
    return rows.filter(col(quoted(key)) == value).drop(key)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    labelled = (
        rows.select(lit(name).alias(label_col), "*") for name, rows in dfs.items()
    )
    return union_by_name(labelled)
