"""Sorting and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls first, allowing a hot key to span multiple partitions.

    Spark keeps rows with equal sort keys in one partition, so ties are broken by a row hash and,
    for exact duplicates, by input partition ID.
    """
    salted_df = df.withColumns(
        {"_content": xxhash64("*"), "_origin": spark_partition_id()}
    )
    return salted_df.orderBy(*keys, "_content", "_origin").drop("_content", "_origin")


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    into: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column ``into``.

    Spark also applies the limit within each task, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(into, row_number).filter(col(into) <= n)


def top_regions_by_day(
    df: DataFrame, day_keys: Sequence[str], region: str, metric: str, n: int
) -> DataFrame:
    """Return the top ``n`` regions by ``metric`` per day, breaking ties by ascending name."""
    ranked_df = first_rows(df, day_keys, [desc(metric), region], n, into="position")
    return ranked_df.select(*day_keys, "position", region, metric)
