"""Column expressions for delimited strings and small arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    collect_set,
    get,
    shiftright,
    sort_array,
    split,
    transform,
    trim,
)


def split_distinct(col_name: str, separator: str = ",") -> Column:
    """Split a delimited string into an array of distinct, trimmed, non-empty items."""
    items = transform(split(col_name, re.escape(separator)), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))


def concat_distinct(col_name: str) -> Column:
    """Aggregate a group's distinct values into a sorted, comma-separated string."""
    return array_join(sort_array(collect_set(col_name)), ", ")


def array_median(values: Column) -> Column:
    """Return the exact median of a null-free array, or null if the array is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1)).cast("double")
    upper = get(sorted_values, shiftright(size, 1)).cast("double")
    return (lower + upper) / 2
