"""Ratios and per-capita rates. Results are not rounded or capped."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def ratio_metric(numerator: str, denominator: str, scale: float = 1) -> Column:
    """Return ``numerator * scale / denominator``, or null if the denominator is not positive."""
    divisor = col(denominator)
    return when(divisor > 0, try_divide(col(numerator) * float(scale), divisor))


def per_capita(
    count_col: str, scale: int, population_col: str = "population"
) -> Column:
    """Return the count per ``scale`` people, or null if the population is not positive."""
    return ratio_metric(count_col, population_col, scale)


def per_hundred_columns(*count_cols: str) -> dict[str, Column]:
    """Build a ``<count>_per_hundred`` expression for each count column, for use in ``withColumns``."""
    return {
        f"{count_col}_per_hundred": per_capita(count_col, 100)
        for count_col in count_cols
    }
