"""SQL fragment builders that handle special characters in column names."""

from pyspark.sql.types import StructField


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots, spaces and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def cast_to(column: StructField, expression: str) -> str:
    """Build SQL that casts an expression to the column's type and aliases it to the column's name."""
    return f"CAST({expression} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
