"""Register Parquet files as views in the session catalog for SQL clients and jobs to query."""

from collections.abc import Collection

from pyspark.sql.types import StructType

from epimart.functions.names import cast_to, quoted
from epimart.storage.paths import SharedPath


def publish_view(view: str, query: str, home: SharedPath) -> None:
    """Atomically create or replace the view ``schema.table``.

    If the schema does not exist, it is created with ``home`` as its location.
    """
    schema = view.partition(".")[0]
    home.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(home.uri)}"
    )
    home.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def parquet_query(
    schema: StructType, root: SharedPath, subdirs: Collection[str] = ()
) -> str:
    """Build a query over the Parquet file or directory ``root``, or only its given ``subdirs``."""
    # Without the casts, partition column types would be inferred from the directory names.
    columns = (cast_to(column, quoted(column.name)) for column in schema)
    query_prefix = f"SELECT {', '.join(columns)} FROM parquet."
    if not subdirs:
        return query_prefix + quoted(root.uri)
    # Spark logs a harmless stack trace for every glob, so use a literal path for one directory.
    names = ",".join(subdirs)
    scan_path = root / (names if len(subdirs) == 1 else "{" + names + "}")
    return f"{query_prefix}{quoted(scan_path.uri)} WITH (basePath = {_quote_sql_string(root.uri)})"


def empty_query(schema: StructType) -> str:
    """Build a query that returns an empty result with the given schema."""
    null_columns = (cast_to(column, "NULL") for column in schema)
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
