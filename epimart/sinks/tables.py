"""Table write operations with atomic commits."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructType

from epimart.operators.columns import conform_to_schema
from epimart.schemas import SchemaError
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import temporary_folder
from epimart.storage.table import Table


class RowCountError(RuntimeError):
    """Raised when a job's output row count does not reconcile with its input."""


@dataclass(frozen=True)
class OutcomePartitions:
    """Rows written to one partition folder per ``outcome`` value."""

    rows: DataFrame
    path: SharedPath

    def folder(self, outcome: str) -> SharedPath:
        return self.path / f"outcome={outcome}"

    def replace(self, table: Table, schema: StructType, outcome: str) -> None:
        """Overwrite the table with one outcome's rows by moving their partition folder into it."""
        table.commit(
            table.newest(), schema, {outcome: table.adopt(self.folder(outcome))}
        )


@contextmanager
def written_by_outcome(
    rows: DataFrame, near: SharedPath
) -> Iterator[OutcomePartitions]:
    """Write rows for several tables to a temporary folder in one pass, partitioned by outcome.

    Each partition folder must be moved into its table before the context exits.
    """
    with temporary_folder(near) as temp_dir:
        rows.write.parquet(temp_dir.uri, partitionBy="outcome")
        yield OutcomePartitions(
            near.spark.read.schema(rows.schema).parquet(temp_dir.uri), temp_dir
        )


def check_schema(table: Table, schema: StructType) -> None:
    """Validate that the table exists with exactly the given columns and types."""
    actual = table.current().schema.simpleString()
    expected = schema.simpleString()
    if actual != expected:
        raise SchemaError(f"{table.path} has the schema {actual}, not {expected}")


def ensure_table(table: Table, schema: StructType) -> None:
    """Create an empty table if it does not exist; otherwise validate its schema.

    Also refreshes the table's view, in case the previous run failed before updating it.
    """
    if not table.newest():
        table.commit(None, schema, {})
        return
    check_schema(table, schema)
    if table.view:
        table.publish_as(table.view)


def replace_table_as(
    rows: DataFrame,
    table: Table,
    partition_by: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite a table's data and schema with ``rows`` and return the rows as read back.

    ``check`` validates the written rows before the commit. If it raises, the table is unchanged.
    """
    base = table.newest()
    folder = table.write(rows, partition_by)
    written_rows = table.read_folder(folder, rows.schema)
    if check:
        check(written_rows)
    table.commit(
        base,
        rows.schema,
        table.partitions(folder) if partition_by else {folder: folder},
    )
    return written_rows


def truncate_reload(rows: DataFrame, table: Table, batch_id: int | None = None) -> None:
    """Overwrite a table's rows, preserving its schema. A new table uses the schema of ``rows``."""
    base = table.newest()
    schema = base.schema if base else rows.schema
    folder = table.write(conform_to_schema(rows, schema))
    table.commit(base, schema, {_label(folder, batch_id): folder}, batch_id)


def append_by_name(rows: DataFrame, table: Table, batch_id: int | None = None) -> None:
    """Append rows to a table, matching columns by name. A new table uses the schema of ``rows``.

    With ``batch_id``, the write is idempotent: a retry replaces the rows of the earlier attempt.
    """
    base = table.newest()
    schema, existing_folders = (
        (base.schema, base.folders) if base else (rows.schema, {})
    )
    folder = table.write(conform_to_schema(rows, schema))
    table.commit(
        base, schema, {**existing_folders, _label(folder, batch_id): folder}, batch_id
    )


def replace_partitions(
    rows: DataFrame,
    table: Table,
    column: str,
    values: Collection[str],
    batch_id: int | None = None,
) -> None:
    """Overwrite the partitions listed in ``values`` with ``rows``, leaving the rest untouched."""
    base = table.current()
    retained_folders = {
        value: folder for value, folder in base.folders.items() if value not in values
    }
    new_folders = table.partitions(table.write(rows, partition_by=column))
    if conflicts := sorted(new_folders.keys() & retained_folders.keys()):
        raise ValueError(
            f"rows for partitions that were not to be replaced: {', '.join(conflicts)}"
        )
    table.commit(base, base.schema, {**retained_folders, **new_folders}, batch_id)


def retain_labels(table: Table, labels: Collection[str]) -> None:
    """Keep only the folders with the given labels in the table, without rewriting any data."""
    base = table.current()
    retained_folders = {
        label: folder for label, folder in base.folders.items() if label in labels
    }
    if retained_folders != base.folders:
        table.commit(base, base.schema, retained_folders)


def create_insert_values(
    table: Table, schema: StructType, values: Sequence[tuple]
) -> None:
    """Create or replace a table with the given schema, then insert literal rows."""
    table.commit(table.newest(), schema, {})
    rows = array(*(struct(*map(lit, row)) for row in values))
    append_by_name(table.path.spark.tvf.inline(rows).toDF(*schema.names), table)


def _label(folder: str, batch_id: int | None) -> str:
    return folder if batch_id is None else f"batch-{batch_id}"
