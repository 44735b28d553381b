"""Text exports for consumers outside Spark. Each returns the rows read back from its files."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from epimart.concurrency import run_concurrently
from epimart.operators.columns import slice_by_key
from epimart.operators.ordering import sort_by_key
from epimart.storage.formats import JSON_LINES
from epimart.storage.warehouse import Warehouse


def csv_export(
    rows: DataFrame, warehouse: Warehouse, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a CSV export. ``order_by`` sorts rows ascending across files in filename order."""
    ordered = sort_by_key(rows, *order_by) if order_by else rows
    return warehouse.export(name).replace(ordered)


def export_json(rows: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a JSON Lines export."""
    return warehouse.export(name, JSON_LINES).replace(rows)


def export_with_extracts(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: str,
    extracts: Mapping[str, Any],
) -> dict[str, DataFrame]:
    """Export all rows as ``<name>_all``, plus an extract without ``key`` for each given value."""
    outputs = {"all": rows} | {
        label: slice_by_key(rows, key, v) for label, v in extracts.items()
    }
    tasks = (
        partial(csv_export, outputs[label], warehouse, f"{name}_{label}")
        for label in outputs
    )
    return dict(zip(outputs, run_concurrently(rows.sparkSession, tasks)))
