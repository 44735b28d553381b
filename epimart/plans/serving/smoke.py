"""Smoke test for the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from epimart.operators.aggregates import table_sizes
from epimart.schemas import COUNT, TEXT, schema_of
from epimart.sinks.tables import create_insert_values, replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED_TABLES = (
    "global_cases",
    "country_vaccinations",
    "us_vaccinations",
    "india_vaccinations",
)
SMOKE_ROWS = ((1, "create"), (2, "insert"), (3, "read"))


def warehouse_smoke_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, populate and read a test table, then log row counts for it and each loaded table."""
    warehouse = Warehouse(spark, output_dir)
    smoke_table = warehouse.audit("smoke")
    create_insert_values(smoke_table, schema_of(id=COUNT, name=TEXT), SMOKE_ROWS)
    tables = {name: read_table(spark, data_dir, name) for name in LOADED_TABLES}
    counts = table_sizes({"smoke": smoke_table.read(), **tables})
    sizes = replace_table_as(counts, warehouse.audit("table_sizes"))
    for name, row_count in sizes.collect():
        log.info("%s has %d rows", name, row_count)
    return sizes
