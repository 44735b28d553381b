"""Rollups over the location hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from epimart.operators.columns import where_present
from epimart.operators.graphs import subtree_totals
from epimart.operators.joins import lookup_left
from epimart.schemas import LOCATION
from epimart.sources.inputs import read_table


def location_hierarchy_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed location's own dose count and its total including all descendants.

    The parent mapping is maintained manually. Each location is counted once even if there is a cycle.
    """
    records = where_present(read_table(spark, data_dir, "dose_records"), "location")
    dose_counts = records.groupBy("location").agg(
        count_distinct("dose_id").alias("doses")
    )
    nodes = lookup_left(
        read_table(spark, data_dir, "location_population"), dose_counts, LOCATION
    )
    totals = subtree_totals(
        nodes.selectExpr(
            "location AS node", "parent_location AS parent", "nvl(doses, 0) AS weight"
        )
    )
    return totals.selectExpr(
        "node AS location",
        "weight AS own_doses",
        "members - 1 AS descendants",
        "total AS total_doses",
    )
