"""Case aggregation and clustering on a latitude/longitude grid."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    struct,
    when,
)

from epimart.functions.locations import is_valid_coordinate
from epimart.operators.aggregates import sum_columns
from epimart.operators.columns import where_present
from epimart.operators.graphs import connected_components
from epimart.plans.cases.totals import place_total_aggregates
from epimart.plans.shared import get_latest_reports
from epimart.schemas import PLACE
from epimart.sources.inputs import read_table
from epimart.storage.scratch import truncate_lineage

CELLS_PER_DEGREE = 4


def case_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest counts of all places with valid coordinates on a one-degree grid."""
    reports = read_table(spark, data_dir, "global_cases").filter(is_valid_coordinate())
    return (
        get_latest_reports(reports, "deaths", "lat", "long_")
        .groupBy(
            _grid_cell_index("lat", 1).alias("cell_lat"),
            _grid_cell_index("long_", 1).alias("cell_long"),
        )
        .agg(*place_total_aggregates())
    )


def outbreak_clusters(
    spark: SparkSession,
    data_dir: str,
    since: datetime.date = datetime.date(2021, 3, 17),
    until: datetime.date = datetime.date(2021, 3, 31),
    min_cases: int = 50,
) -> DataFrame:
    """Cluster adjacent hotspot cells, regardless of state and country borders.

    A quarter-degree cell is a hotspot if it gained at least ``min_cases`` between the two report
    dates. Each hotspot is returned with its cluster, identified by the minimum (y, x) cell.
    """

    def get_value_on_date(day: datetime.date, column: str) -> Column:
        return F.max(when(col("report_date") == day, col(column)))

    hotspot_cells = (
        where_present(read_table(spark, data_dir, "global_cases"), "confirmed")
        .filter(col("report_date").isin(since, until) & is_valid_coordinate())
        .groupBy(*PLACE)
        .agg(
            (
                get_value_on_date(until, "confirmed")
                - get_value_on_date(since, "confirmed")
            ).alias("new_cases"),
            get_value_on_date(until, "lat").alias("lat"),
            get_value_on_date(until, "long_").alias("long_"),
        )
        .groupBy(
            _grid_cell_index("lat", CELLS_PER_DEGREE).alias("cell_y"),
            _grid_cell_index("long_", CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(*sum_columns("new_cases"))
        .filter(col("new_cases") >= min_cases)
    )
    cells = with_connected_components(hotspot_cells)
    cluster_totals = cells.groupBy("cluster_y", "cluster_x").agg(
        count("*").alias("cluster_cells"), F.sum("new_cases").alias("cluster_cases")
    )
    cells_with_totals = cells.join(cluster_totals, ["cluster_y", "cluster_x"])
    return cells_with_totals.select(*cells.columns, "cluster_cells", "cluster_cases")


def with_connected_components(cells: DataFrame) -> DataFrame:
    """Add ``cluster_y`` and ``cluster_x``, the minimum cell in each cell's 8-connected component.

    Each run of contiguous cells in a grid row is first collapsed into one node, so the graph search
    only processes edges between adjacent rows.
    """
    x, y = col("cell_x"), col("cell_y")
    grid_row_window = Window.partitionBy(y).orderBy(x)
    run_start = when(~lag(x).over(grid_row_window).eqNullSafe(x - 1), x)
    run_id = struct(
        y.alias("cluster_y"),
        F.max("run_start").over(grid_row_window).alias("cluster_x"),
    )
    runs = truncate_lineage(
        cells.withColumn("run_start", run_start).withColumn("node", run_id)
    )
    next_row_neighbours = runs.select(
        (y + 1).alias("cell_y"),
        explode(array(x - 1, x, x + 1)).alias("cell_x"),
        col("node").alias("a"),
    )
    edges = (
        next_row_neighbours.join(runs, ["cell_y", "cell_x"])
        .selectExpr("a", "node AS b")
        .distinct()
    )
    return (
        runs.join(connected_components(truncate_lineage(edges)), "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .select(*cells.columns, "cluster.*")
    )


def _grid_cell_index(coordinate_col: str, cells_per_degree: int) -> Column:
    return floor(col(coordinate_col) * cells_per_degree).cast("int")
