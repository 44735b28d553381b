"""Clustering of places by the shape of their case curves."""

import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    when,
    zip_with,
)

from epimart.concurrency import run_concurrently
from epimart.operators.aggregates import group_max
from epimart.operators.columns import slice_by_key, where_present
from epimart.operators.reshape import day_column, day_columns
from epimart.schemas import SERIES
from epimart.sinks.tables import replace_table_as
from epimart.sources.inputs import read_table
from epimart.storage.scratch import truncate_lineage
from epimart.storage.warehouse import Warehouse

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2)


def cluster_case_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    step_days: int = 10,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Cluster places with k-means by the timing of their case waves, regardless of magnitude.

    A curve's ``shape`` vector holds the fraction of its total growth in each ``step_days`` period;
    the last period may be shorter. The date range defaults to the full series. ``distance`` is the
    Euclidean distance to the cluster centroid. The centroids are written to ``curve_clusters``.
    """
    series = slice_by_key(
        read_table(spark, data_dir, "case_series"), "metric", "confirmed"
    )
    dates = list(day_columns(series).values())
    first_day, last_day = first_day or dates[0], last_day or dates[-1]
    offsets = [
        *range(0, (last_day - first_day).days, step_days),
        (last_day - first_day).days,
    ]
    day_cols = [
        day_column(first_day + datetime.timedelta(days=offset)) for offset in offsets
    ]
    assigned = _with_cluster_id(
        truncate_lineage(_build_curve_features(series, day_cols)), clusters
    )
    mean_shape = array(
        *(expr(f"avg(shape[{index}])") for index in range(len(day_cols) - 1))
    )
    summary = assigned.groupBy("cluster_id").agg(
        count("*").alias("size"), mean_shape.alias("mean_shape")
    )
    centroids = replace_table_as(
        summary, Warehouse(spark, output_dir).curated("curve_clusters")
    )
    squared_diffs = zip_with("shape", "mean_shape", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(centroids, "cluster_id", "left").select(
        *SERIES, "growth", "cluster_id", distance.alias("distance")
    )


def _with_cluster_id(curves: DataFrame, clusters: int) -> DataFrame:
    shapes = [row.shape for row in curves.select("shape").distinct().take(clusters + 1)]
    if len(shapes) <= clusters:
        # Assign one cluster per distinct shape. KMeans fails if it finds fewer than k centroids.
        ids = (
            when(col("shape") == lit(shape), i)
            for i, shape in enumerate(sorted(shapes))
        )
        return curves.withColumn("cluster_id", coalesce(*ids, lit(0)))
    features = curves.withColumn("features", array_to_vector("shape"))
    k_means = partial(
        KMeans, k=clusters, initSteps=clusters, predictionCol="cluster_id"
    )
    fit_jobs = (partial(k_means(seed=seed).fit, features) for seed in SEEDS)
    models = run_concurrently(curves.sparkSession, fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)


def _build_curve_features(series: DataFrame, day_cols: list[str]) -> DataFrame:
    """Compute ``growth`` and ``shape`` for series with positive growth and no null ``day_cols``."""
    share_exprs = (
        f"({end} - {start}) / growth" for start, end in zip(day_cols, day_cols[1:])
    )
    return (
        where_present(group_max(series, SERIES, day_cols), *day_cols)
        .withColumn("growth", col(day_cols[-1]) - col(day_cols[0]))
        .filter(col("growth") > 0)
        .selectExpr(*SERIES, "growth", f"array({', '.join(share_exprs)}) AS shape")
    )
