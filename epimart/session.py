"""Default Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Join inputs too large to broadcast are shuffled; AQE then splits the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Long-running streams create checkpoints in every batch, which would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("epimart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Numbering raw lines takes two scans, which must use identical file splits. Pin the minimum
    # partition count, since by default the splits depend on the number of active executors.
    if not spark.conf.get(MIN_PARTITION_NUM_KEY, None):
        spark.conf.set(
            MIN_PARTITION_NUM_KEY, str(spark.sparkContext.defaultParallelism)
        )
    return spark
