"""Helpers for intermediate tables and skew-resistant joins, ranking and sampling."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from epimart.operators.joins import join_spread
from epimart.storage.paths import SharedPath
from epimart.storage.scratch import new_scratch_folder

BROADCAST_LIMIT_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(
        (SharedPath(spark, str(data_dir)) / f"{name}.parquet").uri
    )


def text_digest() -> Column:
    """Return a 128-bit hash of ``text`` as a grouping or join key. Null is treated as empty."""
    return unhex(md5(coalesce(col("text"), lit("")))).alias("digest")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage so they survive executor loss, and read them back."""
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch folder when the ``with`` block exits."""
    folder = new_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder)
    finally:
        file_system, path = folder.hadoop()
        file_system.delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each write in the block as soon as it completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join arbitrarily skewed rows to a lookup table, which should be cheap to read twice.

    The lookup is broadcast if its measured size is at most a few megabytes; otherwise hot keys are
    salted.
    """
    return join_spread(rows, lookup, [key], how, limit_bytes=BROADCAST_LIMIT_BYTES)


def rank_within_key(
    rows: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each non-null ``key``, by ``order_by`` with nulls last.

    ``rows`` must be materialized. A window function would send all rows of a key to one task.
    Instead, rows are range-partitioned and sorted across tasks, even if they are all equal, and
    each partition's row numbers are offset by the counts of the preceding partitions.
    """
    sort_cols = [col("row")[column].asc_nulls_last() for column in (key, *order_by)]
    key_partition = struct(
        col("row")[key].alias("key"), spark_partition_id().alias("task")
    )
    sorted_rows = materialize(
        rows.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("tie")
        )
        .repartitionByRange(*sort_cols, "tie")
        .sortWithinPartitions(*sort_cols)
        .select(
            "row",
            key_partition.alias("stretch"),
            monotonically_increasing_id().alias("place"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stretch.key").orderBy("stretch.task")
    )
    offsets = (
        sorted_rows.groupBy("stretch")
        .agg(count("*").alias("count"), F.min("place").alias("first"))
        .select(
            "stretch", (cumulative_count - col("count") - col("first")).alias("shift")
        )
    )
    with_offsets = join_lookup(sorted_rows, materialize(offsets), "stretch")
    return with_offsets.select("row.*", (col("place") + col("shift")).alias(output_col))


def deterministic_rand(*columns: str | Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _write_and_read(rows: DataFrame, folder: SharedPath) -> DataFrame:
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    with releasing_shuffles(folder.spark):
        rows.write.options(**options).parquet(folder.uri)
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)
