"""Bucketed intermediate tables that can be joined repeatedly without a shuffle."""

from pyspark.sql import DataFrame

from epimart.llm.tables import releasing_shuffles
from epimart.storage.scratch import new_scratch_folder


def materialize_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Write a DataFrame just grouped by ``bucket_col`` to shared storage, one bucket per partition.

    Spark only reads bucketing metadata from the catalog. The catalog entry is dropped as soon as
    the table is resolved, which leaves the data files in place.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(df.sparkSession)
    writer = df.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_col
    )
    with releasing_shuffles(spark):
        writer.saveAsTable(
            scratch_dir.name,
            "parquet",
            path=scratch_dir.absolute().uri,
            compression="zstd",
        )
    bucketed_df = spark.table(scratch_dir.name)
    spark.sql(f"DROP TABLE {scratch_dir.name}")
    return bucketed_df
