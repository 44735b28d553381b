"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epimart.storage.paths import SharedPath


def get_checkpoint_folder(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="epimart-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder)


def new_scratch_folder(spark: SparkSession) -> SharedPath:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_folder(spark) / f"epimart_{uuid.uuid4().hex[:16]}"


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large scan to shared storage for reuse."""
    folder = get_checkpoint_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder.uri)
    return rows.checkpoint()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage and reading them back.

    Use this for results that are read several times. The Parquet copy survives executor loss and,
    unlike a checkpoint, gives the optimizer accurate size statistics.
    """
    return _copy(rows, new_scratch_folder(rows.sparkSession))


def make_rolling_checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``truncate_lineage`` for loops that deletes each copy once the next is written."""
    folders: list[SharedPath] = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        folders.append(new_scratch_folder(spark))
        materialized_df = _copy(rows, folders[-1])
        if len(folders) > 1:
            _delete_folder(folders.pop(0))
        return materialized_df

    return checkpoint


@contextmanager
def temporary_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows``, read through ``spark``, and delete it on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield _copy(rows, folder)
    finally:
        _delete_folder(folder)


@contextmanager
def temporary_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Yield a unique staging path hidden from readers of ``parent``, and clean it up on exit.

    The path is on the same file system, so its contents can be published to ``parent`` by a rename.
    """
    staging_dir = parent.draft()
    try:
        yield staging_dir / "files"
    finally:
        _delete_folder(staging_dir)


def _copy(rows: DataFrame, folder: SharedPath) -> DataFrame:
    rows.write.parquet(folder.uri)
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


def _delete_folder(scratch_folder: SharedPath) -> None:
    file_system, path = scratch_folder.hadoop()
    file_system.delete(path, True)
