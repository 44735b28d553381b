"""Helpers for running NumPy code in Spark tasks on bounded-size slices."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from epimart.storage.scratch import new_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 20
SUM_BLOCK_SIZE = 4096

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the library was imported from an archive, spark-submit has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        target = new_scratch_folder(spark) / f"{package_dir.name}_modules.zip"
        file_system, path = target.hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(target.uri)
    _shipped_app_ids.add(sc.applicationId)


def slice_bounds(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group texts into consecutive slices that exceed ``slice_bytes`` by less than one text."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of whole texts in an Arrow UDF, producing one value per text."""
    ship_library(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice]) for row_slice in slice_bounds(texts)]
        _release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_to_slices, result_type)(sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first distributing this library to the executors."""
    ship_library(df.sparkSession)

    def apply_to_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply_to_batches, schema)


def sum_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` yields for each partition.

    Each task computes a partial sum, and the partial sums are merged by block in a shuffle, so the
    driver collects only one array regardless of the number of tasks.
    """
    schema = "block int, content binary"

    def to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        content = pa.array(
            [values.tobytes() for values in blocks.values()], pa.binary()
        )
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int32()), "content": content}
        )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape).ravel()
        for summand in func(batches):
            total += summand.ravel()
        blocks = {
            offset: total[offset : offset + SUM_BLOCK_SIZE]
            for offset in range(0, total.size, SUM_BLOCK_SIZE)
        }
        yield to_batch(
            {offset: values for offset, values in blocks.items() if values.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        blocks = defaultdict(float)
        for batch in batches:
            for offset, content in zip(batch["block"].to_pylist(), batch["content"]):
                blocks[offset] += np.frombuffer(content.as_buffer())
        yield to_batch(blocks)

    partial_sums = map_batches(df, sum_partition, schema).repartition("block")
    result = np.zeros(shape).ravel()
    for offset, content in map_batches(
        partial_sums, merge_partial_sums, schema
    ).collect():
        result[offset : offset + SUM_BLOCK_SIZE] = np.frombuffer(content)
    return result.reshape(shape)


def _release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
