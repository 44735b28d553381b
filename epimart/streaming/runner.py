"""Helpers for running streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from epimart.storage.scratch import temporary_copy
from epimart.storage.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and terminates. With ``interval_seconds``
    it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
    every_interval: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch and its ID to ``write_batch``, resuming from the checkpoint ``name``.

    On restart, Spark replays the unfinished batch with the same ID, so ``write_batch`` must be
    idempotent. ``every_interval`` is called periodically when a processing-time trigger is used.
    """
    seconds = trigger_config.interval_seconds
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", (warehouse.checkpoints / name).uri)
        .trigger(**trigger)
        .start()
    )
    try:
        while seconds and not query.awaitTermination(seconds):
            every_interval()
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Like ``run_stream``, for aggregations or deduplication, where batches hold only updated rows.

    Evaluating such a batch updates the state store, so it is materialized exactly once to a
    temporary table that ``write_batch`` can safely read multiple times.
    """

    def write_materialized_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(batch_df, warehouse.root.spark) as updates_df:
            write_batch(updates_df, batch_id)

    run_stream(stream, write_materialized_batch, warehouse, name, trigger_config)
