"""Partitioned tables that support lookups and upserts by key without a full table scan."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    pmod,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from epimart.operators.columns import union_labelled
from epimart.operators.joins import join_spread
from epimart.sinks.tables import ensure_table, replace_partitions
from epimart.storage.scratch import checkpoint_result, temporary_copy
from epimart.storage.table import Table


@dataclass(frozen=True)
class KeyedTable:
    """A streaming sink table, created empty if it does not exist.

    Rows are partitioned by the month of ``time``, which must be non-null, and by a hash bucket of
    the ``bucket_by`` columns, e.g. ``2021-03-01_5-of-8``. A batch reads only the buckets for its
    keys, and also prunes by month if ``time`` is part of the key. Only changed partitions are
    rewritten. As with streaming state, the bucket count is fixed at the number of shuffle
    partitions in the first batch.
    """

    table: Table
    schema: StructType
    time: str
    bucket_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        ensure_table(self.table, self.schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return stored rows that match ``keys`` on all its columns, using null-safe equality."""
        labels = self._labels_for(keys)
        existing_df = self.table.read(labels)
        return _join_on_keys(existing_df, keys, "left_semi") if labels else existing_df

    def upsert(self, keys: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Atomically replace the rows for ``keys`` with ``df``, deleting keys absent from ``df``.

        This is a no-op if the batch has already been committed.
        """
        if self._contains(batch_id):
            return
        df = df.select(*self.schema.names)
        if not self.table.current().folders:
            self._replace(df, [], batch_id)
            return
        keys = checkpoint_result(keys)
        with temporary_copy(df, df.sparkSession) as df:
            changed = (
                keys
                if self.time in keys.columns
                else _diff_rows(self.rows_for(keys), df)
            )
            labels = _collect_distinct_labels(changed, self._label())
            unmatched = _join_on_keys(self.table.read(labels), keys, "left_anti")
            self._replace(
                unmatched.union(df.filter(self._label().isin(labels))), labels, batch_id
            )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch as new partitions. Use only for append-only tables, never with upserts."""
        if self._contains(batch_id):
            return
        base = self.table.current()
        labelled_df = self._labelled(df.select(*self.schema.names))
        partitions = self.table.partitions(
            self.table.write(labelled_df, partition_by="label")
        )
        new_folders = {
            f"{label}_batch-{batch_id}": folder for label, folder in partitions.items()
        }
        self.table.commit(base, base.schema, {**base.folders, **new_folders}, batch_id)

    def _contains(self, batch_id: int) -> bool:
        last_batch_id = self.table.current().last_batch
        return last_batch_id is not None and batch_id <= last_batch_id

    def _labels_for(self, keys: DataFrame) -> list[str]:
        if not (partitions := self.table.current().folders):
            return []
        if self.time in keys.columns:
            return _collect_distinct_labels(keys, self._label())
        buckets = set(_collect_distinct_labels(keys, self._bucket()))
        return [label for label in partitions if label.split("_")[1] in buckets]

    def _label(self) -> Column:
        month = trunc(to_date(self.time), "month").cast("string")
        return concat_ws("_", month, self._bucket()) if self.bucket_by else month

    def _bucket(self) -> Column:
        bucket_counts = (
            label.split("_")[1].split("-of-")[1]
            for label in self.table.current().folders
        )
        num_buckets = next(bucket_counts, None) or self.table.path.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        bucket_id = pmod(xxhash64(*self.bucket_by), lit(int(num_buckets)))
        return concat(bucket_id.cast("string"), lit(f"-of-{num_buckets}"))

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition label and rebalance on it.

        A small partition is written by one task as a single file, while a large one is split.
        """
        return df.withColumn("label", self._label()).hint("rebalance", "label")

    def _replace(self, df: DataFrame, labels: Collection[str], batch_id: int) -> None:
        replace_partitions(self._labelled(df), self.table, "label", labels, batch_id)


def _join_on_keys(existing_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return join_spread(existing_df, keys, keys.columns, how, null_safe=True)


def _collect_distinct_labels(df: DataFrame, label: Column) -> list[str]:
    return df.agg(collect_set(label)).first()[0]


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between ``old_df`` and ``new_df``."""
    is_new = col("_side") == "new"
    return (
        union_labelled({"old": old_df, "new": new_df}, "_side")
        .groupBy(*new_df.columns)
        .agg((count_if(is_new) != count_if(~is_new)).alias("_differs"))
        .filter("_differs")
    )
