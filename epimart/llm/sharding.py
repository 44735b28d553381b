"""Best-fit-decreasing bin packing of indivisible groups of rows into fixed-capacity shards."""

from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, struct

from epimart.functions.names import quoted
from epimart.llm.best_fit import apply_packing_plan, plan_best_fit
from epimart.llm.tables import join_lookup, rank_within_key, stored

# Sizes are rounded up to this many significant bits, adding less than 0.05%. This leaves at most
# 2,048 distinct sizes per power of two, which bounds the histogram collected for the packing plan.
SIZE_BITS = 12


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    order: str = "doc_id",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` by ``order``.

    Rows with the same ``group``, including null, share a shard. Pass either ``capacity``, to use as
    few shards as best-fit-decreasing can, or ``shards``, to use the minimum capacity that fits into
    that many, which gives nearly equal shard sizes. A group that exceeds the capacity gets its own
    shard. If there are fewer groups than ``shards``, the trailing shards are empty.

    Every row, including duplicates, is counted and gets its own slot; null ``order`` values sort
    last. A null ``size`` is treated as 0, and the minimum group size is 1. Groups of equal size are
    assigned in key order. Existing ``shard`` and ``slot`` columns are replaced. All columns are
    carried through, so drop large ones that are not needed.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    payload = struct(*map(quoted, df.drop("shard", "slot").columns))
    members = df.select(
        struct(group.alias("key")).alias("group"),
        size.cast("long").alias("size"),
        col(order).alias("order"),
        payload.alias("member"),
    )
    group_size = _round_up_size(greatest(F.sum("size"), lit(1))).alias("size")
    with stored(members) as members, stored(
        members.groupBy("group").agg(group_size)
    ) as groups:
        size_counts = dict(groups.groupBy("size").count().collect())
        steps = list(
            plan_best_fit(
                size_counts, capacity or find_min_capacity(size_counts, shards)
            )
        )
        assignments = apply_packing_plan(groups, "size", ["group"], steps).select(
            "item.group", col("bin").cast("int").alias("shard")
        )
        with stored(
            join_lookup(members, assignments, "group").select(
                "shard", "order", "member"
            )
        ) as sharded:
            return rank_within_key(sharded, "shard", ["order"], "slot").select(
                "member.*", "shard", "slot"
            )


def find_min_capacity(size_counts: Mapping[int, int], shards: int) -> int:
    """Binary search for a capacity just large enough to pack the groups into ``shards`` shards."""

    def fits(capacity: int) -> bool:
        steps = plan_best_fit(size_counts, capacity)
        return all(step.first_bin + step.n_bins <= shards for step in steps)

    total_size = sum(size * count for size, count in size_counts.items())
    return 1 + bisect_left(range(1, total_size), True, key=fits)


def _round_up_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(2.0, dropped_bits).cast("long"))
