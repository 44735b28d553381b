"""Best-fit-decreasing bin packing, planned from a size histogram and applied with a join.

Items of equal size are interchangeable, as are bins with equal remaining capacity, so the plan
processes both in batches. The result is identical to placing items one at a time, but the plan's
cost and size depend only on the number of distinct sizes.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from epimart.llm.tables import join_lookup, rank_within_key


class BinRange(NamedTuple):
    """A range of consecutive bins with the same remaining capacity (``room``)."""

    room: int
    first: int
    number: int


class PlacementStep(NamedTuple):
    """Assigns items of one size, starting at ``first_rank``, to consecutive bins, ``per_bin`` each."""

    size: int
    first_rank: int
    first_bin: int
    n_bins: int
    per_bin: int
    filled_before: int


def plan_best_fit(
    size_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementStep]:
    """Yield steps that place items, largest first, in the best-fitting bin, or a new one if none fits.

    ``size_counts`` maps each positive size to its item count. Ties are broken by the lowest bin
    index. An item that exceeds the capacity gets its own bin.
    """
    tree, total_bins = None, 0
    for size in sorted(size_counts, reverse=True):
        remaining = size_counts[size]
        while remaining:
            tree, bins = _pop_best_fit(tree, size)
            free_space, first_bin = (
                (bins.room, bins.first) if bins else (capacity, total_bins)
            )
            # Adding an item makes a bin an even tighter fit, so fill it before moving to the next.
            per_bin = min(max(free_space // size, 1), remaining)
            n_bins = (
                min(remaining // per_bin, bins.number) if bins else remaining // per_bin
            )
            yield PlacementStep(
                size,
                size_counts[size] - remaining,
                first_bin,
                n_bins,
                per_bin,
                capacity - free_space,
            )
            remaining -= n_bins * per_bin
            total_bins = max(total_bins, first_bin + n_bins)
            if free_space > per_bin * size:
                tree = _insert(
                    tree, BinRange(free_space - per_bin * size, first_bin, n_bins)
                )
            if bins and bins.number > n_bins:
                tree = _insert(
                    tree, BinRange(free_space, first_bin + n_bins, bins.number - n_bins)
                )


def apply_packing_plan(
    items_df: DataFrame,
    size: str,
    order_cols: Sequence[str],
    steps: Sequence[PlacementStep],
) -> DataFrame:
    """Assign each materialized row a ``bin`` and ``offset`` by its rank among rows of equal size.

    The original row is returned in the ``item`` struct column.
    """
    plan = pa.Table.from_pylist(
        [step._asdict() for step in steps],
        pa.schema(dict.fromkeys(PlacementStep._fields, pa.int64())),
    )
    sort_keys = {f"order_{i}": col(name) for i, name in enumerate(order_cols)}
    keyed_df = items_df.select(
        struct("*").alias("item"),
        col(size).alias("size"),
        *(column.alias(name) for name, column in sort_keys.items()),
    )
    ranked_df = rank_within_key(keyed_df, "size", list(sort_keys), "rank")
    rank_in_step = col("rank") - col("first_rank")
    return (
        join_lookup(ranked_df, items_df.sparkSession.createDataFrame(plan), "size")
        .filter((rank_in_step >= 0) & (rank_in_step < col("n_bins") * col("per_bin")))
        .select(
            "item",
            expr("first_bin + (rank - first_rank) DIV per_bin").alias("bin"),
            (col("filled_before") + rank_in_step % col("per_bin") * col("size")).alias(
                "offset"
            ),
        )
    )


class _Node(NamedTuple):
    """A node in an AVL tree of open bins, ordered by remaining capacity. None is the empty tree."""

    left: "_Node | None"
    bins: BinRange
    right: "_Node | None"
    height: int


def _insert(tree: _Node | None, bins: BinRange) -> _Node:
    if tree is None:
        return _make_node(None, bins, None)
    if bins < tree.bins:
        return _rebalance(_insert(tree.left, bins), tree.bins, tree.right)
    return _rebalance(tree.left, tree.bins, _insert(tree.right, bins))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[_Node | None, BinRange | None]:
    """Remove the tightest bin range that fits ``size``, returning the new tree and that range."""
    if tree is None:
        return None, None
    if tree.bins.room < size:
        right, best_fit = _pop_best_fit(tree.right, size)
        return (_rebalance(tree.left, tree.bins, right) if best_fit else tree), best_fit
    left, best_fit = _pop_best_fit(tree.left, size)
    if best_fit:
        return _rebalance(left, tree.bins, tree.right), best_fit
    right, successor = _pop_best_fit(tree.right, 0)
    return (_rebalance(left, successor, right) if successor else left), tree.bins


def _rebalance(left: _Node | None, bins: BinRange, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, bins, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.bins,
            _make_node(inner.right, bins, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, bins, inner), pivot, outer)
        return _make_node(
            _make_node(left, bins, inner.left),
            inner.bins,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, bins, right)


def _make_node(left: _Node | None, bins: BinRange, right: _Node | None) -> _Node:
    return _Node(left, bins, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
