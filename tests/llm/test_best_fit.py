import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from epimart.llm.best_fit import plan_best_fit
from epimart.llm.sharding import assign_shards
from epimart.llm.tables import rank_within_key, materialize
from tests.llm.corpus import NO_BROADCASTS, EDGE_CASE_ROWS, documents, make_text
from tests.support import make_df, sort_rows, collect_sorted_rows


def reference_best_fit(sizes, capacity):
    free_space, placements = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        free, bin_id = min(candidates, default=(capacity, len(free_space)))
        free_space[bin_id : bin_id + 1] = [free - size]
        placements.append((size, bin_id, capacity - free))
    return placements


@pytest.mark.parametrize("seed", range(40))
def test_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 300)
    sizes = rng.choices(rng.choices(range(1, capacity + 20), k=1 + 3 * seed), k=600)
    placements = [
        (step.size, step.first_bin + bin_offset, step.filled_before + slot * step.size)
        for step in plan_best_fit(Counter(sizes), capacity)
        for bin_offset in range(step.n_bins)
        for slot in range(step.per_bin)
    ]
    assert placements == reference_best_fit(sizes, capacity)


def test_plan_stays_compact_for_trillions_of_items():
    counts = {size: 10**12 // size for size in range(1, 2049)}
    steps = list(plan_best_fit(counts, 2048))
    assert sum(step.n_bins * step.per_bin for step in steps) == sum(counts.values())
    assert len(steps) < 20_000


def test_tree_stays_shallow_for_sorted_remaining_capacities():
    assert (
        len(list(plan_best_fit(dict.fromkeys(range(20_001, 25_001), 1), 40_000)))
        == 5_000
    )


def test_rank_within_key_spreads_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = materialize(
        make_df(spark, "key int, value int", [(1, None)] * 900 + [(2, 5), (2, 4)])
    )
    ranked = rank_within_key(df, "key", ["value"], "rank")
    assert collect_sorted_rows(ranked) == [
        *((1, None, rank) for rank in range(900)),
        (2, 4, 0),
        (2, 5, 1),
    ]
    partition_counts = ranked.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 450


def test_assign_shards_packs_groups_by_best_fit(spark):
    texts = ["aaa", "aaa", "bbbbb", "cccc", "ddd", "ee", "f" * 12]
    docs = documents(spark, enumerate(texts))
    sharded = assign_shards(docs, col("text"), length("text"), capacity=10)
    assert collect_sorted_rows(sharded, "doc_id", "shard", "slot") == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 2, 0),
        (3, 1, 2),
        (4, 2, 1),
        (5, 2, 2),
        (6, 0, 0),
    ]


def test_fixed_shard_count_isolates_oversized_group_and_balances_other_shards(
    spark, configure
):
    rows = [(n, make_text(n % 300, 1 + n % 300)) for n in range(600)] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    columns = ("shard", "slot", "doc_id", "text")
    sharded = collect_sorted_rows(
        assign_shards(docs, col("text"), length("text"), shards=5), *columns
    )
    assert sort_rows(row[2:] for row in sharded) == sort_rows(rows)
    assert len({(shard, text) for shard, _, _, text in sharded}) == len(
        {text for _, text in rows}
    )
    sizes, row_counts = Counter(), Counter()
    for shard, slot, _, text in sharded:
        assert slot == row_counts[shard]
        sizes[shard] += len(text or "")
        row_counts[shard] += 1
    assert row_counts[0] == 1 and sorted(row_counts) == [0, 1, 2, 3, 4]
    assert max(sizes[n] for n in range(1, 5)) < 1.01 * min(sizes.values())

    configure(NO_BROADCASTS)
    resharded = assign_shards(
        docs.repartition(2), col("text"), length("text"), shards=5
    )
    assert collect_sorted_rows(resharded, "shard", "doc_id") == sort_rows(
        (row[0], row[2]) for row in sharded
    )


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_assign_shards_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), col("text"), length("text"), **limits)
