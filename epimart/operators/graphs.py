"""Graph algorithms for chains, hierarchies and connected components of any depth.

Each algorithm runs O(log depth) iterations, keeps about one row of state per node or edge, and
checkpoints it to shared storage after every iteration, replacing the previous checkpoint. The
transitive closure is never materialized, and nodes with high in-degree are salted to avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from epimart.operators.joins import join_salted
from epimart.storage.scratch import make_rolling_checkpointer


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to each chain's terminal node.

    Returns ``node``, the terminal ``target`` and the number of ``hops``. The last two are null if
    the chain enters a cycle. Uses pointer jumping: each unresolved node appends its target's path.
    """
    first_hop = edges.select("node", "target", lit(1).cast("long").alias("hops"))
    paths = first_hop.withColumn("is_open", lit(True))
    prev_unresolved = None
    checkpoint = make_rolling_checkpointer(edges.sparkSession)
    while True:
        target_paths = paths.select(
            col("node").alias("target"),
            struct("target", "hops", "is_open").alias("ahead"),
        )
        extended = join_salted(paths, target_paths, ["target"], "left").select(
            "node",
            coalesce("ahead.target", "target").alias("target"),
            (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
            coalesce("ahead.is_open", lit(False)).alias("is_open"),
        )
        paths = checkpoint(extended)
        n_unresolved = paths.filter("is_open").count()
        # Each iteration resolves a node in every acyclic chain, so no progress means only cycles.
        if n_unresolved in (0, prev_unresolved):
            break
        prev_unresolved = n_unresolved
    is_resolved = ~col("is_open")
    return paths.select(
        "node", *(when(is_resolved, col(c)).alias(c) for c in ("target", "hops"))
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum ``weight`` over each ``node`` and all its descendants in the ``parent`` hierarchy.

    Returns ``node``, ``weight``, ``members`` (subtree size, including the node) and ``total``. A
    null or unknown parent marks a root. A node on a cycle counts all nodes that reach the cycle.
    """
    known_parents = nodes.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    initial_state = _look_up(nodes, known_parents, "parent").select(
        "node",
        "weight",
        "ancestor",
        col("node").alias("least_passed"),
        lit(1).cast("long").alias("members"),
        col("weight").alias("total"),
    )
    checkpoint = make_rolling_checkpointer(nodes.sparkSession)
    state = checkpoint(initial_state)
    hops = 1
    n_active = _count_active_nodes(state)
    prev_active = None
    # Only nodes that lead into a cycle stay active indefinitely. Stop once the active count is
    # stable and the number of hops has reached it.
    while n_active and (n_active != prev_active or hops < n_active):
        state = checkpoint(_pointer_jump(state))
        hops, n_active, prev_active = hops * 2, _count_active_nodes(state), n_active
    if n_active:
        state = _resolve_cycles(state)
    return state.select("node", "weight", "members", "total")


def _look_up(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Run a salted left join. Rows with a null key (eventually nearly all) skip the shuffle."""
    has_key = col(join_key).isNotNull()
    joined = join_salted(rows.filter(has_key), lookup, [join_key], "left")
    return joined.unionByName(rows.filter(~has_key), allowMissingColumns=True)


def _count_active_nodes(state: DataFrame) -> int:
    return state.filter(col("ancestor").isNotNull()).count()


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Advance each node from its n-th to its 2n-th ancestor and extend its sums to 2n levels.

    Sums on a cycle count nodes repeatedly. They are replaced later, so overflow is tolerated.
    """
    ancestors = state.select(
        col("node").alias("ancestor"), struct("ancestor", "least_passed").alias("above")
    )
    sums = struct(*(try_sum(name).alias(name) for name in ("members", "total")))
    descendant_totals = state.groupBy(col("ancestor").alias("node")).agg(
        sums.alias("below")
    )
    return (
        _look_up(state, ancestors, "ancestor")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "weight",
            "above.ancestor",
            least("least_passed", "above.least_passed").alias("least_passed"),
            try_add("members", coalesce("below.members", lit(0))).alias("members"),
            try_add("total", coalesce("below.total", lit(0))).alias("total"),
        )
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Assign each node on a cycle the totals over all nodes that reach that cycle.

    At this point every remaining ancestor is on a cycle, identified by its minimum visited node.
    """
    cycle_ids = state.selectExpr("node AS ancestor", "least_passed AS cycle")
    active_nodes = join_salted(state, cycle_ids, ["ancestor"], "inner")
    totals = struct(count("*").alias("members"), F.sum("weight").alias("total"))
    cycle_totals = active_nodes.groupBy("cycle").agg(totals.alias("whole"))
    cycle_nodes = active_nodes.select(col("ancestor").alias("node"), "cycle").distinct()
    return state.join(
        cycle_nodes.join(cycle_totals, "cycle"), "node", "left"
    ).withColumns(
        {name: coalesce(f"whole.{name}", name) for name in ("members", "total")}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node. That
    node can be heavily skewed, so both steps use salted joins. ``edges`` should be cheap to reread.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    checkpoint = make_rolling_checkpointer(edges.sparkSession)
    while True:
        oriented_edges = checkpoint(
            _small_star(_large_star(oriented_edges), oriented_edges)
        )
        if oriented_edges.filter("moved").isEmpty():
            break
    endpoints = explode(array("high", "low"))
    return oriented_edges.select(
        endpoints.alias("node"), col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_salted(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, prev_edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour.

    ``prev_edges``, the large-star input, has the same ``high`` keys and needs no join to count.
    """
    is_not_min = col("low") != col("least")
    return (
        join_salted(
            edges, _min_neighbours(edges), ["high"], "inner", counted=prev_edges
        )
        .select(
            when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_not_min).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
