"""Tests for the graph operators, compared with reference traversals in plain Python."""

import random

import pytest

from epimart.operators.graphs import (
    connected_components,
    resolve_chains,
    subtree_totals,
)
from epimart.plans.geography.maps import with_connected_components
from epimart.storage import scratch
from tests.support import make_df, collect_sorted_rows


def make_graph_edges(seed):
    """Build a graph with a long chain, a hub, cycles of varying length with tails, and random edges."""
    rng = random.Random(seed)
    edges = {node: node + 1 for node in range(40)}
    edges |= {node: 17 for node in range(100, 160)}
    for start, length in [(200, 1), (220, 2), (240, 11)]:
        edges |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
        edges |= {start - offset: start - offset + 1 for offset in range(1, 6)}
    edges |= {node: rng.randrange(300, 370) for node in range(300, 360)}
    shuffled_ids = rng.sample(range(1000), 1000)
    return {shuffled_ids[node]: shuffled_ids[target] for node, target in edges.items()}


def walk(edges, node):
    """Return the path from ``node``, stopping at a terminal node or before revisiting a node."""
    visited = [node]
    while node in edges and edges[node] not in visited:
        node = edges[node]
        visited.append(node)
    return visited


def find_reachable_nodes(start, get_neighbours):
    visited, frontier = {start}, [start]
    while frontier:
        unvisited = get_neighbours(frontier.pop()) - visited
        visited |= unvisited
        frontier += unvisited
    return visited


@pytest.fixture
def steps(monkeypatch):
    """Record each iteration's checkpoint row count, and assert that only the last checkpoint remains."""
    row_counts = []
    checkpoint_dirs = []
    original_copy = scratch._copy

    def recording_copy(df, path):
        checkpoint_df = original_copy(df, path)
        row_counts.append(checkpoint_df.count())
        checkpoint_dirs.append(path)
        return checkpoint_df

    monkeypatch.setattr(scratch, "_copy", recording_copy)
    yield row_counts
    assert [path for path in checkpoint_dirs if path.exists()] == checkpoint_dirs[-1:]


def test_resolve_chains_matches_reference_traversal(spark, steps):
    edges = make_graph_edges(1)
    paths = [walk(edges, node) for node in sorted(edges)]
    expected = [
        (p[0], None, None) if p[-1] in edges else (p[0], p[-1], len(p) - 1)
        for p in paths
    ]
    assert (
        collect_sorted_rows(
            resolve_chains(make_df(spark, "node int, target int", edges.items()))
        )
        == expected
    )
    assert len(steps) <= 7


def test_subtree_totals_count_each_descendant_once_despite_cycles(spark, steps):
    parents = make_graph_edges(2) | {1000: None}
    nodes = [(node, parent, node * 10**13) for node, parent in parents.items()]
    subtrees = {
        node: [other for other in parents if node in walk(parents, other)]
        for node in parents
    }
    expected = [
        (n, n * 10**13, len(subtrees[n]), sum(subtrees[n]) * 10**13)
        for n in sorted(parents)
    ]
    totals_df = subtree_totals(
        make_df(spark, "node int, parent int, weight long", nodes)
    )
    assert collect_sorted_rows(totals_df) == expected
    assert len(steps) <= 9


def test_connected_components_on_long_shuffled_path_and_random_edges(spark, steps):
    rng = random.Random(3)
    path = rng.sample(range(500), 500)
    edges = list(zip(path, path[1:]))
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)] * 2
    neighbours = {node: set() for edge in edges for node in edge}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = [
        (node, min(find_reachable_nodes(node, neighbours.get)))
        for node in sorted(neighbours)
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )
    assert len(steps) <= 12
    assert max(steps) <= len(edges)


def test_grid_components_use_eight_connectivity(spark):
    rng = random.Random(4)
    cells = {
        (y, x) for y in range(-10, 10) for x in range(-10, 10) if rng.random() < 0.35
    }

    def get_adjacent_cells(cell):
        return cells & {
            (cell[0] + dy, cell[1] + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
        }

    expected = [
        (*cell, *min(find_reachable_nodes(cell, get_adjacent_cells)))
        for cell in sorted(cells)
    ]
    assert (
        collect_sorted_rows(
            with_connected_components(make_df(spark, "cell_y int, cell_x int", cells))
        )
        == expected
    )
