"""Tests comparing graph algorithms with plain Python references, on skewed graphs whose hub node needs salting."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tagflow.operators import graph, joins
from tests.rows import to_multiset, records, make_df_from_tuples


@pytest.fixture(autouse=True)
def as_for_a_large_graph(monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 5)
    monkeypatch.setattr(joins, "COLD_ROWS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.fixture
def edges():
    rng = Random(0)
    pairs = {
        (rng.choice([0, rng.randrange(40)]), rng.randrange(60)) for _ in range(150)
    }
    return sorted((f"n{src}", f"n{dst}") for src, dst in pairs if src != dst)


def make_edges_df(spark, edges):
    return make_df_from_tuples(spark, edges, "src string, dst string")


def test_page_rank(spark, edges):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks = records(graph.page_rank(make_edges_df(spark, edges), steps=7))
    assert {row["node"]: row["score"] for row in ranks} == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("steps", [1, 10])
def test_propagate_labels(spark, edges, steps):
    undirected_edges = sorted({tuple(sorted(edge)) for edge in edges})
    labels = {node: node for pair in undirected_edges for node in pair}
    neighborhoods = {
        node: {
            endpoint for pair in undirected_edges if node in pair for endpoint in pair
        }
        for node in labels
    }
    for _ in range(steps):
        label_counts = {
            node: Counter(labels[neighbor] for neighbor in neighborhoods[node])
            for node in labels
        }
        labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    assert to_multiset(
        graph.propagate_labels(make_edges_df(spark, undirected_edges), steps)
    ) == Counter(labels.items())


def test_shortest_hops_follows_edge_direction_and_breaks_ties_lexicographically(spark):
    edges = [
        ("a", "c"),
        ("a", "b"),
        ("c", "d"),
        ("b", "d"),
        ("d", "a"),
        ("d", "e"),
        ("x", "a"),
    ]
    hops_df = graph.shortest_hops(
        make_edges_df(spark, edges), make_df_from_tuples(spark, [("a",)], "node string")
    )
    expected = [
        ("a", None, 0),
        ("b", "a", 1),
        ("c", "a", 1),
        ("d", "b", 2),
        ("e", "d", 3),
    ]
    assert to_multiset(hops_df) == Counter(expected)


def test_shortest_hops_on_chain_with_back_edges_to_source(spark):
    chain = [f"c{i:02}" for i in range(20)]
    edges = [*pairwise(chain), *((node, chain[0]) for node in chain[1:])]
    hops_df = graph.shortest_hops(
        make_edges_df(spark, edges),
        make_df_from_tuples(spark, [(chain[0],)], "node string"),
    )
    assert to_multiset(hops_df) == Counter(
        zip(chain, [None, *chain[:-1]], range(20), strict=True)
    )


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = Random(0).sample([f"c{i:03}" for i in range(200)], 200)
    leaves = [f"s{i:02}" for i in range(50)]
    pairs = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("y", "x"),
        ("x", "y"),
    ]
    expected = Counter(
        (node, min(component))
        for component in (chain, ["star", *leaves], "xy")
        for node in component
    )
    assert (
        to_multiset(graph.connected_components(make_edges_df(spark, pairs))) == expected
    )
