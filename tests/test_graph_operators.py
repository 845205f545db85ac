"""Test components, cycles, paths, triangles, communities, PageRank and ID assignment against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from larder.operators.components import connected_components
from larder.operators.cycles import strongly_connected_components
from larder.operators.edges import symmetrize_edges
from larder.operators.louvain import louvain
from larder.operators.numbering import NodeIdEncoder, with_global_rank
from larder.operators.pagerank import bipartite_page_rank, converged_page_rank
from larder.operators.paths import hop_counts, shortest_paths
from larder.operators.triangles import count_triangles
from larder.plans.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import table
from tests.scale import measured_traffic

EDGE_SCHEMA = "src bigint, dst bigint"
REQUEST_SCHEMA = "request bigint, source bigint, target bigint"


def generate_skewed_edges(nodes: int = 90, edges: int = 100) -> list[tuple[int, int]]:
    """Generate random edges, a third of them from node 0, plus a chain, a self-loop and extreme node IDs."""
    rng = random.Random(3)
    random_edges = [
        (0 if i % 3 == 0 else rng.randrange(nodes), rng.randrange(nodes))
        for i in range(edges)
    ]
    return [
        *random_edges,
        *pairwise(range(1_000, 1_008)),
        (500, 500),
        (2**63 - 1, -(2**63)),
    ]


def make_undirected_edges(spark, adjacency: dict):
    return table(
        spark,
        EDGE_SCHEMA,
        [(src, dst) for src in adjacency for dst in adjacency[src] if src != dst],
    )


def test_components_are_merged_across_many_small_blocks(spark, as_if_large):
    edges = generate_skewed_edges()
    components_df = connected_components(
        table(spark, EDGE_SCHEMA, edges), block_edges=7
    )
    assert_same_rows(components_df.collect(), brute_force.components(edges))


def test_long_chain_forms_single_component(spark):
    chain_df = (
        spark.range(3_000)
        .selectExpr("id AS src", "id + 1 AS dst")
        .repartition(8, "src")
    )
    components_df = connected_components(chain_df, block_edges=500)
    assert_same_rows(
        components_df.collect(), [(node, 0, 3_001) for node in range(3_001)]
    )


@pytest.mark.parametrize("piece_edges", [4, 1_000])
def test_scc_result_is_independent_of_subgraph_size_threshold(spark, piece_edges):
    cycle_edges = [
        (start + step, start + (step + 1) % 3)
        for start in range(200, 230, 3)
        for step in range(3)
    ]
    edges = [
        *generate_skewed_edges(nodes=30, edges=50),
        *cycle_edges,
        *pairwise(range(200, 230, 3)),
    ]
    components_df = strongly_connected_components(
        table(spark, EDGE_SCHEMA, edges), piece_edges
    )
    assert_same_rows(
        components_df.collect(),
        [row for row in brute_force.components(edges, directed=True) if row[2] > 1],
    )


def test_hop_counts_match_bfs_distances(spark, as_if_large):
    adjacency = brute_force.build_adjacency(generate_skewed_edges())
    hops_df = hop_counts(
        make_undirected_edges(spark, adjacency), table(spark, "node bigint", [(0,)])
    )
    assert dict(hops_df.collect()) == brute_force.bfs_distances(adjacency, 0)


def test_each_multi_hop_search_shuffles_edges_once(spark, as_if_large):
    # Add a dense component so that edge shuffles can be distinguished from node shuffles by row count.
    dense_edges_df = symmetrize_edges(
        spark.range(5_000).selectExpr(
            "100 + id % 100 AS src", "200 + id div 100 AS dst"
        )
    )
    edges_df = materialize(
        make_undirected_edges(
            spark, brute_force.build_adjacency(pairwise(range(5)))
        ).union(dense_edges_df)
    )
    with measured_traffic(spark) as metrics:
        assert hop_counts(edges_df, table(spark, "node bigint", [(0,)])).count() == 5
        assert shortest_paths(
            edges_df, table(spark, REQUEST_SCHEMA, [(0, 0, 4)])
        ).first().path == [0, 1, 2, 3, 4]
    assert sum(row_count >= 10_000 for row_count in metrics.shuffled) == 2


def test_paths_are_valid_and_shortest(spark, as_if_large):
    adjacency = brute_force.build_adjacency(generate_skewed_edges())
    rng = random.Random(1)
    endpoints = [
        (1_000, 1_007),
        (0, 0),
        (0, 777),
        *(rng.sample(sorted(adjacency), 2) for _ in range(60)),
    ]
    requests_df = table(
        spark, REQUEST_SCHEMA, [(i, *pair) for i, pair in enumerate(endpoints)]
    )
    paths = dict(
        shortest_paths(make_undirected_edges(spark, adjacency), requests_df).collect()
    )
    for request_id, (source, target) in enumerate(endpoints):
        hops = brute_force.bfs_distances(adjacency, source).get(target)
        assert (request_id in paths) == bool(hops)
        if path := paths.get(request_id):
            assert (path[0], path[-1], len(path)) == (source, target, hops + 1)
            assert all(dst in adjacency[src] for src, dst in pairwise(path))


def test_tied_shortest_paths_are_sampled_uniformly(spark):
    # Three of the four paths from 0 to 9 pass through node 1.
    edges = [
        (0, 1),
        (0, 2),
        (1, 3),
        (1, 4),
        (1, 5),
        (2, 6),
        (3, 7),
        (4, 7),
        (5, 7),
        (6, 7),
        (7, 8),
        (8, 9),
    ]
    requests_df = table(spark, REQUEST_SCHEMA, [(i, 0, 9) for i in range(800)])
    paths = shortest_paths(
        make_undirected_edges(spark, brute_force.build_adjacency(edges)), requests_df
    ).collect()
    path_counts = Counter(tuple(row.path) for row in paths)
    assert len(path_counts) == 4 and all(
        150 < count < 250 for count in path_counts.values()
    )


def test_triangle_counts_match_brute_force(spark, as_if_large):
    adjacency = brute_force.build_adjacency(
        (src, dst) for src, dst in generate_skewed_edges(nodes=25) if src != dst
    )
    expected = [
        (
            node,
            len(neighbors),
            sum(
                second in adjacency[first]
                for first, second in combinations(neighbors, 2)
            ),
        )
        for node, neighbors in adjacency.items()
    ]
    assert_same_rows(
        count_triangles(make_undirected_edges(spark, adjacency)).collect(), expected
    )


def test_louvain_splits_bridged_triangles_into_two_communities(spark, as_if_large):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (1, 3, 1),
        (4, 5, 1),
        (5, 6, 1),
        (4, 6, 1),
        (3, 4, 1),
    ]
    communities_df = louvain(
        table(spark, "src bigint, dst bigint, weight bigint", edges)
    )
    assert_same_rows(
        communities_df.collect(),
        [(node, 1 if node < 4 else 4, 3) for node in range(1, 7)],
    )


@pytest.mark.parametrize("updates", [3, 4, None])
def test_page_rank_matches_numpy_reference(spark, as_if_large, updates):
    rng = random.Random(2)
    edges = [
        (rng.randrange(30), 30 if i % 3 == 0 else rng.randrange(30, 45), 1 + i % 4)
        for i in range(90)
    ]
    weights = np.zeros((46, 46))
    for src, dst, weight in edges:
        weights[[src, dst], [dst, src]] += weight
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.full(46, 0.15)
    graph = spark.range(46).selectExpr("id AS node", "0.15D AS base"), table(
        spark, f"{EDGE_SCHEMA}, weight bigint", edges
    )
    if updates is None:
        solution = dict(
            enumerate(np.linalg.solve(np.eye(46) - damped_transitions, scores))
        )
        assert dict(converged_page_rank(*graph).collect()) == pytest.approx(
            solution, rel=1e-3
        )
    else:
        for _ in range(updates):
            scores = 0.15 + damped_transitions @ scores
        actual_df = bipartite_page_rank(*graph, updates).filter("node >= 30")
        assert dict(actual_df.collect()) == pytest.approx(
            dict(enumerate(scores[30:], start=30)), rel=1e-12
        )


def test_node_ids_are_unique_despite_hash_collisions(spark):
    keys_df = spark.range(100).selectExpr("string(id) AS key")
    encoder = NodeIdEncoder(keys_df, hash_bits=4)
    id_by_key = dict(encoder.nodes.collect())
    assert len(set(id_by_key.values())) == 100
    assert (
        dict(
            encoder.replace(keys_df.selectExpr("key", "key AS end"), "end")
            .select("key", "end")
            .collect()
        )
        == id_by_key
    )


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(500).selectExpr("id * 7 % 500 AS value")
    assert dict(with_global_rank(unsorted_df, ["value"]).collect()) == {
        value: value + 1 for value in range(500)
    }
