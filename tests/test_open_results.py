"""Validate queries without a unique correct result against invariants and error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from larder.analytics import tracking
from larder.plans.concurrent import map_jobs
from larder.queries import baskets, models, network, places, similarity
from larder.queries.plain_sql import load_statements
from larder.sources.store import Store
from tests import brute_force
from tests.compare import run_sql, assert_matches_sql, assert_same_rows
from tests.samples import make_resale, write_exports


def assert_shortest_paths(folder: str, requests: list[tuple], steps: list) -> None:
    edges = run_sql(folder, "SELECT * FROM walkable")
    edge_types = {(tuple(edge[1:3]), tuple(edge[3:])): edge[0] for edge in edges}
    adjacency = brute_force.build_adjacency(edge_types)
    for request_id, *endpoints in requests:
        source, target = (("Customer", str(endpoint)) for endpoint in endpoints)
        hops = brute_force.bfs_distances(adjacency, source).get(target)
        rows = sorted(row[1:] for row in steps if row[0] == request_id)
        assert [row[:2] for row in rows] == (
            [(step, hops) for step in range(hops + 1)] if hops else []
        )
        if nodes := [row[2:4] for row in rows]:
            assert (nodes[0], nodes[-1]) == (source, target)
            assert [row[4] for row in rows] == [
                None,
                *(edge_types[edge] for edge in pairwise(nodes)),
            ]


def assert_modularity_near_baseline(
    edges: list[tuple], assignments: dict, min_ratio: float
) -> None:
    adjacency = brute_force.build_adjacency(edges)
    members = defaultdict(set)
    for node, community_id in assignments.items():
        members[community_id].add(node)
    assert all(
        nodes <= brute_force.bfs_distances(adjacency, min(nodes)).keys()
        for nodes in members.values()
    )
    baseline = brute_force.modularity(edges, brute_force.sequential_louvain(edges))
    assert brute_force.modularity(edges, assignments) >= min_ratio * baseline


@pytest.mark.runs(network.shortest_path, on=["awkward", "medium"])
def test_shortest_path(result, folder):
    steps = [(0, *row) for row in result.collect()]
    assert_shortest_paths(folder, [(0, 232, 233)], steps)


@pytest.mark.runs(network.shortest_path_edges, on=["awkward", "medium"])
def test_shortest_path_edges_are_contiguous_and_exist_in_graph(result, folder):
    rows = sorted(result.collect())
    endpoints = [
        (row[3:5], row[5:7]) if row.forward else (row[5:7], row[3:5]) for row in rows
    ]
    assert all(dst == next_src for (_, dst), (next_src, _) in pairwise(endpoints))
    steps = [
        (0, row.step, row.hops, *dst, row.rel_type)
        for row, (_, dst) in zip(rows, endpoints)
    ]
    assert_shortest_paths(
        folder, [(0, 232, 233)], [(0, 0, len(rows), *endpoints[0][0], None), *steps]
    )
    stored_edges = run_sql(
        folder,
        """SELECT 'PURCHASED', customer_id::TEXT, product_id, purchase_date, quantity, unit_price FROM purchases
           UNION ALL SELECT 'SOLD_TO', seller::TEXT, buyer::TEXT, selling_date, NULL, NULL FROM resales
           UNION ALL SELECT 'LOCATED_AT', customer_id::TEXT, location_id::TEXT, NULL, NULL, NULL FROM homes""",
    )
    assert {repr((row.rel_type, row.src, row.dst, *row[8:])) for row in rows} <= set(
        map(repr, stored_edges)
    )


@pytest.mark.runs(network.shortest_paths_batch, on=["awkward", "medium"])
def test_shortest_paths_batch(result, folder):
    steps = [tuple(row) for row in result.collect()]
    assert_shortest_paths(folder, run_sql(folder, "SELECT * FROM path_requests"), steps)


@pytest.mark.runs(network.pagerank_converged, on=["awkward", "medium"])
def test_pagerank_converged(result, folder):
    nodes = run_sql(folder, "SELECT 'Customer', customer_id::TEXT FROM customers")
    nodes += run_sql(folder, "SELECT 'Product', product_id FROM products")
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for customer, product in run_sql(
        folder, "SELECT customer_id::TEXT, product_id FROM purchases"
    ):
        weights[index["Customer", customer], index["Product", product]] += 1
    weights += weights.T
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    exact = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions, np.full(len(nodes), 0.15)
    )
    actual = {(row.label, row.node_id): row.score for row in result.collect()}
    assert actual == pytest.approx(dict(zip(nodes, exact)), rel=1e-3)


@pytest.mark.runs(network.customer_communities, on=["awkward", "small", "medium"])
def test_customer_communities(result, folder):
    rows = result.collect()
    assert_same_rows(
        [row[:1] for row in rows], run_sql(folder, "SELECT customer_id FROM customers")
    )
    assert [row.community_id for row in rows] == sorted(
        row.community_id for row in rows
    )
    assignments = dict(rows)
    assert all(
        assignments[community_id] == community_id <= customer
        for customer, community_id in rows
    )
    assert_modularity_near_baseline(
        run_sql(folder, "SELECT seller, buyer FROM resales ORDER BY ALL"),
        assignments,
        0.95,
    )


def test_communities_and_embeddings_do_not_depend_on_partitioning(spark, awkward):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    queries = (
        network.customer_communities,
        network.purchase_communities,
        models.learned_customer_embeddings,
    )
    runs = [(query, session) for query in queries for session in (spark, other_session)]
    results = map_jobs(spark, lambda run: run[0](run[1], awkward).collect(), runs)
    assert results[0] == results[1] and sorted(results[2]) == sorted(results[3])
    assert np.allclose(
        *([row.embedding for row in sorted(rows)] for rows in results[4:])
    )


@pytest.mark.runs(network.purchase_communities, on=["awkward", "medium"])
def test_purchase_communities(result, folder):
    pairs = run_sql(
        folder, "SELECT customer_id::TEXT, product_id FROM purchases ORDER BY ALL"
    )
    edges = [
        (("Customer", customer), ("Product", product)) for customer, product in pairs
    ]
    rows = result.collect()
    assert_same_rows(
        [row[:2] for row in rows], {node for edge in edges for node in edge}
    )
    assert_modularity_near_baseline(
        edges, {row[:2]: row.community_id for row in rows}, 0.9
    )


@pytest.mark.runs(network.community_profiles, on=["awkward", "small"])
def test_community_profiles_are_consistent_with_assignments(result, folder):
    rows = result.collect()
    assignments = {row.customer_id: row.community_id for row in rows}
    resales = run_sql(folder, "SELECT seller, buyer FROM resales")
    purchases = run_sql(
        folder,
        "SELECT customer_id, category FROM purchases JOIN products USING (product_id)",
    )
    expected = []
    for customer in {node for edge in resales for node in edge}:
        members = {
            other
            for other in assignments
            if assignments[other] == assignments[customer]
        }
        edge_counts = Counter(
            (seller in members) + (buyer in members) for seller, buyer in resales
        )
        category_counts = Counter(
            category
            for buyer, category in purchases
            if buyer in members and category is not None
        )
        top_category = min(
            category_counts,
            key=lambda category: (-category_counts[category], category),
            default=None,
        )
        expected.append(
            (
                customer,
                min(members),
                len(members),
                edge_counts[2],
                edge_counts[1],
                top_category,
            )
        )
    assert_same_rows(rows, expected)
    assert_modularity_near_baseline(sorted(resales), assignments, 0.95)


def test_community_tracking_keeps_ids_stable_and_reports_merges_and_splits(
    spark, tmp_path
):
    def make_clique(*customers: int, days: int = 1) -> list[dict]:
        return [
            make_resale(*pair, day)
            for pair in combinations(customers, 2)
            for day in range(1, days + 1)
        ]

    folder = write_exports(
        tmp_path,
        pricing_facts=make_clique(10, 11, 12)
        + make_clique(20, 21, 22)
        + make_clique(30, 31)
        + make_clique(50, 51, 52, 53, 54),
        pricing_facts_next=[
            *make_clique(1, 10, 11, 12),
            *make_clique(20, 21, 22, 30, 31),
            *make_clique(40, 41),
            *make_clique(50, 51, 52, days=20),
            *make_clique(53, 54, days=30),
        ],
    )
    events_df = network.community_tracking(spark, folder, output=f"{folder}/store")
    expected = [
        ("2-10", "continued", None, 4),
        ("2-20", "continued", None, 5),
        ("2-30", "merged_into", "2-20", 2),
        ("4-40", "created", None, 2),
        ("2-50", "continued", None, 3),
        ("4-53", "created", None, 2),
        ("4-53", "split_from", "2-50", 2),
    ]
    assert_same_rows(events_df.collect(), expected)
    assignments = dict(
        Store(spark, f"{folder}/store")[tracking.COMMUNITY_MEMBERS]
        .drop("resales")
        .collect()
    )
    assert (assignments[1], assignments[31], assignments[54]) == (
        "2-10",
        "2-20",
        "4-53",
    )


@pytest.mark.runs(similarity.approx_similar_customers, on=["awkward", "medium"])
def test_approx_similar_customers(result, folder):
    matches = run_sql(
        folder,
        "SELECT customer_id, other_id, jaccard FROM customer_overlaps WHERE jaccard >= 0.3",
    )
    rows = [tuple(row) for row in result.collect()]
    assert set(rows) <= set(matches) and len(set(rows)) == len(rows)
    assert max(Counter(row[0] for row in rows).values()) <= 10
    assert len(rows) >= 0.9 * sum(
        min(count, 10) for count in Counter(row[0] for row in matches).values()
    )


@pytest.mark.runs(places.nearest_customer_lists, on=["awkward"])
def test_nearest_customer_lists_match_flat_rows_in_rank_order(result, folder):
    exploded_df = result.selectExpr("*", "posexplode(nearest_customers)")
    ranked_df = exploded_df.selectExpr(
        "customer_id", "location_id", "pos + 1 AS rank", *result.columns[2:5], "col"
    )
    flattened_df = (
        ranked_df.withColumn("col", ranked_df.col.dropFields("rank"))
        .select("*", "col.*")
        .drop("col")
    )
    coordinate_cols = ["neighbour_latitude", "neighbour_longitude"]
    assert_matches_sql(
        flattened_df.drop(*coordinate_cols),
        folder,
        load_statements()["nearest_customers"],
    )
    known_locations = run_sql(
        folder, "SELECT location_id, latitude, longitude FROM places"
    )
    neighbour_locations = flattened_df.select(
        "neighbour_location_id", *coordinate_cols
    ).collect()
    assert {repr(tuple(row)) for row in neighbour_locations} <= set(
        map(repr, known_locations)
    )


@pytest.mark.runs(places.approx_nearest_customers, on=["awkward", "medium"])
def test_approx_nearest_customers(result, folder):
    exact = run_sql(
        folder,
        """SELECT customer_id, location_id, row_number() OVER (PARTITION BY customer_id, location_id
           ORDER BY distance_m) AS rank, distance_m FROM home_distances WHERE customer_id <> other_id
           QUALIFY rank <= 5""",
    )
    rows = result.collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact])
    exact_distances = {row[:3]: row[3] for row in exact}
    assert all(
        exact_distances[row[:3]] - 1e-3
        <= row.distance_m
        <= 1.1 * exact_distances[row[:3]] + 1
        for row in rows
    )
    addresses = run_sql(
        folder,
        "SELECT homes.*, latitude, longitude FROM homes JOIN places USING (location_id)",
    )
    coords = {address[:2]: address[2:] for address in addresses}
    assert len({(*row[:2], *row[3:5]) for row in rows}) == len(rows)
    for row in rows:
        assert row.neighbour_id != row.customer_id
        assert row.distance_m == pytest.approx(
            brute_force.great_circle_distance_m(coords[row[:2]], coords[row[3:5]]),
            abs=1e-3,
        )


@pytest.mark.runs(baskets.approx_product_customers, on=["awkward", "medium"])
def test_approx_product_customers(result, folder):
    exact = run_sql(
        folder,
        """SELECT product_id, period, count(DISTINCT customer_id)
           FROM purchases, unnest([strftime(purchase_date, '%Y-%m'), 'all']) AS periods (period) GROUP BY ALL""",
    )
    actual = {row[:2]: row[2] for row in result.collect()}
    assert actual == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.05, abs=2)


@pytest.mark.runs(baskets.approx_frequent_pairs, on=["awkward", "medium"])
def test_approx_frequent_pairs(result, folder):
    counts = run_sql(
        folder,
        "SELECT product_id_1, product_id_2, count(*) FROM basket_pairs GROUP BY ALL",
    )
    total = sum(row[2] for row in counts)
    expected = [row for row in counts if row[2] >= total / 5_000]
    assert_same_rows(result.collect(), expected)


@pytest.mark.runs(network.approx_resale_reach, on=["awkward", "medium"])
def test_approx_resale_reach(result, folder):
    adjacency = brute_force.build_adjacency(
        run_sql(folder, "SELECT a, b FROM contacts")
    )
    level_sizes = {
        node: Counter(brute_force.bfs_distances(adjacency, node).values())
        for node in adjacency
    }
    actual = {row[:2]: row[2] for row in result.collect()}
    exact = {
        (node, hops): sum(level_sizes[node][n] for n in range(hops + 1))
        for node in adjacency
        for hops in range(1, 5)
    }
    assert actual == pytest.approx(exact, rel=0.15, abs=2)
    assert all(
        actual[node, hops] <= actual[node, hops + 1]
        for node in adjacency
        for hops in range(1, 4)
    )


@pytest.mark.runs(network.approx_resale_brokers, on=["awkward", "medium"])
def test_approx_resale_brokers(result, folder):
    exact = brute_force.betweenness(
        brute_force.build_adjacency(run_sql(folder, "SELECT a, b FROM contacts"))
    )
    actual = dict(result.collect())
    assert actual == pytest.approx(exact, abs=0.05)
    assert sum(actual.values()) == pytest.approx(sum(exact.values()), rel=0.2)
    assert all(actual[node] == 0 for node in exact if exact[node] == 0)
