"""Test nearest-neighbour and radius searches against brute-force pairwise results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from larder.operators.nearest import NearestNeighbourIndex, compute_min_owner_distances
from larder.operators.radius import cluster_by_radius, count_owners_within_radius
from larder.plans.scratch import materialize
from larder.queries import places
from larder.queries.plain_sql import load_statements
from tests import brute_force, samples
from tests.brute_force import great_circle_distance_m
from tests.compare import assert_matches_sql, assert_same_rows


def generate_skewed_points() -> list[tuple]:
    """Return (owner, point, site) rows with polar and antimeridian clusters, site and owner skew, and outliers."""
    rng = random.Random(4)
    sites = [(48.2 + rng.gauss(0, 0.01), 16.4 + rng.gauss(0, 0.02)) for _ in range(800)]
    sites += [
        (90 - abs(rng.gauss(0, 0.02)), rng.uniform(-180, 180)) for _ in range(120)
    ]
    sites += [
        (-16.8 + rng.gauss(0, 0.02), rng.gauss(0, 0.02) % 360 - 180) for _ in range(120)
    ]
    sites += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    sites += [sites[0]] * 200 + [
        (90.0, 0.0),
        (90.0, 77.0),
        (-16.8, 180.0),
        (-16.8, -180.0),
    ]
    return [
        (0 if rng.random() < 0.3 else rng.randrange(900), point, site)
        for point, site in enumerate(sites)
    ]


POINTS = generate_skewed_points()
SITES = sorted({site for _, _, site in POINTS})


@pytest.fixture(scope="module")
def points(spark):
    # Disable AQE coalescing so the sorted points span multiple partitions, as they do on a cluster.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    schema = "scope int, owner bigint, point bigint, latitude double, longitude double"
    return materialize(
        samples.table(
            session, schema, [(0, owner, point, *site) for owner, point, site in POINTS]
        )
    )


@pytest.fixture(scope="module")
def outwards() -> dict[int, list[tuple]]:
    """Map each point to all other owners' points as (owner, point, distance) tuples, nearest first."""
    ranked_neighbours = {}
    for owner, point, site in POINTS:
        neighbours = [
            (other_owner, other_point, great_circle_distance_m(site, other_site))
            for other_owner, other_point, other_site in POINTS
            if other_owner != owner
        ]
        ranked_neighbours[point] = sorted(
            neighbours, key=lambda neighbour: (round(neighbour[2], 3), neighbour)
        )
    return ranked_neighbours


@pytest.fixture(scope="module")
def close_sites() -> list[tuple]:
    return [
        (site, other_site)
        for site, other_site in product(SITES, SITES)
        if round(great_circle_distance_m(site, other_site), 3) <= 900
    ]


@pytest.mark.parametrize("one_per_owner", [False, True])
def test_nearest_neighbours_match_brute_force(points, outwards, one_per_owner):
    expected = []
    for point, neighbours in outwards.items():
        deduplicated = {}
        for neighbour in neighbours:
            deduplicated.setdefault(
                neighbour[0] if one_per_owner else neighbour, neighbour
            )
        expected += [
            (point, rank, neighbour[0], neighbour[2])
            for rank, neighbour in zip(range(1, 6), deduplicated.values())
        ]
    actual_df = NearestNeighbourIndex(points, 5, one_per_owner).nearest(points)
    assert_same_rows(
        actual_df.select("point", "rank", "other_owner", "distance_m").collect(),
        expected,
    )


def test_slack_bounds_distance_error_at_every_rank(points, outwards):
    actual = NearestNeighbourIndex(points, 5).nearest(points, slack=0.05).collect()
    assert sorted((row.point, row.rank) for row in actual) == list(
        product(range(len(POINTS)), range(1, 6))
    )
    assert all(
        row.distance_m <= 1.1 * outwards[row.point][row.rank - 1][2] + 0.01
        for row in actual
    )


def test_counts_distinct_owners_within_radius(points, close_sites):
    owners_by_site = defaultdict(set)
    nearby_owners = defaultdict(set)
    for owner, _, site in POINTS:
        owners_by_site[site].add(owner)
    for site, other_site in close_sites:
        nearby_owners[site] |= owners_by_site[other_site]
    assert_same_rows(
        count_owners_within_radius(points, 900).collect(),
        [(*site, len(owners)) for site, owners in nearby_owners.items()],
    )


def test_radius_clusters_match_connected_components(points, close_sites):
    actual = defaultdict(list)
    expected = defaultdict(list)
    for latitude, longitude, cluster in cluster_by_radius(points, 900).collect():
        actual[cluster].append((latitude, longitude))
    adjacency = brute_force.build_adjacency(close_sites)
    unvisited = set(SITES)
    while unvisited:
        expected[min(unvisited)] = cluster = list(
            brute_force.bfs_distances(adjacency, min(unvisited))
        )
        unvisited -= set(cluster)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_owner_distance_is_minimum_pairwise_point_distance(points):
    sites_by_owner = defaultdict(list)
    for owner, _, site in POINTS:
        sites_by_owner[owner].append(site)
    owner_pairs = list(product(range(12), range(30)))
    expected = [
        (
            owner,
            other_owner,
            min(
                great_circle_distance_m(*site_pair)
                for site_pair in product(
                    sites_by_owner[owner], sites_by_owner[other_owner]
                )
            ),
        )
        for owner, other_owner in owner_pairs
        if sites_by_owner[owner] and sites_by_owner[other_owner]
    ]
    owner_pairs_df = samples.table(
        points.sparkSession, "owner bigint, other_owner bigint", owner_pairs
    )
    assert_same_rows(
        compute_min_owner_distances(points, owner_pairs_df).collect(), expected
    )


@pytest.mark.parametrize("query", [places.nearest_buyers, places.nearest_customers])
def test_nearest_queries_match_sql_with_skewed_customer_addresses(
    spark, as_if_large, tmp_path, query
):
    leftover_fields = {"percentage_consumed": 50.0, "expiry_date": places.EXPIRY_CUTOFF}
    export_dir = samples.write_exports(
        tmp_path,
        pricing_facts=[
            samples.make_fact(n % 40, f"product {n % 7}", **leftover_fields)
            for n in range(120)
        ],
        locations=[samples.place(point, *site) for _, point, site in POINTS],
        customer_locations=[
            samples.make_address(owner, point) for owner, point, _ in POINTS
        ],
    )
    assert_matches_sql(
        query(spark, export_dir), export_dir, load_statements()[query.__name__]
    )
