"""Test heuristics on adversarial inputs: noisy graphs, oversized LSH buckets and high-frequency products."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from larder.operators.measures import ADAMIC_ADAR, JACCARD
from larder.operators.overlap import find_top_matches
from larder.plans.concurrent import map_jobs
from larder.plans.scratch import materialize
from larder.queries import network, similarity
from tests.compare import run_sql, assert_same_rows
from tests.samples import make_fact, make_resale, table, write_exports
from tests.scale import measured_traffic
from tests.test_open_results import assert_modularity_near_baseline
from tests.test_set_operators import (
    compute_pairwise_scores,
    create_item_sets_df,
    get_top_k_per_node,
)


def write_resale_exports(tmp_path_factory, pairs) -> str:
    return write_exports(
        tmp_path_factory.mktemp("trade"),
        pricing_facts=[make_resale(*pair) for pair in pairs],
    )


def write_basket_exports(tmp_path_factory, baskets: list) -> str:
    facts = [
        make_fact(customer, str(product))
        for customer, products in enumerate(baskets)
        for product in products
    ]
    return write_exports(tmp_path_factory.mktemp("shop"), pricing_facts=facts)


def make_staple_baskets(scale: int) -> list[tuple]:
    """Build small baskets with one or two of seven staples, and large ones with all seven plus three unique items."""
    small_baskets = (
        [*combinations(range(7), 1), *combinations(range(7), 2)] * 12 * scale
    )
    return small_baskets + [
        (*range(7), f"{i}a", f"{i}b", f"{i}c") for i in range(400 * scale)
    ]


def pad_with_triangles(edges: list[tuple], id_offset: int) -> list[tuple]:
    triangle_edges = [
        pair
        for start in range(0, 30_000, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    return triangle_edges + [(id_offset + src, id_offset + dst) for src, dst in edges]


@pytest.fixture(scope="module")
def noisy_circles(tmp_path_factory) -> str:
    rng, pairs = random.Random(2), set()
    for seller in (rng.randrange(2_000) for _ in range(16_000)):
        pairs.add(
            (
                seller,
                (
                    rng.randrange(2_000)
                    if rng.random() < 0.6
                    else seller // 100 * 100 + rng.randrange(100)
                ),
            )
        )
    return write_resale_exports(tmp_path_factory, pairs)


@pytest.fixture(scope="module")
def random_trade(tmp_path_factory) -> str:
    rng = random.Random(2)
    return write_resale_exports(
        tmp_path_factory,
        {(rng.randrange(1_000), rng.randrange(1_000)) for _ in range(8_000)},
    )


@pytest.fixture(scope="module")
def staples(tmp_path_factory) -> str:
    return write_basket_exports(tmp_path_factory, make_staple_baskets(1))


@pytest.fixture(scope="module")
def many_staples(tmp_path_factory) -> str:
    return write_basket_exports(tmp_path_factory, make_staple_baskets(10))


@pytest.fixture(scope="module")
def few_products(tmp_path_factory) -> str:
    """Write exports where every LSH bucket contains many equal-sized sets, only about 1% of which match."""
    rng = random.Random(1)
    baskets = [
        (*rng.sample(range(14), 4), f"{i}a", f"{i}b", f"{i}c") for i in range(3_000)
    ]
    return write_basket_exports(tmp_path_factory, baskets)


@pytest.fixture(scope="module")
def star_with_low_ids(tmp_path_factory) -> str:
    return write_resale_exports(
        tmp_path_factory, pad_with_triangles([(0, leaf) for leaf in range(1, 40)], -100)
    )


@pytest.fixture(scope="module")
def star_with_high_ids(tmp_path_factory) -> str:
    return write_resale_exports(
        tmp_path_factory,
        pad_with_triangles([(0, leaf) for leaf in range(1, 40)], 2**40),
    )


@pytest.fixture(scope="module")
def star_and_chain(tmp_path_factory) -> str:
    return write_resale_exports(
        tmp_path_factory,
        [(0, leaf) for leaf in range(1, 30)] + list(pairwise(range(100, 114))),
    )


@pytest.mark.runs(
    network.customer_communities,
    network.community_profiles,
    on=["noisy_circles", "random_trade"],
)
def test_detects_communities_in_noisy_graphs(result, folder):
    community_by_customer = dict(result.select("customer_id", "community_id").collect())
    assert_modularity_near_baseline(
        run_sql(folder, "SELECT seller, buyer FROM resales ORDER BY ALL"),
        community_by_customer,
        0.95,
    )


@pytest.mark.runs(similarity.approx_similar_customers, on=["staples", "many_staples"])
def test_recall_is_high_when_small_and_large_sets_share_buckets(result, folder):
    """Every customer in these datasets has more than ten matches."""
    assert result.filter("similarity >= 0.3").distinct().count() >= 0.9 * 10 * len(
        run_sql(folder, "FROM customers")
    )


@pytest.mark.runs(similarity.approx_similar_customers, on=["few_products"])
def test_recall_is_high_in_oversized_buckets(result, folder):
    match_counts = run_sql(
        folder,
        "SELECT count(*) FROM customer_overlaps WHERE jaccard >= 0.3 GROUP BY customer_id",
    )
    assert result.filter("similarity >= 0.3").distinct().count() >= 0.9 * sum(
        min(count, 10) for (count,) in match_counts
    )


@pytest.mark.runs(
    network.approx_resale_brokers,
    on=["star_with_low_ids", "star_with_high_ids", "star_and_chain"],
)
def test_total_betweenness_is_accurate_when_concentrated_in_few_nodes(case, result):
    star_and_chain_total = 29 * 28 + sum(
        2 * (dst - src - 1) for src, dst in combinations(range(14), 2)
    )
    node_count, total = result.selectExpr("count(*)", "sum(betweenness)").first()
    expected = star_and_chain_total if case[1] == "star_and_chain" else 39 * 38
    assert total == pytest.approx(
        expected / (node_count - 1) / (node_count - 2), rel=0.2
    )


def test_shuffle_scales_linearly_with_hot_item_and_shared_exclusions(spark):
    def measure_peak_shuffle(num_buyers: int) -> int:
        excluded_pairs = [
            pair
            for buyer in range(25, num_buyers)
            for trader in range(25)
            for pair in ((buyer, trader), (trader, buyer))
        ]
        item_sets_df = create_item_sets_df(spark, dict.fromkeys(range(num_buyers), {0}))
        excluded_df = materialize(
            table(spark, "node bigint, other bigint", excluded_pairs)
        )
        with measured_traffic(spark) as metrics:
            matches = (
                find_top_matches(item_sets_df, ADAMIC_ADAR, 10, excluded_df)
                .filter("node > 40")
                .collect()
            )
        assert Counter(row.other for row in matches) == dict.fromkeys(
            range(25, 35), num_buyers - 41
        )
        return max(metrics.shuffled)

    small_peak, large_peak = map_jobs(spark, measure_peak_shuffle, [2_000, 4_000])
    assert small_peak < 2_000**2 / 10 and large_peak < 2.2 * small_peak


def test_dense_overlap_avoids_all_pairs_shuffle(spark):
    rng = random.Random(0)
    item_sets = {node: set(rng.sample(range(40), 12)) for node in range(1_000)}
    with measured_traffic(spark) as metrics:
        matches = find_top_matches(
            create_item_sets_df(spark, item_sets), JACCARD, 3, hub_size=64
        ).collect()
    assert_same_rows(
        matches, get_top_k_per_node(compute_pairwise_scores(item_sets, JACCARD), 3)
    )
    assert max(metrics.shuffled) < 1_000**2 / 3
