"""Test that pairs and candidates are ranked within partitions and only the top results are shuffled."""

from __future__ import annotations

import random
from itertools import combinations

from larder.learning import recommender
from larder.learning.recommender import Recommender
from larder.operators import overlap
from larder.operators.measures import ADAMIC_ADAR, JACCARD, compute_pair_overlaps
from larder.plans.scratch import materialize
from tests.compare import assert_same_rows
from tests.samples import table
from tests.scale import measured_traffic
from tests.test_set_operators import (
    compute_pairwise_scores,
    create_item_sets_df,
    get_top_k_per_node,
    generate_item_sets,
)


def generate_overlapping_sets() -> dict[int, set[int]]:
    rng = random.Random(4)
    return {node: set(rng.sample(range(150), 8)) for node in range(300)}


def purchases(spark):
    return create_item_sets_df(spark, generate_overlapping_sets()).selectExpr(
        "node AS customer_id", "string(item) AS product_id"
    )


def test_recommendation_candidates_are_not_shuffled_individually(spark, tmp_path):
    purchases_df = purchases(spark)
    with measured_traffic(spark) as metrics:
        Recommender.fit(purchases_df).save(str(tmp_path))
        actual = (
            Recommender.load(spark, str(tmp_path))
            .recommend(purchases_df, k=3)
            .collect()
        )
    assert len(actual) == 3 * 300
    assert max(metrics.shuffled) < 3 * purchases_df.count()


def test_high_degree_customer_threshold_does_not_change_recommendations(
    spark, monkeypatch, tmp_path
):
    purchases_df = purchases(spark).filter("customer_id % 2 = 0 OR product_id < '5'")
    Recommender.fit(purchases_df).save(str(tmp_path))
    model = Recommender.load(spark, str(tmp_path))
    expected = model.recommend(purchases_df).collect()
    monkeypatch.setattr(recommender, "BUSY_CUSTOMER", 6)
    assert_same_rows(model.recommend(purchases_df).collect(), expected)


def test_exclusions_do_not_shuffle_all_pairs(spark, as_if_large):
    item_sets = generate_overlapping_sets()
    excluded = {(node, node ^ 1) for node in item_sets}
    allowed = [
        row
        for row in compute_pairwise_scores(item_sets, ADAMIC_ADAR)
        if row[:2] not in excluded
    ]
    edges_df = create_item_sets_df(spark, item_sets)
    excluded_df = table(spark, "node bigint, other bigint", excluded)
    with measured_traffic(spark) as metrics:
        actual = overlap.find_top_matches(
            edges_df, ADAMIC_ADAR, 5, excluded_df
        ).collect()
    assert_same_rows(actual, get_top_k_per_node(allowed, 5))
    scores = {(row.node, row.other): row.score for row in actual}
    assert all(scores.get(pair[::-1], score) == score for pair, score in scores.items())
    assert max(metrics.shuffled) < len(allowed) / 5


def test_pair_overlaps_do_not_shuffle_weights_or_write_item_lists(spark, as_if_large):
    edges_df = materialize(
        spark.range(50_000).selectExpr(
            "id % 500 AS node", "id AS item", "rand(1) AS weight"
        )
    )
    sampled_pairs = random.Random(6).sample(list(combinations(range(500), 2)), 2_000)
    pairs_df = materialize(table(spark, "node bigint, other bigint", sampled_pairs))
    with measured_traffic(spark) as metrics:
        actual = compute_pair_overlaps(edges_df, pairs_df).collect()
    assert_same_rows(actual, [(*pair, 200, 0, 0.0) for pair in sampled_pairs])
    assert max(metrics.shuffled_bytes) < len(sampled_pairs) * 100 * 9
    assert sum(size > 100_000 for size in metrics.stored_bytes) == 1


def test_similar_nodes_are_ranked_without_shuffling_their_pairs(spark):
    item_sets = generate_overlapping_sets()
    edges_df = create_item_sets_df(spark, item_sets)
    scored_pairs = compute_pairwise_scores(item_sets, JACCARD)
    with measured_traffic(spark) as metrics:
        actual = overlap.find_top_matches(edges_df, JACCARD, 5).collect()
    assert_same_rows(actual, get_top_k_per_node(scored_pairs, 5))
    assert max(metrics.shuffled) < len(scored_pairs) / 5


def test_top_matches_are_exact_with_high_degree_nodes_and_unflagged_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "BUSY_DEGREE", 3)
    monkeypatch.setattr(overlap, "FLAGGED_HUBS", 2)
    item_sets = generate_item_sets()
    excluded = {(node, node ^ 1) for node in item_sets}
    excluded_df = table(spark, "node bigint, other bigint", excluded)
    actual_df = overlap.find_top_matches(
        create_item_sets_df(spark, item_sets), ADAMIC_ADAR, 3, excluded_df, hub_size=5
    )
    allowed = [
        row
        for row in compute_pairwise_scores(item_sets, ADAMIC_ADAR)
        if row[:2] not in excluded
    ]
    assert_same_rows(actual_df.collect(), get_top_k_per_node(allowed, 3))
