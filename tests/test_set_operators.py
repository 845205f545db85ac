"""Compare set overlaps and co-occurrence counts with brute-force results on data with skewed item frequencies."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from larder.operators import itemsets, measures, overlap
from larder.operators.best_pairs import (
    AdamicAdarLinkPredictor,
    find_identical_pairs,
    find_most_similar_pairs,
    estimate_similarity_threshold,
)
from larder.operators.measures import (
    ADAMIC_ADAR,
    COMMON_ITEMS,
    JACCARD,
    SimilarityMeasure,
    compute_pair_overlaps,
    with_adamic_adar_weights,
)
from larder.operators.overlap import find_top_matches
from larder.plans.scratch import materialize
from tests.compare import assert_same_rows
from tests.samples import table


def generate_item_sets(num_nodes: int = 70) -> dict[int, set[int]]:
    """Generate random sets with six high-frequency items, plus one set of nearly all items and two duplicate sets."""
    rng = random.Random(5)
    item_sets = {
        node: {hub_item for hub_item in range(6) if rng.random() < 0.8 / (hub_item + 1)}
        | {rng.randrange(6, 60) for _ in range(rng.randrange(4))}
        for node in range(num_nodes)
    }
    return item_sets | {
        num_nodes: set(range(55)),
        num_nodes + 1: item_sets[3],
        num_nodes + 2: item_sets[3],
    }


def create_item_sets_df(
    spark, item_sets: dict[int, set[int]], schema: str = "node bigint, item bigint"
):
    return materialize(
        table(
            spark,
            schema,
            [(node, item) for node in item_sets for item in item_sets[node]],
        )
    )


def compute_pairwise_scores(
    item_sets: dict[int, set[int]], measure: SimilarityMeasure
) -> list[tuple]:
    """Return (node, other, common, score) for every pair that shares an item, sorted by descending score."""
    item_counts = Counter(item for items in item_sets.values() for item in items)
    scored_pairs = []
    for node, other in permutations(item_sets, 2):
        if common := item_sets[node] & item_sets[other]:
            scores = {
                COMMON_ITEMS: len(common),
                JACCARD: len(common) / len(item_sets[node] | item_sets[other]),
                ADAMIC_ADAR: sum(1 / math.log(item_counts[item]) for item in common),
            }
            scored_pairs.append((node, other, len(common), scores[measure]))
    return sorted(scored_pairs, key=lambda row: (-round(row[3], 6), row[0], row[1]))


def get_top_k_per_node(scored_pairs: list[tuple], k: int) -> list[tuple]:
    ranks, top_matches = Counter(), []
    for node, *rest in scored_pairs:
        ranks[node] += 1
        if ranks[node] <= k:
            top_matches.append((node, ranks[node], *rest))
    return top_matches


@pytest.mark.parametrize(
    "measure",
    [COMMON_ITEMS, JACCARD, ADAMIC_ADAR],
    ids=["common", "jaccard", "adamic_adar"],
)
def test_top_matches_are_exact_with_hub_items(spark, measure):
    item_sets = generate_item_sets()
    actual_df = find_top_matches(
        create_item_sets_df(spark, item_sets), measure, k=3, hub_size=5
    )
    assert_same_rows(
        actual_df.collect(),
        get_top_k_per_node(compute_pairwise_scores(item_sets, measure), 3),
    )


def test_hubs_over_profile_limit_are_matched_individually(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(overlap, "MAX_PROFILE", 2)
    item_sets = generate_item_sets()
    actual_df = find_top_matches(
        create_item_sets_df(spark, item_sets), JACCARD, k=3, hub_size=5
    )
    assert_same_rows(
        actual_df.collect(),
        get_top_k_per_node(compute_pairwise_scores(item_sets, JACCARD), 3),
    )


def test_excluded_pairs_are_replaced_by_next_best_matches(spark):
    item_sets = generate_item_sets()
    excluded = {
        pair
        for pair in permutations(item_sets, 2)
        if sum(pair) % 7 == 0 or (70 in pair and min(pair) < 60)
    }
    excluded_df = table(spark, "node bigint, other bigint", excluded)
    actual_df = find_top_matches(
        create_item_sets_df(spark, item_sets),
        ADAMIC_ADAR,
        k=3,
        excluded=excluded_df,
        hub_size=5,
    )
    allowed = [
        row
        for row in compute_pairwise_scores(item_sets, ADAMIC_ADAR)
        if row[:2] not in excluded
    ]
    assert_same_rows(actual_df.collect(), get_top_k_per_node(allowed, 3))


def test_pair_overlaps_are_exact_for_list_and_lookup_strategies(spark, monkeypatch):
    monkeypatch.setattr(measures, "MAX_LISTED", 3)
    item_sets = generate_item_sets() | {999: set()}
    overlaps = {
        row[:2]: row[2:] for row in compute_pairwise_scores(item_sets, ADAMIC_ADAR)
    }
    pairs = list(combinations(item_sets, 2))
    expected = [
        (
            *pair,
            sum(len(item_sets[node]) for node in pair),
            *overlaps.get(pair, (0, 0.0)),
        )
        for pair in pairs
    ]
    actual_df = compute_pair_overlaps(
        with_adamic_adar_weights(create_item_sets_df(spark, item_sets)),
        table(spark, "node bigint, other bigint", pairs),
    )
    assert_same_rows(actual_df.collect(), expected)


def test_identical_pairs_are_selected_in_id_order(spark):
    item_sets = generate_item_sets()
    identical_pairs = [
        (node, other, score)
        for node, other, _, score in compute_pairwise_scores(item_sets, JACCARD)
        if score == 1
    ]
    assert_same_rows(
        find_identical_pairs(create_item_sets_df(spark, item_sets), 7).collect(),
        identical_pairs[:7],
    )


def test_threshold_pruning_preserves_most_similar_pairs(spark):
    item_sets = {
        node: items | {1_000 + node} for node, items in generate_item_sets().items()
    }
    expected = [
        (node, other, score)
        for node, other, _, score in compute_pairwise_scores(item_sets, JACCARD)
    ][:41]
    threshold = estimate_similarity_threshold(create_item_sets_df(spark, item_sets), 41)
    assert 0 < threshold <= expected[-1][2]
    assert_same_rows(
        find_most_similar_pairs(
            create_item_sets_df(spark, item_sets), 41, threshold, hub_size=20
        ).collect(),
        expected,
    )


def test_threshold_pruning_preserves_top_predicted_links(spark):
    item_sets = generate_item_sets()
    predictor = AdamicAdarLinkPredictor(create_item_sets_df(spark, item_sets), 10)
    expected = [
        (node, other, score)
        for node, other, _, score in compute_pairwise_scores(item_sets, ADAMIC_ADAR)
        if node < other
    ]
    assert 0 < predictor.bar() <= expected[9][2] + 1e-9
    assert_same_rows(predictor.best(predictor.bar()).collect(), expected[:10])


def test_top_pairs_include_rare_items_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_SEED_ITEMS", 3)
    baskets = {
        basket: dict.fromkeys(items, 1)
        for basket, items in generate_item_sets().items()
    } | {99: {100: 5, 101: 6}}
    pair_counts, basket_counts = Counter(), Counter()
    for item_counts in baskets.values():
        for first, second in combinations(sorted(item_counts), 2):
            pair_counts[first, second] += item_counts[first] * item_counts[second]
            basket_counts[first, second] += 1
    expected_pairs = sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair))[
        :3
    ]
    line_items = [
        (basket, *line_item)
        for basket, item_counts in baskets.items()
        for line_item in item_counts.items()
    ]
    actual_df = itemsets.top_pairs(
        table(spark, "basket bigint, item bigint, copies bigint", line_items), 3
    )
    assert (100, 101) in expected_pairs
    assert_same_rows(
        actual_df.collect(),
        [
            (rank, *pair, pair_counts[pair], basket_counts[pair])
            for rank, pair in enumerate(expected_pairs, start=1)
        ],
    )


def test_frequent_itemset_counts_include_oversized_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "TILE_ROWS", 5)
    baskets = generate_item_sets()
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    actual_df = itemsets.find_frequent_itemsets(
        create_item_sets_df(spark, baskets, "basket bigint, item bigint"),
        min_count=3,
        max_size=3,
    )
    assert_same_rows(
        actual_df.collect(),
        [(list(items), count) for items, count in counts.items() if count >= 3],
    )
