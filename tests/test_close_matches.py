"""Tests for MinHash similarity search when nearly all sets share one high-frequency item."""

from __future__ import annotations

from collections import Counter

from larder.operators.measures import JACCARD
from larder.operators.minhash import find_similar_nodes
from tests.compare import assert_same_rows
from tests.scale import measured_traffic
from tests.test_set_operators import (
    compute_pairwise_scores,
    create_item_sets_df,
    get_top_k_per_node,
    generate_item_sets,
)


def test_finds_small_set_matches_on_hot_item_with_bounded_shuffle(spark):
    item_sets = dict.fromkeys(range(12), {0}) | {
        node: {0, node, -node} for node in range(12, 1_500)
    }
    item_sets_df = create_item_sets_df(spark, item_sets)
    with measured_traffic(spark) as metrics:
        matches = find_similar_nodes(item_sets_df, 0.3, 10).collect()
    assert max(metrics.shuffled) < 50 * len(item_sets)
    assert Counter(row.node for row in matches) == dict.fromkeys(item_sets, 10)
    assert all(
        row.other < 12 and row.score == 1 / len(item_sets[row.node]) for row in matches
    )


def test_finds_all_matches_sharing_rare_items(spark):
    item_sets = generate_item_sets()
    top_matches = get_top_k_per_node(
        [row for row in compute_pairwise_scores(item_sets, JACCARD) if row[3] >= 0.3],
        30,
    )
    expected = [(node, other, score) for node, _, other, _, score in top_matches]
    assert_same_rows(
        find_similar_nodes(create_item_sets_df(spark, item_sets), 0.3, 30).collect(),
        expected,
    )
