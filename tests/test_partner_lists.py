"""Test that partner lists keep shuffles small and give exact matches for any chunk size or ID type."""

from __future__ import annotations

import random

import pytest

from larder.operators import overlap
from larder.operators.measures import ADAMIC_ADAR, JACCARD
from larder.plans import sizes
from tests.compare import assert_same_rows
from tests.samples import table
from tests.scale import measured_traffic
from tests.test_set_operators import (
    compute_pairwise_scores,
    create_item_sets_df,
    get_top_k_per_node,
    generate_item_sets,
)


def test_shuffle_bytes_per_partner_are_bounded(spark, monkeypatch):
    # Use many tasks, as for a large table, so copies of a list land in different partitions and can't compress together.
    monkeypatch.setattr(sizes, "TASK_ROWS", 1_000)
    rng = random.Random(8)
    item_sets = {
        node: set(rng.sample(range(200), 10))
        for node in rng.sample(range(100_000), 600)
    }
    edges_df = create_item_sets_df(spark, item_sets)
    scored_pairs = compute_pairwise_scores(item_sets, ADAMIC_ADAR)
    with measured_traffic(spark) as metrics:
        actual = overlap.find_top_matches(edges_df, ADAMIC_ADAR, 5).collect()
    assert_same_rows(actual, get_top_k_per_node(scored_pairs, 5))
    assert max(metrics.shuffled_bytes) < 4 * len(scored_pairs)


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        ("bigint", lambda node: (node - 36) * (2**63 // 37)),
        ("int", lambda node: -node),
        ("string", str),
    ],
    ids=["far_apart", "negative", "text"],
)
def test_top_matches_are_exact_for_any_id_type_with_small_lists_and_slices(
    spark, monkeypatch, kind, name
):
    monkeypatch.setattr("larder.operators.partners.SLICE_BYTES", 100)
    monkeypatch.setattr(overlap, "_LIST_LENGTH", 7)
    item_sets = {name(node): items for node, items in generate_item_sets().items()}
    excluded = {(name(node), name(node ^ 1)) for node in range(72)}
    excluded |= {
        pair for node in item_sets for pair in ((node, name(70)), (name(70), node))
    }
    excluded_df = table(spark, f"node {kind}, other {kind}", excluded)
    actual_df = overlap.find_top_matches(
        create_item_sets_df(spark, item_sets, f"node {kind}, item int"),
        JACCARD,
        4,
        excluded_df,
    )
    allowed = [
        row
        for row in compute_pairwise_scores(item_sets, JACCARD)
        if row[:2] not in excluded
    ]
    assert list(dict(actual_df.dtypes).values()) == [
        kind,
        "int",
        kind,
        "bigint",
        "double",
    ]
    assert_same_rows(actual_df.collect(), get_top_k_per_node(allowed, 4))


def test_hub_and_non_hub_matches_are_ranked_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", 1_000)
    item_sets = {node: {0, 1 + node // 20} for node in range(600)}
    edges_df = create_item_sets_df(spark, item_sets)
    with measured_traffic(spark) as metrics:
        actual = overlap.find_top_matches(edges_df, JACCARD, 30, hub_size=50).collect()
    assert_same_rows(
        actual, get_top_k_per_node(compute_pairwise_scores(item_sets, JACCARD), 30)
    )
    assert sum(metrics.shuffled) < len(actual) / 2
