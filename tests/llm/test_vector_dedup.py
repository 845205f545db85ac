"""Tests for the embedding similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from larder.llm import plain_sql, queries
from larder.llm.vector_dedup import _PivotIndex, near_duplicate_vectors
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import min_component_labels, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "max_pivots"),
    [(3, 0.995, 100), (7, 0.9, 100), (40, 0.9, 2)],
)
def test_similar_pairs_across_cells_and_tiles_are_counted_exactly_once(
    spark, as_if_large, dimensions, min_cosine, max_pivots
):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(700, dimensions))
    points[:100] = points[0]
    points[100:350] = points[100] + rng.uniform(0, 0.5, (250, 1)) * rng.normal(
        size=(250, dimensions)
    )
    points = rng.permutation(points)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    expected = zip(
        range(700),
        (adjacency.sum(axis=1) - 1).tolist(),
        min_component_labels(700, np.argwhere(adjacency).tolist()),
    )

    vectors = table(spark, VECTOR_SCHEMA, list(enumerate(points.tolist()))).repartition(
        3
    )
    result = near_duplicate_vectors(
        vectors, min_cosine, cell_rows=16, max_pivots=max_pivots
    )
    assert_same_rows(result.collect(), list(expected))


def test_pivot_index_prunes_distant_clusters_and_skips_near_identical_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 64))
    index = _PivotIndex(list(centres), 0.9)
    home_cells, probe_cells = index.place(
        centres + 0.4 * rng.normal(size=centres.shape)
    )
    assert all(
        set(probes) <= {cell, cell - 1}
        for cell, probes in zip(home_cells, probe_cells.to_pylist())
    )
    assert not any(
        index.place(centres + 0.1 * rng.normal(size=centres.shape))[1].to_pylist()
    )


def test_handles_edge_case_vectors_and_ids(spark):
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, [], 0, 3),
        (4, [0.0, -0.0], 0, 4),
        (5, [0.0, 0.0], 0, 5),
        (6, [1.0, None], 0, 6),
        (7, [1.0, math.nan], 0, 7),
        (8, [1.0, -math.inf], 0, 8),
        (9, [1e300, 1e300], 4, 9),
        (10, [1e-300, 1e-300], 4, 9),
        (11, [1.0, 1.0], 4, 9),
        (11, [1.0, 1.0], 4, 9),
        (None, [2.0, 2.1], 4, 9),
        (None, [-1.0, 1.0], 0, None),
        (12, [1.0, 1.0, 0.0], 0, 12),
        (13, [1.0, 0.0, 0.0, 0.0], 1, 13),
        (14, [9.0, 3.0, 3.0, 1.0], 1, 13),
        (15, [9.0, -3.0, -3.0, -1.000001], 0, 15),
    ]
    vectors = with_clashing_columns(
        table(spark, VECTOR_SCHEMA, [case[:2] for case in cases])
    )
    assert_same_rows(
        near_duplicate_vectors(vectors).collect(),
        [(i, *expected) for i, _, *expected in cases],
    )


def test_embedding_groups_match_plain_sql_on_sample_data(spark, medium):
    assert_matches_sql(
        queries.embedding_groups(spark, medium), medium, plain_sql.EMBEDDING_GROUPS_SQL
    )
