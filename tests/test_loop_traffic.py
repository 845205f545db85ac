"""Tests for the shuffle volume of iterative graph algorithms."""

from __future__ import annotations

from itertools import combinations

import pytest

from larder.operators import louvain
from larder.operators.cycles import strongly_connected_components
from larder.operators.pagerank import converged_page_rank
from larder.plans.scratch import materialize
from larder.plans.skew import SkewedRows
from tests.compare import assert_same_rows
from tests.samples import table
from tests.scale import measured_traffic


def make_cliques(spark, count: int, size: int):
    starts = range(0, count * size, size)
    edges = [
        (*pair, 1)
        for start in starts
        for pair in combinations(range(start, start + size), 2)
    ]
    return materialize(table(spark, "src bigint, dst bigint, weight bigint", edges))


def test_louvain_iterations_do_not_reshuffle_edges(spark):
    edges_df = make_cliques(spark, 2, 60)
    with measured_traffic(spark) as metrics:
        communities = louvain.louvain(edges_df).collect()
    assert_same_rows(communities, [(node, node // 60 * 60, 60) for node in range(120)])
    # One shuffle aggregates parallel edges and one partitions the edges into blocks.
    assert sum(row_count >= 120 * 59 for row_count in metrics.shuffled) == 2


def test_louvain_assigns_hubs_to_communities_like_other_nodes(spark, monkeypatch):
    monkeypatch.setattr(louvain, "HUB_DEGREE", 3)
    edges_df = make_cliques(spark, 2, 4).union(
        table(spark, "src bigint, dst bigint, weight bigint", [(3, 4, 1)])
    )
    assert_same_rows(
        louvain.louvain(edges_df).collect(),
        [(node, node // 4 * 4, 4) for node in range(8)],
    )


def test_join_on_small_pinned_table_uses_few_partitions_and_avoids_reshuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1_000)
    df = session.range(5_000).selectExpr("id", "id % 50 AS key")
    counts_df = session.range(50).toDF("key").groupBy("key").count()
    with SkewedRows(df, ["key"]).pinned() as pinned, measured_traffic(spark) as metrics:
        joined_rows = (
            pinned.join(counts_df)
            .selectExpr("spark_partition_id() AS task", "count")
            .collect()
        )
    assert len(joined_rows) == 5_000 and max(metrics.shuffled) == 50
    assert max(row.task for row in joined_rows) < max(
        8, spark.sparkContext.defaultParallelism
    )


def test_scc_search_prunes_sink_nodes(spark):
    cycle_edges = [(node, (node + 1) % 8) for node in range(8)]
    sink_edges = [(node % 8, node) for node in range(8, 3_000)]
    with measured_traffic(spark) as metrics:
        components = strongly_connected_components(
            table(spark, "src bigint, dst bigint", cycle_edges + sink_edges)
        ).collect()
    assert_same_rows(components, [(node, 0, 8) for node in range(8)])
    assert sum(metrics.shuffled) < 5 * len(sink_edges)


def test_page_rank_shuffles_edges_once(spark, as_if_large):
    nodes_df = spark.range(100).selectExpr("id AS node", "0.15D AS base")
    edges_df = make_cliques(spark, 1, 100)
    with measured_traffic(spark) as metrics:
        scores = dict(converged_page_rank(nodes_df, edges_df).collect())
    assert scores == pytest.approx(dict.fromkeys(range(100), 1.0))
    assert sum(row_count >= 100 * 99 for row_count in metrics.shuffled) == 1
