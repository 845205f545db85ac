"""Louvain community detection on the resale and purchase graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.analytics.trading import add_singleton_components
from larder.functions.keys import extract_node_id, extract_node_label
from larder.graph.model import PURCHASED, Graph
from larder.graph.views import (
    get_product_categories,
    build_indexed_purchase_graph,
    resale_edges,
)
from larder.operators.edges import symmetrize_edges, relabel
from larder.operators.louvain import louvain
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join


def customer_communities(graph: Graph) -> DataFrame:
    """Return each customer's resale community, labelled by its smallest customer ID and sorted by community."""
    members = materialize(
        add_singleton_components(graph, louvain(materialize(resale_edges(graph))))
    )
    return members.selectExpr("customer_id", "component AS community_id").orderBy(
        "community_id", "customer_id"
    )


def purchase_communities(graph: Graph) -> DataFrame:
    """Detect communities in the bipartite customer-product purchase graph."""
    purchase_graph = build_indexed_purchase_graph(graph)
    members = louvain(purchase_graph.edges)
    return members.join(purchase_graph.nodes, "node").select(
        extract_node_label("key").alias("label"),
        extract_node_id("key").alias("node_id"),
        col("component").alias("community_id"),
    )


def community_profiles(graph: Graph) -> DataFrame:
    """Return each resale participant's community with its size, internal and external resale counts and top category."""
    resales = materialize(resale_edges(graph))
    members = materialize(
        louvain(resales).toDF("customer_id", "community_id", "member_count")
    )

    community_edges = symmetrize_edges(
        relabel(
            resales, members.selectExpr("customer_id AS node", "community_id AS label")
        )
    )
    resale_counts = community_edges.groupBy(col("src").alias("community_id")).agg(
        expr("sum(if(src = dst, weight, 0)) DIV 2 AS inner_resales"),
        expr("sum(if(src = dst, 0, weight)) AS outer_resales"),
    )
    purchases = skew_join(
        graph[PURCHASED].select("customer_id", "product_id"),
        get_product_categories(graph),
        "product_id",
    )
    category_counts = (
        skew_join(purchases, members, "customer_id")
        .groupBy("community_id", "category")
        .count()
    )
    top_categories = top_per_group(
        category_counts, ["community_id"], [-col("count"), "category"], 1
    )
    profiles = resale_counts.join(
        top_categories.selectExpr("community_id", "category AS top_category"),
        "community_id",
        "left",
    )
    return skew_join(members, profiles, "community_id").select(
        *members.columns, "inner_resales", "outer_resales", "top_category"
    )
