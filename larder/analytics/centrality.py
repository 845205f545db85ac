"""PageRank centrality for products and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from larder.functions.keys import extract_node_id, extract_node_label, node_key
from larder.functions.numbers import rounded_sort_key
from larder.graph.model import CUSTOMER, PRODUCT, Graph, NodeLabel
from larder.graph.views import Projection, build_indexed_purchase_graph, resale_edges
from larder.operators.pagerank import (
    BASE_SCORE,
    bipartite_page_rank,
    converged_page_rank,
    page_rank,
)
from larder.operators.ranking import top_overall
from larder.plans.scratch import materialize


def product_pagerank(graph: Graph, k: int = 10, updates: int = 20) -> DataFrame:
    """Return the top `k` products by PageRank in the undirected purchase graph."""
    purchase_graph = build_indexed_purchase_graph(graph, _keys(graph, PRODUCT))
    scores = bipartite_page_rank(
        _init_base_scores(purchase_graph), purchase_graph.edges, updates
    )
    return _get_top_products(purchase_graph, scores, rounded_sort_key("score", 6), k)


def purchase_pagerank(graph: Graph, tolerance: float = 1e-3) -> DataFrame:
    """Compute PageRank for every customer and product, converged to within the relative `tolerance`."""
    purchase_graph = build_indexed_purchase_graph(
        graph, _keys(graph, CUSTOMER).unionByName(_keys(graph, PRODUCT))
    )
    scores = converged_page_rank(
        _init_base_scores(purchase_graph), purchase_graph.edges, tolerance
    )
    return scores.join(purchase_graph.nodes, "node").select(
        extract_node_label("key").alias("label"),
        extract_node_id("key").alias("node_id"),
        "score",
    )


def personalized_pagerank(
    graph: Graph, customer_id: int, k: int = 10, updates: int = 20
) -> DataFrame:
    """Return a customer's top `k` unpurchased products by personalized PageRank (random walk with restart)."""
    purchase_graph = build_indexed_purchase_graph(graph)
    is_source = col("key") == node_key(CUSTOMER.name, lit(customer_id))
    base_scores = purchase_graph.nodes.select(
        "node", when(is_source, BASE_SCORE).otherwise(0.0).alias("base")
    )
    scores = bipartite_page_rank(base_scores, purchase_graph.edges, updates)
    source_node = broadcast(
        purchase_graph.nodes.filter(is_source).selectExpr("node AS src")
    )
    purchased = purchase_graph.edges.join(source_node, "src", "left_semi").selectExpr(
        "dst AS node"
    )
    candidate_scores = scores.filter("score > 0").join(purchased, "node", "left_anti")
    return _get_top_products(
        purchase_graph, candidate_scores, rounded_sort_key("score", 9), k
    )


def resale_pagerank(graph: Graph, updates: int = 20) -> DataFrame:
    """Compute each customer's PageRank over resale edges, directed from seller to buyer."""
    customers = materialize(
        graph[CUSTOMER].select(
            col("customer_id").alias("node"), lit(BASE_SCORE).alias("base")
        )
    )
    return page_rank(customers, materialize(resale_edges(graph)), updates).toDF(
        "customer_id", "score"
    )


def _keys(graph: Graph, label: NodeLabel) -> DataFrame:
    return graph[label].select(node_key(label.name, label.id).alias("key"))


def _init_base_scores(purchase_graph: Projection) -> DataFrame:
    return purchase_graph.nodes.select("node", lit(BASE_SCORE).alias("base"))


def _get_top_products(
    purchase_graph: Projection, scores: DataFrame, sort_key: Column, k: int
) -> DataFrame:
    products = purchase_graph.nodes.filter(
        extract_node_label("key") == PRODUCT.name
    ).select("node", extract_node_id("key").alias("product_id"))
    return top_overall(
        scores.join(products, "node").select("product_id", "score"),
        [-sort_key, "product_id"],
        k,
    )
