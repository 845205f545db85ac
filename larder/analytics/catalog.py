"""Registry of analyses whose only input dataset is a graph, so they can be run by name against a store."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from larder.analytics import (
    baskets,
    centrality,
    communities,
    geography,
    paths,
    similarity,
    trading,
)
from larder.graph import describe
from larder.graph.model import Graph

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "edge_counts": describe.edge_counts,
    "schema_metagraph": describe.schema_metagraph,
    "node_type_properties": describe.node_type_properties,
    "node_degrees": describe.node_degrees,
    "shortest_path": paths.shortest_path,
    "shortest_path_edges": paths.shortest_path_edges,
    "hop_distances": paths.hop_distances,
    "customer_neighbourhood": paths.customer_neighbourhood,
    "product_pagerank": centrality.product_pagerank,
    "pagerank_converged": centrality.purchase_pagerank,
    "personalized_pagerank": centrality.personalized_pagerank,
    "resale_pagerank": centrality.resale_pagerank,
    "customer_communities": communities.customer_communities,
    "purchase_communities": communities.purchase_communities,
    "community_profiles": communities.community_profiles,
    "resale_components": trading.resale_components,
    "resale_rings": trading.resale_rings,
    "resale_triangles": trading.resale_triangles,
    "resale_link_prediction": trading.resale_link_prediction,
    "link_prediction_backtest": trading.link_prediction_backtest,
    "approx_resale_reach": trading.resale_reach,
    "approx_resale_brokers": trading.resale_brokers,
    "node_similarity": similarity.node_similarity,
    "link_prediction": similarity.link_prediction,
    "similar_customers": similarity.similar_customers,
    "similar_products": similarity.similar_products,
    "approx_similar_customers": similarity.close_customers,
    "predicted_customer_links": similarity.predicted_customer_links,
    "nearest_customers": geography.nearest_customers,
    "approx_nearest_customers": geography.roughly_nearest_customers,
    "customers_within_radius": geography.customers_within_radius,
    "proximity_groups": geography.proximity_groups,
    "resale_distances": geography.resale_distances,
    "bought_together_by_category": baskets.bought_together_by_category,
    "category_top_pairs": baskets.category_top_pairs,
    "category_affinity": baskets.category_affinity,
    "basket_rules": baskets.basket_rules,
    "frequent_product_sets": baskets.frequent_product_sets,
    "basket_recommendations": baskets.basket_recommendations,
    "approx_frequent_pairs": baskets.heavy_pairs,
}


def run_analysis(graph: Graph, name: str, **parameters: Any) -> DataFrame:
    """Run the named analysis and return its result without modifying `graph`."""
    if name not in ANALYSES:
        raise ValueError(f"{name} is no analysis; choose one of {', '.join(ANALYSES)}")
    return ANALYSES[name](graph, **parameters)
