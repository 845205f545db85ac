"""Queries on paths, centrality, communities and resale network topology."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import centrality, communities, paths, tracking, trading
from larder.graph.derive import DerivedGraph
from larder.graph.load import load_graph
from larder.graph.model import SOLD_TO
from larder.pipeline import EXAMPLE_CUSTOMERS
from larder.queries.common import (
    EVALUATION_CUTOFF,
    NEXT_DELIVERY_SUFFIX,
    read_graph,
    load_store,
)
from larder.sources.exports import PATH_REQUESTS, Exports

_SOURCE, _TARGET = EXAMPLE_CUSTOMERS


def shortest_path(
    spark: SparkSession, folder: str, source: int = _SOURCE, target: int = _TARGET
) -> DataFrame:
    """Find a shortest path between two customers over edges of any type."""
    return paths.shortest_path(read_graph(spark, folder), source, target)


def shortest_path_edges(
    spark: SparkSession, folder: str, source: int = _SOURCE, target: int = _TARGET
) -> DataFrame:
    """List the edges along a shortest path, with the endpoints and date of each purchase or resale."""
    return paths.shortest_path_edges(read_graph(spark, folder), source, target)


def shortest_paths_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Find all requested shortest paths in one batched search."""
    exports = Exports.in_folder(spark, folder)
    return paths.shortest_paths(DerivedGraph(exports), exports[PATH_REQUESTS])


def hop_distances(
    spark: SparkSession, folder: str, customer_id: int = _SOURCE
) -> DataFrame:
    """Compute every node's hop distance from one customer."""
    return paths.hop_distances(read_graph(spark, folder), customer_id)


def customer_neighbourhood(
    spark: SparkSession, folder: str, customer_id: int = _SOURCE
) -> DataFrame:
    """Extract the subgraph within two hops of one customer."""
    return paths.customer_neighbourhood(read_graph(spark, folder), customer_id)


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten products by PageRank in the purchase graph."""
    return centrality.product_pagerank(read_graph(spark, folder))


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every customer's and product's PageRank to within 0.1%."""
    return centrality.purchase_pagerank(read_graph(spark, folder))


def personalized_pagerank(
    spark: SparkSession, folder: str, customer_id: int = _SOURCE
) -> DataFrame:
    """Recommend ten new products to one customer using personalized PageRank on the purchase graph."""
    return centrality.personalized_pagerank(read_graph(spark, folder), customer_id)


def resale_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers by PageRank over seller-to-buyer resale edges."""
    return centrality.resale_pagerank(read_graph(spark, folder))


def customer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of customers who mostly resell among themselves."""
    return communities.customer_communities(read_graph(spark, folder))


def purchase_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the bipartite customer-product purchase graph."""
    return communities.purchase_communities(read_graph(spark, folder))


def community_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each resale community by size, internal and external trade, and top category."""
    return communities.community_profiles(read_graph(spark, folder))


def community_tracking(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh stored communities after the next delivery and report which continued, split or merged."""
    store = load_store(spark, folder, output, SOLD_TO)
    tracking.refresh_communities(store)
    tracking.refresh_communities(
        load_graph(
            Exports.in_folder(spark, folder, NEXT_DELIVERY_SUFFIX), store, [SOLD_TO]
        )
    )
    return tracking.get_latest_events(store)


def resale_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the resale graph."""
    return trading.resale_components(read_graph(spark, folder))


def resale_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find resale rings: strongly connected components of the resale graph."""
    return trading.resale_rings(read_graph(spark, folder))


def resale_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Measure local clustering among each customer's trading contacts by counting triangles."""
    return trading.resale_triangles(read_graph(spark, folder))


def resale_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's next ten trading contacts from common neighbours."""
    return trading.resale_link_prediction(read_graph(spark, folder))


def link_prediction_backtest(
    spark: SparkSession, folder: str, cutoff: date = EVALUATION_CUTOFF
) -> DataFrame:
    """Backtest links predicted before the cutoff against those that formed after it."""
    return trading.link_prediction_backtest(read_graph(spark, folder), cutoff)


def approx_resale_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many customers are reachable from each customer within one to four hops."""
    return trading.resale_reach(read_graph(spark, folder))


def approx_resale_brokers(
    spark: SparkSession, folder: str, samples: int = 3_000
) -> DataFrame:
    """Estimate each customer's betweenness centrality in the resale graph."""
    return trading.resale_brokers(read_graph(spark, folder), samples)
