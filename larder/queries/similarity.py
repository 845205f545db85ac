"""Queries for customer and product similarity and link prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import similarity
from larder.graph.derive import DerivedGraph
from larder.queries.common import read_graph
from larder.sources.exports import PAIR_REQUESTS, Exports


def node_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten most similar pairs of customers or of products."""
    return similarity.node_similarity(read_graph(spark, folder))


def link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten predicted links between customers or between products."""
    return similarity.link_prediction(read_graph(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each customer's ten most similar customers by purchase overlap."""
    return similarity.similar_customers(read_graph(spark, folder))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's ten most similar products by customer overlap."""
    return similarity.similar_products(read_graph(spark, folder))


def approx_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar customers by approximate search, without comparing every pair that shares a product."""
    return similarity.close_customers(read_graph(spark, folder))


def predicted_customer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new trading contacts to each customer based on shared products."""
    return similarity.predicted_customer_links(read_graph(spark, folder))


def pair_link_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requested customer pairs by common products, Jaccard and Adamic-Adar."""
    exports = Exports.in_folder(spark, folder)
    return similarity.pair_link_scores(DerivedGraph(exports), exports[PAIR_REQUESTS])
