"""Queries for market basket analysis and distinct customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import audience, baskets
from larder.analytics.regions import customer_regions
from larder.graph.derive import DerivedGraph, filter_purchases
from larder.graph.model import PRODUCT
from larder.queries.common import read_facts, read_graph, load_store, open_store
from larder.sources.exports import ADDRESSES, GAZETTEER, Exports


def bought_together_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store an edge for each basket that contains one of the five most frequent product pairs."""
    return baskets.add_bought_together_edges(
        read_facts(spark, folder), open_store(spark, output)
    )


def bought_together_by_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank the same-category product pairs among the stored bought-together edges."""
    store = load_store(spark, folder, output, PRODUCT)
    baskets.add_bought_together_edges(read_facts(spark, folder), store)
    return baskets.bought_together_by_category(store)


def bought_together_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often every pair of products is bought together."""
    return baskets.bought_together_counts(read_facts(spark, folder))


def bought_together_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Find each region's five most frequent product pairs."""
    exports = Exports.in_folder(spark, folder)
    return baskets.region_top_pairs(
        DerivedGraph(exports), customer_regions(exports[ADDRESSES], exports[GAZETTEER])
    )


def category_top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each category's five most frequent product pairs."""
    return baskets.category_top_pairs(read_graph(spark, folder))


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure which categories co-occur in baskets more often than expected by chance."""
    return baskets.category_affinity(read_graph(spark, folder))


def category_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly consumption per category."""
    return baskets.category_consumption(
        read_facts(spark, folder), read_graph(spark, folder)
    )


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Derive association rules with support, confidence and lift for pairs in at least three baskets."""
    return baskets.basket_rules(read_graph(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_product_sets(read_graph(spark, folder))


def basket_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer that are often bought with their past purchases."""
    return baskets.basket_recommendations(read_graph(spark, folder))


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent product pairs without a counter for every pair."""
    return baskets.heavy_pairs(read_graph(spark, folder))


def approx_product_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each product's distinct customers per month and overall, from stored sketches."""
    store = open_store(spark, output)
    audience.update_customer_sketches(
        filter_purchases(read_facts(spark, folder)), store
    )
    return audience.estimate_customers_by_period(store)
