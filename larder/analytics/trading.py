"""Resale network analytics: connectivity, centrality and link prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from larder.graph.model import CUSTOMER, SOLD_TO, Graph
from larder.graph.views import build_contacts, resale_edges
from larder.operators.components import connected_components
from larder.operators.cycles import strongly_connected_components
from larder.operators.estimates import estimate_betweenness, estimate_reach
from larder.operators.measures import ADAMIC_ADAR
from larder.operators.overlap import find_top_matches
from larder.operators.triangles import count_triangles
from larder.plans.scratch import materialize, materialize_with_metrics


def contact_edges(graph: Graph) -> DataFrame:
    """Return symmetric (src, dst) edges between customers who have traded, excluding self-loops."""
    return materialize(build_contacts(graph[SOLD_TO]).select("src", "dst"))


def add_singleton_components(graph: Graph, components: DataFrame) -> DataFrame:
    """Return (customer_id, component, size) for every customer; those not in `components` become singletons."""
    all_customers = (
        graph[CUSTOMER]
        .selectExpr("customer_id AS node")
        .join(components, "node", "left")
    )
    return all_customers.selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS component",
        "coalesce(size, 1) AS size",
    )


def resale_components(graph: Graph) -> DataFrame:
    """Return each customer's connected component in the resale graph, identified by its smallest customer id."""
    components = add_singleton_components(
        graph, connected_components(resale_edges(graph))
    )
    return components.toDF("customer_id", "component_id", "component_size")


def resale_rings(graph: Graph) -> DataFrame:
    """Return the strongly connected components of the directed resale graph."""
    return strongly_connected_components(resale_edges(graph)).toDF(
        "customer_id", "ring_id", "ring_size"
    )


def resale_triangles(graph: Graph) -> DataFrame:
    """Return each trading customer's neighbour count, triangle count and local clustering coefficient."""
    return count_triangles(contact_edges(graph)).selectExpr(
        "node AS customer_id",
        "degree AS neighbour_count",
        "triangles AS triangle_count",
        "if(degree = 1, 0D, triangles / (degree * (degree - 1D) / 2)) AS clustering",
    )


def suggest_contacts(edges: DataFrame, k: int) -> DataFrame:
    """Rank two-hop neighbours in materialized `edges` by Adamic-Adar, as (node, rank, other, common, score)."""
    existing_contacts = edges.selectExpr("src AS node", "dst AS other")
    return find_top_matches(
        edges.selectExpr("src AS node", "dst AS item"),
        ADAMIC_ADAR,
        k,
        excluded=existing_contacts,
    )


def resale_link_prediction(graph: Graph, k: int = 10) -> DataFrame:
    """Predict the top `k` new trading contacts for each customer."""
    suggestions = suggest_contacts(contact_edges(graph), k)
    return suggestions.toDF(
        "customer_id", "rank", "other_id", "common_neighbours", "score"
    )


def link_prediction_backtest(graph: Graph, cutoff: date, max_k: int = 10) -> DataFrame:
    """Compute precision@k and recall@k of predictions from trades before `cutoff` against links formed since."""
    is_new = col("since") >= lit(cutoff)
    links, metrics = materialize_with_metrics(
        build_contacts(graph[SOLD_TO]), new=count_if(is_new)
    )
    holdout_links = links.filter(is_new).selectExpr(
        "src AS node", "dst AS other", "true AS hit"
    )
    suggestions = suggest_contacts(links.filter(~is_new), max_k).join(
        holdout_links, ["node", "other"], "left"
    )
    counts_by_rank = suggestions.groupBy("rank").agg(
        count("*").alias("made"), count("hit").alias("hit")
    )
    zero_counts = links.sparkSession.range(1, max_k + 1).selectExpr(
        "int(id) AS k", "0L AS made", "0L AS hit"
    )
    totals = (
        counts_by_rank.selectExpr(
            f"explode(sequence(rank, {max_k})) AS k", "made", "hit"
        )
        .unionByName(zero_counts)
        .groupBy("k")
        .agg(F.sum("made").alias("suggestions"), F.sum("hit").alias("hits"))
    )
    return totals.selectExpr(
        "*",
        f"{metrics['new']}L AS new_links",
        "try_divide(hits, suggestions) AS precision_at_k",
        f"try_divide(hits, {metrics['new']}L) AS recall_at_k",
    )


def resale_reach(graph: Graph, max_hops: int = 4) -> DataFrame:
    """Estimate how many customers each customer can reach within 1 to `max_hops` hops in the resale graph."""
    return estimate_reach(contact_edges(graph), max_hops).toDF(
        "customer_id", "hops", "reach_estimate"
    )


def resale_brokers(graph: Graph, samples: int = 3_000) -> DataFrame:
    """Estimate each customer's normalized betweenness centrality in the resale graph."""
    return estimate_betweenness(contact_edges(graph), samples).toDF(
        "customer_id", "betweenness"
    )
