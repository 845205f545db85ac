"""Graph views and projections shared by multiple analyses."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from enum import Enum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.functions.keys import node_key
from larder.graph.model import (
    CUSTOMER,
    EDGE_TYPES,
    PRODUCT,
    PURCHASED,
    SOLD_TO,
    EdgeType,
    Graph,
    NodeLabel,
)
from larder.operators.numbering import NodeIdEncoder
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join


class Orientation(Enum):
    NATURAL = "natural"
    REVERSE = "reverse"
    UNDIRECTED = "undirected"


class Projection(NamedTuple):
    """A subgraph used as input to a graph algorithm."""

    nodes: DataFrame
    edges: DataFrame


def node_list(graph: Graph, labels: Sequence[NodeLabel]) -> DataFrame:
    """Return the nodes of `labels` as (label, node_id), with IDs cast to strings."""
    node_dfs = (
        graph[label].selectExpr(
            f"'{label.name}' AS label", f"CAST({label.id} AS STRING) AS node_id"
        )
        for label in labels
    )
    return reduce(DataFrame.unionByName, node_dfs)


def edge_list(graph: Graph, edge_types: Sequence[EdgeType] = EDGE_TYPES) -> DataFrame:
    """Return the edges of `edge_types` as (rel_type, src_label, src, dst_label, dst), with IDs cast to strings."""
    edge_dfs = (
        graph[edge_type].selectExpr(
            f"'{edge_type.name}' AS rel_type", *_build_endpoint_exprs(edge_type)
        )
        for edge_type in edge_types
    )
    return reduce(DataFrame.unionByName, edge_dfs)


def weighted_edges(
    graph: Graph, edge_types: Sequence[EdgeType] = EDGE_TYPES
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield (src_label, src, dst_label, dst, weight) edges per label pair, and whether a node pair may be duplicated.

    Parallel edges are aggregated before endpoints are labelled and cast to strings, while rows are still narrow.
    """
    edges_by_labels = defaultdict(list)
    for edge_type in edge_types:
        endpoint_columns = [edge_type.src.column, edge_type.dst.column]
        edges_df = graph[edge_type]
        counts_df = (
            edges_df.groupBy(*endpoint_columns).count()
            if len(edge_type.key) > len(endpoint_columns)
            else edges_df.selectExpr(*endpoint_columns, "1L AS count")
        )
        edges_by_labels[frozenset((edge_type.src.label, edge_type.dst.label))].append(
            counts_df.selectExpr(*_build_endpoint_exprs(edge_type), "count AS weight")
        )
    for labels, edge_dfs in edges_by_labels.items():
        yield reduce(DataFrame.unionByName, edge_dfs), len(labels) == 1 or len(
            edge_dfs
        ) > 1


def _build_endpoint_exprs(edge_type: EdgeType) -> list[str]:
    return [
        f"'{edge_type.src.label.name}' AS src_label",
        f"CAST({edge_type.src.column} AS STRING) AS src",
        f"'{edge_type.dst.label.name}' AS dst_label",
        f"CAST({edge_type.dst.column} AS STRING) AS dst",
    ]


def project_subgraph(
    graph: Graph,
    labels: Sequence[NodeLabel],
    edge_types: Sequence[EdgeType],
    orientation: Orientation = Orientation.UNDIRECTED,
) -> Projection:
    """Project the nodes of `labels`, including isolated nodes, and the edges of `edge_types` between them.

    Nodes are (label, node_id) and edges are (src_label, src, dst_label, dst, weight). Parallel edges
    are aggregated into one row weighted by their count. An undirected projection includes each edge
    in both directions, so a self-loop has weight 2.
    """
    forward = "struct(src_label, src, dst_label, dst)"
    backward = (
        "struct(dst_label AS src_label, dst AS src, src_label AS dst_label, src AS dst)"
    )
    directions = {
        Orientation.NATURAL: forward,
        Orientation.REVERSE: backward,
        Orientation.UNDIRECTED: f"{forward}, {backward}",
    }
    label_names = [label.name for label in labels]
    edge_dfs = []
    for edges_df, may_have_duplicates in weighted_edges(graph, edge_types):
        filtered_df = edges_df.filter(
            col("src_label").isin(label_names) & col("dst_label").isin(label_names)
        )
        oriented_df = filtered_df.selectExpr(
            f"inline(array({directions[orientation]}))", "weight"
        )
        aggregated_df = oriented_df.groupBy("src_label", "src", "dst_label", "dst").agg(
            F.sum("weight").alias("weight")
        )
        edge_dfs.append(aggregated_df if may_have_duplicates else oriented_df)
    return Projection(node_list(graph, labels), reduce(DataFrame.unionByName, edge_dfs))


def join_node_properties(graph: Graph, edge_type: EdgeType) -> DataFrame:
    """Join endpoint properties onto the edges of `edge_type` as `src_<property>` and `dst_<property>`."""
    edges_df = graph[edge_type].select(*edge_type.visible)
    for prefix, (label, join_key) in (("src", edge_type.src), ("dst", edge_type.dst)):
        nodes_df = (
            graph[label]
            .select(*label.visible)
            .toDF(join_key, *(f"{prefix}_{name}" for name in label.properties))
        )
        edges_df = skew_join(edges_df, nodes_df, join_key)
    return edges_df


def resale_edges(graph: Graph) -> DataFrame:
    """Return seller-to-buyer edges (src, dst, weight), weighted by resale count."""
    edges_df = graph[SOLD_TO].selectExpr(
        "selling_customer_id AS src", "buying_customer_id AS dst"
    )
    return edges_df.groupBy("src", "dst").agg(count("*").alias("weight"))


def build_contacts(resales_df: DataFrame) -> DataFrame:
    """Build symmetric (src, dst, since) edges between trading partners, with the first trade date and no self-loops."""
    symmetric_df = resales_df.filter(
        "selling_customer_id != buying_customer_id"
    ).selectExpr(
        "stack(2, selling_customer_id, buying_customer_id, buying_customer_id, selling_customer_id) AS (src, dst)",
        "selling_date",
    )
    return symmetric_df.groupBy("src", "dst").agg(F.min("selling_date").alias("since"))


def get_customer_product_pairs(graph: Graph) -> DataFrame:
    """Return the distinct (customer_id, product_id) pairs with at least one purchase."""
    return graph[PURCHASED].select("customer_id", "product_id").distinct()


def get_product_categories(graph: Graph) -> DataFrame:
    """Return (product_id, category) for products with a non-null category."""
    return (
        graph[PRODUCT].select("product_id", "category").filter("category IS NOT NULL")
    )


def build_indexed_purchase_graph(
    graph: Graph, extra_keys_df: DataFrame | None = None
) -> Projection:
    """Build the purchase graph with bigint IDs: nodes (key, node) and customer-to-product edges (src, dst, weight).

    `key` is the `node_key`. Includes every node with a purchase, plus any in `extra_keys_df`.
    """
    pair_counts_df = materialize(
        graph[PURCHASED]
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("weight"))
    )
    src = node_key(CUSTOMER.name, "customer_id")
    dst = node_key(PRODUCT.name, "product_id")
    edges_df = pair_counts_df.select(src.alias("src"), dst.alias("dst"), "weight")
    endpoint_keys_df = edges_df.selectExpr("explode(array(src, dst)) AS key")
    encoder = NodeIdEncoder(
        endpoint_keys_df
        if extra_keys_df is None
        else endpoint_keys_df.unionByName(extra_keys_df)
    )
    return Projection(encoder.nodes, encoder.replace(edges_df, "src", "dst"))
