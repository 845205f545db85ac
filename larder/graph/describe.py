"""What a finished graph looks like: its schema and the degrees of its nodes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from larder.graph.model import (
    BOUGHT_TOGETHER,
    CUSTOMER,
    EDGE_TYPES,
    LOCATION,
    NODE_LABELS,
    PRODUCT,
    Graph,
    NodeLabel,
)
from larder.graph.views import edge_list, node_list, weighted_edges

# Property types as graph databases name them.
_PROPERTY_TYPES = {
    "bigint": "Long",
    "int": "Long",
    "double": "Double",
    "date": "Date",
    "string": "String",
}


def edge_counts(graph: Graph) -> DataFrame:
    """How many edges there are of each type, also if there are none."""
    counts = (
        graph[kind].selectExpr(f"'{kind.name}' AS rel_type", "count(*) AS edge_count")
        for kind in (*EDGE_TYPES, BOUGHT_TOGETHER)
    )
    return reduce(DataFrame.unionByName, counts)


def schema_metagraph(graph: Graph) -> DataFrame:
    """Which labels each edge type connects, and by how many edges."""
    edges = edge_list(graph, [*EDGE_TYPES, BOUGHT_TOGETHER])
    return edges.groupBy("src_label", "rel_type", "dst_label").agg(
        count("*").alias("edge_count")
    )


def node_type_properties(graph: Graph) -> DataFrame:
    """Per label and property in use: its type, how many nodes have it, and whether all do."""
    parts = []
    for label in NODE_LABELS:
        properties = ", ".join(
            f"struct('{name}' AS property, '{_PROPERTY_TYPES[label.columns[name]]}' AS property_type, "
            f"count({name}) AS filled_count, count({name}) = count(*) AS mandatory)"
            for name in label.visible
        )
        counted = graph[label].selectExpr(f"array({properties}) AS properties")
        parts.append(
            counted.selectExpr(f"'{label.name}' AS label", "inline(properties)")
        )
    return reduce(DataFrame.unionByName, parts).filter("filled_count > 0")


def node_degrees(
    graph: Graph, labels: Sequence[NodeLabel] = (CUSTOMER, PRODUCT, LOCATION)
) -> DataFrame:
    """Edges out of and into every node of `labels`, and its distinct neighbours of any label."""
    counts = ["out_degree", "in_degree", "neighbour_count"]
    everyone = node_list(graph, labels)
    for edges, may_repeat in weighted_edges(graph):
        ends = edges.selectExpr(
            "stack(2, src_label, src, dst_label, dst, weight, 0L, dst_label, dst, src_label, src, 0L, weight)"
            " AS (label, node_id, other_label, other_id, out_degree, in_degree)"
        ).filter(col("label").isin([label.name for label in labels]))
        if may_repeat:
            ends = ends.groupBy("label", "node_id", "other_label", "other_id").agg(
                F.sum("out_degree").alias("out_degree"),
                F.sum("in_degree").alias("in_degree"),
            )
        per_neighbour = ends.withColumn(
            "neighbour_count", expr("int(label != other_label OR node_id != other_id)")
        )
        everyone = everyone.unionByName(
            per_neighbour.select("label", "node_id", *counts), allowMissingColumns=True
        )
    return everyone.groupBy("label", "node_id").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts)
    )
