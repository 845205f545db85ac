"""Shortest paths and hop distances over any edge type, treating edges as undirected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    expr,
    greatest,
    least,
    lit,
    size,
)

from larder.functions.keys import extract_node_id, extract_node_label, node_key
from larder.graph.model import (
    CONSUMED,
    CUSTOMER,
    EDGE_TYPES,
    PURCHASED,
    EdgeType,
    Graph,
)
from larder.operators import paths
from larder.operators.edges import symmetrize_edges, with_endpoint_attributes
from larder.operators.numbering import NodeIdEncoder
from larder.operators.upsert import get_latest_rows
from larder.plans.scratch import discard, materialize
from larder.plans.skew import skew_join


def shortest_paths(
    graph: Graph, requests: DataFrame, types: Sequence[EdgeType] = EDGE_TYPES
) -> DataFrame:
    """Return one shortest path over `types` per (request_id, customer_id_1, customer_id_2), with one row per node.

    Requests with null, identical, unknown or disconnected customers produce no rows.
    """
    keyed_requests = requests.select(
        col("request_id").alias("request"),
        node_key(CUSTOMER.name, "customer_id_1").alias("source"),
        node_key(CUSTOMER.name, "customer_id_2").alias("target"),
    )
    steps = paths.shortest_paths(
        materialize(symmetrize_edges(_links(graph, types))), keyed_requests
    ).selectExpr("request AS request_id", "path", "posexplode(path) AS (step, node)")
    return steps.withColumn("previous", expr("get(path, step - 1)")).select(
        "request_id",
        "step",
        (size("path") - 1).alias("hops"),
        extract_node_label("node").alias("label"),
        extract_node_id("node").alias("node_id"),
        _resolve_edge_type(
            types, extract_node_label("previous"), extract_node_label("node")
        ).alias("rel_type"),
    )


def shortest_path(
    graph: Graph, source: int, target: int, types: Sequence[EdgeType] = EDGE_TYPES
) -> DataFrame:
    """Return one shortest path between two customers."""
    spark = graph[CUSTOMER].sparkSession
    request = spark.range(0, 1, numPartitions=1).select("id", lit(source), lit(target))
    return shortest_paths(
        graph, request.toDF("request_id", "customer_id_1", "customer_id_2"), types
    ).drop("request_id")


def shortest_path_edges(graph: Graph, source: int, target: int) -> DataFrame:
    """Return one shortest path between two customers, with one row per edge in its stored direction.

    `forward` indicates whether the path follows that direction. For parallel edges, the latest is returned.
    """
    nodes = shortest_path(graph, source, target)
    nodes = materialize(
        nodes.selectExpr(
            "step", "hops", "rel_type", "concat(node_id, ':', label) AS node"
        )
    )
    steps = nodes.join(
        nodes.selectExpr("step + 1 AS step", "node AS previous"), "step"
    ).selectExpr(
        "step",
        "hops",
        "rel_type",
        "stack(2, true, previous, node, false, node, previous) AS (forward, src, dst)",
    )
    path_edge_types = [
        row.rel_type for row in nodes.select("rel_type").distinct().collect()
    ]
    edge_dfs = (
        _to_keyed_edges(
            graph[edge_type].filter(lit(edge_type.name in path_edge_types)),
            edge_type,
            _get_edge_details(edge_type),
        )
        for edge_type in EDGE_TYPES
    )
    path_edges = skew_join(
        reduce(DataFrame.unionByName, edge_dfs),
        steps,
        ["rel_type", "src", "dst"],
        within=nodes,
    )
    latest_edges = get_latest_rows(
        path_edges, ["step", "hops", "rel_type"], ["details", "forward", "src", "dst"]
    )
    endpoint_columns = (
        column
        for endpoint in ("src", "dst")
        for column in (
            extract_node_label(endpoint).alias(f"{endpoint}_label"),
            extract_node_id(endpoint).alias(endpoint),
        )
    )
    return latest_edges.select(
        "step", "hops", "rel_type", *endpoint_columns, "forward", "details.*"
    )


def hop_distances(
    graph: Graph, customer_id: int, max_hops: int | None = None
) -> DataFrame:
    """Return (label, node_id, hops) for every node reachable from the given customer."""
    nodes = _compute_hop_counts(graph, customer_id, max_hops)
    return nodes.select(
        extract_node_label("node").alias("label"),
        extract_node_id("node").alias("node_id"),
        "hops",
    )


def customer_neighbourhood(
    graph: Graph, customer_id: int, max_hops: int = 2
) -> DataFrame:
    """Return the edges of the subgraph induced by nodes within `max_hops` of a customer, with endpoint hop counts."""
    nodes = materialize(_compute_hop_counts(graph, customer_id, max_hops))
    edges = reduce(
        DataFrame.unionByName,
        (_to_keyed_edges(graph[edge_type], edge_type) for edge_type in EDGE_TYPES),
    )
    grouped_edges = with_endpoint_attributes(edges, nodes).groupBy(
        "rel_type", "src", "dst", "src_hops", "dst_hops"
    )
    return grouped_edges.agg(count("*").alias("edge_count")).select(
        "rel_type",
        extract_node_id("src").alias("src"),
        extract_node_id("dst").alias("dst"),
        "edge_count",
        "src_hops",
        "dst_hops",
    )


def _get_edge_details(edge_type: EdgeType) -> Column:
    """Build a struct of an edge's date, quantity and price, with nulls for fields its type lacks."""
    date_expr = next(
        (name for name in edge_type.key if edge_type.columns[name] == "date"),
        "date(NULL)",
    )
    property_exprs = (
        name if edge_type is PURCHASED else f"double(NULL) AS {name}"
        for name in PURCHASED.properties
    )
    return expr(
        f"struct({date_expr} AS edge_date, {', '.join(property_exprs)}) AS details"
    )


def _to_keyed_edges(
    edges: DataFrame, edge_type: EdgeType, *extra_columns: Column
) -> DataFrame:
    """Return (rel_type, src, dst) with the endpoints as node keys, plus any `extra_columns`."""
    src, dst = (
        node_key(endpoint.label.name, endpoint.column)
        for endpoint in (edge_type.src, edge_type.dst)
    )
    return edges.select(
        lit(edge_type.name).alias("rel_type"),
        src.alias("src"),
        dst.alias("dst"),
        *extra_columns,
    )


def _links(graph: Graph, types: Sequence[EdgeType]) -> DataFrame:
    """Return one (src, dst) per adjacent pair. Transactions are excluded: they are leaves, so no path passes through them."""
    edge_dfs = []
    for edge_type in types:
        src = edge_type.src.column
        dst = edge_type.dst.column
        endpoints = (
            graph[edge_type].select(src, dst).filter(lit(edge_type is not CONSUMED))
        )
        if edge_type.src.label is edge_type.dst.label:
            endpoints = endpoints.filter(f"{src} != {dst}").select(
                least(src, dst).alias(src), greatest(src, dst).alias(dst)
            )
        edge_dfs.append(
            _to_keyed_edges(endpoints.distinct(), edge_type).drop("rel_type")
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _compute_hop_counts(
    graph: Graph, customer_id: int, max_hops: int | None
) -> DataFrame:
    """Compute hop counts on integer-encoded non-transaction nodes, then add each transaction one hop past its product."""
    customer = graph[CUSTOMER].filter(col("customer_id") == customer_id)
    source = materialize(
        customer.select(node_key(CUSTOMER.name, "customer_id").alias("node"))
    )
    keyed_edges = materialize(_links(graph, EDGE_TYPES))
    encoder = NodeIdEncoder(
        keyed_edges.selectExpr("stack(2, src, dst) AS key").union(source)
    )
    encoded_edges = materialize(
        symmetrize_edges(encoder.replace(keyed_edges, "src", "dst"))
    )
    hop_counts = paths.hop_counts(
        encoded_edges, encoder.replace(source, "node"), max_hops
    )
    discard(keyed_edges, encoded_edges)
    nodes = materialize(
        hop_counts.join(encoder.nodes, "node").selectExpr("key AS node", "hops")
    )
    expandable_nodes = (
        nodes if max_hops is None else nodes.filter(col("hops") < max_hops)
    )
    leaves = skew_join(
        _to_keyed_edges(graph[CONSUMED], CONSUMED),
        expandable_nodes.toDF("src", "hops"),
        "src",
    )
    return nodes.unionByName(leaves.selectExpr("dst AS node", "hops + 1 AS hops"))


def _resolve_edge_type(
    types: Sequence[EdgeType], label: Column, other_label: Column
) -> Column:
    """Look up the unique edge type connecting two node labels."""
    type_by_labels = {}
    for edge_type in types:
        endpoint_labels = edge_type.src.label.name, edge_type.dst.label.name
        type_by_labels["-".join(endpoint_labels)] = type_by_labels[
            "-".join(reversed(endpoint_labels))
        ] = edge_type.name
    lookup = create_map(
        *(lit(text) for entry in type_by_labels.items() for text in entry)
    )
    return lookup[concat(label, lit("-"), other_label)]
