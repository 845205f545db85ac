"""Strongly connected components of a directed graph with bigint node IDs."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.operators.components import label_by_min_node
from larder.operators.edges import with_endpoint_attributes
from larder.plans.scratch import discard, materialize, materialize_with_metrics
from larder.plans.sizes import get_shuffle_partitions
from larder.plans.skew import SkewedRows, skew_join

# Subgraphs with at most this many edges are solved within a single task.
MAX_SUBGRAPH_EDGES = 100_000
# Number of label propagation hops between convergence checks.
_HOPS = 5
# Trimming stops once an iteration retains at least this fraction of the edges.
_TRIM_STOP_RATIO = 0.9


def strongly_connected_components(
    edges: DataFrame, max_subgraph_edges: int = MAX_SUBGRAPH_EDGES
) -> DataFrame:
    """Return (node, component, size) for the strongly connected components with at least two nodes.

    Each iteration first trims source and sink nodes. It then labels every node with its lowest-hash
    upstream and downstream nodes. Where the two labels match, the node's component is complete. An
    edge whose endpoints differ in either label cannot be on a cycle, so dropping such edges splits the
    remaining graph into subgraphs. The many small ones are solved in parallel within tasks, and only
    large ones need another iteration.
    """
    component_labels = []
    edges = materialize(edges.select("src", "dst").filter("src != dst").distinct())
    for seed in count():
        edges = _trim_acyclic_edges(edges)
        labels = _propagate_min_labels(edges, seed)
        component_labels.append(
            labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS label"
            )
        )
        subgraphs, subgraph_metrics = materialize_with_metrics(
            with_endpoint_attributes(edges, labels.filter("upstream != downstream"))
            .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
            .selectExpr("src", "dst", "xxhash64(src_upstream, src_downstream) AS piece")
        )
        discard(edges)
        large_subgraphs, large_metrics = materialize_with_metrics(
            subgraphs.groupBy("piece").count().filter(col("count") > max_subgraph_edges)
        )
        num_buckets = max(
            get_shuffle_partitions(subgraphs),
            subgraph_metrics["rows"] // max_subgraph_edges,
        )
        component_labels.append(
            _label_small_subgraphs(
                skew_join(subgraphs, large_subgraphs, "piece", "left_anti"), num_buckets
            )
        )
        if not large_metrics["rows"]:
            return label_by_min_node(
                materialize(reduce(DataFrame.unionByName, component_labels))
            ).filter("size > 1")
        edges = materialize(
            skew_join(subgraphs, large_subgraphs, "piece", "left_semi").select(
                "src", "dst"
            )
        )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Iteratively trim source and sink nodes, preserving every cycle. Discards the materialized input `edges`."""
    edge_count = edges.count()
    while True:
        endpoints = edges.selectExpr(
            "stack(2, src, true, dst, false) AS (node, leaves)"
        )
        internal_nodes = (
            endpoints.groupBy("node")
            .agg(expr("min(leaves) != max(leaves) AS passed"))
            .filter("passed")
        )
        previous_edges = edges
        internal_node_ids = materialize(internal_nodes.select("node"))
        edges, metrics = materialize_with_metrics(
            with_endpoint_attributes(edges, internal_node_ids).select("src", "dst")
        )
        discard(previous_edges, internal_node_ids)
        if metrics["rows"] >= _TRIM_STOP_RATIO * edge_count:
            return edges
        edge_count = metrics["rows"]


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, upstream, downstream): each node's lowest-hash ancestor and descendant, including itself."""
    # Emit each edge forward and reversed, plus self-loops in both directions so nodes retain their own labels.
    arcs = edges.selectExpr(
        "stack(6, true, src, dst, true, src, src, true, dst, dst, false, dst, src, false, src, src, false, dst, dst)"
        " AS (forward, node, next)"
    ).distinct()
    min_label = expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    old_label = expr("max(if(node = next, label, NULL)) AS before")
    receiver_keys = ["forward", col("next").alias("node")]
    with SkewedRows(arcs, ["forward", "node"]).pinned() as pinned_arcs:
        self_loops = arcs.filter("node = next")
        labels = previous_labels = self_loops.selectExpr(
            "forward", "node", "node AS label", "bigint(NULL) AS before"
        )
        while True:
            for _ in range(_HOPS):
                # Unchanged labels have already been propagated to the node's neighbors.
                messages = pinned_arcs.join(labels).filter(
                    "node = next OR NOT label <=> before"
                )
                labels = messages.groupBy(*receiver_keys).agg(min_label, old_label)
            labels, metrics = materialize_with_metrics(
                labels, moved=expr("count_if(label != before)")
            )
            discard(previous_labels)
            previous_labels = labels
            if not metrics["moved"]:
                break
            # Reachability is transitive, so use pointer jumping to converge quickly on long chains.
            next_labels = labels.selectExpr(
                "forward", "node AS label", "label AS next_label"
            )
            joined = skew_join(labels, next_labels, ["forward", "label"])
            labels = joined.selectExpr(
                "forward", "node", "next_label AS label", "before"
            )
    return materialize(
        labels.groupBy("node").agg(
            expr("max(if(forward, label, NULL)) AS upstream"),
            expr("max(if(forward, NULL, label)) AS downstream"),
        )
    )


def _label_small_subgraphs(subgraphs: DataFrame, num_buckets: int) -> DataFrame:
    """Return (node, label) by bucketing small subgraphs (src, dst, piece) and running Kosaraju's algorithm per bucket."""

    def dfs_postorder(
        start: int, adjacency: dict[int, list[int]], visited: set[int]
    ) -> list[int]:
        order = []
        stack = [] if start in visited else [start]
        visited.add(start)
        while stack:
            if not adjacency[stack[-1]]:
                order.append(stack.pop())
            elif (node := adjacency[stack[-1]].pop()) not in visited:
                visited.add(node)
                stack.append(node)
        return order

    def label_bucket(edges: pa.Table) -> pa.Table:
        successors = defaultdict(list)
        predecessors = defaultdict(list)
        visited_forward = set()
        visited_backward = set()
        for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
            successors[src].append(dst)
            predecessors[dst].append(src)
        order = [
            node
            for start in list(successors)
            for node in dfs_postorder(start, successors, visited_forward)
        ]
        labels = {
            node: start
            for start in reversed(order)
            for node in dfs_postorder(start, predecessors, visited_backward)
        }
        return pa.table({"node": list(labels), "label": list(labels.values())})

    bucketed_edges = subgraphs.selectExpr(
        "src", "dst", f"pmod(piece, {num_buckets}) AS bundle"
    )
    return bucketed_edges.groupBy("bundle").applyInArrow(
        label_bucket, "node bigint, label bigint"
    )
