"""Breadth-first search on undirected graphs, given as distinct (src, dst) edges in both directions.

The frontier is broadcast while it is small. Once it is too large to broadcast, the edges are partitioned for
the rest of the search, so they are shuffled at most once regardless of the number of hops.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    log,
    min_by,
    size,
    struct,
    when,
)

from larder.functions.numbers import uniform
from larder.plans.scratch import discard, materialize, materialize_with_metrics
from larder.plans.sizes import repartition_for_fan_out, fits_broadcast
from larder.plans.skew import SkewedRows, skew_join

# A frontier with at most this many edges is expanded even if the opposite frontier is cheaper.
_SMALL_FRONTIER_THRESHOLD = 200
_SEARCH_KEY = ["request", "forward"]


def hop_counts(
    edges: DataFrame, sources: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return (node, hops) for every node within `max_hops` of any `node` in `sources`."""
    layers = [materialize(sources.selectExpr("node", "0 AS hops"))]
    with SkewedRows(edges, ["src"]).pinned_on_demand() as outgoing_edges:
        for hops in count(1) if max_hops is None else range(1, max_hops + 1):
            neighbours = outgoing_edges.join(
                layers[-1].selectExpr("node AS src"), "left_semi"
            ).selectExpr("dst AS node")
            # The graph is undirected, so any visited neighbour is in one of the last two layers.
            visited = reduce(DataFrame.unionByName, layers[-2:])
            layer, metrics = materialize_with_metrics(
                neighbours.distinct()
                .join(visited, "node", "left_anti")
                .withColumn("hops", lit(hops))
            )
            if not metrics["rows"]:
                break
            layers.append(layer)
    return reduce(DataFrame.unionByName, layers)


def shortest_paths(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (request, path) for each (request, source, target) with distinct, connected endpoints.

    `path` lists the nodes of one shortest path, sampled uniformly using a hash of the request.
    All requests run together as a bidirectional search that expands the frontier with fewer
    outgoing edges, so a hub where the two frontiers meet is never expanded.
    """
    adjacency = edges.selectExpr("src AS node", "dst AS next")
    degrees, graph_metrics = materialize_with_metrics(
        adjacency.groupBy("node").agg(F.count("*").alias("degree")),
        size=F.sum("degree"),
    )

    def broadcast_join_edges(frontier: DataFrame) -> DataFrame:
        return repartition_for_fan_out(frontier, "request", "node").join(
            broadcast(adjacency), "node"
        )

    endpoints = requests.filter("source != target").selectExpr(
        "request", "stack(2, true, source, false, target) AS (forward, node)"
    )
    state = endpoints.selectExpr(
        "*", "array(node) AS trail", "1D AS ways", "true AS frontier", "0 AS met_at"
    )
    results, previous_state = [], state
    with SkewedRows(adjacency, ["node"]).pinned_on_demand() as outgoing_edges:
        while True:
            state = materialize(skew_join(state, degrees, "node"))
            discard(previous_state)
            previous_state = state
            progress, metrics = materialize_with_metrics(
                _summarize_searches(state),
                work=expr("sum(if(searching, least(ahead, behind), 0))"),
            )
            results.append(
                progress.filter("path IS NOT NULL").select("request", "path")
            )
            if not metrics["work"]:
                discard(state, degrees)
                return reduce(DataFrame.unionByName, results)
            # With many searches on a small graph, partition the searches: the edges alone give too little parallelism.
            join_edges = (
                broadcast_join_edges
                if metrics["work"] > graph_metrics["size"] and fits_broadcast(adjacency)
                else outgoing_edges.join
            )
            state = _expand_frontier(join_edges, state, progress.filter("searching"))


def _summarize_searches(state: DataFrame) -> DataFrame:
    """Return each request's path if its frontiers have met, along with the edge count of each frontier."""
    # Every shortest path crosses each layer once, so sample among the meeting nodes of a single layer.
    sampling_key = struct(
        size("trail"), "met_at", -log(uniform("request", "node")) / col("ways")
    )
    progress = state.groupBy("request").agg(
        min_by("trail", when(col("met_at") > 0, sampling_key)).alias("path"),
        expr("sum(if(frontier AND forward, degree, 0)) AS ahead"),
        expr("sum(if(frontier AND NOT forward, degree, 0)) AS behind"),
    )
    return progress.selectExpr(
        "*", "path IS NULL AND ahead > 0 AND behind > 0 AS searching"
    )


def _expand_frontier(
    join_edges: Callable[[DataFrame], DataFrame], state: DataFrame, costs: DataFrame
) -> DataFrame:
    """Advance each search by one step and return its last two layers, with each node's path count in `ways`.

    For a node reached from both endpoints, `trail` is the full path and `met_at` is the node's position in it.
    """
    advances_sql = f"if(forward, ahead, behind) <= greatest(least(ahead, behind), {_SMALL_FRONTIER_THRESHOLD}) AS advances"
    directions = costs.selectExpr(
        "*", "explode(array(true, false)) AS forward"
    ).selectExpr(*_SEARCH_KEY, advances_sql)
    visited = skew_join(state, directions, _SEARCH_KEY).selectExpr(
        *_SEARCH_KEY,
        "node",
        "trail",
        "ways",
        "frontier",
        "advances",
        "true AS known",
        "-1D AS clock",
    )
    frontier = skew_join(
        state.filter("frontier"),
        directions.filter("advances"),
        _SEARCH_KEY,
        "left_semi",
    )
    neighbours = join_edges(
        frontier.select(*_SEARCH_KEY, "node", "trail", "ways")
    ).select(
        *_SEARCH_KEY,
        col("next").alias("node"),
        expr("array_append(trail, next) AS trail"),
        "ways",
        lit(False).alias("known"),
        (-log(uniform("request", "node", "next")) / col("ways")).alias("clock"),
    )
    direction_aggs = [
        expr(sql)
        for direction, condition in (("out", "forward"), ("back", "NOT forward"))
        for sql in (
            f"min_by(trail, if({condition}, clock, NULL)) AS trail_{direction}",
            f"coalesce(max(if({condition} AND known, ways, NULL)), sum(if({condition}, ways, NULL)), 1) AS ways_{direction}",
        )
    ]
    merged = (
        visited.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("request", "node")
        .agg(
            *direction_aggs,
            expr("coalesce(bool_or(frontier AND NOT advances), true) AS frontier"),
            expr("coalesce(bool_or(advances AND NOT frontier), false) AS stale"),
        )
    )
    full_path_sql = (
        "concat(trail_out, slice(reverse(trail_back), 2, array_size(trail_back)))"
    )
    return merged.filter("NOT stale").selectExpr(
        "request",
        "trail_out IS NOT NULL AS forward",
        "node",
        f"coalesce({full_path_sql}, trail_out, trail_back) AS trail",
        "ways_out * ways_back AS ways",
        "frontier",
        "if(trail_out IS NULL OR trail_back IS NULL, 0, size(trail_out)) AS met_at",
    )
