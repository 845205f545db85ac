"""Approximations of graph metrics whose exact values require a traversal from every node.

Both estimators take a simple undirected graph as distinct (src, dst) rows, with each edge in both directions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    create_map,
    explode,
    floor,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    min_by,
    var_pop,
)

from larder.functions.numbers import uniform
from larder.operators.components import connected_components
from larder.operators.numbering import with_global_rank
from larder.operators.paths import shortest_paths
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import SkewedRows, skew_join

_MIN_SAMPLE_FRACTION = 0.05


def estimate_reach(edges: DataFrame, max_hops: int, precision: int = 10) -> DataFrame:
    """Return (node, hops, reach): the approximate number of nodes within each hop count, including the node itself.

    Uses HyperANF (Boldi, Rosa and Vigna, 2011): each node's neighborhood is a HyperLogLog sketch, extended by
    one hop by merging its neighbors' sketches. The standard error is 1.04 / sqrt(2 ** precision).
    """
    adjacency = materialize(
        edges.selectExpr("src", "explode(array(src, dst)) AS node").distinct()
    )
    neighbors = SkewedRows(adjacency, ["node"])
    source_node = col("src").alias("node")
    sketches = adjacency.groupBy(source_node).agg(
        hll_sketch_agg("node", precision).alias("ball")
    )
    estimates = []
    for hops in range(1, max_hops + 1):
        if hops < max_hops:
            sketches = materialize(sketches)
        estimates.append(
            sketches.selectExpr(
                "node", f"{hops} AS hops", "hll_sketch_estimate(ball) AS reach"
            )
        )
        if hops < max_hops:
            sketches = (
                neighbors.join(sketches)
                .groupBy(source_node)
                .agg(hll_union_agg("ball").alias("ball"))
            )
    running_max = F.max("reach").over(Window.partitionBy("node").orderBy("hops"))
    return reduce(DataFrame.unionByName, estimates).withColumn("reach", running_max)


def estimate_betweenness(
    edges: DataFrame, num_samples: int = 3_000, max_relative_error: float = 0.04
) -> DataFrame:
    """Return (node, betweenness): the fraction of pairs of other nodes whose shortest path passes through the node.

    Estimated from one random shortest path for each of about `num_samples` random pairs (Riondato and
    Kornaropoulos, 2014), so the absolute error depends on the sample size rather than the graph size. Only
    connected, non-adjacent pairs are sampled, since no others have intermediate nodes. The sample size doubles
    until the relative standard error of the total betweenness is at most `max_relative_error`.
    """
    degrees = edges.groupBy(col("src").alias("node")).count()
    nodes = materialize(
        connected_components(edges.filter("src < dst")).join(degrees, "node")
    )
    nodes = with_global_rank(nodes, ["component", "node"])
    nodes = skew_join(
        nodes,
        nodes.filter("node = component").selectExpr("component", "rank AS first_rank"),
        "component",
    )
    nodes, metrics = materialize_with_metrics(
        nodes.selectExpr("*", "size - 1 - count AS far", "int(log2(size)) AS stratum")
    )
    # Components are stratified by log2 of their size, so this collects a few dozen rows at most.
    stratum_sizes = dict(
        nodes.filter("far > 0")
        .groupBy("stratum")
        .agg(F.sum(col("far").cast("double")))
        .collect()
    )
    if not stratum_sizes:
        return nodes.selectExpr("node", "0D AS betweenness")

    while True:
        pairs = _sample_non_adjacent_pairs(nodes, edges, stratum_sizes, num_samples)
        paths = shortest_paths(edges, pairs).join(broadcast(pairs), "request")
        paths = materialize(
            paths.selectExpr("stratum", "slice(path, 2, size(path) - 2) AS between")
        )
        intermediate_count = F.size("between")
        stats = (
            paths.groupBy("stratum")
            .agg(F.count("*"), avg(intermediate_count), var_pop(intermediate_count))
            .collect()
        )
        total = sum(stratum_sizes[stratum] * mean for stratum, _, mean, _ in stats)
        variance = sum(
            stratum_sizes[stratum] ** 2 * stratum_var / count
            for stratum, count, _, stratum_var in stats
        )
        if math.sqrt(variance) <= max_relative_error * total:
            break
        num_samples *= 2

    total_pairs = (metrics["rows"] - 1) * (metrics["rows"] - 2)
    path_weight = _lookup_by_stratum(
        {
            stratum: stratum_sizes[stratum] / count / total_pairs
            for stratum, count, _, _ in stats
        }
    )
    scores = paths.select(explode("between").alias("node"), path_weight.alias("share"))
    scores = scores.groupBy("node").agg(F.sum("share").alias("betweenness"))
    return nodes.select("node").join(scores, "node", "left").fillna(0.0, "betweenness")


def _sample_non_adjacent_pairs(
    nodes: DataFrame,
    edges: DataFrame,
    stratum_sizes: dict[int, float],
    num_samples: int,
) -> DataFrame:
    """Sample non-adjacent pairs uniformly within each stratum, as materialized (request, source, target, stratum).

    `num_samples` is allocated proportionally, with a minimum fraction per stratum, because a few long chains can
    account for much of the total betweenness with only a few of the pairs.
    """
    total_pairs = sum(stratum_sizes.values())
    rates = {
        stratum: num_samples * max(1 / total_pairs, _MIN_SAMPLE_FRACTION / size)
        for stratum, size in stratum_sizes.items()
    }
    samples_per_node = floor(
        col("far") * _lookup_by_stratum(rates) + uniform("node", lit(num_samples))
    )
    sources = materialize(
        nodes.withColumn("tickets", samples_per_node).filter("tickets > 0")
    )
    # Rejection-sample a non-adjacent target from the whole component. All attempts fail for about 1 in 3,000 samples.
    attempts = sources.selectExpr(
        "*", "explode(sequence(1, tickets)) AS ticket"
    ).selectExpr(
        "xxhash64(node, ticket) AS request",
        "*",
        "explode(sequence(1, ceil(8 * size / far))) AS try",
    )
    rank_expr = "first_rank + pmod(xxhash64(request, try), size) AS rank"
    attempts = attempts.selectExpr(
        "request", "node AS source", "stratum", "try", rank_expr
    )
    attempts = attempts.join(nodes.selectExpr("rank", "node AS target"), "rank").filter(
        "source != target"
    )
    non_adjacent = materialize(attempts).join(
        edges.selectExpr("src AS source", "dst AS target"),
        ["source", "target"],
        "left_anti",
    )
    return materialize(
        non_adjacent.groupBy("request", "source", "stratum").agg(
            min_by("target", "try").alias("target")
        )
    )


def _lookup_by_stratum(values: dict[int, float]) -> Column:
    return create_map(*(lit(x) for entry in values.items() for x in entry))[
        col("stratum")
    ]
