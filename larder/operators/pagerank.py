"""PageRank (Brin and Page, 1998) without normalisation.

A node's score is its base score plus the damped contributions of its incoming edges. `nodes` holds (node, base)
and `edges` holds (src, dst, weight) between those nodes. The edges are partitioned once and reused; each
iteration shuffles only partially aggregated scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from larder.plans.scratch import discard, materialize, materialize_with_metrics
from larder.plans.skew import SkewedRows, skew_join

DAMPING = 0.85
BASE_SCORE = 0.15

# Number of iterations chained into one Spark job before the scores are materialized.
_ITERATIONS_PER_JOB = 5
_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
)
_INFLOW_EXPR = "sum(if(degree IS NULL, damped / out_degree * score, base))"


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Return (node, score) for a directed graph after `iterations` synchronous updates from the base scores.

    The scores of dangling nodes (those without outgoing edges) are not redistributed.
    """
    return _iterate(
        nodes, edges.withColumn("forward", lit(True)), [True] * iterations, damping
    )


def bipartite_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute `page_rank` on an undirected bipartite graph. Scores are valid only for the `dst` side.

    Each side's scores depend only on the other side's scores from the previous iteration. Each iteration
    therefore needs the edges in just one direction, which halves the work.
    """
    directions = [remaining % 2 == 0 for remaining in reversed(range(iterations))]
    return _iterate(
        nodes,
        edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR, "weight"),
        directions,
        damping,
    )


def converged_page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-3,
    damping: float = DAMPING,
) -> DataFrame:
    """Return (node, score) for an undirected graph, within the relative `tolerance` of the fixed point.

    On an undirected graph the iteration matrix has real eigenvalues bounded by the damping factor, so momentum
    (Golub and Varga, 1961) applies and cuts the number of iterations to a third. The degree vector is an
    eigenvector, so the residual gives a guaranteed error bound for every score.
    """
    agg_exprs = [
        expr(f"{_INFLOW_EXPR} AS inflow"),
        expr("sum(if(degree IS NULL, 0, score)) AS latest"),
        expr("sum(if(degree IS NULL, 0, earlier)) AS earlier"),
        expr("max(degree) AS degree"),
    ]
    dst_node = col("dst").alias("node")
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    initial_score_sql = f"base / {1 - damping}D"
    with _build_transitions(
        nodes, edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR, "weight"), damping
    ) as (transitions, node_degrees):
        scores = checkpoint = node_degrees.selectExpr(
            "node",
            f"{initial_score_sql} AS score",
            f"{initial_score_sql} AS earlier",
            "degree AS out_degree",
        )
        for iteration in count(1):
            aggregated = transitions.join(scores).groupBy(dst_node).agg(*agg_exprs)
            if iteration % _ITERATIONS_PER_JOB == 0:
                aggregated, metrics = materialize_with_metrics(
                    aggregated,
                    residual=expr("max(abs(inflow - latest) / nullif(degree, 0))"),
                    leverage=expr("max(degree / greatest(inflow, 1e-300))"),
                )
                discard(checkpoint)
                checkpoint = aggregated
                error_bound = (
                    damping
                    / (1 - damping)
                    * (metrics["residual"] or 0)
                    * (metrics["leverage"] or 0)
                )
                if error_bound <= tolerance / (1 + tolerance):
                    return aggregated.selectExpr("node", "inflow AS score")
            accelerated_score_sql = (
                f"earlier + {momentum}D * (inflow - earlier) AS score"
            )
            scores = aggregated.selectExpr(
                "node",
                accelerated_score_sql,
                "latest AS earlier",
                "degree AS out_degree",
            )


def _iterate(
    nodes: DataFrame, edges: DataFrame, directions: Sequence[bool], damping: float
) -> DataFrame:
    """Run one iteration per entry in `directions`, using the edges whose `forward` value matches it."""
    agg_exprs = expr(f"{_INFLOW_EXPR} AS score"), expr("max(degree) AS out_degree")
    dst_node = col("dst").alias("node")
    with _build_transitions(nodes, edges, damping) as (transitions, node_degrees):
        scores = checkpoint = node_degrees.selectExpr(
            "node", "base AS score", "degree AS out_degree"
        )
        for iteration, forward in enumerate(directions, start=1):
            scores = (
                transitions.join(scores)
                .filter(f"forward IS NULL OR forward = {forward}")
                .groupBy(dst_node)
                .agg(*agg_exprs)
            )
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == len(directions):
                scores = materialize(scores)
                discard(checkpoint)
                checkpoint = scores
    return scores.drop("out_degree")


@contextmanager
def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> Iterator[tuple[SkewedRows, DataFrame]]:
    """Yield the transitions (node, dst, damped, forward, base, degree) and the nodes (node, base, degree).

    There is one transition per edge, plus a self-loop per node. The self-loop carries the node's base score and
    degree, so each iteration is one join and one aggregation. The degree is then kept alongside the score,
    which avoids joining it to the edges.
    """
    edges = edges.withColumnRenamed("src", "node")
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    node_degrees = materialize(nodes.join(degrees, "node", "left").fillna(0, "degree"))
    damped_edges = edges.selectExpr(
        "node", "dst", f"{damping}D * weight AS damped", "forward"
    )
    self_loops = node_degrees.selectExpr("node", "node AS dst", "base", "degree")
    with SkewedRows(
        damped_edges.unionByName(self_loops, allowMissingColumns=True), ["node"]
    ).pinned() as transitions:
        yield transitions, node_degrees
