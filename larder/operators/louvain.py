"""Louvain community detection (Blondel et al., 2008) with synchronous node moves.

Simultaneous moves can cancel each other out, so two rules restrict them. Between two communities, nodes move in
only one direction per sweep, which prevents swaps. A move is also rejected if other nodes moving to the same
community would offset its gain. All pseudo-random choices are hash-based, so runs are deterministic.

Each level's edges are partitioned once into blocks by source node and are not reshuffled. A sweep sends each
block the community labels of its destination nodes, and the moves are then computed locally within the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, expr, lit, when

from larder.functions.numbers import uniform
from larder.operators.components import label_by_min_node
from larder.operators.edges import symmetrize_edges, flatten, relabel
from larder.plans.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from larder.plans.sizes import fits_broadcast, estimate_num_partitions
from larder.plans.skew import SkewedRows, skew_join

# Stop optimizing a level after this many consecutive sweeps without improvement, since moves can oscillate.
_MAX_STALLED_SWEEPS = 4
# Nodes above this degree are hubs. Their edges are partitioned by destination to avoid partition skew.
HUB_DEGREE = 250_000


class _GraphLevel(NamedTuple):
    """One level of the graph: `nodes` (node, degree) and symmetric `edges` (src, dst, weight).

    Every node has a self-loop, possibly of weight 0, so that its current community is always a candidate.
    """

    nodes: DataFrame
    edges: DataFrame
    total_weight: int
    edge_count: int
    any_hubs: bool


class _EdgeBlocks(NamedTuple):
    """A level's cached `edges` with their `block` and the degree of src.

    `borders` is the routing table of distinct (dst, block). It is None if the nodes are small enough to
    broadcast, in which case every node is replicated to every block.
    """

    level: _GraphLevel
    count: int
    edges: DataFrame
    borders: SkewedRows | None

    def join(self, dst_attributes: DataFrame) -> DataFrame:
        """Join the edges with `dst_attributes`, which has one row per `dst`."""
        if self.borders is None:
            routed = dst_attributes.selectExpr(
                "*", f"explode(sequence(0, {self.count - 1})) AS block"
            )
        else:
            routed = self.borders.join(dst_attributes)
        return self.edges.join(
            routed.repartitionById(self.count, "block").hint("shuffle_hash"),
            ["block", "dst"],
        )


class _Sweep(NamedTuple):
    """The result of one sweep: each node's community (`label`) and best move, the modularity and convergence status."""

    proposals: DataFrame
    modularity: float
    settled: bool
    # A string, because Spark would inline a numeric literal in the generated code and recompile it for each sweep.
    seed: str


def louvain(
    edges: DataFrame, start: DataFrame | None = None, tolerance: float = 0.01
) -> DataFrame:
    """Detect communities in materialized, undirected `edges` (src, dst, weight) and return (node, component, size).

    Each community is labelled by its minimum node. Nodes only join a neighbour's community, so no community spans
    two connected components. A level converges when the total estimated gain of the remaining moves is at most
    `tolerance` times the modularity, and levels are added until modularity stops improving. `start` (node, label)
    is an optional initial assignment for a warm start.
    """
    symmetric_edges = symmetrize_edges(edges.select("src", "dst", "weight"))
    level = base_level = _build_level(
        symmetric_edges.selectExpr("src AS node", "weight AS degree"), symmetric_edges
    )
    if not base_level.total_weight:
        return label_by_min_node(_init_singleton_communities(base_level))
    optimizer = _LocalMoveOptimizer(base_level.total_weight, tolerance)

    with _partition_into_blocks(base_level) as base_blocks:
        results = [
            optimizer.settle(
                base_blocks,
                (
                    _init_singleton_communities(base_level)
                    if start is None
                    else _assign_communities(base_level, start)
                ),
            )
        ]
        while True:
            assignments, previous_level = results[-1].proposals, level
            level = _build_level(
                assignments.selectExpr("label AS node", "degree"),
                relabel(previous_level.edges, _get_labels(results[-1])),
            )
            if previous_level is not base_level:
                discard(previous_level.nodes, previous_level.edges)
            with _partition_into_blocks(level) as blocks:
                results.append(
                    optimizer.settle(blocks, _init_singleton_communities(level))
                )
            if results[-1].modularity <= results[-2].modularity + 1e-6:
                break

        # Coarsening locks in early misassignments, so finish with a refinement pass on the original graph.
        members = _assign_communities(
            base_level, flatten([_get_labels(result) for result in results[:-1]])
        )
        refined = optimizer.settle(base_blocks, members)
    discard(
        members,
        base_level.nodes,
        base_level.edges,
        level.nodes,
        level.edges,
        *(result.proposals for result in results),
    )
    return label_by_min_node(_get_labels(refined))


def _build_level(degrees: DataFrame, symmetric_edges: DataFrame) -> _GraphLevel:
    """Build a graph level from (node, degree) and (src, dst, weight), summing over duplicate keys in both."""
    nodes, node_metrics = materialize_with_metrics(
        degrees.groupBy("node").agg(F.sum("degree").alias("degree")),
        all=F.sum("degree"),
        hubs=count_if(col("degree") > HUB_DEGREE),
    )
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0 AS weight")
    edges = (
        symmetric_edges.select(*self_loops.columns)
        .unionByName(self_loops)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    edges, edge_metrics = materialize_with_metrics(edges)
    return _GraphLevel(
        nodes,
        edges,
        node_metrics["all"],
        edge_metrics["rows"],
        node_metrics["hubs"] > 0,
    )


@contextmanager
def _partition_into_blocks(level: _GraphLevel) -> Iterator[_EdgeBlocks]:
    num_blocks = estimate_num_partitions(level.edges, level.edge_count)
    if level.any_hubs:
        hubs = level.nodes.filter(col("degree") > HUB_DEGREE).toDF("src", "degree")
        annotated_edges = level.edges.join(broadcast(hubs), "src", "left")
    else:
        annotated_edges = level.edges.selectExpr("*", "bigint(NULL) AS degree")
    annotated_edges = annotated_edges.selectExpr(
        "*", f"int(pmod(xxhash64(if(degree IS NULL, src, dst)), {num_blocks})) AS block"
    )
    degree = coalesce(
        "degree", F.sum("weight").over(Window.partitionBy("src", "block"))
    )
    edges = (
        annotated_edges.repartitionById(num_blocks, "block")
        .withColumn("degree", degree)
        .persist()
    )
    try:
        edges.count()
        routing_table = SkewedRows(edges.select("dst", "block").distinct(), ["dst"])
        with (
            nullcontext() if fits_broadcast(level.nodes) else routing_table.pinned()
        ) as borders:
            yield _EdgeBlocks(level, num_blocks, edges, borders)
    finally:
        edges.unpersist()


def _init_singleton_communities(level: _GraphLevel) -> DataFrame:
    return level.nodes.selectExpr("*", "node AS label")


def _assign_communities(level: _GraphLevel, labels: DataFrame) -> DataFrame:
    """Assign nodes to the communities in `labels`; unlabelled nodes become singletons."""
    return materialize(
        level.nodes.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )


def _get_labels(sweep: _Sweep) -> DataFrame:
    return sweep.proposals.select("node", "label")


class _LocalMoveOptimizer:
    """Runs the Louvain local moving phase. `total` is the sum of edge weights, counting both directions."""

    def __init__(self, total: int, tolerance: float):
        self._total = float(total)
        self._tolerance = tolerance
        self._seeds = map(str, count())

    def settle(self, blocks: _EdgeBlocks, members: DataFrame) -> _Sweep:
        """Move `members` (node, degree, label) until modularity converges or stalls, keeping only the best sweep."""
        best = sweep = self._assess(blocks, members)
        stalled_sweeps = 0
        while not sweep.settled and stalled_sweeps < _MAX_STALLED_SWEEPS:
            previous_sweeps, updated_members = (best, sweep), self._move(
                blocks.level, sweep
            )
            sweep = self._assess(blocks, updated_members)
            best, stalled_sweeps = (
                (sweep, 0)
                if sweep.modularity > best.modularity
                else (best, stalled_sweeps + 1)
            )
            discard(
                updated_members,
                *(
                    previous.proposals
                    for previous in previous_sweeps
                    if previous is not best
                ),
            )
        if sweep is not best:
            discard(sweep.proposals)
        return best

    def _move(self, level: _GraphLevel, sweep: _Sweep) -> DataFrame:
        """Apply the non-conflicting proposed moves and return the updated (node, degree, label)."""
        proposed_moves = sweep.proposals.filter("target != label")
        incoming_volumes = proposed_moves.groupBy("target").agg(
            F.sum("degree").alias("crowd")
        )
        contention_penalty = expr(
            f"(crowd - degree) / {self._total}D * degree"
        ) * uniform("node", lit(sweep.seed))
        label = when(col("gain") > contention_penalty, col("target")).otherwise(
            col("label")
        )
        moves = skew_join(
            proposed_moves, incoming_volumes, "target", within=level.nodes
        ).select("node", "degree", label.alias("label"))
        members = moves.union(
            sweep.proposals.filter("target = label").select(*moves.columns)
        )
        return members if fits_broadcast(level.nodes) else materialize(members)

    def _assess(self, blocks: _EdgeBlocks, members: DataFrame) -> _Sweep:
        """Compute the modularity and each node's best move. Intermediate join results are released before returning."""
        seed = next(self._seeds)
        with scratch_scope() as scope:
            communities = members.groupBy("label").agg(
                F.sum("degree").alias("volume"), F.count("*").alias("size")
            )
            enriched_members = skew_join(
                members, communities, "label", within=blocks.level.nodes
            )
            edges = blocks.join(
                enriched_members.selectExpr(
                    "node AS dst", "label", "volume", "size = 1 AS alone"
                )
            )
            is_hub = col("degree") > HUB_DEGREE
            best_moves = self._proposals(
                edges.filter(~is_hub), ["src", "degree", "block"], seed
            )
            if blocks.level.any_hubs:
                best_moves = best_moves.unionByName(
                    self._proposals(edges.filter(is_hub), ["src", "degree"], seed)
                )
            proposals, metrics = materialize_with_metrics(
                best_moves,
                # Sum as decimals so that the result does not depend on partitioning.
                quality=expr("sum(CAST(quality AS DECIMAL(28, 6)))"),
                gain=expr("sum(CAST(gain AS DECIMAL(28, 6)))"),
            )
            scope.keep(proposals)
        modularity = float(metrics["quality"]) / self._total
        estimated_gain = 2 * float(metrics["gain"]) / self._total
        return _Sweep(
            proposals,
            modularity,
            estimated_gain <= self._tolerance * max(modularity, 0),
            seed,
        )

    def _proposals(self, edges: DataFrame, node: list[str], seed: str) -> DataFrame:
        """Compute (node, degree, label, target, gain, quality) from edges joined with their destination's community."""
        total_sql = f"{self._total}D"
        candidates = edges.groupBy(*node, "label", "volume", "alone").agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(src = dst, weight, 0)) AS loop"),
            expr("bool_or(src = dst) AS own"),
        )
        scored = candidates.selectExpr(
            "*",
            f"weight - loop - (volume - if(own, degree, 0)) / {total_sql} * degree AS value",
        )
        best_candidates = scored.groupBy(*node).agg(
            expr(
                f"max(struct(value, own, xxhash64(label, '{seed}') AS priority, label, alone)) AS best"
            ),
            expr(
                "max(if(own, struct(value, label, alone, weight, volume), NULL)) AS home"
            ),
        )
        can_move_sql = f"best.priority > xxhash64(home.label, '{seed}') OR (home.alone AND NOT best.alone)"
        return best_candidates.selectExpr(
            "src AS node",
            "degree",
            "home.label AS label",
            f"if({can_move_sql}, best.label, home.label) AS target",
            "best.value - home.value AS gain",
            f"home.weight - home.volume / {total_sql} * degree AS quality",
        )
