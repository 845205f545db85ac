"""Connected components of a graph with bigint node IDs, computed in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from larder.operators.edges import flatten, relabel
from larder.plans.scratch import discard, materialize, materialize_with_metrics
from larder.plans.skew import skew_join

# Number of edges a task processes at a time, using about 100 MB of working memory.
EDGES_PER_BLOCK = 1_000_000


def label_by_min_node(labels: DataFrame) -> DataFrame:
    """Convert materialized (node, label) rows to (node, component, size), using each group's smallest node as its ID."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "label").select("node", "component", "size")


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component, size) for every endpoint of `edges` (src, dst), ignoring edge direction."""
    return label_by_min_node(compute_component_labels(edges, block_edges))


def compute_component_labels(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return materialized (node, label) rows mapping each endpoint to an arbitrary representative of its component.

    Each task first reduces its edges, block by block, to star graphs with the same connectivity. Every node
    then merges into its star center with the lowest hash, as in randomized contraction (Boegeholz, Brand
    and Todor, 2020). The graph shrinks by a constant factor per iteration, even on long chains.
    """
    contractions: list[DataFrame] = []
    stars = edges = edges.select("src", "dst")
    for seed in count():
        previous_stars = stars
        stars = materialize(build_star_edges(edges, block_edges))
        discard(previous_stars)
        centers = stars.groupBy(col("src").alias("node")).agg(
            expr(f"min_by(dst, xxhash64({seed}, dst)) AS label"),
            expr("min(dst) != max(dst) AS joins_stars"),
        )
        centers, metrics = materialize_with_metrics(
            centers, joints=count_if("joins_stars")
        )
        contractions.append(centers.select("node", "label"))
        if not metrics["joints"]:
            break
        contracted_edges = relabel(stars, contractions[-1]).filter("src != dst")
        edges = contracted_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    discard(stars)
    return (
        contractions[0]
        if len(contractions) == 1
        else materialize(flatten(contractions))
    )


def merge_stars(centers: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge the stars connected by the 2 x N edge array `endpoints` and return the new `centers`, indexed by node."""
    centers = centers.copy()
    while True:
        endpoints = centers[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return centers
        np.minimum.at(centers, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_centers := centers[centers], centers):
            centers = next_centers


def build_star_edges(edges: DataFrame, block_edges: int = EDGES_PER_BLOCK) -> DataFrame:
    """For each block of edges, emit an edge from every node to the smallest node connected to it within the block."""

    def reduce_to_stars(block: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in block.columns]),
            return_inverse=True,
        )
        centers = merge_stars(np.arange(len(nodes)), endpoints.reshape(2, -1))
        return pa.record_batch({"src": nodes, "dst": nodes[centers]})

    def reduce_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.schema({"src": pa.int64(), "dst": pa.int64()}).empty_table()
        for batch in batches:
            buffer = pa.concat_tables(
                [buffer, pa.table(batch.columns, schema=buffer.schema)]
            )
            while buffer.num_rows >= block_edges:
                yield reduce_to_stars(buffer[:block_edges])
                buffer = buffer[block_edges:]
        if buffer.num_rows:
            yield reduce_to_stars(buffer)

    return edges.mapInArrow(reduce_blocks, "src bigint, dst bigint")
