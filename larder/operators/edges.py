"""Helpers for edge DataFrames with `src` and `dst` columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from larder.plans.skew import skew_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving other columns. Self-loops appear twice."""
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_columns
    )


def with_endpoint_attributes(
    edges: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints to `nodes` on `node`, adding its other columns as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        renamed = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        edges = skew_join(edges, renamed, endpoint, how)
    return edges


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints with their `label` from `labels` (node, label)."""
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return with_endpoint_attributes(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst", *attribute_columns
    )


def flatten(contractions: Sequence[DataFrame]) -> DataFrame:
    """Compose materialized (node, label) mappings to resolve each original node to its final label.

    The labels of each contraction are the nodes of the next. Labels with no match there are left unchanged.
    """
    labels = contractions[-1]
    for fine, coarse in reversed(list(pairwise(contractions))):
        next_labels = labels.selectExpr("node AS label", "label AS next_label")
        joined = skew_join(fine, next_labels, "label", "left", within=coarse)
        labels = joined.selectExpr("node", "coalesce(next_label, label) AS label")
    return labels
