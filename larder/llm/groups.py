"""Group near-duplicates using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from larder.operators.components import EDGES_PER_BLOCK, compute_component_labels
from larder.plans.scratch import materialize_with_metrics
from larder.plans.skew import skew_join


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_first`, the minimum `first` in each node's connected component.

    Takes materialized `nodes` (node, first, ...) and the `edges` (src, dst) between them.
    """
    edges, metrics = materialize_with_metrics(edges)
    # There are few edges relative to the rows searched. Coalesce them into full blocks to merge in fewer passes.
    labels = compute_component_labels(
        edges.coalesce(1 + metrics["rows"] // EDGES_PER_BLOCK)
    )
    min_by_component = (
        labels.join(nodes, "node")
        .groupBy("label")
        .agg(F.min("first").alias("group_first"))
    )
    min_by_node = skew_join(labels, min_by_component, "label").select(
        "node", "group_first"
    )
    return nodes.join(min_by_node, "node", "left").withColumn(
        "group_first", coalesce("group_first", "first")
    )
