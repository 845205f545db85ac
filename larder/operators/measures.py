"""Node similarity measures based on shared items.

The input is `links`: the materialized, distinct (`node`, `item`) edges of a bipartite graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from larder.functions.numbers import rounded_sort_key
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.sizes import fits_broadcast, needs_shuffle
from larder.plans.skew import SkewedRows, skew_join, tiled_join

# Maximum degree at which a node's items are collected into an array.
MAX_LISTED = 512

_PAIR_KEY = ["node", "other"]


@dataclass(frozen=True)
class SimilarityMeasure:
    """A score expression over a pair's `common` (shared item count), `weight` (their total) and `degrees` (degree sum)."""

    score: str
    decimals: int | None = None

    @property
    def uses_degrees(self) -> bool:
        return "degrees" in self.score

    @property
    def uses_weights(self) -> bool:
        return "weight" in self.score

    def best_first(self) -> Column:
        """Return an ascending sort key that puts the highest `score` first."""
        return -(
            col("score")
            if self.decimals is None
            else rounded_sort_key("score", self.decimals)
        )

    def sort_keys(self, terms: dict[str, np.ndarray]) -> np.ndarray:
        """Compute the `best_first` sort keys within a task, from NumPy arrays of `common`, `weight` and `degrees`."""
        scores = pd.eval(self.score, engine="python", local_dict=terms)
        return -(
            scores
            if self.decimals is None
            else np.floor(scores * 10.0**self.decimals + 0.5)
        )


COMMON_ITEMS = SimilarityMeasure("common")
JACCARD = SimilarityMeasure("common / (degrees - common)")
# Adamic and Adar, 2003: each shared item has weight 1 / ln(item degree).
ADAMIC_ADAR = SimilarityMeasure("weight", decimals=6)


def with_adamic_adar_weights(links: DataFrame) -> DataFrame:
    """Add each item's Adamic-Adar `weight` to `links`; items linked to a single node get 0."""
    weights = links.groupBy("item").agg(
        expr("if(count(*) > 1, 1 / ln(count(*)), 0D) AS weight")
    )
    return skew_join(links, weights, "item")


def intersection_size_sql(items_col: str) -> str:
    """Return SQL for the intersection size of the arrays `<items_col>` and `other_<items_col>`."""
    return f"if(arrays_overlap({items_col}, other_{items_col}), size(array_intersect({items_col}, other_{items_col})), 0)"


def intersection_weight_sql(items_col: str) -> str:
    """Return SQL for the total weight of the intersection of `<items_col>` and `other_<items_col>`.

    Requires a `weights` array aligned with `<items_col>`.
    """
    merge_sql = f"(total, one) -> total + weights[array_position({items_col}, one) - 1]"
    total_sql = (
        f"aggregate(array_intersect({items_col}, other_{items_col}), 0D, {merge_sql})"
    )
    return f"if(arrays_overlap({items_col}, other_{items_col}), {total_sql}, 0D)"


def compute_pair_overlaps(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (node, other, degrees, common, weight) for distinct `pairs`, treating unknown nodes as empty sets.

    `weight` sums the link weights of the shared items, and is 0 if `links` has no such column. Low-degree nodes
    are compared by intersecting arrays of 64-bit item hashes. Pairs with a node above `MAX_LISTED` instead look
    up the smaller node's items with a join, so the cost per pair does not grow with the larger node's degree.
    """
    is_weighted = "weight" in links.columns
    links = links.selectExpr(
        "node", "xxhash64(item) AS item", "weight" if is_weighted else "0D AS weight"
    )
    degrees = links.groupBy("node").agg(count("*").alias("degree"))
    high_degree_nodes, metrics = materialize_with_metrics(
        degrees.where(col("degree") > MAX_LISTED)
    )
    low_degree_nodes = (
        (
            skew_join(links, high_degree_nodes, "node", "left_anti")
            if metrics["rows"]
            else links
        )
        .groupBy("node")
        .agg(expr("sort_array(collect_list(struct(item, weight))) AS entries"))
        .selectExpr(
            "node",
            "size(entries) AS degree",
            "entries.item AS items",
            "entries.weight AS weights",
        )
    )
    nodes = materialize(
        low_degree_nodes.unionByName(high_degree_nodes, allowMissingColumns=True)
    )
    other_nodes = nodes.selectExpr(
        "node AS other", "degree AS other_degree", "items AS other_items"
    )
    if not fits_broadcast(nodes) and needs_shuffle(pairs):
        pairs = materialize(pairs)
    # Columns added by the first join are shuffled once per pair, so join the side with the weights last.
    enriched_pairs = SkewedRows(
        skew_join(pairs, other_nodes, "other", "left"), ["node"], like=pairs
    ).join(nodes, "left")
    enriched_pairs = enriched_pairs.fillna(0, ["degree", "other_degree"]).selectExpr(
        "*", "degree + other_degree AS degrees"
    )

    both_low_degree = greatest("degree", "other_degree") <= MAX_LISTED
    array_overlaps = enriched_pairs.where(both_low_degree).selectExpr(
        *_PAIR_KEY,
        "degrees",
        f"bigint({intersection_size_sql('items')}) AS common",
        f"{intersection_weight_sql('items') if is_weighted else '0D'} AS weight",
    )
    return (
        array_overlaps.unionByName(
            _compute_overlaps_by_join(links, enriched_pairs.where(~both_low_degree))
        )
        if metrics["rows"]
        else array_overlaps
    )


def _compute_overlaps_by_join(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the overlaps of `pairs` by joining the lower-degree node's items with the other node's links."""
    oriented_pairs = materialize(
        pairs.selectExpr(
            *_PAIR_KEY,
            "degrees",
            "if(degree <= other_degree, node, other) AS small",
            "if(degree <= other_degree, other, node) AS large",
        )
    )
    probes = tiled_join(
        oriented_pairs, links.selectExpr("node AS small", "item", "weight"), ["small"]
    )
    shared_items = skew_join(
        probes,
        links.selectExpr("node AS large", "item"),
        ["large", "item"],
        "left_semi",
    )
    return (
        shared_items.selectExpr(*_PAIR_KEY, "degrees", "1 AS common", "weight")
        .unionByName(
            oriented_pairs.selectExpr(
                *_PAIR_KEY, "degrees", "0 AS common", "0D AS weight"
            )
        )
        .groupBy(*_PAIR_KEY, "degrees")
        .agg(F.sum("common").alias("common"), F.sum("weight").alias("weight"))
    )
