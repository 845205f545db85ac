"""Global top-k pair search on a bipartite graph, given as materialized, distinct (`node`, `item`) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    log2,
)

from larder.operators.itemsets import compute_pair_thresholds
from larder.operators.measures import (
    ADAMIC_ADAR,
    JACCARD,
    compute_pair_overlaps,
    with_adamic_adar_weights,
)
from larder.operators.minhash import assign_lsh_buckets
from larder.operators.overlap import HUB_SIZE, find_top_matches
from larder.operators.ranking import top_overall, top_per_group
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import skew_join, tiled_join

# Number of nodes, or MinHash bands, whose pairs are scored first to get a lower bound on the top-k scores.
_SEED_NODES, _SEED_BANDS = 32, 8
# Tolerance for scores being rounded to six decimal places.
_SCORE_MARGIN = 2e-6


def find_identical_pairs(links: DataFrame, k: int) -> DataFrame:
    """Return the first `k` (node, other, score) rows, in both directions, with identical item sets (Jaccard 1).

    Item sets are compared by their size and two independent 64-bit hashes.
    """
    fingerprints = links.groupBy("node").agg(
        expr(
            "struct(count(*), bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS items"
        )
    )
    duplicate_groups = (
        top_per_group(fingerprints, ["items"], ["node"], k + 1)
        .groupBy("items")
        .agg(collect_list("node").alias("nodes"))
        .filter("size(nodes) > 1")
    )
    pairs = duplicate_groups.selectExpr("explode(nodes) AS node", "nodes").selectExpr(
        "node", "explode(nodes) AS other"
    )
    return (
        pairs.filter("node != other")
        .orderBy("node", "other")
        .limit(k)
        .withColumn("score", lit(1.0))
    )


def estimate_similarity_threshold(links: DataFrame, k: int) -> float:
    """Return a lower bound on the Jaccard scores of the top `k` ordered pairs.

    Samples one pair per MinHash bucket and returns 0 if that yields too few pairs.
    """
    bucket_pairs = (
        assign_lsh_buckets(links, _SEED_BANDS)
        .groupBy("bucket")
        .agg(F.min("node"), F.max("node"))
        .drop("bucket")
    )
    pairs = bucket_pairs.toDF("node", "other").filter("node != other").distinct()
    num_pairs = (k + 1) // 2
    scores = (
        compute_pair_overlaps(links, pairs)
        .selectExpr(f"{JACCARD.score} AS score")
        .orderBy(desc("score"))
        .take(num_pairs)
    )
    return scores[-1].score if len(scores) == num_pairs else 0.0


def find_most_similar_pairs(
    links: DataFrame, k: int, threshold: float, hub_size: int = HUB_SIZE
) -> DataFrame:
    """Return the exact top `k` (node, other, score) rows with a Jaccard score of at least `threshold`.

    Pairs appear in both directions, ordered by descending score and then by nodes.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007), with each node's items ordered rarest first. If two
    nodes meet the threshold, at least that fraction of each node's items remains at their first common item,
    so later items need not generate candidates. Nodes with a hub item in their prefix are matched against
    each other by `find_top_matches`.
    """
    popularity = floor(4 * log2("count")).alias("popularity")
    item_counts = links.groupBy("item").count().select("item", "count", popularity)
    links_with_counts = materialize(skew_join(links, item_counts, "item"))
    node_window = Window.partitionBy("node")
    remaining_fraction = F.sum("count").over(
        node_window.orderBy(desc("popularity"))
    ) / F.sum("count").over(node_window)
    bands = (
        links_with_counts.groupBy("node", "popularity")
        .count()
        .select("node", "popularity", remaining_fraction.alias("to_come"))
    )
    prefix_bands = bands.filter(col("to_come") >= threshold)
    prefix_links = materialize(
        skew_join(
            links_with_counts.filter("count > 1"),
            prefix_bands,
            ["node", "popularity"],
            "left_semi",
        )
    )

    non_hub_links = prefix_links.filter(col("count") <= hub_size).select("item", "node")
    pairs = (
        tiled_join(non_hub_links, non_hub_links.toDF("item", "other"), ["item"])
        .filter("node < other")
        .drop("item")
    )
    scored_pairs = compute_pair_overlaps(links, pairs.distinct()).selectExpr(
        "stack(2, node, other, other, node) AS (node, other)",
        f"{JACCARD.score} AS score",
    )
    nodes_with_hubs = (
        prefix_links.filter(col("count") > hub_size).select("node").distinct()
    )
    hub_matches = find_top_matches(
        materialize(skew_join(links, nodes_with_hubs, "node", "left_semi")),
        JACCARD,
        k,
        hub_size=hub_size,
    )
    matches = scored_pairs.unionByName(
        hub_matches.select(*scored_pairs.columns)
    ).filter(col("score") >= threshold)
    return matches.distinct().orderBy(JACCARD.best_first(), "node", "other").limit(k)


class AdamicAdarLinkPredictor:
    """Finds the `k` pairs with the highest Adamic-Adar score.

    A pair's score cannot exceed the total item weight of either node. Once `k` pairs are known to
    meet a threshold, all nodes with a lower total weight can therefore be pruned.
    """

    def __init__(self, links: DataFrame, k: int):
        self._k = k
        self._links = materialize(with_adamic_adar_weights(links).filter("weight > 0"))
        self._totals = materialize(
            self._links.groupBy("node").agg(F.sum("weight").alias("total"))
        )

    def bar(self) -> float:
        """Return a pruning threshold: the `k`-th best score among the highest-weight nodes, or 0 if there is none."""
        seeds = self._totals.orderBy(desc("total"), "node").limit(_SEED_NODES)
        seed_links = self._links.join(broadcast(seeds), "node", "left_semi")
        lines = seed_links.selectExpr(
            "0 AS scope", "item AS basket", "node AS item", "weight AS value"
        )
        threshold_row = compute_pair_thresholds(lines, "one.value", self._k).first()
        return (
            0.0
            if threshold_row is None or threshold_row.bar is None
            else threshold_row.bar
        )

    def best(self, threshold: float) -> DataFrame:
        """Return the top `k` (node, other, score) rows with node < other. Pairs below `threshold` may be missed."""
        candidates = self._totals.filter(
            col("total") >= threshold - _SCORE_MARGIN
        ).select("node")
        links, metrics = materialize_with_metrics(
            skew_join(self._links, candidates, "node", "left_semi")
        )
        if not metrics["rows"]:
            return links.selectExpr("node", "node AS other", "weight AS score")
        matches = (
            find_top_matches(links, ADAMIC_ADAR, self._k)
            .filter("node < other")
            .select("node", "other", "score")
        )
        return top_overall(
            matches, [ADAMIC_ADAR.best_first(), "node", "other"], self._k
        ).drop("rank")
