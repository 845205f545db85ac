"""Set similarity search with MinHash LSH (Broder, 1997). The input is `links`: materialized, distinct (node, item) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from larder.operators.measures import JACCARD, compute_pair_overlaps
from larder.operators.numbering import with_global_rank
from larder.operators.ranking import top_per_group
from larder.plans.scratch import discard, materialize, materialize_with_metrics
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join, tiled_join

# Bands per aggregate row. Higher values make the generated code too large for the JVM to compile.
_BANDS_PER_ROW = 8
_WINDOW_GROWTH_FACTOR = 4
# Items linked to at most this many nodes are rare: every pair of their nodes is considered.
MAX_RARE_ITEM_FREQUENCY = 256


def find_similar_nodes(
    links: DataFrame,
    threshold: float,
    k: int,
    num_bands: int = 40,
    target_recall: float = 0.95,
    sample_size: int = 200,
) -> DataFrame:
    """Return (node, other, score) for up to `k` matches per node with exact Jaccard similarity of at least `threshold`.

    Candidates from `_prefix_filter_candidates` are verified first. Any remaining matches are between nodes with
    mostly frequent items, and are searched with LSH banding for nodes that have fewer than `k` matches.

    Each band has two min-hashes, so a pair with similarity s collides with probability 1 - (1 - s * s) ** num_bands:
    98% at 0.3 by default. Each bucket is sorted by set size, and a node is compared with its `k` neighbours on
    either side. This covers small buckets fully and keeps the number of comparisons linear in large ones.

    The window then grows for nodes in large buckets that still lack matches. The search stops when their buckets
    are exhausted, or when an exact search on `sample_size` of them indicates that `target_recall` is reached overall.
    """
    links = links.selectExpr("node", "xxhash64(item) AS item")
    candidates, unresolved_nodes = _prefix_filter_candidates(links, threshold, k)
    top_matches = materialize(
        _select_top_matches(_verify_candidates(links, candidates, threshold), k)
    )

    links = materialize(skew_join(links, unresolved_nodes, "node", "left_semi"))
    members = with_global_rank(
        materialize(assign_lsh_buckets(links, num_bands)),
        ["bucket", "degree", xxhash64("bucket", "node")],
    )
    large_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > k + 1)
    )
    queries = members.join(
        _find_nodes_with_k_matches(top_matches, k), "node", "left_anti"
    )
    window_radius = k
    while True:
        matches = _verify_candidates(
            links,
            _generate_bucket_candidates(queries, members, window_radius, threshold),
            threshold,
        )
        previous_matches = top_matches
        top_matches, match_metrics = materialize_with_metrics(
            _select_top_matches(top_matches.unionByName(matches), k)
        )
        discard(previous_matches)

        completed_nodes = _find_nodes_with_k_matches(top_matches, k)
        large_bucket_members = skew_join(
            members,
            large_buckets.filter(col("count") > window_radius + 1),
            "bucket",
            "left_semi",
        )
        pending_nodes, pending_metrics = materialize_with_metrics(
            large_bucket_members.select("node")
            .distinct()
            .join(completed_nodes, "node", "left_anti")
        )
        max_missed_matches = match_metrics["rows"] * (1 - target_recall) / target_recall
        if k * pending_metrics["rows"] <= max_missed_matches:
            return top_matches
        sample = materialize(
            pending_nodes.orderBy(xxhash64("node", lit(window_radius))).limit(
                sample_size
            )
        )
        if (
            _count_missed_matches(links, sample, top_matches, threshold, k)
            * max(1, pending_metrics["rows"] / sample_size)
            <= max_missed_matches
        ):
            return top_matches
        queries = members.join(pending_nodes, "node", "left_semi")
        window_radius = window_radius * _WINDOW_GROWTH_FACTOR


def assign_lsh_buckets(links: DataFrame, num_bands: int) -> DataFrame:
    """Return one (node, degree, bucket) row per node and band."""
    band_groups = links.selectExpr(
        "node",
        "item",
        f"explode(sequence(0, {num_bands - 1}, {_BANDS_PER_ROW})) AS first_band",
    )
    bucket_exprs = (
        f"xxhash64(min(hash({band}, seed)), min(hash(seed, {band})))"
        for band in range(_BANDS_PER_ROW)
    )
    return (
        band_groups.selectExpr(
            "node", "first_band", "xxhash64(first_band, item) AS seed"
        )
        .groupBy("node", "first_band")
        .agg(
            count("*").alias("degree"),
            expr(f"array({', '.join(bucket_exprs)}) AS buckets"),
        )
        .selectExpr(
            "node",
            "degree",
            f"explode(slice(buckets, 1, {num_bands} - first_band)) AS bucket",
        )
    )


def _prefix_filter_candidates(
    links: DataFrame, threshold: float, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct (node, other) candidates from prefix filtering, and the nodes that may have further matches.

    With items ordered by ascending frequency, the suffix starting at a matching pair's first shared item holds at
    least a `threshold` fraction of each set (Bayardo, Ma and Srikant, 2007). If that item is rare, the pair is
    always emitted. For a frequent item, a node is paired only with the smallest sets that have an identical suffix.
    """
    suffix_window = Window.partitionBy("node").orderBy(desc("size"), "item")
    node_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    links_with_frequency = skew_join(
        links, links.groupBy("item").agg(count("*").alias("size")), "item"
    )
    enriched_links = links_with_frequency.select(
        "*",
        row_number().over(suffix_window).alias("to_come"),
        bit_xor("item").over(suffix_window).alias("ending"),
        count("*").over(node_window).alias("degree"),
        expr("bit_or(shiftleft(bigint(item < 0), int(item & 63)))")
        .over(node_window)
        .alias("low"),
        expr("bit_or(shiftleft(bigint(item >= 0), int(item & 63)))")
        .over(node_window)
        .alias("high"),
    )
    prefix_links = materialize(
        enriched_links.filter(
            f"size > 1 AND to_come / degree >= {threshold}D"
        ).selectExpr(
            f"size <= {MAX_RARE_ITEM_FREQUENCY} AS rare",
            f"if(size <= {MAX_RARE_ITEM_FREQUENCY}, item, ending) AS meeting",
            *("node", "degree", "to_come", "low", "high"),
        )
    )
    rare_links = prefix_links.filter("rare").drop("rare")
    frequent_links = prefix_links.filter("NOT rare").drop("rare")
    smallest_sets = top_per_group(
        frequent_links, ["meeting"], ["degree", "node"], k + 1
    ).drop("rank")
    other_columns = [
        "meeting",
        "other",
        "other_degree",
        "other_to_come",
        "other_low",
        "other_high",
    ]
    rare_item_pairs = (
        repartition_for_fan_out(rare_links, "meeting")
        .join(rare_links.toDF(*other_columns), "meeting")
        .filter("node < other")
    )
    frequent_item_pairs = skew_join(
        frequent_links, smallest_sets.toDF(*other_columns), "meeting"
    ).filter("node != other")
    # Bitmap filter: each item sets one of 128 bits, so the Hamming distance is a lower bound on the unshared items.
    hamming_distance_sql = "bit_count(low ^ other_low) + bit_count(high ^ other_high)"
    max_overlap_sql = f"least(to_come, other_to_come, (degree + other_degree - ({hamming_distance_sql})) div 2)"
    candidates = (
        rare_item_pairs.unionByName(frequent_item_pairs)
        .selectExpr(
            "node",
            "other",
            f"{max_overlap_sql} AS common",
            "degree + other_degree AS degrees",
        )
        .filter(f"{JACCARD.score} >= {threshold}D")
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
    )
    return candidates.distinct(), frequent_links.select("node").distinct()


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        matches.repartition("node").distinct(), ["node"], [-col("score"), "other"], k
    ).drop("rank")


def _find_nodes_with_k_matches(top_matches: DataFrame, k: int) -> DataFrame:
    return top_matches.groupBy("node").count().filter(col("count") == k)


def _generate_bucket_candidates(
    queries: DataFrame, members: DataFrame, window_radius: int, threshold: float
) -> DataFrame:
    """Return distinct (node, other) pairs at most `window_radius` ranks apart in a bucket that pass the size filter."""
    probes = queries.selectExpr(
        "*",
        f"explode(sequence(rank div {window_radius} - 1, rank div {window_radius} + 1)) AS block",
    )
    other_members = members.selectExpr(
        "bucket",
        f"rank div {window_radius} AS block",
        "node AS other",
        "degree AS other_degree",
        "rank AS other_rank",
    )
    return (
        repartition_for_fan_out(probes, "bucket", "block")
        .join(other_members, ["bucket", "block"])
        .filter(
            f"node != other AND abs(rank - other_rank) <= {window_radius} AND {_size_filter_sql(threshold)}"
        )
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _verify_candidates(
    links: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    scored = (
        compute_pair_overlaps(links, candidates)
        .withColumn("score", expr(JACCARD.score))
        .filter(col("score") >= threshold)
    )
    return scored.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "score"
    )


def _count_missed_matches(
    links: DataFrame,
    sample: DataFrame,
    top_matches: DataFrame,
    threshold: float,
    k: int,
) -> int:
    """Count the rows missing from `top_matches` for a small `sample` of nodes, using an exact search capped at `k` each."""
    links_with_degree = materialize(
        skew_join(links, links.groupBy("node").agg(count("*").alias("degree")), "node")
    )
    other_links = links_with_degree.selectExpr(
        "item", "node AS other", "degree AS other_degree"
    )
    exact_matches = (
        tiled_join(
            links_with_degree.join(broadcast(sample), "node"), other_links, ["item"]
        )
        .filter(f"node != other AND {_size_filter_sql(threshold)}")
        .groupBy("node", "other")
        .agg(count("*").alias("common"), expr("max(degree + other_degree) AS degrees"))
        .filter(f"{JACCARD.score} >= {threshold}D")
    )
    known_matches = top_matches.join(broadcast(sample), "node").select("node", "other")
    combined_matches = (
        top_per_group(exact_matches, ["node"], ["other"], k)
        .select("node", "other")
        .union(known_matches)
        .distinct()
    )
    return (
        top_per_group(combined_matches, ["node"], ["other"], k).count()
        - known_matches.count()
    )


def _size_filter_sql(threshold: float) -> str:
    return (
        f"least(degree, other_degree) >= {threshold} * greatest(degree, other_degree)"
    )
