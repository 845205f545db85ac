"""Item co-occurrence counts and frequent itemset mining over baskets.

The `lines` input must be materialized, with one row per distinct (`basket`, `item`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    sort_array,
)

from larder.operators.numbering import OrderedIdEncoder
from larder.operators.ranking import top_overall, top_per_group
from larder.plans.scratch import materialize
from larder.plans.skew import TILE_ROWS, skew_join, tiled_join

# Number of items whose pairs are counted first to get a lower bound on the top-k pair counts.
_SEED_ITEMS = 32
# Maximum number of baskets excluded from the self-join. Each takes one bit of a bigint mask.
_MAX_OVERSIZED_BASKETS = 62


def basket_pairs(lines: DataFrame) -> DataFrame:
    """Return (basket, item_1, item_2) with item_1 < item_2. Other columns also get the suffixes _1 and _2."""
    left, right = (
        lines.toDF(
            *(name if name == "basket" else f"{name}_{side}" for name in lines.columns)
        )
        for side in (1, 2)
    )
    return tiled_join(left, right, ["basket"]).filter("item_1 < item_2")


def pair_counts(lines: DataFrame) -> DataFrame:
    """Return (item_1, item_2, pair_count, basket_count), weighting pair_count by each line's `copies`."""
    return (
        basket_pairs(lines)
        .groupBy("item_1", "item_2")
        .agg(
            expr("sum(copies_1 * copies_2) AS pair_count"),
            count("*").alias("basket_count"),
        )
    )


def top_pairs(lines: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows of `pair_counts` with a `rank`, ordered by pair_count descending and then by items."""
    counts = pair_counts(
        filter_candidate_lines(lines.withColumn("scope", lit(0)), k).drop("scope")
    )
    return top_overall(counts, [-col("pair_count"), "item_1", "item_2"], k)


def filter_candidate_lines(lines: DataFrame, k: int) -> DataFrame:
    """Keep the (scope, basket, item, copies) rows whose item could be in one of its scope's `k` most frequent pairs.

    Pairs of each scope's most frequent items set a threshold. A pair's count is bounded by either item's copies
    times the basket's maximum copies, summed over its baskets, so most items are pruned before pairing.
    """
    item_keys = ["scope", "item"]
    basket_keys = ["scope", "basket"]
    max_copies = (
        lines.filter("copies > 1")
        .groupBy(*basket_keys)
        .agg(F.max("copies").alias("most_copies"))
    )
    item_stats = materialize(
        skew_join(lines, max_copies, basket_keys, "left")
        .groupBy(*item_keys)
        .agg(
            F.sum("copies").alias("total"),
            expr("sum(copies * coalesce(most_copies, 1D)) AS reach"),
        )
    )
    seeds = top_per_group(
        item_stats, ["scope"], [desc("total"), "item"], _SEED_ITEMS
    ).select(*item_keys)
    seed_lines = skew_join(lines, seeds, item_keys, "left_semi").withColumnRenamed(
        "copies", "value"
    )
    thresholds = materialize(
        compute_pair_thresholds(seed_lines, "double(one.value) * other.value", k)
    )
    # The upper bound and threshold are doubles because squaring a hot item's copies could overflow a bigint.
    candidates = skew_join(item_stats, thresholds, "scope", "left").filter(
        "bar IS NULL OR reach >= bar * (1 - 1e-9)"
    )
    return materialize(
        skew_join(
            lines,
            candidates.select(*item_keys),
            item_keys,
            "left_semi",
            within=item_stats,
        )
    )


def compute_pair_thresholds(lines: DataFrame, gain: str, k: int) -> DataFrame:
    """Return (scope, bar), where `bar` is the scope's `k`-th highest pair score, or null if it has fewer pairs.

    `lines` has the columns (scope, basket, item, value). A pair's score is `gain`, a SQL expression over
    `one.value` and `other.value`, summed across its baskets. The caller must limit each scope to a few items.
    """
    baskets = lines.groupBy("scope", "basket").agg(
        expr("collect_list(struct(item, value)) AS items")
    )
    scores = (
        baskets.selectExpr("scope", "explode(items) AS one", "items")
        .selectExpr("scope", "one", "explode(items) AS other")
        .filter("one.item < other.item")
        .groupBy(
            "scope", col("one.item").alias("item_1"), col("other.item").alias("item_2")
        )
        .agg(expr(f"sum({gain}) AS score"))
    )
    return scores.groupBy("scope").agg(
        expr(f"get(sort_array(collect_list(score), false), {k - 1}) AS bar")
    )


def find_frequent_itemsets(
    lines: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return (items, basket_count) for itemsets of size 2 to `max_size` that occur in at least `min_count` baskets.

    Uses level-wise Apriori (Agrawal and Srikant, 1994): an itemset is counted only in baskets containing two of its
    frequent subsets with a common `prefix`. Items are ordered rarest first, so popular items are rarely in a prefix.
    """
    lines = _mark_oversized(lines, min_count)
    item_stats = lines.groupBy("item").agg(
        count("*").alias("baskets"), expr("coalesce(bit_or(bit), 0) AS aside")
    )
    encoder = OrderedIdEncoder(
        item_stats.filter(col("baskets") >= min_count), "item", ["baskets", "item"]
    )
    occurrences = skew_join(
        lines.filter("bit IS NULL"), encoder.table, "item"
    ).selectExpr(
        "basket", "CAST(array() AS ARRAY<BIGINT>) AS prefix", "number AS item", "aside"
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(materialize(occurrences))
        support_counts = candidates.groupBy("prefix", "item").agg(
            expr("count(*) + bit_count(max(aside)) AS basket_count")
        )
        levels.append(
            materialize(support_counts.filter(col("basket_count") >= min_count))
        )
        if size < max_size:
            # Most candidates are infrequent, so recomputing them is cheaper than materializing them all.
            occurrences = skew_join(
                candidates, levels[-1], ["prefix", "item"], "left_semi"
            )

    member_columns = [f"member_{i}" for i in range(max_size)]
    member_exprs = (
        f"get(array_append(prefix, item), {i}) AS {name}"
        for i, name in enumerate(member_columns)
    )
    itemsets = encoder.decode(
        reduce(DataFrame.unionByName, levels).selectExpr(*member_exprs, "basket_count"),
        *member_columns,
    )
    return itemsets.select(
        sort_array(array_compact(array(*member_columns))).alias("items"), "basket_count"
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Self-join itemset occurrences (`basket`, `prefix`, last `item`) to generate candidates with one more item."""
    left = occurrences.withColumnsRenamed(
        {"item": "earlier_item", "aside": "earlier_aside"}
    )
    return (
        tiled_join(left, occurrences, ["basket", "prefix"])
        .filter("earlier_item < item")
        .selectExpr(
            "basket",
            "array_append(prefix, earlier_item) AS prefix",
            "item",
            "aside & earlier_aside AS aside",
        )
    )


def _mark_oversized(lines: DataFrame, min_count: int) -> DataFrame:
    """Return (basket, item, bit), with a unique `bit` for each of the largest oversized baskets and null otherwise.

    Up to `min_count - 1` baskets can be excluded from the self-join without missing a frequent itemset. Each
    item's `aside` bitmask records which excluded baskets contain it, so they still count toward support.
    """
    basket_sizes = lines.groupBy("basket").count().filter(col("count") > TILE_ROWS)
    oversized = top_overall(
        basket_sizes,
        [-col("count"), "basket"],
        max(0, min(min_count - 1, _MAX_OVERSIZED_BASKETS)),
    )
    basket_bits = materialize(
        oversized.selectExpr("basket", "shiftleft(1L, rank) AS bit")
    )
    return lines.select("basket", "item").join(broadcast(basket_bits), "basket", "left")
