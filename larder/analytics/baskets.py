"""Market basket analysis. A basket is one customer's purchases on a single day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, expr, lit

from larder.graph.derive import filter_purchases
from larder.graph.load import stage_element
from larder.graph.model import BOUGHT_TOGETHER, CONSUMED, PURCHASED, Graph
from larder.graph.views import get_product_categories, join_node_properties
from larder.operators import itemsets
from larder.operators.measures import COMMON_ITEMS
from larder.operators.numbering import OrderedIdEncoder
from larder.operators.overlap import find_top_matches
from larder.operators.ranking import top_overall, top_per_group
from larder.operators.upsert import VERSION_COLUMN, get_latest_rows
from larder.plans.scratch import materialize
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join
from larder.sources.store import Store

_BASKET_KEY_EXPR = "struct(customer_id, purchase_date) AS basket"
_PAIR_COLUMN_MAPPING = {"item_1": "product_id_1", "item_2": "product_id_2"}


def get_basket_items(graph: Graph) -> DataFrame:
    """Return one (basket, item) row per distinct product in each basket."""
    return materialize(
        graph[PURCHASED].selectExpr(_BASKET_KEY_EXPR, "product_id AS item")
    )


def repeated_lines(facts: DataFrame) -> DataFrame:
    """Return (basket, item, copies), where `copies` is the number of source rows for that basket item."""
    row_counts = filter_purchases(facts).groupBy(*PURCHASED.key).count()
    return materialize(
        row_counts.selectExpr(_BASKET_KEY_EXPR, "product_id AS item", "count AS copies")
    )


def bought_together_counts(facts: DataFrame) -> DataFrame:
    """Count each product pair's co-occurrences by source row pair (`pair_count`) and by basket (`basket_count`)."""
    return itemsets.pair_counts(repeated_lines(facts)).withColumnsRenamed(
        _PAIR_COLUMN_MAPPING
    )


def add_bought_together_edges(
    facts: DataFrame, store: Store, num_pairs: int = 5
) -> DataFrame:
    """Write one BOUGHT_TOGETHER edge per basket for the top product pairs, ranked by source row pair count.

    Existing edges are not duplicated. Returns the stored edges for those pairs, along with
    the `pair_count` used to rank them.
    """
    basket_items = repeated_lines(facts)
    top_pairs = materialize(
        itemsets.top_pairs(basket_items, num_pairs).withColumnsRenamed(
            _PAIR_COLUMN_MAPPING
        )
    )
    pair_items = top_pairs.selectExpr(
        *_PAIR_COLUMN_MAPPING.values(),
        "explode(array(product_id_1, product_id_2)) AS item",
    )
    matched_items = basket_items.join(broadcast(pair_items), "item").select(
        *_PAIR_COLUMN_MAPPING.values(), "basket.*"
    )
    edges = (
        matched_items.groupBy(*BOUGHT_TOGETHER.key)
        .count()
        .filter("count = 2")
        .drop("count")
    )
    update = store.update()
    stage_element(update, BOUGHT_TOGETHER, edges)
    update.commit()
    return store[BOUGHT_TOGETHER].join(
        broadcast(top_pairs.select(*_PAIR_COLUMN_MAPPING.values(), "pair_count")),
        list(_PAIR_COLUMN_MAPPING.values()),
    )


def bought_together_by_category(graph: Graph, k: int = 5) -> DataFrame:
    """Return the overall top `k` same-category product pairs by BOUGHT_TOGETHER edge count."""
    same_category_edges = join_node_properties(graph, BOUGHT_TOGETHER).filter(
        "src_category = dst_category"
    )
    pairs = same_category_edges.groupBy(
        *_PAIR_COLUMN_MAPPING.values(), col("src_category").alias("category")
    )
    pair_counts = pairs.agg(count("*").alias("bought_together_count"))
    return top_overall(
        pair_counts, [-col("bought_together_count"), *_PAIR_COLUMN_MAPPING.values()], k
    )


def category_top_pairs(graph: Graph, k: int = 5) -> DataFrame:
    """Return the top `k` product pairs within each category by basket count."""
    purchases = skew_join(
        graph[PURCHASED].select(*PURCHASED.key),
        get_product_categories(graph),
        "product_id",
    )
    return _get_top_pairs_by_scope(purchases, ["category"], k).withColumnRenamed(
        "basket_count", "bought_together_count"
    )


def region_top_pairs(graph: Graph, regions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` product pairs for each customer region by basket count."""
    purchases = skew_join(
        graph[PURCHASED].select(*PURCHASED.key), regions, "customer_id"
    )
    return _get_top_pairs_by_scope(purchases, ["country_code", "admin_code1"], k)


def category_affinity(graph: Graph) -> DataFrame:
    """Compute the shared basket count and lift for each pair of co-occurring categories."""
    purchases = skew_join(
        graph[PURCHASED].select(*PURCHASED.key),
        get_product_categories(graph),
        "product_id",
        "left",
    )
    basket_categories = materialize(
        purchases.selectExpr(_BASKET_KEY_EXPR, "category AS item").distinct()
    )
    num_baskets = _count_baskets(basket_categories)
    basket_categories = basket_categories.filter("item IS NOT NULL")
    pairs = (
        itemsets.basket_pairs(basket_categories)
        .groupBy("item_1", "item_2")
        .agg(count("*").alias("basket_count"))
    )
    return _add_item_counts(pairs, basket_categories).selectExpr(
        "item_1 AS category_1",
        "item_2 AS category_2",
        "basket_count",
        f"basket_count * {num_baskets}D / (double(baskets_1) * baskets_2) AS lift",
    )


def basket_rules(graph: Graph, min_baskets: int = 3) -> DataFrame:
    """Mine pairwise association rules in both directions, with support, confidence and lift."""
    basket_items = get_basket_items(graph)
    num_baskets = _count_baskets(basket_items)
    pairs = _frequent_pairs(basket_items, min_baskets)
    rules = _add_item_counts(pairs, basket_items).selectExpr(
        "stack(2, item_1, item_2, baskets_1, baskets_2, item_2, item_1, baskets_2, baskets_1)"
        " AS (antecedent, consequent, with_antecedent, with_consequent)",
        "basket_count",
    )
    return rules.selectExpr(
        "antecedent",
        "consequent",
        "basket_count",
        f"basket_count / {num_baskets}D AS support",
        "basket_count / with_antecedent AS confidence",
        f"basket_count * {num_baskets}D / (double(with_antecedent) * with_consequent) AS lift",
    )


def frequent_product_sets(
    graph: Graph, min_baskets: int = 5, one_in: int = 100_000, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets that occur in at least `min_baskets` baskets and have support of at least 1 / `one_in`."""
    basket_items = get_basket_items(graph)
    min_count = max(min_baskets, -(-_count_baskets(basket_items) // one_in))
    frequent_itemsets = itemsets.find_frequent_itemsets(
        basket_items, min_count, max_size
    )
    return frequent_itemsets.selectExpr(
        "items AS product_ids", "size(items) AS set_size", "basket_count"
    )


def heavy_pairs(graph: Graph, one_in: int = 5_000) -> DataFrame:
    """Find heavy-hitter pairs that account for at least 1 / `one_in` of all within-basket pairs.

    The total pair count is derived from the basket sizes. Products whose basket count is below the
    resulting threshold cannot be in such a pair, so pruning them keeps the number of counters small.
    """
    basket_items = get_basket_items(graph)
    total_pairs = (
        basket_items.groupBy("basket")
        .count()
        .agg(expr("sum(count * (count - 1D) / 2)"))
        .first()[0]
        or 0
    )
    pairs = _frequent_pairs(basket_items, max(1, math.ceil(total_pairs / one_in)))
    return pairs.withColumnsRenamed(
        {**_PAIR_COLUMN_MAPPING, "basket_count": "basket_estimate"}
    )


def basket_recommendations(graph: Graph, companions: int = 10, k: int = 5) -> DataFrame:
    """Recommend up to `k` unpurchased products per customer, scored by basket co-occurrence with their purchases."""
    basket_items = get_basket_items(graph)
    encoder = OrderedIdEncoder(basket_items.select("item").distinct(), "item", ["item"])
    product_baskets = materialize(
        encoder.encode(basket_items, "item").selectExpr(
            "item AS node", "basket AS item"
        )
    )
    top_matches = materialize(
        find_top_matches(product_baskets, COMMON_ITEMS, companions).select(
            "node", "other", "common"
        )
    )
    purchased = materialize(
        product_baskets.select("item.customer_id", "node").distinct()
    )
    candidates = skew_join(
        repartition_for_fan_out(purchased, *purchased.columns), top_matches, "node"
    )
    scored = candidates.groupBy("customer_id", col("other").alias("node")).agg(
        F.sum("common").alias("score")
    )
    unpurchased = scored.join(purchased, purchased.columns, "left_anti")
    recommendations = top_per_group(
        unpurchased, ["customer_id"], [-col("score"), "node"], k
    )
    return encoder.decode(recommendations, "node").selectExpr(
        "customer_id", "rank", "node AS product_id", "score"
    )


def category_consumption(facts: DataFrame, graph: Graph) -> DataFrame:
    """Aggregate transactions, distinct customers and mean valid (0-100) percentage consumed by category and month."""
    consumption = get_latest_rows(
        filter_purchases(facts), PURCHASED.key, [VERSION_COLUMN, *CONSUMED.properties]
    ).selectExpr(
        "product_id",
        "customer_id",
        "trunc(purchase_date, 'month') AS purchase_month",
        "if(percentage_consumed BETWEEN 0 AND 100, percentage_consumed, NULL) AS consumed",
    )
    return (
        skew_join(consumption, get_product_categories(graph), "product_id", "left")
        .groupBy("category", "purchase_month")
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            avg("consumed").alias("mean_consumed"),
        )
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    pairs = itemsets.find_frequent_itemsets(basket_items, min_count, max_size=2)
    return pairs.selectExpr("items[0] AS item_1", "items[1] AS item_2", "basket_count")


def _add_item_counts(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    counts = materialize(basket_items.groupBy("item").count())
    pairs = skew_join(pairs, counts.toDF("item_1", "baskets_1"), "item_1")
    return skew_join(pairs, counts.toDF("item_2", "baskets_2"), "item_2")


def _get_top_pairs_by_scope(
    purchases: DataFrame, scope_columns: list[str], k: int
) -> DataFrame:
    """Return the `k` most frequent pairs per scope. Each is also among the top `k` matches of its lower-ID product."""
    basket_items = materialize(
        purchases.selectExpr(
            f"struct({', '.join(scope_columns)}) AS scope",
            _BASKET_KEY_EXPR,
            "product_id AS item",
        )
    )
    candidate_items = itemsets.filter_candidate_lines(
        basket_items.withColumn("copies", lit(1)), k
    )
    product_baskets = candidate_items.selectExpr(
        "struct(scope, item) AS node", "struct(scope, basket) AS item"
    )
    pairs = (
        find_top_matches(product_baskets, COMMON_ITEMS, k)
        .filter("node < other")
        .selectExpr(
            "node.scope.*",
            "node.item AS product_id_1",
            "other.item AS product_id_2",
            "common AS basket_count",
        )
    )
    top_pairs = top_per_group(
        pairs, scope_columns, [-col("basket_count"), *_PAIR_COLUMN_MAPPING.values()], k
    )
    return top_pairs.select(
        *scope_columns, "rank", *_PAIR_COLUMN_MAPPING.values(), "basket_count"
    )
