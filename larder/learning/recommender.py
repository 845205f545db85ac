"""An item-to-item recommender that predicts which new products a customer will buy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size

from larder.operators.measures import JACCARD
from larder.operators.numbering import with_global_rank
from larder.operators.overlap import find_top_matches
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import apply_per_key, skew_join

# Pseudocount added to the buyer count. Shrinks lift towards zero for products with few buyers.
_SHRINKAGE = 20
# Weight of product popularity relative to the affinity score from a customer's purchase history.
_POPULARITY_WEIGHT = 0.5
# Affinity scores are summed as fixed-point integers at this resolution, so results do not depend on row order.
_SCORE_RESOLUTION = 1e-12
# Skew threshold: candidates for customers with more products than this are scored across multiple tasks.
BUSY_CUSTOMER = 10_000


@dataclass(frozen=True)
class Recommender:
    """A fitted model: `products` (product, product_id, share) and `affinities` (product, next_product, lift).

    `product` is the 1-based popularity rank, and `share` is the fraction of all customers who bought
    it. `lift` is the increase in purchase probability of `next_product` among buyers of `product`.
    """

    products: DataFrame
    affinities: DataFrame

    @classmethod
    def fit(cls, purchases_df: DataFrame, num_neighbours: int = 20) -> Recommender:
        """Fit the model on materialized, distinct (customer_id, product_id) pairs."""
        num_customers = max(purchases_df.select("customer_id").distinct().count(), 1)
        products_df = with_global_rank(
            purchases_df.groupBy("product_id").count(), [desc("count"), "product_id"]
        ).selectExpr(
            "rank AS product",
            "product_id",
            f"count / {num_customers} AS share",
            "count AS buyers",
        )
        interactions_df = skew_join(purchases_df, products_df, "product_id").selectExpr(
            "product AS node", "customer_id AS item"
        )
        similar_df = find_top_matches(
            materialize(interactions_df), JACCARD, num_neighbours
        )
        similar_df = skew_join(
            similar_df, products_df.selectExpr("product AS node", "buyers"), "node"
        )
        affinities_df = skew_join(
            similar_df, products_df.selectExpr("product AS other", "share"), "other"
        ).selectExpr(
            "node AS product",
            "other AS next_product",
            f"(common - share * buyers) / (buyers + {_SHRINKAGE}) AS lift",
        )
        return cls(products_df.drop("buyers"), affinities_df.filter("lift > 0"))

    def save(self, path: str) -> None:
        self.products.write.parquet(f"{path}/products")
        self.affinities.write.parquet(f"{path}/affinities")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        return cls(
            spark.read.parquet(f"{path}/products"),
            spark.read.parquet(f"{path}/affinities"),
        )

    def recommend(self, purchases_df: DataFrame, k: int = 10) -> DataFrame:
        """Return each customer's top `k` unpurchased products as (customer_id, rank, product_id, score)."""
        counts_df, customer_metrics = materialize_with_metrics(
            purchases_df.groupBy("customer_id").count(), most=F.max("count")
        )
        max_purchases = customer_metrics["most"] or 0
        indexed_df = skew_join(
            purchases_df, self.products.drop("share"), "product_id"
        ).drop("product_id")
        history_df = materialize(skew_join(indexed_df, counts_df, "customer_id"))
        shares_df = self.products.selectExpr("product AS next_product", "share")
        neighbours_df, neighbour_metrics = materialize_with_metrics(
            skew_join(self.affinities, shares_df, "next_product")
            .groupBy("product")
            .agg(
                expr(
                    "collect_list(struct(next_product AS product, lift, share)) AS candidates"
                )
            ),
            longest=F.max(size("candidates")),
        )
        purchased_marker_expr = (
            "array(struct(product, double(NULL) AS lift, double(NULL) AS share))"
        )
        affinity_candidates_df = skew_join(
            history_df, neighbours_df, "product", "left"
        ).withColumn(
            "candidates",
            expr(f"concat({purchased_marker_expr}, coalesce(candidates, array()))"),
        )
        # The `k` most popular unpurchased products are in the top `k` or within `k` ranks after a purchased product.
        start_ranks_df = history_df.filter(f"product < count + {k}").select(
            "customer_id", "count", "product"
        )
        candidate_ranks_df = start_ranks_df.union(
            counts_df.selectExpr("customer_id", "count", "0")
        ).selectExpr(
            "customer_id",
            "count",
            f"explode(sequence(product + 1, product + {k})) AS product",
        )
        top_products_df = materialize(
            self.products.filter(col("product") < max_purchases + 2 * k).select(
                "product", "share"
            )
        )
        popular_candidates_df = skew_join(
            candidate_ranks_df, top_products_df, "product"
        ).selectExpr(
            *history_df.columns,
            "array(struct(product, 0D AS lift, share)) AS candidates",
        )

        def select_top_k(candidates_df: DataFrame) -> DataFrame:
            unpurchased_df = (
                candidates_df.sortWithinPartitions("customer_id")
                .selectExpr("customer_id", "count", "inline(candidates)")
                .groupBy("customer_id", "product")
                .agg(
                    expr(
                        f"sum(bigint(lift / sqrt(count) / {_SCORE_RESOLUTION}D)) AS evidence"
                    ),
                    expr("max(share) AS share"),
                    expr("bool_or(lift IS NULL) AS is_owned"),
                )
                .filter("NOT is_owned")
            )
            score_expr = f"evidence * {_SCORE_RESOLUTION}D + {_POPULARITY_WEIGHT}D * share AS score"
            scored_df = unpurchased_df.selectExpr("customer_id", "product", score_expr)
            return top_per_group(
                scored_df, ["customer_id"], [desc("score"), "product"], k
            )

        estimated_candidates = (
            history_df.count() * ((neighbour_metrics["longest"] or 0) + 1)
            + customer_metrics["rows"] * k
        )
        is_hot_key = (
            col("count") > BUSY_CUSTOMER if max_purchases > BUSY_CUSTOMER else None
        )
        top_k_df = apply_per_key(
            affinity_candidates_df.unionByName(popular_candidates_df),
            "customer_id",
            select_top_k,
            estimated_candidates,
            is_hot_key,
            "product",
        )
        recommendations_df = skew_join(top_k_df, self.products.drop("share"), "product")
        return recommendations_df.select("customer_id", "rank", "product_id", "score")
