"""A naive Bayes classifier that predicts a product's category from its name and co-purchases."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from larder.graph.model import PRODUCT, PURCHASED, Graph
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join

# Number of top co-purchased categories used as features alongside the product name tokens.
_MAX_COPURCHASE_CATEGORIES = 2
# Total additive smoothing pseudocount per category, spread evenly over all features.
_SMOOTHING_PSEUDOCOUNT = 200


def build_product_features(graph: Graph, held_out: Column) -> DataFrame:
    """Return (product_id, held_out, category, clues) for every product, where `clues` holds the feature tokens.

    Categories of products matching `held_out` are set to null first, so they cannot leak into the features.
    """
    products_df = materialize(
        graph[PRODUCT]
        .select(
            "product_id",
            "category",
            (col("category").isNotNull() & held_out).alias("held_out"),
        )
        .withColumn("category", expr("if(held_out, NULL, category)"))
    )
    name_tokens_expr = (
        r"array_distinct(regexp_extract_all(lower(product_id), '[\\p{L}\\p{M}]+', 0))"
    )
    features_expr = f"concat(array('product'), {name_tokens_expr}, coalesce(companions, array())) AS clues"
    enriched_df = products_df.join(
        _build_copurchase_features(graph, products_df), "product_id", "left"
    )
    return materialize(
        enriched_df.selectExpr("product_id", "held_out", "category", features_expr)
    )


def train(products_df: DataFrame, num_features: int = 2**16) -> PipelineModel | None:
    """Fit the model on products with a category, or return None if there are none.

    All tokens are used, hashed into `num_features` weights per category.
    """
    labelled_df = products_df.filter("category IS NOT NULL")
    if labelled_df.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
        labelled_df
    )
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=_SMOOTHING_PSEUDOCOUNT / num_features),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labelled_df))


def predict(model: PipelineModel | None, products_df: DataFrame) -> DataFrame:
    """Return (product_id, held_out, predicted_category) for products without a known category."""
    unlabelled_df = products_df.filter("category IS NULL")
    if model is None:
        return unlabelled_df.selectExpr(
            "product_id", "held_out", "category AS predicted_category"
        )
    return model.transform(unlabelled_df).select(
        "product_id", "held_out", "predicted_category"
    )


def _build_copurchase_features(graph: Graph, products_df: DataFrame) -> DataFrame:
    """Return the known categories that are most overrepresented in each product's baskets."""
    basket_key = ["customer_id", "purchase_date"]
    line_items_df = materialize(
        skew_join(
            graph[PURCHASED].select(*PURCHASED.key),
            products_df.drop("held_out"),
            "product_id",
        )
    )
    labelled_df = line_items_df.filter("category IS NOT NULL")
    basket_categories_df = materialize(
        labelled_df.groupBy(*basket_key, col("category").alias("companion")).count()
    )
    # Exclude the product itself from its co-purchase counts to avoid label leakage.
    cooccurrences_df = (
        skew_join(line_items_df, basket_categories_df, basket_key)
        .filter("count > int(category <=> companion)")
        .groupBy("product_id", "companion")
        .agg(count("*").alias("baskets"))
    )
    baseline_df = basket_categories_df.groupBy("companion").agg(
        count("*").alias("usual")
    )
    order_by = [expr("-baskets / sqrt(usual)"), "companion"]
    top_categories_df = top_per_group(
        skew_join(cooccurrences_df, baseline_df, "companion"),
        ["product_id"],
        order_by,
        _MAX_COPURCHASE_CATEGORIES,
    )
    return top_categories_df.groupBy("product_id").agg(
        expr("collect_list(concat('with ', rank, ': ', companion)) AS companions")
    )
