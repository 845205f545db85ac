"""Queries that train a model, save it and run inference with the saved model."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from larder.analytics.trading import contact_edges
from larder.graph.derive import DerivedGraph
from larder.graph.model import PURCHASED
from larder.learning import categories, trade_links
from larder.learning.embeddings import compute_node_embeddings
from larder.learning.recommender import Recommender
from larder.plans.concurrent import run_concurrently
from larder.plans.scratch import materialize
from larder.queries.common import EVALUATION_CUTOFF, read_graph, run_folder
from larder.sources.exports import ADDRESSES, PAIR_REQUESTS, Exports


def learned_product_recommendations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = EVALUATION_CUTOFF,
) -> DataFrame:
    """Train on purchases before the cutoff and recommend ten new products to each customer."""
    training_purchases_df = read_graph(spark, folder)[PURCHASED].filter(
        col("purchase_date") < cutoff
    )
    interactions_df = materialize(
        training_purchases_df.select("customer_id", "product_id").distinct()
    )
    model_path = f"{run_folder(spark, output)}/model"
    Recommender.fit(interactions_df).save(model_path)
    return Recommender.load(spark, model_path).recommend(interactions_df)


def learned_resale_links(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = EVALUATION_CUTOFF,
) -> DataFrame:
    """Train on history before the cutoff and predict how likely each requested pair is to start trading."""
    exports = Exports.in_folder(spark, folder)
    history = trade_links.HistorySnapshot.before(
        DerivedGraph(exports), exports[ADDRESSES], cutoff
    )
    model_path = f"{run_folder(spark, output)}/model"
    _, features_df = run_concurrently(
        spark,
        lambda: trade_links.train(history).save(model_path),
        lambda: trade_links.build_request_features(history, exports[PAIR_REQUESTS]),
    )
    return trade_links.score(LogisticRegressionModel.load(model_path), features_df)


def learned_customer_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 32-dimensional embeddings that place each trading customer close to their contacts."""
    return compute_node_embeddings(
        contact_edges(read_graph(spark, folder))
    ).withColumnRenamed("node", "customer_id")


def learned_product_categories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled products and for a validation holdout of about 20% of products."""
    features_df = categories.build_product_features(
        read_graph(spark, folder), held_out=length("product_id") % 5 == 0
    )
    model = categories.train(features_df)
    if model is not None:
        model_path = f"{run_folder(spark, output)}/model"
        model.save(model_path)
        model = PipelineModel.load(model_path)
    return categories.predict(model, features_df)
