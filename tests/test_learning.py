"""Evaluate the ML models on held-out data."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from larder.learning.trade_links import tune_regularization
from larder.plans.concurrent import map_jobs
from larder.queries import models
from tests.compare import run_sql, assert_same_rows

CUTOFF = "DATE '2024-10-01'"


def roc_auc(positives, negatives) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, with ties counting as half."""
    negatives = np.sort(negatives)
    return (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ).mean() / (2 * len(negatives))


def copy_with_modified_facts(source_dir: str, target_dir, replacements: str) -> str:
    for name in ("locations", "customer_locations", "pair_requests"):
        shutil.copy(f"{source_dir}/{name}.parquet", target_dir)
    select_sql = (
        f"SELECT * REPLACE ({replacements}) FROM '{source_dir}/pricing_facts.parquet'"
    )
    duckdb.execute(f"COPY ({select_sql}) TO '{target_dir}/pricing_facts.parquet'")
    return str(target_dir)


@pytest.mark.runs(models.learned_product_recommendations, on=["awkward", "medium"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    result, folder, awkward
):
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    recommendations = defaultdict(list)
    purchases = run_sql(
        folder,
        f"SELECT customer_id, product_id, purchase_date < {CUTOFF} FROM purchases",
    )
    for customer, product, is_before_cutoff in purchases:
        (train_products if is_before_cutoff else test_products)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(result.collect()):
        recommendations[row.customer_id].append(row)

    hits = baseline_hits = 0
    for customer, products in train_products.items():
        candidates, rows = [
            product for product in popularity_ranking if product not in products
        ], recommendations.pop(customer, [])
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & set(candidates)) == len(rows)
        assert all(
            previous.score >= current.score for previous, current in pairwise(rows)
        )
        hits += len(test_products[customer] & {row.product_id for row in rows})
        baseline_hits += len(test_products[customer] & set(candidates[:10]))
    assert not recommendations
    assert folder == awkward or hits >= 1.1 * baseline_hits


@pytest.mark.runs(models.learned_resale_links, on=["awkward", "medium"])
def test_link_probabilities_are_symmetric_and_predict_future_trades(
    result, folder, awkward
):
    eligible_requests = run_sql(
        folder,
        f"""SELECT request_id, least(customer_id_1, customer_id_2), greatest(customer_id_1, customer_id_2),
                since IS NOT NULL
            FROM pair_requests LEFT JOIN contacts ON a = customer_id_1 AND b = customer_id_2
            WHERE customer_id_1 <> customer_id_2 AND coalesce(since >= {CUTOFF}, true)""",
    )
    rows = result.collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in eligible_requests])
    prob_by_request = dict(rows)
    prob_by_pair = {}
    probs_by_label = defaultdict(list)
    for request_id, *pair, has_traded in eligible_requests:
        assert (
            0
            <= prob_by_request[request_id]
            == prob_by_pair.setdefault(tuple(pair), prob_by_request[request_id])
            <= 1
        )
        probs_by_label[has_traded].append(prob_by_request[request_id])
    assert (
        folder == awkward or roc_auc(probs_by_label[True], probs_by_label[False]) >= 0.7
    )


def test_regularization_is_selected_by_validation_loss(spark):
    pairs_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "id AS node", "-id AS other", "double(id % 2) AS label"
    )
    separable_df = pairs_df.selectExpr(
        "*", "array_repeat(label, 7) AS clues"
    ).withColumn("features", array_to_vector("clues"))
    assert tune_regularization(separable_df, [1.0, 0.01, 10.0]) == 0.01
    assert tune_regularization(separable_df.limit(0), [1.0, 0.01, 10.0]) == 10.0


@pytest.mark.parametrize(
    "query", [models.learned_product_recommendations, models.learned_resale_links]
)
def test_post_cutoff_data_does_not_leak_into_model(spark, small, tmp_path, query):
    masked_dates_sql = ", ".join(
        f"if({column} < {CUTOFF}, {column}, NULL) AS {column}"
        for column in ("purchase_date", "selling_date")
    )
    folders = [small, copy_with_modified_facts(small, tmp_path, masked_dates_sql)]
    assert_same_rows(
        *map_jobs(spark, lambda folder: query(spark, folder).collect(), folders)
    )


@pytest.mark.runs(models.learned_customer_embeddings, on=["medium"])
def test_embeddings_of_linked_customers_have_higher_cosine_similarity(result, folder):
    embeddings = dict(result.collect())
    contacts = run_sql(folder, "SELECT a, b FROM contacts")
    assert embeddings.keys() == {customer for customer, _ in contacts}
    matrix = np.array(list(embeddings.values()))
    index = {customer: i for i, customer in enumerate(embeddings)}
    assert matrix.shape[1] == 32 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    similarities = matrix @ matrix.T
    adjacency = np.zeros((len(index), len(index)), bool)
    for src, dst in contacts:
        adjacency[index[src], index[dst]] = True
    assert roc_auc(similarities[adjacency], similarities[np.triu(~adjacency, 1)]) >= 0.9


@pytest.mark.runs(models.learned_product_categories, on=["medium"])
def test_held_out_category_predictions_beat_majority_class_baseline(result, folder):
    labels = dict(run_sql(folder, "SELECT product_id, category FROM products"))
    train_labels = {
        product: label
        for product, label in labels.items()
        if label is not None and len(product) % 5
    }
    rows = result.collect()
    expected = [
        (product, label is not None)
        for product, label in labels.items()
        if product not in train_labels
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row.predicted_category for row in rows} <= set(train_labels.values())
    majority_class = Counter(train_labels.values()).most_common(1)[0][0]
    labeled_predictions = [
        (labels[row.product_id], row.predicted_category) for row in rows if row.held_out
    ]
    assert (
        np.mean(
            [
                (label == prediction) - (label == majority_class)
                for label, prediction in labeled_predictions
            ]
        )
        >= 0.2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    label_col = "product_in_avg_expiry_file"
    relabel_sql = f"if(length(product_name) % 5 = 0, 'not ' || {label_col}, {label_col}) AS {label_col}"
    folders = [small, copy_with_modified_facts(small, tmp_path, relabel_sql)]
    assert_same_rows(
        *map_jobs(
            spark,
            lambda folder: models.learned_product_categories(spark, folder).collect(),
            folders,
        )
    )


@pytest.mark.parametrize("only_category", [None, "", "dairy"])
def test_predicts_constant_for_single_class_or_unlabeled_data(
    spark, awkward, tmp_path, only_category
):
    literal = "NULL::TEXT" if only_category is None else f"'{only_category}'"
    folder = copy_with_modified_facts(
        awkward, tmp_path, f"{literal} AS product_in_avg_expiry_file"
    )
    rows = models.learned_product_categories(spark, folder).collect()
    assert {row.predicted_category for row in rows} == {only_category}
