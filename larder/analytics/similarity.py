"""Customer and product similarity based on purchase history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from larder.graph.model import CUSTOMER, PRODUCT, SOLD_TO, Graph, NodeLabel
from larder.graph.views import get_customer_product_pairs, build_contacts
from larder.operators.best_pairs import (
    AdamicAdarLinkPredictor,
    find_identical_pairs,
    find_most_similar_pairs,
    estimate_similarity_threshold,
)
from larder.operators.measures import (
    ADAMIC_ADAR,
    JACCARD,
    compute_pair_overlaps,
    with_adamic_adar_weights,
)
from larder.operators.minhash import find_similar_nodes
from larder.operators.overlap import find_top_matches, find_top_matches_by_name
from larder.operators.ranking import top_overall
from larder.plans.concurrent import map_jobs
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import skew_join

_LABELS = (CUSTOMER, PRODUCT)
_TIEBREAK_COLUMNS = ["label", "customer_1", "customer_2", "id_1", "id_2"]


def build_purchase_links(graph: Graph) -> dict[NodeLabel, DataFrame]:
    """Return the customer-product pairs as (node, item) in both directions, keyed by the label of `node`."""
    pairs = materialize(get_customer_product_pairs(graph))
    return {
        CUSTOMER: pairs.selectExpr("customer_id AS node", "product_id AS item"),
        PRODUCT: pairs.selectExpr("product_id AS node", "customer_id AS item"),
    }


def node_similarity(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top `k` customer pairs or product pairs by Jaccard similarity, with their names."""
    links = build_purchase_links(graph)
    # Only identical neighbourhoods reach the maximum score of 1, so skip the search if there are k such pairs.
    top_pairs, metrics = materialize_with_metrics(
        _union_labelled_pairs(
            {label: find_identical_pairs(links[label], k) for label in _LABELS}
        )
    )
    if metrics["rows"] < k:
        spark = top_pairs.sparkSession
        threshold = max(
            map_jobs(
                spark,
                lambda label: estimate_similarity_threshold(links[label], k),
                _LABELS,
            )
        )
        candidates = map_jobs(
            spark,
            lambda label: find_most_similar_pairs(links[label], k, threshold),
            _LABELS,
        )
        top_pairs = _union_labelled_pairs(dict(zip(_LABELS, candidates)))
    top_pairs = materialize(
        top_overall(top_pairs, [JACCARD.best_first(), *_TIEBREAK_COLUMNS], k)
    )

    customer_ids = top_pairs.selectExpr(
        "explode(array(customer_1, customer_2)) AS customer_id"
    )
    names = (
        graph[CUSTOMER]
        .join(broadcast(customer_ids), "customer_id", "left_semi")
        .select("customer_id", "customer_name")
    )
    names = broadcast(materialize(names))
    named_pairs = top_pairs.join(
        names.toDF("customer_1", "name_1"), "customer_1", "left"
    ).join(names.toDF("customer_2", "name_2"), "customer_2", "left")
    return named_pairs.selectExpr(
        "rank",
        "label",
        "id_1",
        "id_2",
        "if(customer_1 IS NULL, id_1, name_1) AS name_1",
        "if(customer_2 IS NULL, id_2, name_2) AS name_2",
        "score AS similarity",
    )


def link_prediction(graph: Graph, k: int = 10) -> DataFrame:
    """Predict the top `k` links between two customers or two products, by Adamic-Adar score."""
    links = build_purchase_links(graph)
    spark = links[CUSTOMER].sparkSession
    predictors = map_jobs(
        spark, lambda label: AdamicAdarLinkPredictor(links[label], k), _LABELS
    )
    threshold = max(map_jobs(spark, AdamicAdarLinkPredictor.bar, predictors))
    candidates = _union_labelled_pairs(
        dict(
            zip(
                _LABELS,
                map_jobs(
                    spark, lambda predictor: predictor.best(threshold), predictors
                ),
            )
        )
    )
    top_pairs = top_overall(
        candidates, [ADAMIC_ADAR.best_first(), *_TIEBREAK_COLUMNS], k
    )
    return top_pairs.selectExpr(
        "rank", "label", "id_1 AS node_1", "id_2 AS node_2", "score"
    )


def similar_customers(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top `k` matches for each customer by Jaccard similarity of their product sets."""
    matches = find_top_matches(build_purchase_links(graph)[CUSTOMER], JACCARD, k)
    return matches.toDF(
        "customer_id", "rank", "other_id", "common_products", "similarity"
    )


def similar_products(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top `k` matches for each product by Jaccard similarity of their customer sets."""
    matches = find_top_matches_by_name(build_purchase_links(graph)[PRODUCT], JACCARD, k)
    return matches.toDF(
        "product_id", "rank", "other_id", "common_customers", "similarity"
    )


def close_customers(graph: Graph, threshold: float = 0.3, k: int = 10) -> DataFrame:
    """Return up to `k` matches per customer with Jaccard similarity >= `threshold`; MinHash may miss a few."""
    return find_similar_nodes(build_purchase_links(graph)[CUSTOMER], threshold, k).toDF(
        "customer_id", "other_id", "similarity"
    )


def predicted_customer_links(graph: Graph, k: int = 10) -> DataFrame:
    """Predict the top `k` new trading contacts per customer by Adamic-Adar score over shared products."""
    existing_contacts = materialize(
        build_contacts(graph[SOLD_TO]).selectExpr("src AS node", "dst AS other")
    )
    matches = find_top_matches(
        build_purchase_links(graph)[CUSTOMER],
        ADAMIC_ADAR,
        k,
        excluded=existing_contacts,
    )
    return matches.drop("common").toDF("customer_id", "rank", "other_id", "score")


def normalize_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return (request_id, node, other), smaller id first; both are null if the ids are equal or either is null."""
    is_valid_pair = "customer_id_1 != customer_id_2"
    return requests.selectExpr(
        "request_id",
        f"if({is_valid_pair}, least(customer_id_1, customer_id_2), NULL) AS node",
        f"if({is_valid_pair}, greatest(customer_id_1, customer_id_2), NULL) AS other",
    )


def pair_link_scores(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the common product count, Jaccard and Adamic-Adar scores per request; null for invalid pairs."""
    requested_pairs = normalize_requested_pairs(requests)
    valid_pairs = requested_pairs.filter("node IS NOT NULL")
    links = materialize(with_adamic_adar_weights(build_purchase_links(graph)[CUSTOMER]))
    overlaps = compute_pair_overlaps(
        links, valid_pairs.select("node", "other").distinct()
    )
    jaccard_expr = f"if(degrees = 0, 0D, {JACCARD.score}) AS jaccard"
    scores = skew_join(valid_pairs, overlaps, ["node", "other"]).selectExpr(
        "request_id", "common AS common_products", jaccard_expr, "weight AS adamic_adar"
    )
    return scores.unionByName(
        requested_pairs.filter("node IS NULL").select("request_id"),
        allowMissingColumns=True,
    )


def _union_labelled_pairs(pairs_by_label: dict[NodeLabel, DataFrame]) -> DataFrame:
    """Union the pairs of both labels, casting ids to strings and keeping numeric customer ids for sorting."""
    labelled_dfs = (
        df.selectExpr(
            f"'{label.name}' AS label",
            "CAST(node AS STRING) AS id_1",
            "CAST(other AS STRING) AS id_2",
            f"CAST({'node' if label is CUSTOMER else 'NULL'} AS BIGINT) AS customer_1",
            f"CAST({'other' if label is CUSTOMER else 'NULL'} AS BIGINT) AS customer_2",
            "score",
        )
        for label, df in pairs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
