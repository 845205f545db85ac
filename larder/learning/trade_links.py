"""Link prediction with logistic regression: whether two customers will start trading.

Training features come from a snapshot some months before the cutoff, and pairs are labelled by
whether they first traded in those months. Negative pairs are sampled mostly from all customers,
plus some hard negatives from the same area, which distance alone cannot separate. Probabilities
are therefore calibrated to this sample and are overestimates for a random pair of customers.

The model is tuned on a validation split of those pairs, so no data from the cutoff onwards leaks in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    exp,
    expr,
    lead,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from larder.analytics.geography import to_spatial_points, with_coordinates
from larder.analytics.similarity import normalize_requested_pairs
from larder.functions.sphere import has_valid_coordinates
from larder.graph.model import PURCHASED, SOLD_TO, Graph
from larder.graph.views import build_contacts
from larder.operators.measures import compute_pair_overlaps, with_adamic_adar_weights
from larder.operators.nearest import compute_min_owner_distances
from larder.plans.concurrent import map_jobs, run_concurrently
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join

PAIR_KEY = ["node", "other"]

# All features are symmetric in (node, other).
_FEATURES = {
    "common_contacts": "ln(1 + contact_weight)",
    "any_common_contact": "double(contact_weight > 0)",
    "contacts": "ln(1 + contact_degrees)",
    "common_products": "ln(1 + product_weight)",
    "products": "ln(1 + product_degrees)",
    "no_distance": "double(distance_m IS NULL)",
    "log_distance": "coalesce(ln(1 + distance_m / 1000), 0)",
}
# Negatives are sampled within hash buckets of about this size, so that no task sorts a whole group.
_SAMPLING_BLOCK = 64
# One in this many pairs is held out as the validation set for hyperparameter tuning.
_TUNING_FOLDS = 4


@dataclass(frozen=True)
class HistorySnapshot:
    """A snapshot of first purchases and first trades before `cutoff`, plus addresses with valid coordinates."""

    cutoff: date
    purchases: DataFrame
    trades: DataFrame
    points: DataFrame

    @classmethod
    def before(
        cls, graph: Graph, addresses_df: DataFrame, cutoff: date
    ) -> HistorySnapshot:
        purchases_df = graph[PURCHASED].filter(col("purchase_date") < cutoff)
        first_purchases_df = purchases_df.groupBy("customer_id", "product_id").agg(
            F.min("purchase_date")
        )
        trades_df = build_contacts(graph[SOLD_TO].filter(col("selling_date") < cutoff))
        points_df = to_spatial_points(
            with_coordinates(addresses_df.dropna().distinct(), graph).filter(
                has_valid_coordinates()
            )
        )
        snapshot_dfs = [
            first_purchases_df.toDF("node", "item", "since"),
            trades_df.toDF("node", "item", "since"),
            points_df,
        ]
        return cls(
            cutoff, *map_jobs(addresses_df.sparkSession, materialize, snapshot_dfs)
        )

    def rewound(self, days: int) -> HistorySnapshot:
        cutoff = self.cutoff - timedelta(days)
        is_before_cutoff = col("since") < cutoff
        return HistorySnapshot(
            cutoff,
            self.purchases.filter(is_before_cutoff),
            self.trades.filter(is_before_cutoff),
            self.points,
        )

    def untraded(self, pairs_df: DataFrame) -> DataFrame:
        return skew_join(
            pairs_df,
            self.trades.selectExpr("node", "item AS other"),
            PAIR_KEY,
            "left_anti",
        )

    def describe(self, pairs_df: DataFrame) -> DataFrame:
        """Add the model's `features` to `pairs_df`, which must be materialized and unique on (node, other)."""
        keys_df = pairs_df.select(*PAIR_KEY)

        def compute_overlaps(prefix: str, edges_df: DataFrame) -> DataFrame:
            overlaps_df = compute_pair_overlaps(
                materialize(
                    with_adamic_adar_weights(
                        edges_df.selectExpr("node", "xxhash64(item) AS item")
                    )
                ),
                keys_df,
            )
            return materialize(
                overlaps_df.selectExpr(
                    *PAIR_KEY,
                    f"weight AS {prefix}_weight",
                    f"degrees AS {prefix}_degrees",
                )
            )

        def compute_distances() -> DataFrame:
            distances_df = compute_min_owner_distances(
                self.points, keys_df.toDF("owner", "other_owner")
            )
            return materialize(distances_df.toDF(*PAIR_KEY, "distance_m"))

        jobs = (
            partial(compute_overlaps, "contact", self.trades),
            partial(compute_overlaps, "product", self.purchases),
            compute_distances,
        )
        enriched_df = pairs_df
        for feature_group_df in run_concurrently(pairs_df.sparkSession, *jobs):
            enriched_df = enriched_df.join(feature_group_df, PAIR_KEY, "left")
        features_df = enriched_df.selectExpr(
            *pairs_df.columns, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
        return VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(features_df)


def train(
    history: HistorySnapshot,
    horizon_days: int = 92,
    num_global_negatives: int = 3,
    num_local_negatives: int = 1,
    reg_params: Sequence[float] = (1e-1, 1e-2, 1e-3),
) -> LogisticRegressionModel:
    """Fit the model using all first trades in the `horizon_days` before the cutoff as positives.

    Negatives are sampled per customer: `num_global_negatives` from any area and `num_local_negatives` from
    the same area. `tune_regularization` selects the L2 penalty from `reg_params` using these pairs.
    """
    feature_snapshot = history.rewound(horizon_days)
    new_trades_df = history.trades.filter(
        (col("since") >= feature_snapshot.cutoff) & expr("node < item")
    )
    pairs_df = new_trades_df.selectExpr(
        "node", "item AS other", "1D AS label"
    ).unionByName(
        history.untraded(
            _sample_negative_pairs(
                feature_snapshot, num_global_negatives, num_local_negatives
            )
        ).withColumn("label", lit(0.0))
    )
    examples_df = materialize(
        feature_snapshot.describe(materialize(pairs_df)).select(
            *PAIR_KEY, "features", "label"
        )
    )
    return _fit(examples_df, tune_regularization(examples_df, reg_params))


def tune_regularization(examples_df: DataFrame, reg_params: Sequence[float]) -> float:
    """Return the penalty with the lowest validation log loss on (node, other, features, label); ties go to the largest."""
    is_validation = pmod(xxhash64(*PAIR_KEY), lit(_TUNING_FOLDS)) == 0

    def compute_validation_loss(reg_param: float) -> float:
        # A newly fitted model references the session and cannot be serialized to tasks, so use its coefficients.
        model = _fit(examples_df.filter(~is_validation), reg_param)
        features = vector_to_array("features")
        logit = sum(
            (
                features[i] * weight
                for i, weight in enumerate(model.coefficients.toArray())
            ),
            model.intercept,
        )
        log_loss = log1p(exp((1 - 2 * col("label")) * logit))
        return round(
            examples_df.filter(is_validation).agg(avg(log_loss)).first()[0] or 0.0, 4
        )

    reg_params_desc = sorted(reg_params, reverse=True)
    losses = map_jobs(
        examples_df.sparkSession, compute_validation_loss, reg_params_desc
    )
    return reg_params_desc[losses.index(min(losses))]


def build_request_features(
    history: HistorySnapshot, requests_df: DataFrame
) -> DataFrame:
    """Return (request_id, features) for requested pairs of customers who have not traded yet."""
    eligible_df = materialize(
        history.untraded(
            normalize_requested_pairs(requests_df).filter("node IS NOT NULL")
        )
    )
    features_df = history.describe(
        materialize(eligible_df.select(*PAIR_KEY).distinct())
    )
    return skew_join(
        eligible_df, features_df.select(*PAIR_KEY, "features"), PAIR_KEY
    ).select("request_id", "features")


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Return the predicted probability of a first trade as (request_id, probability)."""
    return model.transform(features_df).select(
        "request_id", vector_to_array("probability")[1].alias("probability")
    )


def _fit(examples_df: DataFrame, reg_param: float) -> LogisticRegressionModel:
    # Add one all-zero example per class so the fit is well defined even if a class is missing from the history.
    zeros_df = examples_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "0D AS zero"
    )
    prior_df = (
        VectorAssembler(inputCols=["zero"] * len(_FEATURES), outputCol="features")
        .transform(zeros_df)
        .drop("zero")
    )
    return LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-5).fit(
        prior_df.union(examples_df.select(*prior_df.columns))
    )


def _sample_negative_pairs(
    history: HistorySnapshot, num_global_negatives: int, num_local_negatives: int
) -> DataFrame:
    """Sample random partners for every known customer and return the distinct (node, other) pairs."""
    customer_areas_df = history.points.selectExpr(
        "owner AS node", "floor(latitude * 4) * 2000 + floor(longitude * 4) AS area"
    )
    customers_df = (
        customer_areas_df.select("node")
        .union(history.purchases.select("node"))
        .union(history.trades.select("node"))
    )
    members_df = materialize(
        customers_df.selectExpr(
            "node", "0L AS area", f"{num_global_negatives} AS partners"
        )
        .union(
            customer_areas_df.selectExpr(
                "node", "area", f"{num_local_negatives} AS partners"
            )
        )
        .distinct()
    )
    group_key = ["area", "partners"]
    sample_hash = xxhash64("node", *group_key)
    bucket_window = Window.partitionBy(
        *group_key, pmod(sample_hash, ceil(col("count") / _SAMPLING_BLOCK))
    ).orderBy(sample_hash, "node")
    next_nodes = array(
        *(
            lead("node", i + 1).over(bucket_window)
            for i in range(max(num_global_negatives, num_local_negatives))
        )
    )
    return (
        skew_join(members_df, members_df.groupBy(*group_key).count(), group_key)
        .withColumn("following", next_nodes)
        .selectExpr(
            "node", "explode(array_compact(slice(following, 1, partners))) AS other"
        )
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )
