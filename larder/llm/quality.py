"""Rank documents by quality with a Bradley-Terry model and apply a quantile cutoff.

A document's strength is a weighted sum of its text features. The probability that one document is preferred to
another is the logistic function of their strength difference, so the weights are fitted by minimizing logistic
loss on pairwise feature differences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from larder.llm.blocks import apply_text_kernel
from larder.llm.text_measures import FEATURE_NAMES, extract_text_features
from larder.plans.scratch import materialize

# Maximum number of preference pairs used for training. Scoring still covers every document.
MAX_PAIRS = 20_000

_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
_GROUP_SIZE = 4
# Number of histogram bins used to approximate quantiles, spanning the full strength range the weights allow.
_NUM_BINS = 20_000


class QualityRanker(NamedTuple):
    """Linear ranking model with one weight per entry of `FEATURE_NAMES`."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        weights = self.weights
        return apply_text_kernel(
            lambda texts: pa.array(
                (extract_text_features(texts) * weights).sum(axis=1)
            ),
            "double",
            text,
        )


def preferences_from_grades(grades: DataFrame, num_draws: int = 8) -> DataFrame:
    """Sample distinct (winner_id, loser_id) pairs from `grades` (doc_id, grade) without a cross join.

    Each of the `num_draws` draws hashes the documents into small groups and pairs each group's highest-graded
    document with its lowest-graded one. Tied grades produce no pair, and rows containing nulls are dropped.
    """
    grades = grades.select("doc_id", "grade").dropna().distinct()
    num_groups = max(1, grades.count() // _GROUP_SIZE)
    draws = grades.withColumn("draw", explode(sequence(lit(1), lit(num_draws))))
    draws = draws.withColumn("lot", xxhash64("draw", "doc_id"))
    sort_key = struct("grade", "lot", "doc_id")
    extremes = draws.groupBy("draw", pmod("lot", lit(num_groups))).agg(
        F.max(sort_key).alias("best"), F.min(sort_key).alias("worst")
    )
    pairs = extremes.filter("best.grade > worst.grade")
    return pairs.selectExpr(
        "best.doc_id AS winner_id", "worst.doc_id AS loser_id"
    ).distinct()


def train_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Train a ranker on up to `max_pairs` rows of `preferences` (winner_id, loser_id), sampled by hash.

    Pairs that reference ids missing from `docs` are skipped, and documents are deduplicated by id.
    If no usable pairs remain, all weights are zero.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = materialize(
        pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs)
    )
    doc_ids = pairs.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
    training_docs = docs.select("doc_id", "text").join(
        broadcast(doc_ids), "doc_id", "left_semi"
    )
    features = apply_text_kernel(
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
        "text",
    )
    doc_features = training_docs.select("doc_id", features.alias("measures"))
    doc_features = (
        doc_features.groupBy("doc_id")
        .agg(F.min("measures").alias("measures"))
        .toArrow()
    )

    pairs = pairs.toArrow().sort_by(
        [("winner_id", "ascending"), ("loser_id", "ascending")]
    )
    indices = pa.table(
        {
            name: pc.index_in(pairs[name], doc_features["doc_id"])
            for name in pairs.column_names
        }
    ).drop_null()
    feature_matrix = (
        pc.list_flatten(doc_features["measures"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return QualityRanker(
        fit_bradley_terry(
            feature_matrix[indices["winner_id"].to_numpy()]
            - feature_matrix[indices["loser_id"].to_numpy()]
        )
    )


def fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Return the weights that minimize L2-regularized logistic loss on winner-minus-loser feature differences."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        hessian = (
            feature_diffs.T * error_prob * (1 - error_prob)
        ) @ feature_diffs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_prob @ feature_diffs - _L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def rate_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    quantile: float | None = None,
    verdicts: DataFrame | None = None,
    passing_score: float = 0.5,
) -> DataFrame:
    """Return (doc_id, strength, quantile, score, passed) for every row of `docs`, ignoring extra columns.

    Documents below a strength quantile fail. Pass either `quantile` directly, or `verdicts` (doc_id, good) to select
    the cutoff that misclassifies the fewest of those labels. Ties are never split, so fewer documents may fail than
    the quantile implies. The `quantile` column is the fraction of documents with lower strength.
    `score` maps strength to (0, 1) with a logistic function that equals `passing_score` at the cutoff.

    Null text is treated as empty, and empty text has strength 0. Ids may be null or duplicated.
    """
    if (quantile is None) == (verdicts is None):
        raise ValueError("give either a quantile or verdicts")
    bin_width = max(float(np.abs(ranker.weights).sum()), 1.0) / _NUM_BINS
    scored = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    scored = scored.withColumn("bin", floor(col("strength") / bin_width))
    histogram = scored.groupBy("bin").count().toArrow().sort_by("bin")
    bins, counts = (column.to_numpy() for column in histogram.columns)
    # quantiles[i] and cutoffs[i] describe the cutoff below the i-th non-empty bin; the last entry is above all bins.
    quantiles = np.append(0, counts.cumsum()) / max(1, counts.sum())
    padded_bins = (
        np.concatenate([bins[:1] - 1, bins, bins[-1:] + 1])
        if len(bins)
        else np.zeros(2)
    )
    cutoffs = (padded_bins[:-1] + 1 + padded_bins[1:]) / 2 * bin_width

    if quantile is None:
        quantile = quantiles[_find_best_cutoff(scored, verdicts, bins, cutoffs)]
    cutoff = float(cutoffs[np.searchsorted(quantiles[1:], quantile, side="right")])
    # Lower the cutoff by a small epsilon so that rounding error cannot fail a document exactly at the cutoff.
    score = 1 / (
        1
        + (1 - passing_score)
        / passing_score
        * exp(cutoff - col("strength") - bin_width / _NUM_BINS)
    )
    bin_quantiles = docs.sparkSession.createDataFrame(
        pa.table({"bin": bins, "quantile": quantiles[:-1]})
    )
    return scored.join(broadcast(bin_quantiles), "bin").select(
        "doc_id",
        "strength",
        "quantile",
        score.alias("score"),
        (score >= passing_score).alias("passed"),
    )


def _find_best_cutoff(
    scored: DataFrame, verdicts: DataFrame, bins: np.ndarray, cutoffs: np.ndarray
) -> int:
    """Return the index of the cutoff with the fewest misclassifications.

    Among tied cutoffs, picks the one closest to their midpoint. Returns 0 if no document is labeled bad.
    """
    labeled = scored.join(
        verdicts.select("doc_id", "good").dropna().distinct(), "doc_id"
    )
    label_counts = (
        labeled.groupBy("bin").agg(count_if("good"), count_if(~col("good"))).toArrow()
    )
    labeled_bins, *label_counts = (column.to_numpy() for column in label_counts.columns)
    good_below, bad_below = (
        np.bincount(
            np.searchsorted(bins, labeled_bins) + 1, counts, len(cutoffs)
        ).cumsum()
        for counts in label_counts
    )
    if not bad_below[-1]:
        return 0
    errors = good_below + bad_below[-1] - bad_below
    best_indices = np.flatnonzero(errors == errors.min())
    return best_indices[
        np.abs(
            cutoffs[best_indices]
            - (cutoffs[best_indices[0]] + cutoffs[best_indices[-1]]) / 2
        ).argmin()
    ]
