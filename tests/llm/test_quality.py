"""Tests for the Bradley-Terry quality ranker and its quantile threshold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.quality import (
    fit_bradley_terry,
    preferences_from_grades,
    rate_quality,
    train_ranker,
)
from larder.llm.text_measures import FEATURE_NAMES, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate low-quality text with repeated words, all caps or excessive symbols."""
    words = generate_text(seed, 40).split()
    return " ".join(
        [f"{word} " * 5, f"{word.upper()}!!", f"{word} | ###"][seed % 3]
        for word in words
    )


ROWS = [
    (i, generate_low_quality_text(i) if i % 5 == 0 else generate_text(i, 30 + i))
    for i in range(200)
]
QUALITY_LABELS = [(i, int(i % 5 > 0), i % 5 > 0) for i in range(100)] + [
    (None, 1, True),
    (101, None, None),
    (999, 0, False),
]


@pytest.fixture(scope="module")
def grades(spark):
    return table(spark, "doc_id bigint, grade int, good boolean", QUALITY_LABELS)


@pytest.fixture(scope="module")
def ranker(spark, grades):
    return train_ranker(
        with_clashing_columns(make_documents(spark, ROWS + ROWS[:9])),
        preferences_from_grades(grades),
    )


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    assert fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    ) == pytest.approx(true_weights, abs=0.08)


def test_text_features_are_ratios_independent_of_batch():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "a a", "a a B1 ##\nx\nx"]]
    features = extract_text_features(pa.array(texts))
    assert features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert features.min() == 0 and features.max() <= 1 and not features[0].any()
    last = dict(zip(FEATURE_NAMES, features[-1]))
    assert [
        last["symbols"],
        last["doubled_words"],
        last["repeated_lines"],
    ] == pytest.approx([2 / 13, 2 / 6, 1 / 3])


def test_preference_pairs_put_higher_grade_first_and_scale_linearly(grades):
    pairs = preferences_from_grades(grades).collect()
    grade_by_id = {i: grade for i, grade, _ in QUALITY_LABELS}
    assert 20 < len(pairs) <= 2 * len(QUALITY_LABELS) and all(
        grade_by_id[winner] > grade_by_id[loser] for winner, loser in pairs
    )


def test_threshold_calibrated_on_labels_generalizes_to_unlabelled_documents(
    spark, ranker, grades
):
    rated = rate_quality(make_documents(spark, ROWS), ranker, verdicts=grades).collect()
    assert {row.doc_id for row in rated if not row.passed} == set(range(0, 200, 5))


@pytest.mark.parametrize("quantile", [0.0, 0.1, 0.5, 1.0])
def test_quantile_threshold_handles_edge_cases_without_splitting_ties(
    spark, ranker, quantile
):
    docs = with_clashing_columns(make_documents(spark, ROWS + make_edge_case_rows()))
    rated = sorted(
        rate_quality(docs, ranker, quantile, passing_score=0.3).collect(),
        key=lambda row: row.strength,
    )
    n_failed = sum(not row.passed for row in rated)
    assert (
        len(rated) == len(ROWS + make_edge_case_rows())
        and quantile - 0.03 <= n_failed / len(rated) <= quantile
    )
    assert [row.score for row in rated] == sorted(
        row.score for row in rated
    ) and 0 < rated[0].score
    assert all(row.passed == (row.score >= 0.3) for row in rated)


def test_all_documents_pass_without_preference_pairs(spark, grades):
    docs = make_documents(spark, ROWS)
    ranker = train_ranker(docs, preferences_from_grades(grades.filter("good")))
    assert all(
        row.passed
        for row in rate_quality(docs, ranker, verdicts=grades.filter("good")).collect()
    )


def test_predicts_held_out_labels_on_sample_data(spark, medium):
    scores = queries.quality_scores(spark, medium).join(
        queries.read_table(spark, medium, "labels"), "doc_id"
    )
    assert (
        scores.filter("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        >= 0.97
    )
