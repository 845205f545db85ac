"""Tests for the language model's token counts, probability normalization and training."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import language_model, queries
from larder.llm.language_model import score_likelihood, train_language_model
from larder.llm.maxent import (
    FAN_OUT,
    FEATURES,
    Predictor,
    WordClasses,
    compute_word_sort_keys,
    split_tokens,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def tokenize_text(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_reference_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, base_score) per row, using a unigram model with add-one smoothing."""
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    total = counts.total() + len(counts) + 1
    freqs_by_doc = [
        (i, [counts[token] for token in tokenize_text(text)]) for i, text in rows
    ]
    return [
        (
            i,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for i, freqs in freqs_by_doc
    ]


def test_next_token_probabilities_sum_to_one():
    tokens = split_tokens(pa.array([generate_text(seed, 200) for seed in range(20)]))
    counts = np.bincount(tokens.codes)
    classes = WordClasses.balanced(tokens.vocabulary, counts, levels=3)
    leaf_counts = np.bincount(
        classes.leaf_of(compute_word_sort_keys(tokens.vocabulary)), counts, FAN_OUT**3
    )
    predictor = Predictor(classes, leaf_counts)
    weights = np.zeros((FEATURES << 10, FAN_OUT), np.float32)
    predictor.learn(weights, np.zeros(len(weights), np.int64), tokens)

    continuations = split_tokens(
        pa.array([b"ba unseen " + word for word in tokens.vocabulary.to_pylist()])
    )
    next_token_scores = predictor.log10_per_count(weights, continuations)[
        continuations.offsets[:-1] + 2
    ]
    assert weights.any() and 10**next_token_scores @ counts == pytest.approx(
        1, abs=1e-5
    )


def test_edge_case_counts_are_exact_when_most_words_require_join(spark, as_if_large):
    train_rows = make_edge_case_rows()
    rows = [*make_edge_case_rows(), (1, "never seen words ba ba"), (2, "One " * 50)]
    model = train_language_model(
        with_clashing_columns(make_documents(spark, train_rows)),
        hash_bits=10,
        frequent_words=30,
    )
    scores = score_likelihood(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()
    assert 0 < len(model.counts.frequent) <= 30
    assert_same_rows(
        [row[:4] for row in scores], compute_reference_scores(train_rows, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_merged_task_updates_learn_skip_gram_dependency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    rng = random.Random(0)
    words = sorted(set(generate_text(0, 40).split()))

    def make_text(pair_offset: int) -> str:
        indices = rng.choices(range(len(words)), k=100)
        return " ".join(
            f"{words[index]} {rng.randrange(1_000)} x{words[index - pair_offset]}"
            for index in indices
        )

    train_docs = make_documents(
        spark, [(i, make_text(1)) for i in range(200)], partitions=5
    )
    model = train_language_model(train_docs, hash_bits=14, steps=2, task_tokens=1_000)
    matching, mismatched = sorted(
        score_likelihood(
            make_documents(spark, [(0, make_text(1)), (1, make_text(9))]), model
        ).collect()
    )
    assert (
        matching.score > matching.base_score + 100
        and matching.score > mismatched.score + 80
    )


def test_empty_training_set_gives_zero_log_likelihood(spark):
    model = train_language_model(make_documents(spark, []), hash_bits=8, steps=1)
    assert score_likelihood(make_documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_model_outperforms_unigram_baseline_on_held_out_sample_data(spark, medium):
    rows = (
        queries.read_table(spark, medium, "documents")
        .select("doc_id", "text")
        .collect()
    )
    train_rows = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, medium).collect()
    held_out = [row for row in scores if row.held_out]

    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scores],
        compute_reference_scores(train_rows, rows),
    )
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize_text(text)) for _, text in train_rows)
    }
    assert {row.doc_id for row in held_out} == {row.doc_id for row in rows} - {
        row.doc_id for row in train_rows
    }
    assert sum(row.score - row.base_score for row in held_out) > 0.25 * sum(
        row.n_tokens for row in held_out
    )
