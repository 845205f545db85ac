"""Score documents for toxicity after deobfuscating their text.

Texts are first normalized by `deobfuscation`, then scored by a sparse logistic regression model. Its features
are stems (whole words and word prefixes), learned from labels in any language. Each text is split into
overlapping passages and gets the highest passage score, so surrounding benign text cannot dilute toxic content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from larder.llm.blocks import (
    group_by_parent_index,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_kernel,
    concat_ranges,
    rebatch_by_bytes,
)
from larder.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_text,
    train_character_model,
)
from larder.llm.words import Words, count_distinct_pairs, split_words
from larder.plans.scratch import materialize, scratch_scope

# Stem weights are fitted on at most this many labelled documents. The character model is trained on all documents.
MAX_LABELLED = 20_000
THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 10)
_LASSO, _RIDGE, _TRIAL_WEIGHT = 0.5, 0.05, 0.5
_COORDINATE_DESCENT_ITERATIONS = 60
_PASSAGE_WORDS = 300


class StemWeights(NamedTuple):
    """Logistic regression `weights` for `stems`. A trailing space marks a stem as a whole word."""

    stems: pa.Array
    weights: np.ndarray
    bias: float

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, stem index, distinct word count) for each text's top-scoring passage, sorted by text."""
        passages, passage_to_text = _split_passages(words)
        lookups = [
            pc.index_in(stems, self.stems).fill_null(-1)
            for stems in _iter_stems(words.vocabulary)
        ]
        word_to_stems = np.column_stack(lookups)
        has_stem = (word_to_stems >= 0).any(axis=1)[passages.codes]
        passage_ids, codes, _ = count_distinct_pairs(
            offsets_to_parent_indices(passages.offsets)[has_stem],
            passages.codes[has_stem],
        )
        stem_ids = word_to_stems[codes]
        passage_ids, stem_ids, counts = count_distinct_pairs(
            passage_ids[np.nonzero(stem_ids >= 0)[0]], stem_ids[stem_ids >= 0]
        )

        ranking = np.lexsort(
            [
                -np.bincount(
                    passage_ids, self.weights[stem_ids] * counts, len(passage_to_text)
                ),
                passage_to_text,
            ]
        )
        in_top_passage = np.isin(
            passage_ids, ranking[np.diff(passage_to_text, prepend=-1) > 0]
        )
        return (
            passage_to_text[passage_ids[in_top_passage]],
            stem_ids[in_top_passage],
            counts[in_top_passage],
        )

    def probability(self, words: Words) -> np.ndarray:
        text_ids, stem_ids, counts = self.evidence(words)
        return _sigmoid(
            self.bias
            + np.bincount(
                text_ids, self.weights[stem_ids] * counts, len(words.offsets) - 1
            )
        )


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    cues: StemWeights

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no matching stems."""
        char_model, stem_model = self
        return apply_text_kernel(
            lambda texts: pa.array(stem_model.probability(char_model.restore(texts))),
            "double",
            text,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    num_rounds: int = 3,
    stems_per_round: int = 300,
) -> ToxicityModel:
    """Train the character model on all `docs`, and the stem weights on a sample of `labels` (doc_id, toxic).

    Up to `max_labelled` documents are sampled by hash. Each of the `num_rounds` rounds of forward selection scores
    all their stems against the current residuals, adds the top `stems_per_round`, refits, and drops zero weights.

    Null labels and labels for unknown ids are ignored. An id with conflicting labels is treated as toxic, and only
    one text is used per id. A text with no matching stems always scores below 0.5, so a model trained without
    valid labels classifies nothing as toxic.
    """
    char_model = train_character_model(docs)
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    with scratch_scope():
        matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = materialize(
            matched_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = examples.select(
            "doc_id", "toxic", deobfuscate_text("text", char_model).alias("text")
        )
        examples = materialize(
            examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )

        stem_model = _refit_weights(
            examples, StemWeights(pa.array([], pa.large_string()), np.zeros(0), 0.0)
        )
        for _ in range(num_rounds):
            stems = pa.concat_arrays(
                [
                    stem_model.stems,
                    _select_candidate_stems(examples, stem_model, stems_per_round),
                ]
            ).unique()
            weights = np.append(
                stem_model.weights,
                np.full(len(stems) - len(stem_model.stems), _TRIAL_WEIGHT),
            )
            stem_model = _refit_weights(
                examples, StemWeights(stems, weights, stem_model.bias)
            )
    return ToxicityModel(char_model, stem_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column to `docs`. Rows are scored independently, without a shuffle."""
    return docs.withColumn("score", model.score("text"))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _split_passages(words: Words) -> tuple[Words, np.ndarray]:
    """Split each text into one or more passages with 50% overlap; return them with each passage's text index."""
    stride = _PASSAGE_WORDS // 2
    counts = ((np.diff(words.offsets) - 1) // stride).clip(1)
    passage_to_text = offsets_to_parent_indices(sizes_to_offsets(counts))
    starts = words.offsets[passage_to_text] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.minimum(_PASSAGE_WORDS, words.offsets[passage_to_text + 1] - starts)
    return (
        Words(
            words.vocabulary,
            words.codes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
        ),
        passage_to_text,
    )


def _iter_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their prefixes of each stem length (null where a word is too short)."""
    vocabulary = vocabulary.cast(pa.large_string())
    yield pc.utf8_replace_slice(vocabulary, 2**31, 2**31, " ")
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.less(lengths, length),
            None,
            pc.utf8_slice_codeunits(vocabulary, 0, length),
        )


def _select_candidate_stems(
    examples: DataFrame, stem_model: StemWeights, top_k: int
) -> pa.Array:
    """Return the `top_k` stems in `examples` that would reduce the loss most in one Newton step."""

    def compute_partial_gradients(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            probs = stem_model.probability(words)
            residuals = batch["toxic"].to_numpy() - probs
            hessians = probs * (1 - probs)
            word_text_ids, codes, _ = count_distinct_pairs(
                offsets_to_parent_indices(words.offsets), words.codes
            )
            for stems in _iter_stems(words.vocabulary):
                stems = stems.dictionary_encode()
                stem_ids = stems.indices.fill_null(-1).to_numpy()[codes]
                text_ids, stem_ids, _ = count_distinct_pairs(
                    word_text_ids[stem_ids >= 0], stem_ids[stem_ids >= 0]
                )
                if len(stem_ids):
                    sums = [
                        np.bincount(stem_ids, residuals[text_ids]),
                        np.bincount(stem_ids, hessians[text_ids]),
                    ]
                    yield pa.record_batch(
                        [stems.dictionary.cast(pa.string()), *sums],
                        ["stem", "slope", "curvature"],
                    )

    partial_sums = examples.mapInArrow(
        compute_partial_gradients, "stem string, slope double, curvature double"
    )
    sums = partial_sums.groupBy("stem").agg(
        F.sum("slope").alias("slope"), F.sum("curvature").alias("curvature")
    )
    gain = (col("slope") - _LASSO) ** 2 / (col("curvature") + 1)
    # A single document's residual is below 1, so a stem must occur in more than one document to qualify.
    top_stems = (
        sums.filter("slope > 1").orderBy(F.round(gain, 6).desc(), "stem").limit(top_k)
    )
    return pa.array([row.stem for row in top_stems.collect()], pa.large_string())


def _refit_weights(examples: DataFrame, stem_model: StemWeights) -> StemWeights:
    """Refit the weights on each example's top-scoring passage under `stem_model`, dropping zero-weight stems."""

    def extract_features(texts: pa.Array) -> pa.Array:
        text_ids, stem_ids, counts = stem_model.evidence(split_words(texts))
        entries = pa.record_batch(
            {"cue": stem_ids.astype(np.int32), "forms": counts.astype(np.int16)}
        )
        return group_by_parent_index(text_ids, entries.to_struct_array(), len(texts))

    features = apply_text_kernel(
        extract_features, "array<struct<cue: int, forms: smallint>>", "text"
    ).alias("evidence")
    rows = examples.select("doc_id", "toxic", features).toArrow().sort_by("doc_id")
    stem_ids, counts = (
        column.to_numpy() for column in pc.list_flatten(rows["evidence"]).flatten()
    )
    text_ids = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["evidence"]).to_numpy()
    )
    order = np.argsort(stem_ids, kind="stable")
    split_points = np.searchsorted(
        stem_ids[order], np.arange(len(stem_model.stems)), side="right"
    )
    columns = [
        (text_ids[indices], counts[indices].astype(float))
        for indices in np.split(order, split_points)[:-1]
    ]

    weights, bias = _fit_logistic_regression(columns, rows["toxic"].to_numpy())
    return StemWeights(stem_model.stems.filter(weights > 0), weights[weights > 0], bias)


def _fit_logistic_regression(
    columns: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression on sparse `columns` (row indices, values) by coordinate descent.

    Weights are constrained to be non-negative, and the bias to be at most -1.
    """
    weights, bias = np.zeros(len(columns)), -1.0
    logits = np.full(len(labels), bias)
    for iteration in range(_COORDINATE_DESCENT_ITERATIONS):
        probs = _sigmoid(logits)
        step = min(
            np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1),
            -1 - bias,
        )
        bias += step
        logits += step
        # Most weights stay zero, so those outside the active set are revisited only every tenth iteration.
        for feature_idx in (
            np.flatnonzero(weights) if iteration % 10 else range(len(weights))
        ):
            row_indices, values = columns[feature_idx]
            probs = _sigmoid(logits[row_indices])
            gradient = (
                values @ (labels[row_indices] - probs)
                - _LASSO
                - _RIDGE * weights[feature_idx]
            )
            hessian = (values * values) @ (probs * (1 - probs)) + _RIDGE
            step = max(min(gradient / hessian, 1.0), -1.0, -weights[feature_idx])
            weights[feature_idx] += step
            logits[row_indices] += step * values
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
