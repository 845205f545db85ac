"""Numerical kernels for a hashed maximum-entropy language model, applied to one block of texts at a time.

The model uses a class-based hierarchical softmax (Goodman, 2001): it predicts a word's class, then its subclass,
and so on, with a softmax over `FAN_OUT` children at each level. Each context feature is hashed with the current
class to one weight row (Mikolov et al., 2011), which holds the logits for all children.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from larder.llm.blocks import to_python_list
from larder.llm.words import Words, split_words

FAN_OUT = 8
# Lags of the context words in each feature: a bigram, a trigram and a skip-bigram.
# An additional feature is the previous word's suffix, which is informative even for unseen words.
WORD_FEATURES = ((1,), (1, 2), (2,))
FEATURES = len(WORD_FEATURES) + 1
# Words are never empty, so the empty string can safely mark the end of a text.
END_TOKEN = b""

_BATCH_TOKENS = 2_048
_SUFFIX_BYTES = 2
# Fibonacci hashing: an odd multiplier (2^32 divided by the golden ratio) that mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A row's gradient is divided by a per-feature constant (larger for sparser features) plus its usage counts in
# the current batch and in earlier batches, weighted by these coefficients.
_DAMPING = (16.0, 64.0, 16.0, 2.0)
_DAMPING_PER_USE = 0.5
_DAMPING_PER_EARLIER_USE = 0.1


def split_tokens(texts: pa.Array) -> Words:
    """Split each text into words and append `END_TOKEN`."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def compute_word_sort_keys(words: pa.Array) -> np.ndarray:
    """Return an integer key per word that sorts by its first five bytes, then by a hash of the whole word."""
    word_bytes = to_python_list(words)
    prefixes = np.array(word_bytes, "S5").astype("S8").view(">u8").astype(np.uint64)
    return prefixes | np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ) >> np.uint64(40)


class WordClasses(NamedTuple):
    """A hierarchy of word classes of roughly equal frequency, range-partitioned by word sort key.

    The lowest-level classes are the leaves. A frequent word gets its own leaf; rare and unseen words share leaves.
    """

    levels: int
    leaves: np.ndarray
    first_keys: np.ndarray

    @classmethod
    def balanced(cls, words: pa.Array, counts: np.ndarray, levels: int) -> WordClasses:
        if not len(words):
            return cls(levels, np.zeros(1, np.int64), np.zeros(1, np.uint64))
        keys, key_indices = np.unique(
            compute_word_sort_keys(words), return_inverse=True
        )
        key_probs = np.bincount(key_indices, counts) / counts.sum()
        leaves, first_indices = np.unique(
            ((key_probs.cumsum() - key_probs / 2) * FAN_OUT**levels).astype(int),
            return_index=True,
        )
        return cls(levels, leaves, keys[first_indices])

    def leaf_of(self, keys: np.ndarray) -> np.ndarray:
        return self.leaves[np.searchsorted(self.first_keys[1:], keys, side="right")]


class SoftmaxSteps(NamedTuple):
    """A batch's softmax steps: token indices, weight row indices, probabilities and flat target indices."""

    token: np.ndarray
    rows: np.ndarray
    probabilities: np.ndarray
    chosen: np.ndarray


class Predictor:
    """Predicts each token's leaf class. With all-zero weights, probabilities are proportional to `leaf_counts`."""

    def __init__(self, classes: WordClasses, leaf_counts: np.ndarray):
        self.classes = classes
        self.leaf_counts = leaf_counts
        widths = FAN_OUT ** np.arange(classes.levels)
        counts = np.concatenate(
            [leaf_counts.reshape(width, FAN_OUT, -1).sum(axis=2) for width in widths]
        )
        with np.errstate(divide="ignore"):
            self._prior = np.log(
                counts / counts.sum(axis=1, keepdims=True).clip(1)
            ).astype(np.float32)
        path_prefixes = np.arange(len(leaf_counts))[:, None] // widths[::-1]
        self._path = (widths.cumsum() - widths + path_prefixes // FAN_OUT).astype(
            np.uint32
        )
        self._turns = (path_prefixes % FAN_OUT).astype(np.uint8)
        self._has_choice = ((counts > 0).sum(axis=1) > 1)[self._path]

    def log10_per_count(self, weights: np.ndarray, tokens: Words) -> np.ndarray:
        """Return log10(leaf probability / leaf count) for each token."""
        leaves, contexts = self._examples(tokens)
        log_probs = -np.log10(self.leaf_counts[leaves])
        for batch, steps in self._batches(weights, leaves, contexts):
            target_probs = steps.probabilities.ravel()[steps.chosen].clip(
                np.finfo(np.float32).tiny
            )
            log_probs[batch] += np.bincount(
                steps.token, np.log10(target_probs), len(log_probs[batch])
            )
        return log_probs

    def learn(
        self, weights: np.ndarray, usage_counts: np.ndarray, tokens: Words
    ) -> None:
        """Take one gradient step per batch, updating `weights` and `usage_counts` in place.

        Each row's learning rate decays as its usage count grows.
        """
        # Viewing each pair of weights as one complex number halves the cost of the scatter-add.
        columns = list(weights.view(np.complex64).T)
        for _, steps in self._batches(weights, *self._examples(tokens)):
            gradient = steps.probabilities
            gradient.ravel()[steps.chosen] -= 1
            for rows, base_damping in zip(steps.rows, _DAMPING):
                prev_counts = usage_counts.take(rows)
                np.add.at(usage_counts, rows, 1)
                damping = (
                    base_damping
                    + _DAMPING_PER_USE * (usage_counts.take(rows) - prev_counts)
                    + _DAMPING_PER_EARLIER_USE * prev_counts
                )
                deltas = gradient * (-1 / damping).astype(np.float32)[:, None]
                for column, column_deltas in zip(columns, deltas.view(np.complex64).T):
                    np.add.at(column, rows, column_deltas)

    def _examples(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's target leaf and hashed context features."""
        keys = compute_word_sort_keys(tokens.vocabulary)
        hashes = (
            (keys >> np.uint64(32)).astype(np.uint32) * _HASH_MULTIPLIER
            + keys.astype(np.uint32)
        )[tokens.codes]
        suffixes = pc.binary_slice(
            tokens.vocabulary, -_SUFFIX_BYTES
        ).dictionary_encode()
        suffixes = compute_word_sort_keys(suffixes.dictionary).astype(np.uint32)[
            suffixes.indices.to_numpy()
        ][tokens.codes]
        contexts = np.zeros((FEATURES, len(hashes)), np.uint32)
        for feature, distances in enumerate(WORD_FEATURES):
            for distance in distances:
                contexts[feature] = contexts[feature] * _HASH_MULTIPLIER + _lag(
                    hashes, tokens.offsets, distance
                )
        contexts[-1] = _lag(suffixes, tokens.offsets, 1)
        return self.classes.leaf_of(keys)[tokens.codes], contexts

    def _batches(
        self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[slice, SoftmaxSteps]]:
        rows_per_feature = len(weights) // FEATURES
        hash_shift = np.uint32(33 - rows_per_feature.bit_length())
        feature_offsets = np.arange(FEATURES)[:, None] * rows_per_feature
        for start in range(0, len(leaves), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_indices, level = np.divmod(
                np.flatnonzero(self._has_choice.take(leaves[batch], axis=0)),
                self.classes.levels,
            )
            path_indices = leaves[batch][token_indices] * self.classes.levels + level
            node_ids = self._path.take(path_indices)
            rows = feature_offsets + (
                (
                    contexts[:, batch].take(token_indices, axis=1)
                    ^ node_ids * _HASH_MULTIPLIER
                )
                * _HASH_MULTIPLIER
                >> hash_shift
            )
            probs = self._prior.take(node_ids, axis=0)
            for feature_rows in rows:
                probs += weights.take(feature_rows, axis=0)
            np.exp(probs, out=probs)
            probs *= (1 / (probs @ np.ones(FAN_OUT, np.float32)))[:, None]
            yield batch, SoftmaxSteps(
                token_indices,
                rows,
                probs,
                np.arange(len(token_indices)) * FAN_OUT
                + self._turns.take(path_indices),
            )


def _lag(values: np.ndarray, offsets: np.ndarray, distance: int) -> np.ndarray:
    """Lag `values` by `distance` tokens within each text, padding the start of each text with zeros."""
    shifted = np.roll(values, distance)
    for i in range(distance):
        shifted[np.minimum(offsets[:-1] + i, offsets[1:] - 1)] = 0
    return shifted
