"""Text quality features that measure how closely a text resembles prose, for any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from larder.llm.blocks import flatten_bytes, sizes_to_offsets, offsets_to_parent_indices
from larder.llm.words import Words, count_distinct_pairs, split_words

# Any ASCII character not listed in these classes counts as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "stops": b".?",
    "commas": b",;:",
    "quotes_and_brackets": b"'\"()-",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_LETTER_CLASSES = 3
_SHORT_WORD = 3
_LONG_WORD = 20
_SHORT_LINE = 30
_SHORT_TEXT = 20
_RATIO_NAMES = (
    *_BYTE_CLASSES,
    "symbols",
    "doubled_bytes",
    "short_words",
    "long_words",
    "words_without_letters",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "commonest_word",
    "short_lines",
    "repeated_lines",
    "length",
)
# The square root of each ratio is also a feature, so a small ratio can matter nearly as much as a large one.
FEATURE_NAMES = (*_RATIO_NAMES, *(f"root_of_{name}" for name in _RATIO_NAMES))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `FEATURE_NAMES` order. Values are in [0, 1], and all are 0 for an empty text."""
    ratios = (
        _compute_byte_ratios(texts)
        | _compute_word_ratios(split_words(texts))
        | _compute_line_ratios(split_words(texts, b"\n\r"))
    )
    matrix = np.column_stack([ratios[name] for name in _RATIO_NAMES])
    return np.hstack([matrix, np.sqrt(matrix)])


def _compute_byte_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    names = [*_BYTE_CLASSES, "symbols"]
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * len(names) + _classify_bytes(data),
        minlength=len(texts) * len(names),
    )
    ratios = counts.reshape(len(texts), len(names)).T / np.diff(offsets).clip(1)
    return dict(zip(names, ratios)) | {
        "doubled_bytes": _compute_flag_ratio(_equals_previous(data, offsets), offsets)
    }


def _compute_word_ratios(words: Words) -> dict[str, np.ndarray]:
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    lengths = np.diff(vocab_offsets)[words.codes]
    letter_counts = np.diff(
        sizes_to_offsets(_classify_bytes(vocab_bytes) < _NUM_LETTER_CLASSES)[
            vocab_offsets
        ]
    )[words.codes]
    text_ids = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)

    term_text_ids, _, term_freqs = count_distinct_pairs(text_ids, words.codes)
    max_repeats = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_repeats, term_text_ids, term_freqs - 1)
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    bigram_hashes = (
        words.codes[bigram_starts].astype(np.int64) * 0x9E3779B1
        + words.codes[bigram_starts + 1]
    ) & 0xFFFFFFFF
    bigram_text_ids, _, bigram_freqs = count_distinct_pairs(
        text_ids[bigram_starts], bigram_hashes
    )
    return {
        "short_words": _compute_flag_ratio(lengths <= _SHORT_WORD, words.offsets),
        "long_words": _compute_flag_ratio(lengths > _LONG_WORD, words.offsets),
        "words_without_letters": _compute_flag_ratio(letter_counts == 0, words.offsets),
        "doubled_words": _compute_flag_ratio(
            _equals_previous(words.codes, words.offsets), words.offsets
        ),
        "repeated_words": np.bincount(term_text_ids, term_freqs - 1, len(word_counts))
        / word_counts.clip(1),
        "repeated_word_pairs": np.bincount(
            bigram_text_ids, bigram_freqs - 1, len(word_counts)
        )
        / word_counts.clip(1),
        "commonest_word": max_repeats / word_counts.clip(1),
        "length": word_counts / (word_counts + _SHORT_TEXT),
    }


def _compute_line_ratios(lines: Words) -> dict[str, np.ndarray]:
    lengths = np.diff(flatten_bytes(lines.vocabulary)[1])[lines.codes]
    line_counts = np.diff(lines.offsets)
    text_ids, _, line_freqs = count_distinct_pairs(
        offsets_to_parent_indices(lines.offsets), lines.codes
    )
    return {
        "short_lines": _compute_flag_ratio(lengths < _SHORT_LINE, lines.offsets),
        "repeated_lines": np.bincount(text_ids, line_freqs - 1, len(line_counts))
        / line_counts.clip(1),
    }


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)


def _equals_previous(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_equal = items == np.roll(items, 1)
    is_equal[offsets[offsets < len(items)]] = False
    return is_equal


def _compute_flag_ratio(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets)) / np.diff(
        offsets
    ).clip(1)
