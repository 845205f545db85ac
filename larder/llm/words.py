"""Tokenize a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm.blocks import unflatten_bytes, flatten_bytes

WHITE_SPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """Dictionary-encoded words: text `i` consists of the `vocabulary` entries `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split `texts` on the ASCII `separators`, lowercasing ASCII letters only."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), np.bool_
    )
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = text_offsets[text_offsets < len(raw)]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def count_distinct_pairs(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (group ID, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
