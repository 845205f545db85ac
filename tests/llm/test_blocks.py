"""Tests for splitting texts into blocks and words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.blocks import balanced_slices, sizes_to_offsets
from larder.llm.words import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_slices_cover_each_item_once_and_exceed_target_size_only_by_last_item(
    sizes, target_size
):
    slices = list(balanced_slices(sizes_to_offsets(np.array(sizes)), target_size))
    assert [
        index for block in slices for index in range(block.start, block.stop)
    ] == list(range(len(sizes)))
    assert all(
        sum([item_size for item_size in sizes[block] if item_size][:-1]) <= target_size
        for block in slices
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB ä\n\x00\xa0", max_size=12).map(str.encode), max_size=6))
def test_split_words_tokenizes_each_text_independently(texts):
    words = split_words(pa.array([b"not in the slice", *texts], pa.binary())[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [text.lower().split() for text in texts]
