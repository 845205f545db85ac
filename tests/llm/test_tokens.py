"""Tests for token counts and IDs against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries, tokens
from larder.llm.tokens import Tokenizer, CachedWordEncoder, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)

TOKENIZER_NAMES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1f",
    "▁",
    "́",
]
FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    ",",
    "é",
    "語",
    "の",
    "😀",
    "<s>",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_file(name))
        ).encode
    model = tokenizers.Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@cache
def ours(name: str) -> Tokenizer:
    return Tokenizer(tokenizer_file(name))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_at_safe_boundaries_preserves_tokens(name, texts):
    ids, offsets = CachedWordEncoder(ours(name)).encode(pa.array(texts))
    expected = [library(name)(text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert ours(name).lengths(pa.array(texts), piece_bytes=3).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_long_text_is_split_into_small_chunks(name):
    chunks, _ = ours(name).split(pa.array([generate_text(0, 20_000)]), 1_000)
    assert max(map(len, chunks.to_pylist())) < 1_020


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 3_000)
    encoder = CachedWordEncoder(ours(TOKENIZER_NAMES[1]))
    for seed in range(6):
        assert encoder.encode(pa.array([generate_text(seed, 60)]))[
            0
        ].tolist() == library(TOKENIZER_NAMES[1])(generate_text(seed, 60))


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer("vocabulary.txt")


@pytest.mark.parametrize("name", TOKENIZER_NAMES[:2])
def test_token_counts_match_library_on_edge_case_rows(spark, name):
    result = count_tokens(
        with_clashing_columns(make_documents(spark, make_edge_case_rows())), ours(name)
    )
    expected = [
        (i, len((text or "").encode()), len(library(name)(text or "")), "ids")
        for i, text in make_edge_case_rows()
    ]
    assert_same_rows(
        result.select("doc_id", "n_bytes", "n_tokens", "ids").collect(), expected
    )


def test_token_counts_match_library_on_sample_data(spark, medium):
    rows = (
        queries.read_table(spark, medium, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = [
        (i, len(text.encode()), len(library(TOKENIZER_NAMES[0])(text)))
        for i, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, medium).collect(),
        [(*size, size[2] > 4096) for size in sizes],
    )
