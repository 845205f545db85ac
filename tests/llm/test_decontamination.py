"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import plain_sql, queries
from larder.llm.decontamination import find_contamination, remove_contaminated
from larder.llm.wu_manber import WuManberMatcher
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

LONG = generate_text(1, 25).split()
OTHER = generate_text(2, 12).split()
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[12:] + OTHER)),
    (2, "Short: ITEM!"),
    (2, "Short: ITEM!"),
    (2, "second text of that id"),
    (3, "ÄÖ"),
    (None, "an item without id"),
    (4, None),
    (5, "?!"),
    (6, " ".join(generate_text(-1, 120_000).split()[-10:])),
    (7, "echo " * 14),
]
ROWS = make_edge_case_rows() + [
    (0, f"{generate_text(3, 300)} {' '.join(LONG)} {generate_text(4, 300)}"),
    (1, ",\n".join(LONG[3:13]).upper()),
    (2, " ".join(LONG[:9])),
    (3, " ".join(LONG[9:18])),
    (4, " ".join(LONG + OTHER) + " short_item an item without id gap short item"),
    (5, "shorter item äö"),
    (6, "echo " * 700),
    (7, "Second text of that id"),
]


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None) -> tuple:
    words = extract_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_words in (
        (i, extract_words(item_text)) for i, item_text in BENCHMARK_ITEMS
    ):
        n = min(10, len(item_words))
        ngrams = (
            {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            if item_words
            else ()
        )
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            hits.update(range(start, start + n))
            item_ids.update([str(item_id)] if item_id is not None else [])
    spans = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    return len(words), len(hits), list(spans), sorted(item_ids)


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@settings(deadline=None, database=None)
@given(st.integers(1, 7), st.integers(0, 900), st.integers(2, 6), st.integers(0, 1_000))
def test_wu_manber_finds_every_occurrence(
    pattern_length, text_length, alphabet_size, seed
):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, alphabet_size, (5, pattern_length))
    symbols = rng.integers(-1, alphabet_size, text_length)
    expected = [
        (start, pattern_index)
        for start in range(text_length)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if symbols[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManberMatcher(patterns).find(symbols))) == expected


def test_wu_manber_prunes_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManberMatcher(rng.integers(0, 1_000, (200, 10))).possible_ends(
                rng.integers(0, 1_000, 100_000)
            )
        )
        < 300
    )


@pytest.mark.parametrize("pass_bytes", [10_000, 150])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, benchmark, pass_bytes
):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    result = find_contamination(
        docs, with_clashing_columns(benchmark), pass_bytes=pass_bytes
    )
    rows = [
        (r.doc_id, r.digest, r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids)
        for r in result.collect()
    ]
    assert_same_rows(rows, [(i, "digest", *brute_force(text)) for i, text in ROWS])


def test_remove_contaminated_preserves_clean_rows(spark, benchmark):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    clean_rows = [row for row in docs.collect() if not brute_force(row.text)[1]]
    assert_same_rows(remove_contaminated(docs, benchmark).collect(), clean_rows)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)


def test_contamination_matches_plain_sql_on_sample_data(spark, medium):
    assert_matches_sql(
        queries.benchmark_contamination(spark, medium),
        medium,
        plain_sql.BENCHMARK_CONTAMINATION_SQL,
    )
