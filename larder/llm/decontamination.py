"""Detect benchmark contamination in documents by word n-gram overlap.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item is
matched on all of its n-grams of `window` words. Shorter items must match in full.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from larder.llm.blocks import (
    group_by_parent_index,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_kernel,
    concat_ranges,
    to_utf8_bytes,
)
from larder.llm.columns import let, unique_column_name, with_struct_fields
from larder.llm.words import NON_ALPHANUMERIC, Words, count_distinct_pairs, split_words
from larder.llm.wu_manber import WuManberMatcher
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join

WINDOW_WORDS = 10
# Benchmark bytes matched per pass. A task's lookup tables need about 15x this much memory.
PASS_BYTES = 8 * 2**20

_MATCHES_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with its matches against `benchmark` (item_id, text).

    Adds `n_words`; `spans`, the disjoint [start, end) ranges of matched word positions; `n_hit`, the number of
    matched words; and `item_ids`, the distinct ids of the matched items, as sorted strings. Null and empty texts
    have no words and never match. Items with a null id are matched but omitted from `item_ids`. Rows are
    evaluated independently, so duplicates are preserved and get identical results.

    A benchmark of up to `pass_bytes` is sent to every task, which avoids shuffling the documents. A larger one is
    split into chunks of that size. Each chunk needs one scan of the documents, and the result is the same.
    """
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(
            F.expr("sum(length(text) + coalesce(octet_length(item_id), 0))")
        ).first()[0]
        or 0
    )
    num_passes = max(1, math.ceil(total_bytes / pass_bytes))
    chunks = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    match_exprs = (
        apply_text_kernel(
            _BenchmarkMatcher(chunk.toArrow(), window), _MATCHES_SCHEMA, "text"
        )
        for chunk in chunks
    )

    matches = next(match_exprs)
    if num_passes == 1:
        return _add_match_columns(docs, matches)
    digest_col = unique_column_name(docs, "digest")
    other_matches_col = unique_column_name(docs, "others")
    keyed = docs.withColumn(digest_col, sha2(to_utf8_bytes("text"), 256))
    pass_matches = (
        keyed.select(digest_col, expr.alias("found")).filter("size(found.spans) > 0")
        for expr in match_exprs
    )
    # Duplicate texts produce identical matches, so collect_set keeps at most one entry per pass.
    pass_matches = (
        reduce(DataFrame.union, map(materialize, pass_matches))
        .groupBy(digest_col)
        .agg(collect_set("found").alias(other_matches_col))
    )
    joined = skew_join(keyed, pass_matches, digest_col, "left")
    return _add_match_columns(
        joined, _merge_matches(matches, col(other_matches_col))
    ).drop(digest_col, other_matches_col)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, leaving the rest unchanged."""
    rows = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(rows, benchmark, window)
        .filter("size(spans) = 0")
        .select("row.*")
    )


class _NgramIndex:
    """Inverted index from distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, words: Words, item_indices: np.ndarray, length: int):
        counts = np.diff(words.offsets)[item_indices] - length + 1
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
            concat_ranges(words.offsets[item_indices], counts)
        ]
        unique_ngrams, ngram_ids = np.unique(
            ngrams.view(f"V{ngrams.strides[0]}").ravel(), return_inverse=True
        )
        self.patterns = WuManberMatcher(
            unique_ngrams.view(ngrams.dtype).reshape(-1, length)
        )
        ngram_ids, self._holders, _ = count_distinct_pairs(
            ngram_ids, np.repeat(item_indices, counts)
        )
        self._first_holder = sizes_to_offsets(np.bincount(ngram_ids))

    def items_in(self, text_indices: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Map (text index, n-gram id) matches to a 2 x N array of (text index, item index) pairs."""
        text_indices, ngram_ids, _ = count_distinct_pairs(text_indices, ngram_ids)
        sizes = self._first_holder[ngram_ids + 1] - self._first_holder[ngram_ids]
        return np.stack(
            [
                np.repeat(text_indices, sizes),
                self._holders[concat_ranges(self._first_holder[ngram_ids], sizes)],
            ]
        )


class _BenchmarkMatcher:
    """Matches blocks of texts against benchmark items. Lookup tables are built lazily in each task."""

    def __init__(self, items: pa.Table, window: int):
        self._texts = items["text"].combine_chunks()
        self._window = window
        self._ids = items["item_id"].drop_null().unique().sort()
        self._id_of_item = (
            pc.index_in(items["item_id"], self._ids).fill_null(-1).to_numpy()
        )

    @cached_property
    def _words(self) -> Words:
        return split_words(self._texts, NON_ALPHANUMERIC)

    @cached_property
    def _windows(self) -> list[_NgramIndex]:
        """One index per n-gram length, since a short pattern would limit the Wu-Manber shifts for longer ones."""
        lengths = np.diff(self._words.offsets).clip(max=self._window)
        unique_lengths = np.unique(lengths[lengths > 0]).tolist()
        return [
            _NgramIndex(self._words, np.flatnonzero(lengths == length), length)
            for length in unique_lengths
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC)
        symbols = (
            pc.index_in(words.vocabulary, self._words.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        # Append an out-of-vocabulary sentinel to each text so matches and spans cannot cross text boundaries.
        symbols = np.insert(symbols, words.offsets[1:], -1)
        offsets = words.offsets + np.arange(len(words.offsets))
        parent_indices = offsets_to_parent_indices(offsets)

        is_hit = np.zeros(len(symbols), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for ngram_index in self._windows:
            starts, ngram_ids = ngram_index.patterns.find(symbols)
            for i in range(ngram_index.patterns.length):
                is_hit[starts + i] = True
            text_item_pairs.append(
                ngram_index.items_in(parent_indices[starts], ngram_ids)
            )

        starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        spans = pa.record_batch(
            {
                "start": starts - offsets[parent_indices[starts]],
                "end": ends - offsets[parent_indices[starts]],
            }
        )
        text_indices, item_indices = np.concatenate(text_item_pairs, axis=1)
        id_codes = self._id_of_item[item_indices]
        text_indices, id_codes, _ = count_distinct_pairs(
            text_indices[id_codes >= 0], id_codes[id_codes >= 0]
        )
        matches = {
            "n_words": np.diff(words.offsets),
            "spans": group_by_parent_index(
                parent_indices[starts], spans.to_struct_array(), len(texts)
            ),
            "item_ids": group_by_parent_index(
                text_indices, self._ids.take(id_codes), len(texts)
            ),
        }
        return pa.record_batch(matches).to_struct_array()


def _add_match_columns(docs: DataFrame, matches: Column) -> DataFrame:
    hit_count = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return with_struct_fields(docs, matches).withColumn("n_hit", hit_count)


def _merge_matches(matches: Column, other_matches: Column) -> Column:
    """Merge one pass's `matches` with the array of matches from the other passes."""
    all_matches = coalesce(array_append(other_matches, matches), array(matches))
    return struct(
        matches.n_words.alias("n_words"),
        let(flatten(all_matches.spans), _merge_overlapping_spans).alias("spans"),
        sort_array(array_distinct(flatten(all_matches.item_ids))).alias("item_ids"),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans`, sorting their starts and ends independently to find the gaps."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: coalesce(get(bounds.ends, i - 1) < start, lit(True)),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(end < get(bounds.starts, i + 1), lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans.start).alias("starts"), sort_array(spans.end).alias("ends")
        ),
        merge_sorted_bounds,
    )
