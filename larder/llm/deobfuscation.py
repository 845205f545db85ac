"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each character in a span has a few candidate outputs: itself, a letter it resembles, a word boundary or a
deletion. The candidates form a lattice. The cost of a path is its channel cost plus the negative log-likelihood
of its output under a character language model, and the Viterbi algorithm finds the lowest-cost path.

A span is a whitespace-delimited token, a run of spaced-out characters, or adjacent fragments that are much more
likely to be a single word. The model's context resets at every word boundary, so each distinct span in a block
is decoded only once.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, shiftright

from larder.llm.blocks import (
    to_python_list,
    balanced_slices,
    sizes_to_offsets,
    apply_text_kernel,
    concat_ranges,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from larder.llm.words import NON_ALPHANUMERIC, Words, split_words
from larder.plans.scratch import discard, materialize

# The letters each character can represent: leetspeak, a masked vowel, and Cyrillic homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "tl",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "€": "e",
        "*": "aeiou",
    },
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}
# Channel costs, in nats, for replacing a homoglyph with a letter, keeping it unchanged, deleting the second of
# two identical characters, and deleting any but the first of three or more.
_SUBSTITUTION = 2.5
_FACE_VALUE = 2.0
_DOUBLING = 4.0
_STRETCHING = 0.3
# A separator usually ends a word, except between two single characters.
_UNUSUAL_SEPARATOR_COST = 3.0
# Whitespace between longer fragments is added to the lattice only if deleting it saves this many nats. For text
# that follows the model, this affects at most one real space in e^8 (about 3,000).
_SPLIT_WORD_COST = 8.0

# The model's symbols are a word boundary, a-z, one class for digits and four for other letters. It predicts a
# symbol from the previous five if that context is among the most frequent, and otherwise backs off to three.
_SYMBOL_BITS, _SHORT, _LONG = 5, 3, 5
_SYMBOLS = 2**_SYMBOL_BITS
_BOUNDARY = 0
_DIGIT = 27
_SHORT_CONTEXTS = _SYMBOLS**_SHORT
_CONTEXTS = _SYMBOLS**_LONG
# Costs are quantized to integers so that identical spans always decode the same way.
_UNITS_PER_NAT, _COST_BITS = 64, 24
# Chunk size for splitting long spans and batch size for decoding, both in characters.
_PART_CHARACTERS, _LATTICE_CHARACTERS = 256, 2**16
_SPAN_TERMINATOR = "\n"

_MIN_SPACED_CHARS = 3
_LETTERS = [
    chr(code_point)
    for first, last in ("az", "àö", "øÿ", "ая")
    for code_point in range(ord(first), ord(last) + 1)
]
_SINGLE_CHAR_PATTERN = rf"^[^\pL\pN]*(?:[\pL\pN]?|{'|'.join(f'{letter}{{3,}}' for letter in _LETTERS)})[^\pL\pN]*$"
_HOMOGLYPH_PATTERN = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_OBFUSCATED_PATTERN = "|".join(
    [
        " ",
        rf"[a-z]{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}[a-z]",
        r"[a-z][^\pL\pN']+[\pL\pN]|[\pL\pN][^\pL\pN']+[a-z]",
    ]
    + [3 * letter for letter in _LETTERS]
)
_AMBIGUOUS_PATTERN = "|".join(
    [
        _OBFUSCATED_PATTERN,
        r"[^\x00-\x7F\pL\pN\pM]",
        *(2 * letter for letter in _LETTERS),
    ]
)


class CharacterModel(NamedTuple):
    """Character n-gram model. `costs` has a row of symbol costs per short context, then per `long_contexts` entry."""

    costs: np.ndarray
    long_contexts: np.ndarray

    @classmethod
    def from_counts(
        cls, short_counts: pa.Table, long_counts: pa.Table
    ) -> CharacterModel:
        """Build a model from (gram, count) tables for all short contexts and selected long contexts."""
        ngrams, frequencies = (column.to_numpy() for column in short_counts.columns)
        counts = np.bincount(ngrams, frequencies, _SHORT_CONTEXTS * _SYMBOLS).reshape(
            (_SYMBOLS,) * (_SHORT + 1)
        )
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for num_summed_axes in reversed(range(_SHORT + 1)):
            probs = _smooth_witten_bell(
                counts.sum(axis=tuple(range(num_summed_axes))), probs
            )
        probs = probs.reshape(-1, _SYMBOLS)

        ngrams, frequencies = (column.to_numpy() for column in long_counts.columns)
        contexts, rows = np.unique(ngrams // _SYMBOLS, return_inverse=True)
        counts = np.zeros((len(contexts), _SYMBOLS))
        counts[rows, ngrams % _SYMBOLS] = frequencies
        probs = np.concatenate(
            [probs, _smooth_witten_bell(counts, probs[contexts % _SHORT_CONTEXTS])]
        )
        return cls(
            np.rint(-_UNITS_PER_NAT * np.log(probs)).astype(np.int16),
            np.append(contexts, _CONTEXTS),
        )

    def rows(self, contexts: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.long_contexts, contexts)
        return np.where(
            self.long_contexts[indices] == contexts,
            _SHORT_CONTEXTS + indices,
            contexts % _SHORT_CONTEXTS,
        )

    def restore(self, texts: pa.Array) -> Words:
        """Return the most likely original words of `texts`, lowercased and without punctuation."""
        spans = _split_spans(texts, self)
        is_ambiguous = pc.match_substring_regex(spans.vocabulary, _AMBIGUOUS_PATTERN)
        decoded = pa.array(
            self.decode(to_python_list(spans.vocabulary.filter(is_ambiguous))),
            spans.vocabulary.type,
        )
        words = split_words(
            pc.replace_with_mask(spans.vocabulary, is_ambiguous, decoded),
            NON_ALPHANUMERIC,
        )
        sizes = np.diff(words.offsets)[spans.codes]
        codes = words.codes[concat_ranges(words.offsets[spans.codes], sizes)]
        return Words(
            words.vocabulary.cast(pa.large_string()),
            codes,
            sizes_to_offsets(sizes)[spans.offsets],
        )

    def broken_off(self, vocabulary: pa.Array, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are much more likely to continue the previous word than start a new one."""
        ngrams = _encode_ngrams(vocabulary)
        offsets = sizes_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
        prefix_symbols = [
            ngrams.take(offsets[:-1] + i, mode="clip") % _SYMBOLS for i in range(_LONG)
        ]
        end_contexts = ngrams[offsets[1:] - 1] // _SYMBOLS
        prev_codes = np.roll(codes, 1)
        start_costs = self._surprise(
            np.zeros_like(end_contexts),
            prefix_symbols,
            np.arange(len(end_contexts)),
            np.full(len(end_contexts), np.inf),
        )
        split_costs = (
            self.costs[self.rows(end_contexts), _BOUNDARY][prev_codes]
            + start_costs[codes]
        )
        can_merge = (end_contexts[prev_codes] != 0) & (
            prefix_symbols[0][codes] != _BOUNDARY
        )
        cost_limits = np.where(
            can_merge, split_costs - round(_SPLIT_WORD_COST * _UNITS_PER_NAT), 0
        )
        return (
            self._surprise(end_contexts[prev_codes], prefix_symbols, codes, cost_limits)
            < cost_limits
        )

    def decode(self, spans: list[str]) -> list[str]:
        """Return the lowest-cost decoding of each span, with spaces at word boundaries."""
        chunks = [
            span[start : start + _PART_CHARACTERS]
            for span in spans
            for start in range(0, len(span), _PART_CHARACTERS)
        ]
        batches = balanced_slices(
            sizes_to_offsets([len(chunk) for chunk in chunks]), _LATTICE_CHARACTERS
        )
        decoded = (
            output
            for batch in batches
            for output in self._viterbi(_Lattice(chunks[batch]))
        )
        return [
            "".join([next(decoded) for _ in range(0, len(span), _PART_CHARACTERS)])
            for span in spans
        ]

    def _surprise(
        self,
        contexts: np.ndarray,
        prefix_symbols: list[np.ndarray],
        codes: np.ndarray,
        cost_limits: np.ndarray,
    ) -> np.ndarray:
        """Sum the cost of each word's prefix given its context, stopping early once it reaches its cost limit."""
        totals = np.zeros(len(codes), np.int32)
        active_indices = np.flatnonzero(cost_limits > 0)
        contexts = contexts[active_indices]
        for symbols in prefix_symbols:
            symbol = symbols[codes[active_indices]]
            totals[active_indices] += self.costs[self.rows(contexts), symbol]
            is_active = (totals[active_indices] < cost_limits[active_indices]) & (
                symbol != _BOUNDARY
            )
            active_indices = active_indices[is_active]
            contexts = (contexts << _SYMBOL_BITS | symbol)[is_active] % _CONTEXTS
        return totals

    def _viterbi(self, lattice: _Lattice) -> list[str]:
        """Run Viterbi decoding on all spans at once, keeping the lowest-cost path per span and context."""
        position = lattice.starts
        context = np.zeros_like(position)
        cost = np.zeros_like(position)
        path = np.arange(len(position))
        steps = []
        while len(position):
            arcs = concat_ranges(
                lattice.first_arc[position], lattice.arc_count[position]
            )
            source = np.repeat(np.arange(len(position)), lattice.arc_count[position])
            model_cost = self.costs[self.rows(context)[source], lattice.symbols[arcs]]
            position = position[source]
            context = context[source]
            symbol = lattice.symbols[arcs]
            is_epsilon = (lattice.readings[arcs] == 0) | (
                (symbol == _BOUNDARY) & (context == 0)
            )
            ngram = context << _SYMBOL_BITS | symbol
            cost = (
                cost[source] + lattice.costs[arcs] + np.where(is_epsilon, 0, model_cost)
            )
            context = np.where(
                is_epsilon, context, np.where(symbol == _BOUNDARY, 0, ngram % _CONTEXTS)
            )

            state = position * _CONTEXTS + context
            order = np.argsort(state << _COST_BITS | cost, kind="stable")
            best = order[np.diff(state[order], prepend=-1) != 0]
            output = lattice.readings[arcs[best]]
            steps.append((position[best], output, path[source[best]]))
            path = np.flatnonzero(output != ord(_SPAN_TERMINATOR))
            position = position[best[path]] + 1
            context = context[best[path]]
            cost = cost[best[path]]

        decoded = np.zeros(len(lattice.first_arc), "<u4")
        for position, output, backpointers in reversed(steps):
            path = np.concatenate(
                [path, np.flatnonzero(output == ord(_SPAN_TERMINATOR))]
            )
            decoded[position[path]] = output[path]
            path = backpointers[path]
        return (
            decoded[decoded > 0]
            .tobytes()
            .decode("utf-32-le")
            .split(_SPAN_TERMINATOR)[:-1]
        )


def train_character_model(
    docs: DataFrame, long_contexts: int = 2**16
) -> CharacterModel:
    """Train a character model on the unobfuscated words in `docs`. If there are none, the model is uniform.

    Model size depends on `long_contexts`, not on the size of the corpus.
    """

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_ngram_counts(
                [
                    _count_ngrams(_split_spans(block["text"]))
                    for block in rebatch_by_bytes([batch])
                ]
            ).to_batches()

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_partition_ngrams, "gram bigint, count bigint"
    )
    total_count = F.sum("count").alias("count")
    ngram_counts = materialize(
        partial_counts.groupBy("gram")
        .agg(total_count)
        .withColumn("context", shiftright("gram", _SYMBOL_BITS))
    )
    short_counts = ngram_counts.groupBy(col("gram") % (_SHORT_CONTEXTS * _SYMBOLS)).agg(
        total_count
    )
    top_contexts = (
        ngram_counts.groupBy("context")
        .agg(total_count)
        .orderBy(desc("count"), "context")
        .limit(long_contexts)
    )
    long_counts = ngram_counts.join(
        broadcast(top_contexts), "context", "left_semi"
    ).select("gram", "count")
    model = CharacterModel.from_counts(short_counts.toArrow(), long_counts.toArrow())
    discard(ngram_counts)
    return model


def deobfuscate_text(text: Column | str, model: CharacterModel) -> Column:
    """Return the deobfuscated words of `text` joined by single spaces, or an empty string if it is null."""

    def deobfuscate_block(texts: pa.Array) -> pa.Array:
        words = model.restore(texts)
        word_lists = pa.LargeListArray.from_arrays(
            words.offsets, words.vocabulary.cast(pa.string()).take(words.codes)
        )
        return pc.binary_join(word_lists, " ")

    return apply_text_kernel(deobfuscate_block, "string", text)


class _Lattice:
    """Decoding lattice. Each character has arcs with `readings` (code points, 0 to delete), `symbols` and `costs`."""

    def __init__(self, spans: list[str]):
        char_codes, alphabet = _encode_characters(spans)
        self.starts = sizes_to_offsets([len(span) + 1 for span in spans])[:-1]
        run_starts = np.flatnonzero(np.diff(char_codes, prepend=-1))
        run_sizes = np.diff(run_starts, append=len(char_codes))
        index_in_run = concat_ranges(np.zeros_like(run_starts), run_sizes)
        # 0: first in a run; 1: second of exactly two; 2: second of three or more; 3: third or later.
        repetition = np.where(
            index_in_run == 0,
            0,
            index_in_run.clip(max=2) + np.repeat(run_sizes > 2, run_sizes),
        )

        between_single_chars = np.repeat(
            _is_between_single_chars(alphabet, char_codes[run_starts]), run_sizes
        )
        candidate_indices = 8 * char_codes + 2 * repetition + between_single_chars

        candidate_table = [
            _get_substitution_costs(*args)
            for args in product(alphabet, range(4), (False, True))
        ]
        sizes = np.array([len(candidates) for candidates in candidate_table])
        self.first_arc = sizes_to_offsets(sizes)[candidate_indices]
        self.arc_count = sizes[candidate_indices]
        arcs = [arc for candidates in candidate_table for arc in candidates.items()]
        self.readings = np.array([ord(output or "\0") for output, _ in arcs])
        self.symbols = np.array([_char_to_symbol(output or " ") for output, _ in arcs])
        self.costs = np.array([round(nats * _UNITS_PER_NAT) for _, nats in arcs])


def _is_between_single_chars(alphabet: list[str], run_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the separator runs that lie between two single (possibly repeated) characters."""
    char_classes = np.array(
        [
            (
                2
                if character == _SPAN_TERMINATOR
                else _char_to_symbol(character) != _BOUNDARY
            )
            for character in alphabet
        ]
    )[run_codes]
    starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    sizes = np.diff(starts, append=len(run_codes))
    is_single_char = (char_classes[starts] == 1) & (sizes == 1)
    return np.repeat(
        (char_classes[starts] == 0)
        & np.roll(is_single_char, 1)
        & np.roll(is_single_char, -1),
        sizes,
    )


def _get_substitution_costs(
    character: str, repetition: int, between_single_chars: bool
) -> dict[str, float]:
    """Map each candidate output for `character` to its channel cost."""
    if character == _SPAN_TERMINATOR:
        return {_SPAN_TERMINATOR: 0.0}
    literal_cost = _FACE_VALUE if character in HOMOGLYPHS and not repetition else 0.0
    if _char_to_symbol(character) == _BOUNDARY:
        costs = {" ": literal_cost, "": literal_cost}
        costs[" " if between_single_chars else ""] += _UNUSUAL_SEPARATOR_COST
    else:
        costs = {character: literal_cost}
    if repetition < 3:
        costs |= dict.fromkeys(HOMOGLYPHS.get(character, ""), _SUBSTITUTION)
    if repetition:
        costs[""] = min(
            costs.get("", _DOUBLING), _DOUBLING if repetition == 1 else _STRETCHING
        )
    return costs


def _char_to_symbol(character: str) -> int:
    if character in string.ascii_lowercase:
        return 1 + ord(character) - ord("a")
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _DIGIT + 1 + ord(character) % (_SYMBOLS - _DIGIT - 1)
    return _DIGIT if category == "N" else _BOUNDARY


def _encode_characters(spans: list[str]) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode the characters of `spans` as (codes, alphabet), ending each span with `_SPAN_TERMINATOR`."""
    code_points = np.frombuffer(
        _SPAN_TERMINATOR.join([*spans, ""]).encode("utf-32-le"), "<u4"
    )
    is_present = np.bincount(code_points) > 0
    return (is_present.cumsum() - 1)[code_points], [
        chr(code_point) for code_point in np.flatnonzero(is_present)
    ]


def _split_spans(texts: pa.Array, model: CharacterModel | None = None) -> Words:
    """Split `texts` into lowercase spans.

    Runs of single characters are merged into one span, keeping their spaces. If `model` is given, so are the
    fragments of split words.
    """
    vocabulary, codes, offsets = split_words(texts)
    vocabulary = pc.utf8_lower(vocabulary.cast(pa.large_string()))
    is_single_char = pc.match_substring_regex(
        vocabulary, _SINGLE_CHAR_PATTERN
    ).to_numpy(zero_copy_only=False)[codes]
    starts, sizes = _find_word_runs(
        is_single_char & np.roll(is_single_char, 1), offsets
    )
    is_continuation = (
        np.zeros_like(is_single_char)
        if model is None
        else model.broken_off(vocabulary, codes)
    )
    is_continuation[
        concat_ranges(
            starts[sizes >= _MIN_SPACED_CHARS] + 1,
            sizes[sizes >= _MIN_SPACED_CHARS] - 1,
        )
    ] = True
    starts, sizes = _find_word_runs(is_continuation, offsets)

    runs = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), vocabulary.take(codes[concat_ranges(starts, sizes)])
    )
    merged_spans = pc.binary_join(runs, pa.scalar(" ", vocabulary.type))
    codes = codes.copy()
    drop_indices = concat_ranges(starts + 1, sizes - 1)
    codes[starts] = len(vocabulary) + np.arange(len(starts))
    offsets = offsets - np.searchsorted(drop_indices, offsets)
    return Words(
        pa.concat_arrays([vocabulary, merged_spans]),
        np.delete(codes, drop_indices),
        offsets,
    )


def _find_word_runs(
    is_continuation: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run formed by a word and its continuations within one text."""
    is_continuation = np.append(is_continuation, False)
    is_continuation[offsets] = False
    starts, ends = np.flatnonzero(np.diff(is_continuation)).reshape(-1, 2).T
    return starts, ends - starts + 1


def _count_ngrams(spans: Words) -> pa.Table:
    """Return (gram, count) rows counting each symbol after each long context in the unobfuscated spans."""
    is_unobfuscated = pc.invert(
        pc.match_substring_regex(spans.vocabulary, _OBFUSCATED_PATTERN)
    )
    words = spans.vocabulary.filter(is_unobfuscated)
    ngrams = _encode_ngrams(words)
    counts = np.bincount(spans.codes, minlength=len(is_unobfuscated))[
        is_unobfuscated.to_numpy(zero_copy_only=False)
    ]
    counts = np.repeat(counts, pc.utf8_length(words).to_numpy() + 1)
    return _sum_ngram_counts(
        [
            pa.table({"gram": ngrams.astype(np.int64), "count": counts}).filter(
                ngrams > 0
            )
        ]
    )


def _encode_ngrams(words: pa.Array) -> np.ndarray:
    """Bit-pack each symbol of `words` with its long context in the high bits, ending each word with a boundary."""
    char_codes, alphabet = _encode_characters(to_python_list(words))
    symbols = np.array(
        [_char_to_symbol(character) for character in alphabet], np.int32
    )[char_codes]
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _LONG + 1):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _BOUNDARY
        ngrams |= prev_symbols * in_word << _SYMBOL_BITS * lag
    return ngrams


def _sum_ngram_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns(["gram", "count"])


def _smooth_witten_bell(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell (1991) smoothing, weighting `backoff_probs` by each context's number of distinct symbols."""
    num_distinct = (counts > 0).sum(axis=-1, keepdims=True).clip(1)
    return (counts + num_distinct * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
