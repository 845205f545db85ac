"""Count tokens and encode texts with a pretrained tokenizer, in batches of roughly equal byte size."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.blocks import (
    to_python_list,
    balanced_slices,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    apply_text_kernel,
)

# Texts are split into pieces of about `PIECE_BYTES`, and each tokenizer call gets about `BATCH_BYTES` of pieces.
PIECE_BYTES = 2**10
BATCH_BYTES = 32 * 2**10

_MAX_REMEMBERED_BYTES = 64 * 2**20
# UTF-8 lead bytes of characters known to be visible. Non-ASCII whitespace and the SentencePiece metaspace
# symbol all start with C2, E1, E2, E3 or EF.
_IS_VISIBLE_BYTE = np.isin(
    np.arange(256),
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF), *range(0xF0, 0xF5)],
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_METASPACE = "▁"
_PROBE_TEXT = "Words of any kind, it's 12 345 (or so): naïve 語 end."


class _TokenizerBackend(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    stops_at_spaces: bool
    # Byte length of each token, indexed by id. Set only if the tokens always reproduce the input text exactly.
    widths: np.ndarray | None = None


class Tokenizer:
    """Wrapper for a `tokenizers` file (.json) or a SentencePiece model (.model).

    The file is read at construction and serialized with the tasks. No BOS or EOS tokens are added, truncation and
    padding are disabled, and special tokens in the input get the library's default handling.
    """

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self._load = _LOADERS[path.suffix]
        self._content = path.read_bytes()

    def lengths(self, texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, offsets = self.split(texts, piece_bytes)
        return np.diff(
            sizes_to_offsets(
                np.fromiter(map(len, self._encode_each(pieces)), np.int64)
            )[offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, and each text's start offset plus the final end offset.

        For tiny texts, per-call overhead exceeds the cost of encoding. Adjacent texts that meet at a safe
        boundary are therefore encoded together, then separated again using the byte lengths of their tokens.
        """
        if not self._is_byte_level:
            encoded = list(self._encode_each(texts))
            return np.fromiter(chain.from_iterable(encoded), "<u4"), sizes_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = flatten_bytes(texts)
        can_merge = np.isin(
            offsets, _find_word_separators(" ", data, offsets[[0, -1]]), kind="table"
        )
        can_merge &= np.diff(offsets // PIECE_BYTES, prepend=0) == 0
        ids = np.fromiter(
            chain.from_iterable(
                self._encode_each(unflatten_bytes(data, offsets[~can_merge]))
            ),
            "<u4",
        )
        return ids, np.searchsorted(
            sizes_to_offsets(self._library.widths[ids]), offsets
        )

    def split(self, texts: pa.Array, piece_bytes: int) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` without changing their tokens; return the pieces and the index of each text's first piece.

        A safe boundary is a single space between two visible characters, and for a byte-level tokenizer also
        the end of a clause or a line. A span with no safe boundary is not split.
        """
        data, offsets = flatten_bytes(texts)
        split_points = (
            offsets[:0]
            if self._piece_prefix is None
            else _find_word_separators(" ", data, offsets)
        )
        if self._is_byte_level:
            split_points = np.sort(
                np.concatenate(
                    [
                        split_points,
                        _find_clause_ends(data),
                        _find_word_separators("\n", data, offsets) + 1,
                    ]
                )
            )
        split_points = split_points[np.diff(split_points // piece_bytes, prepend=0) > 0]
        first_piece_indices = np.arange(len(offsets)) + np.searchsorted(
            split_points, offsets
        )
        piece_offsets = np.insert(
            split_points, np.searchsorted(split_points, offsets), offsets
        )
        if self._piece_prefix == "":
            data = np.delete(data, split_points)
            piece_offsets = piece_offsets - np.searchsorted(split_points, piece_offsets)
        return unflatten_bytes(data, piece_offsets), first_piece_indices

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for batch in balanced_slices(flatten_bytes(texts)[1], BATCH_BYTES):
            yield from self._library.encode(
                to_python_list(texts[batch].cast(pa.large_string()))
            )

    @cached_property
    def _library(self) -> _TokenizerBackend:
        return self._load(self._content)

    @cached_property
    def _piece_prefix(self) -> str | None:
        """Prefix of a piece split at a space: a space, or empty if the tokenizer adds one. None if splits are unsafe."""
        encode, (first, *rest) = self._library.encode, _PROBE_TEXT.split()
        for prefix in (" ", "") if self._library.stops_at_spaces else ():
            if (
                list(chain(*encode([first, *(prefix + word for word in rest)])))
                == encode([_PROBE_TEXT])[0]
            ):
                return prefix
        return None

    @property
    def _is_byte_level(self) -> bool:
        return self._library.widths is not None and self._piece_prefix == " "

    def __getstate__(self) -> dict:
        return {"_load": self._load, "_content": self._content}


class CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only for cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids and offsets as `Tokenizer.encode`."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())
        words, first_word_indices = self._tokenizer.split(texts, piece_bytes=1)
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss).dictionary_encode()
        cache_indices[is_miss] = len(self._words) + new_words.indices.to_numpy()
        self._remember(new_words.dictionary)
        data, offsets = flatten_bytes(self._ids.take(cache_indices))
        return data.view("<u4"), offsets[first_word_indices] // 4

    def _remember(self, words: pa.Array) -> None:
        ids, offsets = self._tokenizer.encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, unflatten_bytes(ids, ids.itemsize * offsets)]
        )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Add the `n_bytes` and `n_tokens` of each full text to `docs`; both are 0 for a null or empty text.

    Only the counts are returned from Python, and there is no shuffle. Long texts are encoded in pieces of about
    `piece_bytes`, which bounds the tokenizer's memory without affecting the counts. Duplicate rows are preserved.
    """
    n_tokens = apply_text_kernel(
        lambda texts: pa.array(tokenizer.lengths(texts, piece_bytes)), "bigint", "text"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _find_word_separators(
    separator: str, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the byte positions where `separator` occurs between two visible characters of the same text."""
    matches = np.append(data == ord(separator), False)
    matches[offsets] = matches[offsets - 1] = False
    positions = np.flatnonzero(matches)
    prev_positions = positions - 1
    while (is_continuation := data[prev_positions] & 0xC0 == 0x80).any():
        prev_positions -= is_continuation
    return positions[
        _IS_VISIBLE_BYTE[data[prev_positions]] & _IS_VISIBLE_BYTE[data[positions + 1]]
    ]


def _find_clause_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of periods and commas that follow an ASCII letter."""
    prev_positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return prev_positions[_IS_ASCII_LETTER[data[prev_positions]]] + 1


def _load_json(content: bytes) -> _TokenizerBackend:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    splits_words = (
        model.pre_tokenizer is not None
        and len(model.pre_tokenizer.pre_tokenize_str("of the")) > 1
    )
    added_tokens = [
        token.content for token in model.get_added_tokens_decoder().values()
    ]
    return _TokenizerBackend(
        lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ],
        splits_words
        and not any(
            re.search(r"\S\s|\n\S|[A-Za-z][.,]", token) for token in added_tokens
        ),
        _get_token_byte_lengths(model),
    )


def _get_token_byte_lengths(model: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None unless the tokenizer is byte-level and lossless.

    A byte-level vocabulary represents each byte as one character, whereas added tokens are plain text.
    """
    added_tokens = model.get_added_tokens_decoder()
    is_byte_level = (
        isinstance(model.pre_tokenizer, ByteLevel)
        and not model.pre_tokenizer.add_prefix_space
    )
    vocabulary = model.get_vocab()
    is_lossy = model.normalizer is not None or any(
        token.lstrip or token.rstrip for token in added_tokens.values()
    )
    if (
        not is_byte_level
        or is_lossy
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
    byte_lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return _TokenizerBackend(
        lambda texts: model.encode(texts, num_threads=1),
        not any(_METASPACE in piece.lstrip(_METASPACE) for piece in pieces),
    )


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}
