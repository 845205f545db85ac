"""Round-trip tests for sequence packing."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import library, ours

NAME = queries.PACKING_TOKENIZER


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_round_trip_restores_every_row_exactly_once(spark):
    rows = make_edge_case_rows() + [(i, generate_text(i, 10 * i)) for i in range(30)]
    pieces = pack_documents(
        with_clashing_columns(make_documents(spark, rows, partitions=50)),
        ours(NAME),
        64,
        end_id=50_256,
    )
    sequences = (
        assemble_sequences(pieces, 64, pad_id=1).orderBy("sequence_id").collect()
    )

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}
    restored = []
    for sequence in sequences:
        for piece in sequence.boundaries:
            if piece.start == 0:
                restored.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                restored[-1][0],
                len(restored[-1][1]),
            )
            restored[-1][1].extend(
                decode_token_ids(sequence.ids)[
                    piece.offset : piece.offset + piece.length
                ]
            )
    expected = Counter((i, (*library(NAME)(text or ""), 50_256)) for i, text in rows)
    assert Counter((i, tuple(token_ids)) for i, token_ids in restored) == expected


@pytest.mark.parametrize(
    ("count", "last"),
    [(11, [0, 0, 0, 7, 7, 7, 7, 7]), (12, [0, 0, 0, 0]), (16, [0] * 8)],
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, last):
    pieces = pack_documents(
        make_documents(spark, [(i, "") for i in range(count)]), ours(NAME), 8, end_id=0
    )
    sequences = assemble_sequences(pieces, 8, pad_id=7).orderBy("sequence_id").collect()
    assert [decode_token_ids(sequence.ids) for sequence in sequences] == [[0] * 8, last]


def test_pieces_cover_sample_documents_and_sequences_without_gaps_or_overlaps(
    spark, medium
):
    rows = (
        queries.read_table(spark, medium, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {i: np.array([*library(NAME)(text), 0], "<u4") for i, text in rows}
    doc_offsets, position = Counter(), 0
    for piece in (
        queries.packed_pieces(spark, medium).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        position += piece.length
    assert doc_offsets == {i: len(token_ids) for i, token_ids in tokens_by_doc.items()}
