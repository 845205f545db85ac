"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

Token ids are stored as binary (little-endian uint32). Decode them with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from larder.llm.blocks import (
    unflatten_bytes,
    sizes_to_offsets,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from larder.llm.columns import let
from larder.llm.tokens import Tokenizer, CachedWordEncoder
from larder.plans.scratch import materialize

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one record per piece.

    Each record has `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`, `sequence_id`,
    `offset` (within the sequence) and the piece's `ids`. `end_id` is appended to every document, so a null or
    empty text yields only that token. Rows are not filtered by id or deduplicated, and extra columns are ignored.
    Only the last sequence can be partial. Empty input produces no records.

    Documents are packed in input order, which avoids shuffling them. The first pass tokenizes them and stores
    each document's offset within its partition. The second adds the token count of all preceding partitions.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized = materialize(_tokenize_documents(docs, tokenizer, end_id))
    with_offsets = tokenized.join(
        broadcast(_compute_partition_offsets(tokenized)), "part"
    )
    with_offsets = with_offsets.selectExpr(
        "doc_id", "doc_tokens", "ids", "part_offset + position AS first"
    )
    pieces = with_offsets.select(
        "doc_id", "doc_tokens", inline(_split_at_sequence_boundaries(sequence_length))
    )
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Aggregate the output of `pack_documents` into (sequence_id, n_tokens, ids, boundaries).

    A partial sequence is padded with `pad_id` unless its length is a power of two, which can be batched as is.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    boundaries = transform("pieces", lambda record: record.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        boundaries.alias("boundaries"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(tokenizer)
        batch_offset = 0
        for batch in rebatch_by_bytes(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "position": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(ids, offsets * _ID_BYTES).cast(pa.binary()),
                }
            )
            batch_offset += len(ids)

    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, part bigint, position bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(encode_partition, schema)


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the global token offset of each input partition as one (part, part_offset) row."""
    totals = (
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "part_offset": sizes_to_offsets(totals["tokens"].to_numpy())[:-1],
        }
    )
    return tokenized.sparkSession.createDataFrame(offsets)


def _split_at_sequence_boundaries(sequence_length: int) -> Column:
    """Split a document into pieces, using its `ids`, `doc_tokens` and `first` (global token offset) columns."""
    doc_start = col("first")
    doc_end = expr("first + doc_tokens")
    sequence_ids = expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        global_start = greatest(doc_start, sequence_id * sequence_length)
        start = global_start - doc_start
        length = least(doc_end, (sequence_id + 1) * sequence_length) - global_start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_start % sequence_length).alias("offset"),
            substring(
                ids,
                (start * _ID_BYTES + 1).cast("int"),
                (length * _ID_BYTES).cast("int"),
            ).alias("ids"),
        )

    return let(
        col("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_piece(ids, sequence_id)
        ),
    )
