"""Tests for extendible-hash sharding against a recursive bucket-splitting reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import octet_length

from larder.llm import queries
from larder.llm.sharding import (
    HASH_BITS,
    assign_shards,
    key_hash,
    lookup_shard_ids,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


def split(rows: list[tuple], max_bytes: int, shard_id: int = 1) -> dict:
    """Map each doc_id to its shard ID, given `rows` of (doc_id, hash, bytes)."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {row[0]: shard_id for row in rows}
    buckets = [
        [row for row in rows if row[1] >> HASH_BITS - shard_id.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return split(buckets[0], max_bytes, 2 * shard_id) | split(
        buckets[1], max_bytes, 2 * shard_id + 1
    )


@pytest.mark.parametrize("max_bytes", [300, 5_000])
def test_only_oversized_buckets_split(spark, as_if_large, max_bytes):
    rng = random.Random(0)
    docs = make_documents(
        spark, [(i, "é" * rng.choice([0, 5, 50, 50, 200])) for i in range(400)]
    )
    expected = split(
        docs.select("doc_id", key_hash("doc_id"), octet_length("text")).collect(),
        max_bytes,
    )
    directory, sharded = assign_shards(docs, max_bytes)
    assert dict(sharded.select("doc_id", "shard_id").collect()) == expected
    assert dict(directory.select("shard_id", "shard_rows").collect()) == Counter(
        expected.values()
    )
    assert (
        dict(
            lookup_shard_ids(
                docs.select("doc_id"), key_hash("doc_id"), directory
            ).collect()
        )
        == expected
    )


def test_write_shards_preserves_rows_and_respects_size_limit_with_skewed_keys(
    spark, tmp_path
):
    docs = with_clashing_columns(
        make_documents(
            spark, make_edge_case_rows() + 60 * [(7, "x" * 500), (None, "y" * 500)]
        )
    )
    directory, sharded = write_shards(docs, str(tmp_path), 10_000)
    assert_same_rows(
        sharded.drop("shard_id").collect(), docs.drop("shard_id").collect()
    )
    sizes = sharded.selectExpr(
        "shard_id", "1 AS one", "coalesce(octet_length(text), 0) AS size"
    ).groupBy("shard_id")
    sizes = sizes.sum("one", "size").collect()
    assert_same_rows(
        sizes, directory.select("shard_id", "shard_rows", "shard_bytes").collect()
    )
    assert all(size <= 10_000 or count == 1 for _, count, size in sizes) and len(
        sharded.inputFiles()
    ) == len(sizes)


def test_each_sample_document_is_assigned_to_one_shard(spark, medium, monkeypatch):
    monkeypatch.setattr(queries, "SHARD_BYTES", 200_000)
    assignments = queries.document_shards(spark, medium)
    hashed_rows = assignments.select("doc_id", key_hash("doc_id"), "n_bytes").collect()
    assert len(hashed_rows) == queries.read_table(spark, medium, "documents").count()
    assert dict(assignments.select("doc_id", "shard_id").collect()) == split(
        hashed_rows, 200_000
    )
