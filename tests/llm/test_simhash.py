"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from larder.llm import pigeonring, queries
from larder.llm.pigeonring import PigeonringFilter, find_hamming_links
from larder.llm.simhash import near_duplicate_groups, remove_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    min_component_labels,
    table,
    with_clashing_columns,
)

ROWS = (
    make_edge_case_rows()
    + [(i, f"{generate_text(i % 3, 400)} {generate_text(i, i % 7)}") for i in range(60)]
    + [(None, generate_text(0, 400).upper())]
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return min_component_labels(len(fingerprints), edges)


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(
            rows, fingerprints, reference_groups(fingerprints)
        )
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = PigeonringFilter(distance)
    bit_flips = (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(2**bit for bit in bits) for bits in bit_flips], np.uint64
    )
    indices, keys = np.nonzero(differences[:, None] & ring.key_masks == 0)
    assert set(indices[ring.viable(differences[indices], keys)]) == set(
        range(len(differences))
    )


def test_chain_filter_prunes_most_random_key_collisions():
    ring = PigeonringFilter(3)
    differences = (
        np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
        & ~ring.key_masks[0]
    )
    assert np.bitwise_count(ring.key_masks).tolist() == [32] * 24
    assert len(ring.viable(differences, np.zeros(len(differences), int))) < 20


def test_rebatching_does_not_split_tiles(monkeypatch):
    monkeypatch.setattr(pigeonring, "_ROWS_AT_A_TIME", 4)
    tiles = [0, 0, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = [
        batch["tile"].to_pylist()
        for batch in pigeonring._rebatch_by_tile(
            pa.table({"tile": tiles}).to_batches(2)
        )
    ]
    assert sum(batches, []) == tiles and sum(len(set(batch)) for batch in batches) == 5


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 8), (5, 512)])
def test_dense_clusters_yield_exact_components_without_emitting_all_pairs(
    spark, as_if_large, distance, block_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = sorted(
        {
            rng.choice(centres) ^ sum(2**bit for bit in rng.sample(range(64), n % 9))
            for n in range(900)
        }
    )
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    links = find_hamming_links(
        table(spark, "node bigint", [(node_id,) for node_id in node_ids]),
        distance,
        block_rows,
    ).collect()
    index_pairs = [(node_ids.index(src), node_ids.index(dst)) for src, dst in links]
    assert min_component_labels(len(fingerprints), index_pairs) == reference_groups(
        fingerprints, distance
    )
    assert len(links) < 8 * len(fingerprints)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    groups = near_duplicate_groups(
        with_clashing_columns(make_documents(spark, ROWS))
    ).collect()
    assert_same_rows(
        [(i, fingerprint % 2**64, group_id) for i, fingerprint, group_id in groups],
        brute_force(ROWS),
    )


def test_deduplication_keeps_one_row_per_group_with_one_shuffle_per_join_side(
    spark, as_if_large, capsys
):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    rows = sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    roots = set(reference_groups([reference_fingerprint(row.text) for row in rows]))
    deduplicated = remove_near_duplicates(docs)
    deduplicated.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_same_rows(deduplicated.collect(), [rows[root] for root in roots])


def test_groups_match_brute_force_on_sample_data(spark, medium):
    rows = (
        queries.read_table(spark, medium, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, f"{fingerprint:016x}", group_id)
        for i, fingerprint, group_id in brute_force(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, medium).collect(), expected)
