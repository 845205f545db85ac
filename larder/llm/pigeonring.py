"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments contains at most l * d / m differing bits. The
chain's prefix provides the blocking keys that generate candidate pairs, and the remainder prunes the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, lit, posexplode

from larder.operators.components import merge_stars
from larder.plans.scratch import materialize
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join

FINGERPRINT_BITS = 64
# Fingerprints that share a key are split into blocks of about this size. Each block pair (tile) is compared separately.
BLOCK_ROWS = 512

_ROWS_AT_A_TIME = 500_000


class PigeonringFilter:
    """Candidate filter holding the key and chain bitmasks for `max_distance`.

    Uses twice as many segments as the pigeonhole principle requires, so a chain's first two segments match and at
    most one of the next few differs. Omitting each of those in turn gives exact-match keys. A distance of three
    yields 24 keys of 32 bits, so chance collisions stay rare even with billions of fingerprints.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must lie between 0 and {FINGERPRINT_BITS // 2 - 1}"
            )
        self.max_distance = max_distance
        ring_size = 2 * (max_distance + 1)
        segments = [
            2**high - 2**low
            for low, high in pairwise(
                FINGERPRINT_BITS * i // ring_size for i in range(ring_size + 1)
            )
        ]
        thresholds = [
            length * max_distance // ring_size for length in range(1, ring_size + 1)
        ]
        exact_length = thresholds.count(0)
        prefix_length = thresholds.count(0) + thresholds.count(1)

        key_masks, chain_masks = [], []
        for start in range(ring_size):
            chain = segments[start:] + segments[:start]
            for omitted_segment in chain[exact_length:prefix_length] or [0]:
                key_masks.append(sum(chain[:prefix_length]) - omitted_segment)
                chain_masks.append(list(accumulate(chain)))
        self.key_masks = np.array(key_masks, np.uint64)
        self._checks = list(zip(np.array(chain_masks, np.uint64).T, thresholds))[
            prefix_length - 1 : -1
        ]

    def viable(self, diff_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of candidates whose `diff_bits` are within every threshold of their key's chain."""
        indices = np.arange(len(diff_bits))
        for masks, threshold in self._checks:
            indices = indices[
                np.bitwise_count(diff_bits[indices] & masks[keys[indices]]) <= threshold
            ]
        return indices


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized, with distinct bigints in the `node` column. Each task reduces its pairs
    to star graphs locally, so there are fewer edges than keys no matter how similar the fingerprints are.
    """
    ring_filter = PigeonringFilter(max_distance)
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in ring_filter.key_masks.view(np.int64).tolist()
        )
    )
    keyed = fingerprints.select("node", posexplode(masks).alias("key", "mask"))
    keyed = keyed.selectExpr("node", "key", "xxhash64(key, node & mask) AS bucket")
    block_counts = keyed.groupBy("bucket").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    keyed = skew_join(
        keyed, materialize(block_counts.filter("blocks > 1")), "bucket", "left"
    ).fillna(1, "blocks")
    replicated = keyed.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "key",
        "node",
    )

    def link_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            yield _build_star_edges(
                ring_filter, *(column.to_numpy() for column in table.columns)
            )

    return (
        repartition_for_fan_out(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_tiles, "src bigint, dst bigint")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile into tables of bounded size, without splitting a tile."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_AT_A_TIME:
            table = pa.Table.from_batches(buffer)
            tiles = table["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            yield table[:last_tile_start]
            buffer = table[last_tile_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_star_edges(
    ring_filter: PigeonringFilter,
    tiles: np.ndarray,
    keys: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Compare all pairs within each tile and link each fingerprint to the minimum of its connected component."""
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        diff_bits = bits[rows] ^ bits[rows + offset]
        candidates = ring_filter.viable(diff_bits, keys[rows])
        matched_rows = rows[
            candidates[
                np.bitwise_count(diff_bits[candidates]) <= ring_filter.max_distance
            ]
        ]
        roots = merge_stars(
            roots, row_to_node[np.stack([matched_rows, matched_rows + offset])]
        )
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[roots][is_leaf]})
