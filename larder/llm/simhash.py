"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it is set in more
than half of the XXH64 hashes of the text's shingles, including repeats. A text shorter than the shingle size is
a single shingle. Null, empty and blank texts have fingerprint zero, so they are duplicates of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from xxhash import xxh64_intdigest

from larder.llm.blocks import to_python_list, apply_text_kernel
from larder.llm.groups import with_component_min
from larder.llm.pigeonring import FINGERPRINT_BITS, find_hamming_links
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# Match up to 256 KiB plus the rest of the current word, so a long text is never tokenized all at once.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text` as a bigint."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                _compute_simhash_bits(text, shingle_words)
                for text in to_python_list(texts)
            ]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_text_kernel(fingerprint_batch, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`; other columns are ignored.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Grouping depends only on the text, so ids may be duplicated or null. A group whose ids
    are all null has a null `component_id`.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance).selectExpr(
        "node", "group_first.doc_id AS component_id"
    )
    return skew_join(fingerprints.select("doc_id", "node"), groups, "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unchanged row per group from `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    any remaining ties arbitrarily.
    """
    groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    # Key rows by two plain numeric columns so the window and the join share one shuffle of the documents.
    key_cols = ["id_hash", "text_hash"]
    keys_to_keep = (
        groups.filter("first <=> group_first")
        .select(xxhash64("first.doc_id"), "first.text_hash")
        .toDF(*key_cols)
    )
    keyed_docs = docs.select(struct("*"), xxhash64("doc_id"), xxhash64("text")).toDF(
        "row", *key_cols
    )
    return (
        top_per_group(keyed_docs, key_cols, key_cols, 1)
        .join(materialize(keys_to_keep), key_cols, "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    node = fingerprint("text", shingle_words).alias("node")
    return materialize(docs.select("doc_id", xxhash64("text").alias("text_hash"), node))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (node, first, group_first) per distinct fingerprint, so exact duplicates are compared only once."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(_dedup_sort_key()).alias("first"))
    )
    return with_component_min(nodes, find_hamming_links(nodes, max_distance))


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of `text`, one chunk at a time."""
    words: list[bytes] = []
    is_short = True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
    if is_short and words:
        yield iter([b" ".join(words)])
