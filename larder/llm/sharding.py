"""Split a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket of `depth` d holds the rows whose key hash starts with its d-bit `prefix`. All rows start in a single
bucket of depth 0, and any bucket over the size limit is split on the next bit. The leaf buckets are the shards.
When the corpus grows, only shards that overflow change; all others keep their id and their rows.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from larder.llm.columns import unique_column_name
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import skew_join

HASH_BITS = 62
# Each pass sizes buckets this many bits deeper than a uniform distribution needs, so one pass is usually enough.
_LOOKAHEAD_BITS = 3


class Shards(NamedTuple):
    """The shard `directory` (shard_id, depth, prefix, shard_rows, shard_bytes) and the `rows` with their `shard_id`.

    In binary, a shard's id is a 1 followed by its prefix. Empty buckets are not listed.
    """

    directory: DataFrame
    rows: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> Shards:
    """Assign each row of `docs` to a shard holding at most `max_bytes` of UTF-8 text.

    The limit is exceeded only by a single oversized text, which gets its own shard. Null texts count as zero
    bytes, and null is a valid key. Rows with the same key share a shard if they fit in one; otherwise their
    hashes are salted to spread them across shards. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_col = unique_column_name(docs, "hash")
    rows = docs.withColumn(hash_col, key_hash(key))
    sizes, metrics = _aggregate_sizes_by_hash(rows, hash_col, max_bytes)
    if metrics["crowded"]:
        hot_hashes = materialize(
            sizes.filter(_needs_split(max_bytes)).select(col("hash").alias(hash_col))
        )
        salted = skew_join(rows, hot_hashes, hash_col, "left_semi")
        salted = materialize(
            salted.withColumn(
                hash_col, key_hash(hash_col, monotonically_increasing_id())
            )
        )
        rows = skew_join(rows, hot_hashes, hash_col, "left_anti").unionByName(salted)
        sizes, metrics = _aggregate_sizes_by_hash(rows, hash_col, max_bytes)
    directory = _build_directory(sizes, metrics["total"] or 0, max_bytes)
    return Shards(
        directory, lookup_shard_ids(rows, col(hash_col), directory).drop(hash_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int, key: str = "doc_id"
) -> Shards:
    """Write `output_dir`/shards (one Parquet file per shard), then `output_dir`/directory, and read both back."""
    directory, rows = assign_shards(docs, max_bytes, key)
    rows.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{output_dir}/shards"
    )
    directory.write.parquet(f"{output_dir}/directory")
    spark = docs.sparkSession
    return Shards(
        spark.read.parquet(f"{output_dir}/directory"),
        spark.read.schema(rows.schema).parquet(f"{output_dir}/shards"),
    )


def key_hash(*cols: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - HASH_BITS)


def lookup_shard_ids(
    rows: DataFrame, hash_expr: Column, directory: DataFrame
) -> DataFrame:
    """Add `shard_id` to `rows` by looking up their `key_hash` in `directory`; null if that bucket is empty.

    The join key is the hash prefix at the minimum shard depth. Each key matches a few shards, which are then
    filtered by their full prefix. Indexing at the maximum depth could require arbitrarily many entries.
    """
    index_bits = directory.agg(F.min("depth")).first()[0] or 0
    shard_col = unique_column_name(rows, "shard")
    shard = col(shard_col)
    same_slot = _bit_prefix(hash_expr, HASH_BITS, index_bits) == _bit_prefix(
        shard.prefix, shard.depth, index_bits
    )
    same_prefix = _bit_prefix(hash_expr, HASH_BITS, shard.depth) == shard.prefix
    entries = directory.select(struct("shard_id", "depth", "prefix").alias(shard_col))
    return (
        rows.join(entries, same_slot & same_prefix, "left")
        .withColumn("shard_id", shard.shard_id)
        .drop(shard_col)
    )


def _aggregate_sizes_by_hash(
    rows: DataFrame, hash_col: str, max_bytes: int
) -> tuple[DataFrame, dict]:
    """Materialize (hash, rows, bytes) with the metrics `total` (bytes) and `crowded` (hashes that need a split)."""
    sizes = rows.select(
        col(hash_col).alias("hash"),
        coalesce(octet_length("text"), lit(0)).alias("bytes"),
    )
    sizes = sizes.groupBy("hash").agg(
        count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    return materialize_with_metrics(
        sizes, total=F.sum("bytes"), crowded=count_if(_needs_split(max_bytes))
    )


def _build_directory(sizes: DataFrame, total_bytes: int, max_bytes: int) -> DataFrame:
    """Split buckets until all fit. Each pass covers several bits, and the next reads only oversized buckets."""
    shards: list[DataFrame] = []
    min_depth, largest_bytes = 0, total_bytes
    while largest_bytes is not None:
        max_depth = min(
            HASH_BITS,
            min_depth
            + math.ceil(math.log2(max(1, largest_bytes / max_bytes)))
            + _LOOKAHEAD_BITS,
        )
        should_split = _needs_split(max_bytes) & (col("depth") < HASH_BITS)
        is_pending = should_split & (col("depth") == max_depth)
        buckets, metrics = materialize_with_metrics(
            _split_buckets(sizes, min_depth, max_depth, max_bytes),
            largest=F.max(when(is_pending, col("bytes"))),
        )
        shards.append(buckets.filter(~should_split))
        pending = buckets.filter(is_pending).select("prefix")
        sizes = sizes.join(
            pending,
            _bit_prefix(col("hash"), HASH_BITS, max_depth) == col("prefix"),
            "left_semi",
        )
        min_depth = max_depth + 1
        largest_bytes = metrics["largest"]
    return reduce(DataFrame.union, shards).selectExpr(
        "shiftleft(1L, depth) + prefix AS shard_id",
        "depth",
        "prefix",
        "rows AS shard_rows",
        "bytes AS shard_bytes",
    )


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return (depth, prefix, rows, bytes) for buckets in the depth range that are the root or result from a split."""
    totals = F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    deepest = sizes.groupBy(
        _bit_prefix(col("hash"), HASH_BITS, max_depth).alias("finest")
    ).agg(*totals)
    levels = deepest.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = levels.groupBy(
        "depth", _bit_prefix(col("finest"), max_depth, col("depth")).alias("prefix")
    ).agg(*totals)
    parent_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_was_split = _needs_split(
        max_bytes, F.sum("rows").over(parent_window), F.sum("bytes").over(parent_window)
    )
    return (
        buckets.withColumn("exists", (col("depth") == 0) | parent_was_split)
        .filter(col("exists"))
        .drop("exists")
    )


def _needs_split(
    max_bytes: int, num_rows: Column | None = None, num_bytes: Column | None = None
) -> Column:
    num_rows, num_bytes = (
        (col("rows"), col("bytes")) if num_rows is None else (num_rows, num_bytes)
    )
    return (num_rows > 1) & (num_bytes > max_bytes)


def _bit_prefix(
    value: Column, total_bits: Column | int, prefix_bits: Column | int
) -> Column:
    """Return the leading `prefix_bits` bits of `value`, which is `total_bits` wide."""
    return call_function("shiftright", value, lit(total_bits) - lit(prefix_bits))
