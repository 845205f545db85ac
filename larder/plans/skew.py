"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, and it
considers only input size. These helpers salt hot keys explicitly, so they also cover joins with
aggregates, joins inside loops and joins whose output is far larger than their input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.sizes import (
    repartition_for_fan_out,
    fits_broadcast,
    is_plain_scan,
    needs_shuffle,
    estimate_num_partitions,
    get_shuffle_partitions,
)

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 10_000
# Rows per side of one tile of a many-to-many join.
TILE_ROWS = 1_024
# Key counts are estimated from a sample that holds about this many rows of the smallest key worth salting.
# The estimates affect only the balance of a join, never its result.
_SAMPLED_ROWS = 50


class SkewedRows:
    """A DataFrame with hot keys, to be joined once or repeatedly with tables that have few rows per key.

    A key is hot if it would fill more than half of an average shuffle partition, so there are at most two hot
    keys per partition. Hot keys get salt buckets in proportion to their size, and the other side is replicated.
    `like` is a materialized table with the same keys, sampled to detect hot keys without materializing `rows`.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], like: DataFrame | None = None
    ):
        self._rows = rows
        self._like = like
        self._on = list(on)
        self._pinned: DataFrame | None = None
        self._partitions = 0
        self._loop: ExitStack | None = None

    def join(
        self, other: DataFrame, how: str = "inner", within: DataFrame | None = None
    ) -> DataFrame:
        """Join with `other`, broadcasting it if it is small and otherwise shuffling with the hot keys salted.

        `within` is a materialized table whose size is an upper bound for `other`, which avoids measuring `other`.
        """
        if self._pinned is not None:
            other = self._copied(other)
            if self._partitions != int(
                other.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ):
                # Otherwise Spark may reshuffle the cached rows to match the other side's partitioning.
                other = other.repartition(self._partitions, *self._keys)
            return self._pinned.join(other.hint("shuffle_hash"), self._keys, how).drop(
                "_salt"
            )
        can_broadcast = fits_broadcast(other if within is None else within)
        if not can_broadcast and within is None and not is_plain_scan(other):
            # Spark greatly overestimates the size of joins and aggregates; materialize to get the actual size.
            other = materialize(other)
            can_broadcast = fits_broadcast(other)
        if can_broadcast:
            return self._rows.join(broadcast(other), self._on, how)
        if self._loop is not None:
            return self._loop.enter_context(self.pinned()).join(other, how)
        return (
            self._dealt_out().join(self._copied(other), self._keys, how).drop("_salt")
        )

    @contextmanager
    def pinned(self) -> Iterator[SkewedRows]:
        """Cache the rows partitioned by join key, so that joins in a loop shuffle only the other side.

        Uses few, large partitions, because an aggregation after the join shuffles each group once per partition.
        """
        self._partitions = estimate_num_partitions(self._rows, self._stored.count())
        self._pinned = (
            self._dealt_out().repartition(self._partitions, *self._keys).persist()
        )
        try:
            self._pinned.count()
            yield self
        finally:
            self._pinned.unpersist()
            self._pinned = None

    @contextmanager
    def pinned_on_demand(self) -> Iterator[SkewedRows]:
        """Like `pinned`, but defer caching until the first join whose other side is too large to broadcast."""
        with ExitStack() as self._loop:
            try:
                yield self
            finally:
                self._loop = None

    @cached_property
    def _stored(self) -> DataFrame:
        """The rows in a form that is cheap to read twice: once for hot key detection and once for the join."""
        return (
            materialize(self._rows)
            if self._like is None and needs_shuffle(self._rows)
            else self._rows
        )

    @cached_property
    def _parts(self) -> Column | None:
        """The number of salt buckets for a row's key, or null if it is not hot. None if there are no hot keys."""
        sample_source = self._stored if self._like is None else self._like
        if fits_broadcast(sample_source):
            return None
        max_hot_keys = 2 * get_shuffle_partitions(self._rows)
        fraction = min(1.0, _SAMPLED_ROWS / MIN_HOT_ROWS)
        # Cast to this side's key types before hashing, since the other side's types may differ.
        key_hash = xxhash64(
            *(
                col(name).try_cast(self._rows.schema[name].dataType.simpleString())
                for name in self._on
            )
        )
        key_counts = (
            sample_source.sample(fraction, seed=0)
            .select(key_hash.alias("key"))
            .rollup("key")
            .count()
        )
        top_counts = dict(
            key_counts.orderBy(desc("count"), "key").limit(max_hot_keys + 1).collect()
        )
        threshold = max(MIN_HOT_ROWS * fraction, top_counts.pop(None, 0) / max_hot_keys)
        hot_key_buckets = {
            hash_value: math.ceil(2 * count / threshold)
            for hash_value, count in top_counts.items()
            if count > threshold
        }
        if not hot_key_buckets:
            return None
        bucket_map = expr(
            f"map({', '.join(f'{hash_value}L, {num_buckets}' for hash_value, num_buckets in hot_key_buckets.items())})"
        )
        return when(key_hash.isin(list(hot_key_buckets)), bucket_map[key_hash])

    @property
    def _keys(self) -> list[str]:
        return self._on if self._parts is None else [*self._on, "_salt"]

    def _dealt_out(self) -> DataFrame:
        rows = self._stored
        return (
            rows
            if self._parts is None
            else rows.withColumn("_salt", _hash_salt(self._parts, rows.columns))
        )

    def _copied(self, other: DataFrame) -> DataFrame:
        return (
            other
            if self._parts is None
            else other.withColumn("_salt", _explode_salts(self._parts))
        )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    within: DataFrame | None = None,
) -> DataFrame:
    """Join distinct, possibly skewed `rows` with a table that has few rows per key (inner, left, semi or anti)."""
    return SkewedRows(rows, [on] if isinstance(on, str) else on).join(
        other, how, within
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    The matches of a hot key are split into tiles of about `tile_rows` by `tile_rows`, distributed across
    tasks. Both inputs are read twice, so they should be materialized or cheap to recompute.
    """
    tagged_keys = left.selectExpr(*on, "true AS _left").unionByName(
        right.selectExpr(*on, "false AS _left")
    )
    fraction = min(1.0, _SAMPLED_ROWS / tile_rows)
    hot_keys, metrics = materialize_with_metrics(
        tagged_keys.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(
            expr(
                f"greatest(1, ceil(count_if(_left) / {tile_rows * fraction}D)) AS _down"
            ),
            expr(
                f"greatest(1, ceil(count_if(NOT _left) / {tile_rows * fraction}D)) AS _across"
            ),
        )
        .filter("_down * _across > 1")
    )
    join_keys = list(on)
    if metrics["rows"]:
        left = skew_join(left, hot_keys, on, "left").withColumn(
            "_row", _hash_salt(col("_down"), left.columns)
        )
        right = skew_join(right, hot_keys, on, "left").withColumn(
            "_column", _hash_salt(col("_across"), right.columns)
        )
        left = left.withColumn("_column", _explode_salts(col("_across"))).drop(
            "_down", "_across"
        )
        right = right.withColumn("_row", _explode_salts(col("_down"))).drop(
            "_down", "_across"
        )
        join_keys += ["_row", "_column"]
    # Spark sorts much faster by a leading numeric column than by a struct or an array.
    left, right = (
        repartition_for_fan_out(
            side.withColumn("_hash", xxhash64(*join_keys)), "_hash", *join_keys
        )
        for side in (left, right)
    )
    return left.join(right.hint("merge"), ["_hash", *join_keys]).drop(
        "_hash", "_row", "_column"
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    count: float,
    is_hot: Column | None,
    hot_partition_col: str,
) -> DataFrame:
    """Apply `transform`, which expands `rows` to `count` rows and groups or windows only within each `key`.

    Rows are first partitioned by `key`, so the transform needs no further shuffle. Rows matching `is_hot`,
    if given, are instead partitioned by `hot_partition_col` and combined by the transform's own shuffles.
    """
    num_partitions = estimate_num_partitions(rows, count)
    if is_hot is None:
        return transform(rows.repartition(num_partitions, key))
    regular_rows = rows.filter(~is_hot).repartition(num_partitions, key)
    hot_rows = rows.filter(is_hot).repartition(num_partitions, hot_partition_col)
    return transform(regular_rows).unionByName(transform(hot_rows))


def _hash_salt(num_buckets: Column, columns: Sequence[str]) -> Column:
    """Return a salt below `num_buckets`, or 0 if that is null. Hashing the row keeps task retries deterministic."""
    return coalesce(pmod(xxhash64(*columns), num_buckets), lit(0))


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(expr("0L"), coalesce(num_buckets, expr("1L")) - 1))
