"""Distributed ID assignment and row numbering that avoid shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import skew_join

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class NodeIdEncoder:
    """Maps each distinct `key` to a deterministic bigint ID, so iterative algorithms avoid shuffling strings.

    The ID is a hash of the key, so edges can be encoded without a join. With billions of keys a few hashes
    collide; those keys are disambiguated by an index in the remaining bits, and only they need a lookup.
    """

    def __init__(self, keys: DataFrame, hash_bits: int = 56):
        self._hash_bits = hash_bits
        hashed = keys.select("key", self._hash("key").alias("hash")).distinct()
        collision_index = (
            row_number().over(Window.partitionBy("hash").orderBy("key")).cast("bigint")
            - 1
        )
        self._collides = col("node") >= 2**hash_bits
        self.nodes, metrics = materialize_with_metrics(
            hashed.select(
                "key",
                (shiftleft(collision_index, hash_bits) + col("hash")).alias("node"),
            ),
            collisions=count_if(self._collides),
        )
        self._any_collide = metrics["collisions"] > 0

    def replace(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the keys in `columns` with their node IDs."""
        for column in columns:
            node_id = self._hash(column)
            if self._any_collide:
                collision_lookup = materialize(self.nodes.filter(self._collides)).toDF(
                    column, "_number"
                )
                rows = skew_join(rows, collision_lookup, column, "left")
                node_id = coalesce("_number", node_id)
            rows = rows.withColumn(column, node_id).drop("_number")
        return rows

    def _hash(self, column: str) -> Column:
        return shiftrightunsigned(xxhash64(column), 64 - self._hash_bits)


class OrderedIdEncoder:
    """Dictionary-encodes the unique values in `value_col` as bigint IDs that preserve the sort order given by `order`.

    Replacing strings or structs with IDs keeps rows narrow ahead of a fan-out.
    """

    def __init__(self, rows: DataFrame, value_col: str, order: Sequence[Column | str]):
        id_sql = f"shiftleft(part, {_ROW_BITS}) + row AS number"
        self.table = materialize(
            with_sorted_position(rows, order).selectExpr(*rows.columns, id_sql)
        )
        self._value = value_col

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the values in `columns` with their IDs; unknown values become null."""
        return _map_column_values(
            rows, self.table.select(self._value, "number"), columns
        )

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the IDs in `columns` with their original values."""
        return _map_column_values(
            rows, self.table.select("number", self._value), columns
        )


def with_sorted_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort `rows` and add the zero-based partition ID (`part`) and index within the partition (`row`).

    Materialize the result before use.
    """
    sorted_rows = rows.orderBy(*order).withColumn(
        "serial", monotonically_increasing_id()
    )
    partition_id_sql = f"shiftright(serial, {_ROW_BITS}) AS part"
    row_index_sql = f"serial % {2**_ROW_BITS} AS row"
    return sorted_rows.selectExpr(*rows.columns, partition_id_sql, row_index_sql)


def with_global_rank(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a one-based global row number (`rank`) to `rows`, in ascending `order`."""
    sorted_rows = materialize(with_sorted_position(rows, order))
    # Safe to collect: there is one count per partition, regardless of the number of rows.
    partition_sizes = dict(sorted_rows.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return sorted_rows.selectExpr(
        *rows.columns,
        f"array({', '.join(map(str, partition_offsets))})[part] + row AS rank",
    )


def _map_column_values(
    rows: DataFrame, lookup_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for column in columns:
        joined = skew_join(
            rows, lookup_table.toDF(column, "_translation"), column, "left"
        )
        rows = joined.withColumn(column, col("_translation")).select(*rows.columns)
    return rows
