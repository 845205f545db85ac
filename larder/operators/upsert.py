"""Last-write-wins upserts: deduplication by key and change detection against a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when

from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.sieve import split_by_bloom_filter
from larder.plans.sizes import fits_broadcast, is_plain_scan

VERSION_COLUMN = "arrived_at"
# SQL expression that classifies a row from `with_stored_row` as an insert or an update.
CHANGE_TYPE_EXPR = "if(stored IS NULL, 'created', 'updated') AS change_type"


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest tuple of `order_cols`, treating nulls as lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols)).alias("_winner"))
        .select(*key_cols, "_winner.*")
    )


def with_stored_row(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the matching stored row to `incoming` as the struct column `stored`, which is null for new keys.

    When both sides are large, Bloom filters limit the shuffle to roughly the keys that they share.
    """

    def join_stored(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return incoming_df.join(
            stored_df.select(*key_cols, struct(*stored_df.columns).alias("stored")),
            list(key_cols),
            "left",
        )

    if fits_broadcast(stored):
        return join_stored(incoming, stored)
    if fits_broadcast(incoming):
        return join_stored(
            incoming,
            stored.join(
                broadcast(incoming.select(*key_cols)), list(key_cols), "left_semi"
            ),
        )
    incoming = incoming if is_plain_scan(incoming) else materialize(incoming)
    stored_candidates, metrics = materialize_with_metrics(
        split_by_bloom_filter(stored, incoming, key_cols, incoming.count())[0]
    )
    incoming_candidates, new_rows = split_by_bloom_filter(
        incoming, stored_candidates, key_cols, metrics["rows"]
    )
    return join_stored(incoming_candidates, stored_candidates).unionByName(
        new_rows, allowMissingColumns=True
    )


def get_new_rows(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `incoming` whose key is not in `stored`."""
    return (
        with_stored_row(incoming, stored, key_cols)
        .filter("stored IS NULL")
        .drop("stored")
    )


def get_changed_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    property_cols: Sequence[str],
    keep_newer: bool = False,
) -> DataFrame:
    """Return the rows of `incoming` (one per key) to upsert into `stored`, with a `change_type`.

    An incoming row overwrites the entire stored row, nulls included. With `keep_newer` it does so only
    if its (`arrived_at`, *property_cols) tuple is greater. A row with a null `arrived_at` is an
    insert-only placeholder. The `change_type` is 'created', 'updated', or 'unchanged' when
    only `arrived_at` differs.
    """
    if not property_cols:
        return get_new_rows(incoming, stored, key_cols).withColumn(
            "change_type", lit("created")
        )

    joined = with_stored_row(incoming, stored, key_cols)
    is_new = col("stored").isNull()
    incoming_values = struct(VERSION_COLUMN, *property_cols)
    stored_values = struct(
        *(f"stored.{name}" for name in (VERSION_COLUMN, *property_cols))
    )
    should_update = col(VERSION_COLUMN).isNotNull() & (
        incoming_values > stored_values
        if keep_newer
        else incoming_values != stored_values
    )
    is_unchanged = expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in property_cols)
    )
    change_type = (
        when(is_new, "created").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return joined.filter(is_new | should_update).select(
        *incoming.columns, change_type.alias("change_type")
    )
