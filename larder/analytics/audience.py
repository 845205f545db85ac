"""Approximate distinct customer counts per product, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from larder.operators.upsert import with_stored_row
from larder.plans.scratch import materialize
from larder.sources.store import Store, Table, partition_by_day

# HyperLogLog with 2 ** 14 registers: 0.8% standard error, at most about 8 KB per sketch.
_HLL_LG_CONFIG_K = 14

CUSTOMER_SKETCHES = Table(
    "product_customer_sketches",
    {"product_id": "string", "month": "string", "sketch": "binary"},
    key=("product_id", "month"),
    part=partition_by_day("date(month)"),
)


def update_customer_sketches(purchases: DataFrame, store: Store) -> None:
    """Merge purchases into the stored sketches. Reprocessing the same rows is idempotent."""
    sketches = purchases.groupBy(
        "product_id", date_format("purchase_date", "yyyy-MM").alias("month")
    ).agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"))
    if CUSTOMER_SKETCHES in store:
        sketches = materialize(sketches)
        merged = coalesce(hll_union("sketch", "stored.sketch"), "sketch")
        sketches = with_stored_row(
            sketches, store.around(CUSTOMER_SKETCHES, sketches), CUSTOMER_SKETCHES.key
        ).withColumn("sketch", merged)
    update = store.update()
    update.write(CUSTOMER_SKETCHES, sketches)
    update.commit()


def estimate_distinct_customers(
    store: Store, months: Sequence[str] | None = None
) -> DataFrame:
    """Return (product_id, customer_estimate) across the given yyyy-MM months, or all months by default."""
    sketches = (
        store[CUSTOMER_SKETCHES]
        if months is None
        else store[CUSTOMER_SKETCHES].filter(col("month").isin(list(months)))
    )
    return sketches.groupBy("product_id").agg(
        _estimate_customer_count(hll_union_agg("sketch"))
    )


def estimate_customers_by_period(store: Store) -> DataFrame:
    """Return (product_id, period, customer_estimate) for each month, plus a rollup with period 'all'."""
    monthly = store[CUSTOMER_SKETCHES].select(
        "product_id",
        col("month").alias("period"),
        _estimate_customer_count(col("sketch")),
    )
    return monthly.unionByName(
        estimate_distinct_customers(store).withColumn("period", lit("all"))
    )


def _estimate_customer_count(sketch: Column) -> Column:
    return hll_sketch_estimate(sketch).alias("customer_estimate")
