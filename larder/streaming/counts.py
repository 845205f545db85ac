"""Counts maintained incrementally from each micro-batch, without full recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, expr, greatest, least

from larder.graph.derive import filter_purchases, filter_resales
from larder.graph.model import PURCHASED, SOLD_TO
from larder.operators.upsert import CHANGE_TYPE_EXPR, get_new_rows, with_stored_row
from larder.plans.scratch import materialize
from larder.plans.sieve import split_by_bloom_filter
from larder.plans.sizes import fits_broadcast
from larder.plans.skew import skew_join, tiled_join
from larder.sources.store import (
    Table,
    StoreTransaction,
    partition_by_day,
    partition_by_hash,
)
from larder.streaming.runner import StreamJob

BASKET_LINES = Table(
    "basket_lines",
    {name: PURCHASED.columns[name] for name in PURCHASED.key},
    PURCHASED.key,
    PURCHASED.part,
)
PAIR_COUNTS = Table(
    "pair_counts",
    {
        "product_id_1": "string",
        "product_id_2": "string",
        "basket_count": "bigint",
        "last_purchase_date": "date",
    },
    key=("product_id_1", "product_id_2"),
    part=partition_by_hash("product_id_1"),
)
EDGE_ARRIVALS = Table(
    "edge_arrivals",
    {
        "rel_type": "string",
        "event_date": "date",
        "src": "bigint",
        "dst": "string",
        "late": "boolean",
    },
    key=("rel_type", "event_date", "src", "dst"),
    part=partition_by_day("event_date"),
)
DAILY_COUNTS = Table(
    "daily_counts",
    {
        "rel_type": "string",
        "event_date": "date",
        "edge_count": "bigint",
        "row_count": "bigint",
        "late_edges": "bigint",
    },
    key=("rel_type", "event_date"),
)


def bought_together_job(facts: DataFrame) -> StreamJob:
    """Count the baskets containing each product pair, even if a basket's rows arrive in different batches."""
    basket_key = ["customer_id", "purchase_date"]
    pair_columns = ["product_id", "partner"]

    def stage_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        stored_items = txn.store.around(BASKET_LINES, batch)
        txn.write(
            BASKET_LINES, get_new_rows(batch.distinct(), stored_items, BASKET_LINES.key)
        )
        new_items = txn.written(BASKET_LINES)
        if not fits_broadcast(stored_items):
            stored_items, _ = split_by_bloom_filter(
                stored_items, new_items, basket_key, new_items.count()
            )
        prior_items = skew_join(
            stored_items,
            new_items.select(*basket_key).distinct(),
            basket_key,
            "left_semi",
        )
        basket_items = materialize(
            prior_items.selectExpr(
                *basket_key, "product_id AS partner", "true AS earlier"
            ).unionByName(
                new_items.selectExpr(
                    *basket_key, "product_id AS partner", "false AS earlier"
                )
            )
        )
        deltas = materialize(
            tiled_join(new_items, basket_items, basket_key)
            .filter("earlier OR product_id < partner")
            .groupBy(
                least(*pair_columns).alias("product_id_1"),
                greatest(*pair_columns).alias("product_id_2"),
            )
            .agg(
                count("*").alias("basket_count"),
                F.max("purchase_date").alias("last_purchase_date"),
            )
        )
        totals = with_stored_row(
            deltas, txn.store.around(PAIR_COUNTS, deltas), PAIR_COUNTS.key
        ).selectExpr(
            *PAIR_COUNTS.key,
            "basket_count + coalesce(stored.basket_count, 0) AS basket_count",
            "greatest(last_purchase_date, stored.last_purchase_date) AS last_purchase_date",
            CHANGE_TYPE_EXPR,
        )
        txn.write(PAIR_COUNTS, totals)

    return StreamJob(
        "bought-together", filter_purchases(facts).select(*PURCHASED.key), stage_batch
    )


def daily_edges_job(facts: DataFrame, late_after_days: int = 7) -> StreamJob:
    """Maintain daily counts of PURCHASED and SOLD_TO edges, their source rows, and late-arriving edges."""

    def stage_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        store = txn.store
        edge_records = [
            df.selectExpr(
                f"'{edge_type.name}' AS rel_type",
                f"{edge_type.key[-1]} AS event_date",
                f"{edge_type.src.column} AS src",
                f"CAST({edge_type.dst.column} AS STRING) AS dst",
                f"datediff(CAST(arrived_at AS DATE), {edge_type.key[-1]}) > {late_after_days} AS late",
            )
            for edge_type, df in (
                (PURCHASED, filter_purchases(batch)),
                (SOLD_TO, filter_resales(batch)),
            )
        ]
        edges = materialize(
            edge_records[0]
            .unionByName(edge_records[1])
            .groupBy(*EDGE_ARRIVALS.key)
            .agg(count("*").alias("rows"), bool_and("late").alias("late"))
        )
        joined = materialize(
            with_stored_row(
                edges, store.around(EDGE_ARRIVALS, edges), EDGE_ARRIVALS.key
            )
        )
        # An edge is no longer late if a later batch delivers a row with an on-time `arrived_at`.
        no_longer_late = "stored.late AND NOT late"
        txn.write(
            EDGE_ARRIVALS,
            joined.filter(f"stored IS NULL OR ({no_longer_late})").selectExpr(
                "*", CHANGE_TYPE_EXPR
            ),
        )
        deltas = joined.groupBy(*DAILY_COUNTS.key).agg(
            expr("count_if(stored IS NULL) AS edge_count"),
            expr("sum(rows) AS row_count"),
            expr(
                f"count_if(stored IS NULL AND late) - count_if({no_longer_late}) AS late_edges"
            ),
        )
        totals = with_stored_row(
            deltas, store[DAILY_COUNTS], DAILY_COUNTS.key
        ).selectExpr(
            *DAILY_COUNTS.key,
            *(
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in DAILY_COUNTS.values
            ),
        )
        txn.write(DAILY_COUNTS, totals)

    columns = [
        "customer_id",
        "product_name",
        "purchase_date",
        "buying_customer_id",
        "selling_date",
        "arrived_at",
    ]
    return StreamJob("daily-edges", facts.select(*columns), stage_batch)
