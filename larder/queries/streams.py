"""Queries that backfill a streaming job from the exports and return its stored output.

Rerunning a query with the same `output` resumes it from where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.keys import transaction_id
from larder.graph.model import CONSUMED, CUSTOMER, LOCATED_AT, PURCHASED, TRANSACTION
from larder.queries.common import NEXT_DELIVERY_SUFFIX, read_graph, open_store
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, Exports
from larder.sources.store import Store
from larder.streaming.backfill import FILES_PER_BATCH, BatchConfig, backfill
from larder.streaming.counts import (
    DAILY_COUNTS,
    PAIR_COUNTS,
    bought_together_job,
    daily_edges_job,
)
from larder.streaming.graph import customers_job, graph_job, homes_job
from larder.streaming.neighbours import NEIGHBOURS, NeighbourFinder
from larder.streaming.networks import NETWORKS, networks_job
from larder.streaming.runner import StreamJob


def stream_graph_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the stored graph from a stream of facts and return one row per purchase."""
    store = _backfill_from_facts(spark, folder, output, files_per_batch, graph_job)
    return (
        store[PURCHASED]
        .withColumn("transaction_id", transaction_id())
        .join(
            store[CONSUMED].select("transaction_id", "percentage_consumed"),
            "transaction_id",
        )
        .join(
            store[TRANSACTION].select(
                "transaction_id", "expiry_date", "expected_price"
            ),
            "transaction_id",
        )
        .select(
            *PURCHASED.visible, "percentage_consumed", "expiry_date", "expected_price"
        )
    )


def stream_customer_nodes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each customer's latest record from a stream, with stubs for buyers until their records arrive."""
    store = _backfill_from_facts(spark, folder, output, files_per_batch, customers_job)
    return store[CUSTOMER].selectExpr(
        *CUSTOMER.visible, "arrived_at AS updated_at", "arrived_at IS NULL AS is_stub"
    )


def stream_located_at_edges(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Link customers to locations from two streams, buffering each address until its customer arrives."""
    exports = Exports.in_folder(spark, folder)
    make_job = partial(homes_job, locations=exports[GAZETTEER])
    return backfill(
        make_job,
        exports,
        [ADDRESSES, FACTS],
        open_store(spark, output),
        BatchConfig(files_per_batch),
    )[LOCATED_AT]


def stream_bought_together(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update bought-together counts, including for baskets that span micro-batches."""
    return _backfill_from_facts(
        spark, folder, output, files_per_batch, bought_together_job
    )[PAIR_COUNTS]


def stream_daily_relationships(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count new purchase and resale edges per day, and how many arrived late."""
    return _backfill_from_facts(
        spark, folder, output, files_per_batch, daily_edges_job
    )[DAILY_COUNTS]


def stream_resale_components(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update connected components as new resale edges merge them."""
    return _backfill_from_facts(spark, folder, output, files_per_batch, networks_job)[
        NETWORKS
    ]


def stream_nearest_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Find the five nearest existing customers for each address in the next delivery."""
    finder = NeighbourFinder(read_graph(spark, folder))
    next_exports = Exports.in_folder(spark, folder, NEXT_DELIVERY_SUFFIX)
    return backfill(
        finder.job,
        next_exports,
        [ADDRESSES],
        open_store(spark, output),
        BatchConfig(files_per_batch),
    )[NEIGHBOURS]


def _backfill_from_facts(
    spark: SparkSession,
    folder: str,
    output: str | None,
    files_per_batch: int,
    make_job: Callable[..., StreamJob],
) -> Store:
    exports = Exports.in_folder(spark, folder)
    return backfill(
        make_job,
        exports,
        [FACTS],
        open_store(spark, output),
        BatchConfig(files_per_batch),
    )
