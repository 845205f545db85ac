"""Incrementally update nodes and edges. Late data is always accepted, and batch boundaries do not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.graph.derive import PURCHASE_ELEMENTS, extract_customer_records
from larder.graph.load import stage_tables
from larder.graph.model import CUSTOMER, LOCATED_AT, PRODUCT, SOLD_TO
from larder.graph.quarantine import REJECTED_FACTS
from larder.operators.upsert import VERSION_COLUMN
from larder.plans.skew import skew_join
from larder.sources.exports import FACTS
from larder.sources.store import Table, StoreTransaction
from larder.streaming.runner import StreamJob
from larder.streaming.state import deduplicate_stream, deduplicate_latest

SEEN_CUSTOMERS = Table(
    "seen_customers", {"customer_id": "bigint"}, CUSTOMER.key, CUSTOMER.part
)
SEEN_ADDRESSES = Table(
    "seen_addresses", LOCATED_AT.columns, LOCATED_AT.key, CUSTOMER.part
)


def graph_job(facts: DataFrame) -> StreamJob:
    """Upsert fact rows into all tables derived from them. An older row never replaces a newer one."""
    tables = [CUSTOMER, PRODUCT, *PURCHASE_ELEMENTS, SOLD_TO, REJECTED_FACTS]

    def stage_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        stage_tables(txn, {FACTS: batch}, tables, keep_newer=True)

    return StreamJob("graph", facts, stage_batch)


def customers_job(facts: DataFrame) -> StreamJob:
    """Maintain the latest record for each customer. `Store.changes` returns the customers changed by each batch.

    The latest records are held in streaming aggregation state, so a batch never reads the stored table.
    """
    changed = deduplicate_latest(
        extract_customer_records(facts),
        CUSTOMER.key,
        [VERSION_COLUMN, *CUSTOMER.properties],
    )
    return StreamJob(
        "customers",
        changed,
        lambda txn, batch: txn.write(CUSTOMER, batch),
        output_mode="update",
    )


def homes_job(
    addresses: DataFrame, facts: DataFrame, locations: DataFrame
) -> StreamJob:
    """Write each LOCATED_AT edge as soon as both its address and its customer have arrived."""
    customers = extract_customer_records(facts).select("customer_id")
    combined = deduplicate_stream(
        addresses.dropna().unionByName(customers, allowMissingColumns=True)
    )

    def stage_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        location_ids = locations.select("location_id").distinct()
        txn.write(SEEN_CUSTOMERS, batch.filter("location_id IS NULL"))
        txn.write(
            SEEN_ADDRESSES,
            skew_join(batch.dropna(), location_ids, "location_id", "left_semi"),
        )
        new_customers = txn.written(SEEN_CUSTOMERS)
        new_addresses = txn.written(SEEN_ADDRESSES)
        known_customers = txn.store.around(SEEN_CUSTOMERS, new_addresses).unionByName(
            new_customers
        )
        matched = skew_join(new_addresses, known_customers, "customer_id", "left_semi")
        deferred = skew_join(
            txn.store.around(SEEN_ADDRESSES, new_customers),
            new_customers,
            "customer_id",
            "left_semi",
        )
        txn.write(LOCATED_AT, matched.unionByName(deferred))

    return StreamJob("homes", combined, stage_batch, output_mode="update")
