"""Incrementally maintain trading networks, the connected components of the resale graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.graph.derive import filter_resales
from larder.operators.components import connected_components
from larder.operators.edges import relabel
from larder.operators.upsert import with_stored_row
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join
from larder.sources.store import Table, StoreTransaction, partition_by_hash
from larder.streaming.runner import StreamJob

_COLUMNS = {"customer_id": "bigint", "component_id": "bigint"}
NETWORKS = Table(
    "networks", _COLUMNS, key=("customer_id",), part=partition_by_hash("customer_id")
)
# Append-only membership history by component. IDs retired by a merge are never reused, so their rows are not read again.
MEMBERSHIPS = Table(
    "network_memberships", _COLUMNS, part=partition_by_hash("component_id")
)


def networks_job(facts: DataFrame) -> StreamJob:
    """Maintain each trading customer's connected component, labelled with its smallest customer ID.

    Each batch is processed with every existing component contracted to one node, so earlier resales are
    never needed again. Only new customers and members of components whose ID changes are written.
    """

    def stage_batch(txn: StoreTransaction, batch: DataFrame) -> None:
        store, edges = txn.store, batch.distinct()
        customers = batch.selectExpr(
            "explode(array(src, dst)) AS customer_id"
        ).distinct()
        labels = materialize(
            with_stored_row(
                customers, store.around(NETWORKS, customers), NETWORKS.key
            ).selectExpr(
                "customer_id",
                "coalesce(stored.component_id, customer_id) AS component_id",
                "stored IS NULL AS is_new",
            )
        )
        contracted = relabel(
            edges, labels.selectExpr("customer_id AS node", "component_id AS label")
        ).distinct()
        id_map = materialize(
            connected_components(contracted).selectExpr(
                "node AS component_id", "component AS joined_id"
            )
        )
        new_customers = labels.filter("is_new").join(id_map, "component_id")
        merged_components = id_map.filter("joined_id != component_id")
        relabelled = skew_join(
            store.around(MEMBERSHIPS, merged_components),
            merged_components,
            "component_id",
        )
        changes = new_customers.unionByName(relabelled, allowMissingColumns=True)
        change_type = "if(is_new, 'created', 'updated') AS change_type"
        txn.write(
            NETWORKS,
            changes.selectExpr("customer_id", "joined_id AS component_id", change_type),
        )
        txn.write(MEMBERSHIPS, txn.written(NETWORKS))

    resales = filter_resales(facts).selectExpr(
        "selling_customer_id AS src", "buying_customer_id AS dst"
    )
    return StreamJob("networks", resales, stage_batch)
