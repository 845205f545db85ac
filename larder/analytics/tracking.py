"""Incremental resale community detection with stable community ids across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from larder.graph.views import resale_edges
from larder.operators.edges import symmetrize_edges
from larder.operators.louvain import louvain
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join
from larder.sources.store import Store, Table

COMMUNITY_MEMBERS = Table(
    "community_members",
    {"customer_id": "bigint", "community_id": "string", "resales": "bigint"},
    key=("customer_id",),
)
COMMUNITY_EVENTS = Table(
    "community_events",
    {
        "version": "int",
        "community_id": "string",
        "event": "string",
        "other_community_id": "string",
        "members": "bigint",
    },
)

_TRANSITION_KEY = ["earlier_id", "component"]


def refresh_communities(store: Store, min_share: float = 0.25) -> None:
    """Update the stored communities from the stored resales and record their lifecycle events.

    Louvain is warm-started from the stored assignments; only customers who have traded since start as
    singletons. A community inherits a previous community's id if each is the other's largest overlap.
    Otherwise it gets `<store version>-<smallest customer id>`, so ids are never reused.

    Events: 'continued' or 'created' for each community; 'split_from' if it received at least `min_share`
    of a previous community without being its main successor; 'merged_into' for one whose id was retired.
    """
    version = store.version + 1
    members = _recompute_communities(store)
    transitions = materialize(
        members.filter("earlier_id IS NOT NULL")
        .groupBy("earlier_id", "component")
        .count()
    )
    successors = top_per_group(
        transitions, ["earlier_id"], [-col("count"), "component"], 1
    ).drop("rank")
    predecessors = top_per_group(
        transitions, ["component"], [-col("count"), "earlier_id"], 1
    )
    retained_ids = successors.join(
        predecessors, _TRANSITION_KEY, "left_semi"
    ).selectExpr("component", "earlier_id AS kept_id")
    communities = materialize(
        members.filter("customer_id = component")
        .join(retained_ids, "component", "left")
        .selectExpr(
            "component",
            "size",
            "kept_id",
            f"coalesce(kept_id, '{version}-' || component) AS community_id",
        )
    )

    previous_sizes = transitions.groupBy("earlier_id").agg(
        F.sum("count").alias("earlier_size")
    )
    split_candidates = skew_join(
        transitions.join(successors, _TRANSITION_KEY, "left_anti"),
        previous_sizes,
        "earlier_id",
    )
    splits = skew_join(
        split_candidates.filter(col("count") >= min_share * col("earlier_size")),
        communities,
        "component",
    )
    merges = skew_join(successors, communities, "component").filter(
        "earlier_id != community_id"
    )
    events = (
        communities.selectExpr(
            "community_id",
            "if(kept_id IS NULL, 'created', 'continued')",
            "NULL",
            "size",
        )
        .union(splits.selectExpr("community_id", "'split_from'", "earlier_id", "count"))
        .union(
            merges.selectExpr("earlier_id", "'merged_into'", "community_id", "count")
        )
    )

    update = store.update()
    assignments = skew_join(
        members, communities.select("component", "community_id"), "component"
    )
    update.write(
        COMMUNITY_MEMBERS,
        assignments.filter("has_traded OR community_id != earlier_id"),
    )
    update.write(
        COMMUNITY_EVENTS,
        events.select(lit(version), "*").toDF(*COMMUNITY_EVENTS.columns),
    )
    update.commit()


def get_latest_events(store: Store) -> DataFrame:
    """Return the community events written in the store's current version."""
    return store.changes(COMMUNITY_EVENTS).select(
        "community_id", "event", "other_community_id", "members"
    )


def _recompute_communities(store: Store) -> DataFrame:
    """Return each trading customer's new `component`, its `size`, `earlier_id`, `resales` and `has_traded`."""
    resales = materialize(resale_edges(store))
    previous_members = store[COMMUNITY_MEMBERS].toDF(
        "node", "earlier_id", "earlier_resales"
    )
    traders = materialize(
        symmetrize_edges(resales)
        .groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("resales"))
        .join(previous_members, "node", "left")
        .selectExpr(
            "node",
            "earlier_id",
            "resales",
            "NOT resales <=> earlier_resales AS has_traded",
        )
    )
    initial_labels = None
    if COMMUNITY_MEMBERS in store:
        unchanged_traders = traders.filter("NOT has_traded")
        community_labels = unchanged_traders.groupBy("earlier_id").agg(
            F.min("node").alias("label")
        )
        initial_labels = skew_join(
            unchanged_traders, community_labels, "earlier_id"
        ).select("node", "label")
    return materialize(
        louvain(resales, initial_labels)
        .join(traders, "node")
        .withColumnRenamed("node", "customer_id")
    )
