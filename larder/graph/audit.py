"""Audit reports for a graph load: input row counts, dropped rows and changes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from larder.functions.keys import transaction_id
from larder.graph.derive import (
    IS_PURCHASE,
    IS_RESALE,
    rename_fact_columns,
    filter_purchases,
)
from larder.graph.model import (
    CONSUMED,
    CUSTOMER,
    ELEMENTS,
    LOCATED_AT,
    LOCATION,
    PRODUCT,
    PURCHASED,
    SOLD_TO,
    TRANSACTION,
    Element,
    Graph,
    NodeLabel,
)
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, SourceRows
from larder.sources.store import Store

# SQL predicate a fact row must satisfy to produce each graph element.
_FACT_KEY_PREDICATES = {
    CUSTOMER: "customer_id IS NOT NULL",
    PRODUCT: "product_name IS NOT NULL",
    TRANSACTION: IS_PURCHASE,
    PURCHASED: IS_PURCHASE,
    CONSUMED: IS_PURCHASE,
    SOLD_TO: IS_RESALE,
}


def load_report(exports: SourceRows, graph: Graph) -> DataFrame:
    """Return the input, skipped and stored row counts for each graph element."""
    count_structs_sql = ", ".join(
        f"struct('{element.name}' AS element, count(*) AS input_rows, count_if(NOT ({predicate})) AS skipped_rows)"
        for element, predicate in _FACT_KEY_PREDICATES.items()
    )
    metric_dfs = [
        exports[FACTS]
        .selectExpr(f"array({count_structs_sql}) AS counts")
        .selectExpr("inline(counts)"),
        _aggregate_metrics(
            exports[GAZETTEER],
            LOCATION,
            input_rows="count(*)",
            skipped_rows="count_if(location_id IS NULL)",
        ),
        _aggregate_metrics(
            _count_address_rows(exports, graph),
            LOCATED_AT,
            input_rows="sum(count)",
            skipped_rows="sum(dropped)",
        ),
        *(
            _aggregate_metrics(graph[element], element, stored_rows="count(*)")
            for element in ELEMENTS
        ),
    ]
    return _totals(metric_dfs, "input_rows", "skipped_rows", "stored_rows")


def change_report(store: Store) -> DataFrame:
    """Return the created, updated, unchanged and stored row counts per element in the store's latest version."""
    count_exprs = {
        change_type: f"count_if(change_type = '{change_type}')"
        for change_type in ("created", "updated")
    }
    metric_dfs = [
        _aggregate_metrics(store.changes(element), element, **count_exprs)
        for element in ELEMENTS
    ]
    metric_dfs += [
        _aggregate_metrics(store[element], element, stored_rows="count(*)")
        for element in ELEMENTS
    ]
    totals_df = _totals(metric_dfs, *count_exprs, "stored_rows")
    return totals_df.selectExpr(
        "element",
        *count_exprs,
        "stored_rows - created - updated AS unchanged",
        "stored_rows",
    )


def with_change_type(store: Store, element: Element) -> DataFrame:
    """Return every stored row of `element` with its `change_type` in the store's latest version."""
    changes_df = store.changes(element).select(*element.key, "change_type")
    joined_df = store[element].join(changes_df, list(element.key), "left")
    return joined_df.select(
        *element.visible, coalesce("change_type", lit("unchanged")).alias("change_type")
    )


def verify_relationships(exports: SourceRows, graph: Graph) -> DataFrame:
    """Count the stored SOLD_TO and LOCATED_AT edges, and the candidate input rows that produced no edge."""
    resale_candidate_predicate = (
        "buying_customer_id IS NOT NULL OR selling_date IS NOT NULL"
    )
    metric_dfs = [
        _aggregate_metrics(graph[SOLD_TO], SOLD_TO, edge_count="count(*)"),
        _aggregate_metrics(
            exports[FACTS].filter(resale_candidate_predicate),
            SOLD_TO,
            dropped_rows=f"count_if(NOT ({IS_RESALE}))",
        ),
        _aggregate_metrics(graph[LOCATED_AT], LOCATED_AT, edge_count="count(*)"),
        _aggregate_metrics(
            _count_address_rows(exports, graph), LOCATED_AT, dropped_rows="sum(dropped)"
        ),
    ]
    return _totals(metric_dfs, "edge_count", "dropped_rows").withColumnRenamed(
        "element", "rel_type"
    )


def conflicting_properties(exports: SourceRows) -> DataFrame:
    """Return node properties that have multiple distinct input values, of which a load keeps only one."""
    transactions_df = filter_purchases(exports[FACTS]).withColumn(
        "transaction_id", transaction_id()
    )
    conflict_dfs = [
        _find_property_conflicts(exports[FACTS], CUSTOMER),
        _find_property_conflicts(rename_fact_columns(exports[FACTS]), PRODUCT),
        _find_property_conflicts(transactions_df, TRANSACTION),
        _find_property_conflicts(exports[GAZETTEER], LOCATION),
    ]
    return reduce(DataFrame.unionByName, conflict_dfs)


def _find_property_conflicts(rows: DataFrame, label: NodeLabel) -> DataFrame:
    # The purchase date is part of a transaction's id, so it cannot conflict.
    properties = [name for name in label.properties if name != "purchase_date"]
    stats_exprs = [
        f"struct('{name}' AS property, count(DISTINCT {name}) AS filled, bool_or({name} IS NULL) AS has_null)"
        for name in properties
    ]
    node_stats_df = (
        rows.filter(f"{label.id} IS NOT NULL")
        .groupBy(label.id)
        .agg(expr(f"array({', '.join(stats_exprs)}) AS found"))
    )
    return (
        node_stats_df.selectExpr(
            f"CAST({label.id} AS STRING) AS node_id", "inline(found)"
        )
        .selectExpr(
            f"'{label.name}' AS label",
            "node_id",
            "property",
            "filled + int(has_null) AS value_count",
            "has_null",
        )
        .filter("value_count > 1")
    )


def _count_address_rows(exports: SourceRows, graph: Graph) -> DataFrame:
    """Count input rows per distinct address; `dropped` equals `count` if no edge matches, and 0 otherwise."""
    edges_df = graph[LOCATED_AT].withColumn("is_edge", lit(True))
    address_counts_df = (
        exports[ADDRESSES]
        .groupBy(*LOCATED_AT.key)
        .count()
        .join(edges_df, list(LOCATED_AT.key), "left")
    )
    return address_counts_df.selectExpr("count", "if(is_edge, 0, count) AS dropped")


def _aggregate_metrics(
    rows: DataFrame, element: Element, **aggregates: str
) -> DataFrame:
    """Return a single row of aggregates labeled with the element name, even when `rows` is empty."""
    return rows.selectExpr(
        f"'{element.name}' AS element",
        *(f"{sql} AS {name}" for name, sql in aggregates.items()),
    )


def _totals(metric_dfs: Iterable[DataFrame], *columns: str) -> DataFrame:
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned_df.groupBy("element").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns)
    )
