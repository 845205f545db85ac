"""Incrementally load a batch of exports into the graph store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.graph.derive import PURCHASE_ELEMENTS, DerivedGraph, resolve_addresses
from larder.graph.model import CUSTOMER, ELEMENTS, LOCATED_AT, LOCATION, Element
from larder.graph.quarantine import QUARANTINE_TABLES, QuarantineTable
from larder.operators.upsert import get_changed_rows
from larder.plans.concurrent import map_jobs, run_concurrently
from larder.plans.scratch import materialize, scratch_scope
from larder.plans.sizes import is_plain_scan
from larder.sources.exports import (
    ADDRESSES,
    FACTS,
    GAZETTEER,
    Exports,
    Source,
    SourceRows,
)
from larder.sources.store import Store, Table, StoreTransaction

log = logging.getLogger(__name__)

ALL_TABLES = (*ELEMENTS, *QUARANTINE_TABLES)


def get_table_sources(table: Table) -> tuple[Source, ...]:
    """Return the source exports that a graph table is derived from."""
    if isinstance(table, QuarantineTable):
        return (table.source,)
    return {LOCATION: (GAZETTEER,), LOCATED_AT: (ADDRESSES, GAZETTEER)}.get(
        table, (FACTS,)
    )


def stage_element(
    txn: StoreTransaction,
    element: Element,
    incoming_df: DataFrame,
    keep_newer: bool = False,
) -> None:
    """Stage the new and changed rows of `incoming_df`, which must have one row per key."""
    if element in txn.store:
        incoming_df = (
            incoming_df if is_plain_scan(incoming_df) else materialize(incoming_df)
        )
        existing_df = txn.store.around(element, incoming_df)
        changes_df = get_changed_rows(
            incoming_df, existing_df, element.key, element.properties, keep_newer
        )
    else:
        changes_df = incoming_df.withColumn("change_type", lit("created"))
    txn.write(element, changes_df)


def stage_tables(
    txn: StoreTransaction,
    source_rows: SourceRows,
    tables: Sequence[Table],
    keep_newer: bool = False,
) -> None:
    """Stage the changes from `source_rows` to `tables`, skipping tables staged by a previous attempt."""
    pending_tables = [table for table in tables if table not in txn]
    graph = DerivedGraph(source_rows)

    def stage_table(table: Table) -> None:
        if isinstance(table, QuarantineTable):
            txn.write(table, table.rejects(source_rows[table.source]))
        elif table is LOCATED_AT:
            located_at_df = resolve_addresses(
                source_rows[ADDRESSES].distinct(), txn[CUSTOMER], graph[LOCATION]
            )
            stage_element(txn, table, located_at_df)
        else:
            stage_element(txn, table, graph[table], keep_newer)
        log.info("staged %s", table.name)

    spark = txn.store.spark
    sequential_tables = [
        table for table in (CUSTOMER, LOCATED_AT) if table in pending_tables
    ]
    purchase_tables = [table for table in PURCHASE_ELEMENTS if table in pending_tables]
    independent_tables = [
        table
        for table in pending_tables
        if table not in sequential_tables + purchase_tables
    ]

    def stage_sequential_tables() -> None:
        for table in sequential_tables:
            stage_table(table)

    def stage_purchase_tables() -> None:
        if len(purchase_tables) > 1:
            graph.share_purchases()
        map_jobs(spark, stage_table, purchase_tables)

    with scratch_scope():
        run_concurrently(
            spark,
            stage_purchase_tables,
            stage_sequential_tables,
            lambda: map_jobs(spark, stage_table, independent_tables),
        )


class GraphLoad:
    """An atomic, resumable load of one batch of exports.

    Rows are deduplicated by key and upserted, overwriting stored properties regardless of arrival time.
    Nothing is deleted. Reloading the same rows is idempotent, even if they come in different files.
    """

    def __init__(
        self, exports: Exports, store: Store, tables: Sequence[Table] = ALL_TABLES
    ):
        sources = {source for table in tables for source in get_table_sources(table)}
        self._exports, self._tables = exports, tables
        self._rows = {source: exports[source] for source in sources}
        self._deliveries: dict[QuarantineTable, str] = {}
        self._update = store.update(f"load-{exports.fingerprint(sources)}")

    def stage(self, tables: Sequence[Table]) -> None:
        """Stage a subset of this load's tables without committing them."""
        selected_tables = [table for table in self._tables if table in tables]
        run_concurrently(
            self._exports.spark,
            lambda: stage_tables(
                self._update,
                self._rows,
                [table for table in selected_tables if table not in QUARANTINE_TABLES],
            ),
            *(
                partial(self._stage_rejects, table)
                for table in selected_tables
                if table in QUARANTINE_TABLES
            ),
        )

    def finish(self) -> Store:
        """Stage the remaining tables and commit all tables atomically."""
        self.stage(self._tables)
        self._update.commit(dict.fromkeys(self._deliveries.values(), True))
        return self._update.store

    def _stage_rejects(self, quarantine: QuarantineTable) -> None:
        """Stage rejected rows once per batch. They have no merge key, so batches are identified by content digest."""
        self._deliveries[quarantine] = (
            f"{quarantine.name}-{self._exports.digest(quarantine.source)}"
        )
        if not self._update.store.mark(self._deliveries[quarantine]):
            stage_tables(self._update, self._rows, [quarantine])


def load_graph(
    exports: Exports, store: Store, tables: Sequence[Table] = ALL_TABLES
) -> Store:
    """Merge `exports` into `store`, which may be empty, and return the store at its new version."""
    return GraphLoad(exports, store, tables).finish()
