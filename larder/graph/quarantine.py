"""Quarantine tables for input rows that cannot be loaded as a node or edge because their key is null."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from larder.graph.derive import IS_PURCHASE
from larder.graph.model import (
    CUSTOMER,
    LOCATION,
    PRODUCT,
    PURCHASED,
    TRANSACTION,
    Element,
)
from larder.sources.exports import FACTS, GAZETTEER, Source
from larder.sources.store import Store, Table


@dataclass(frozen=True, eq=False, kw_only=True)
class QuarantineTable(Table):
    """Rejected rows from one source, stored in full once per element whose validation they failed."""

    source: Source
    rules: Mapping[Element, str]

    def rejects(self, df: DataFrame) -> DataFrame:
        failed_elements = array(
            *(when(expr(rule), element.name) for element, rule in self.rules.items())
        )
        return df.filter(
            " OR ".join(f"({rule})" for rule in self.rules.values())
        ).select(
            explode(array_compact(failed_elements)).alias("element"),
            lit("null_key").alias("reason"),
            "*",
        )


def _make_quarantine_table(
    source: Source, rules: Mapping[Element, str]
) -> QuarantineTable:
    columns = {"element": "string", "reason": "string", **source.columns}
    return QuarantineTable(
        f"rejected_{source.name}", columns, source=source, rules=rules
    )


# An edge that is only missing an endpoint is dropped without its own entry: the node's rule already quarantines the row.
REJECTED_FACTS = _make_quarantine_table(
    FACTS,
    {
        CUSTOMER: "customer_id IS NULL",
        PRODUCT: "product_name IS NULL",
        TRANSACTION: f"NOT ({IS_PURCHASE})",
        PURCHASED: "customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NULL",
    },
)
REJECTED_LOCATIONS = _make_quarantine_table(
    GAZETTEER, {LOCATION: "location_id IS NULL"}
)
QUARANTINE_TABLES = (REJECTED_FACTS, REJECTED_LOCATIONS)


def rejected_rows(store: Store) -> DataFrame:
    """Union both quarantine tables and select the columns that identify each rejected row."""
    rejected_df = store[REJECTED_FACTS].unionByName(
        store[REJECTED_LOCATIONS], allowMissingColumns=True
    )
    return rejected_df.select(
        "element",
        "reason",
        "customer_id",
        "product_name",
        "purchase_date",
        "place_name",
        "arrived_at",
    )
