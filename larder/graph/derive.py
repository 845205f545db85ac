"""Derive node and edge rows from the source exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from larder.functions.keys import transaction_id
from larder.graph.model import (
    CONSUMED,
    CUSTOMER,
    LOCATED_AT,
    LOCATION,
    PRODUCT,
    PURCHASED,
    SOLD_TO,
    TRANSACTION,
    Element,
)
from larder.operators.upsert import VERSION_COLUMN, get_latest_rows
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, SourceRows

IS_PURCHASE = (
    "customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NOT NULL"
)
IS_RESALE = "customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL"

# The elements that have one row per purchase.
PURCHASE_ELEMENTS = (TRANSACTION, PURCHASED, CONSUMED)


def rename_fact_columns(facts: DataFrame) -> DataFrame:
    """Rename the fact columns to match the graph schema."""
    return facts.withColumnsRenamed(
        {"product_name": "product_id", "product_in_avg_expiry_file": "category"}
    )


def filter_purchases(facts: DataFrame) -> DataFrame:
    """Return the purchase rows, including duplicates, with the graph's column names."""
    return rename_fact_columns(facts.filter(IS_PURCHASE))


def filter_resales(facts: DataFrame) -> DataFrame:
    """Return the resale rows, including duplicates."""
    return facts.filter(IS_RESALE).withColumnRenamed(
        "customer_id", "selling_customer_id"
    )


def extract_customer_records(facts: DataFrame) -> DataFrame:
    """Return a full record for each fact's customer and an id-only placeholder for each resale buyer.

    Placeholders have a null `arrived_at`, so full records take precedence during deduplication.
    """
    null_columns = ", ".join(f"NULL AS {name}" for name in CUSTOMER.values)
    customer_struct = f"struct({', '.join(CUSTOMER.columns)})"
    buyer_struct = f"struct(if({IS_RESALE}, buying_customer_id, NULL) AS customer_id, {null_columns})"
    return facts.selectExpr(f"inline(array({customer_struct}, {buyer_struct}))").filter(
        "customer_id IS NOT NULL"
    )


def resolve_addresses(
    addresses: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the address rows whose customer and location both exist as nodes."""
    matched_addresses = skew_join(
        addresses, locations.select("location_id"), "location_id", "left_semi"
    )
    return skew_join(
        matched_addresses, customers.select("customer_id"), "customer_id", "left_semi"
    )


class DerivedGraph:
    """The graph derived from one batch of exports, as lazy DataFrames. Spark prunes unused columns."""

    def __init__(self, rows: SourceRows):
        self._rows = rows

    def __getitem__(self, element: Element) -> DataFrame:
        return self._derive(element).select(*element.columns)

    def share_purchases(self) -> None:
        """Materialize the per-purchase aggregation so that the three purchase elements share one shuffle."""
        self._purchases = materialize(self._purchases)

    @cached_property
    def _purchases(self) -> DataFrame:
        latest_value_exprs = (
            F.max(
                struct(
                    VERSION_COLUMN,
                    *(name for name in element.properties if name not in PURCHASED.key),
                )
            ).alias(f"_{element.name}")
            for element in PURCHASE_ELEMENTS
        )
        return (
            filter_purchases(self._rows[FACTS])
            .groupBy(*PURCHASED.key)
            .agg(*latest_value_exprs)
        )

    def _derive(self, element: Element) -> DataFrame:
        if element in PURCHASE_ELEMENTS:
            return self._purchases.select(
                *PURCHASED.key,
                transaction_id().alias("transaction_id"),
                f"_{element.name}.*",
            )
        if element is CUSTOMER:
            return _deduplicate_by_key(
                extract_customer_records(self._rows[FACTS]), CUSTOMER
            )
        if element is PRODUCT:
            return _deduplicate_by_key(rename_fact_columns(self._rows[FACTS]), PRODUCT)
        if element is LOCATION:
            return _deduplicate_by_key(self._rows[GAZETTEER], LOCATION)
        if element is SOLD_TO:
            return filter_resales(self._rows[FACTS]).select(*SOLD_TO.key).distinct()
        if element is LOCATED_AT:
            return resolve_addresses(
                self._rows[ADDRESSES].distinct(), self[CUSTOMER], self[LOCATION]
            )
        raise KeyError(f"{element.name} does not follow from the exports alone")


def _deduplicate_by_key(rows: DataFrame, element: Element) -> DataFrame:
    return get_latest_rows(
        rows.filter(f"{element.key[0]} IS NOT NULL"),
        element.key,
        [VERSION_COLUMN, *element.properties],
    )
