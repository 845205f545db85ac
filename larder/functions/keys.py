"""Identifiers of graph elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, substring_index


def transaction_id(
    customer_col: str = "customer_id",
    product_col: str = "product_id",
    date_col: str = "purchase_date",
) -> Column:
    """Build the id `<customer>_<product>_<yyyy-MM-dd>`, or null if any part is null.

    Neither the customer id nor the date contains an underscore, so ids of different purchases never collide.
    """
    return expr(
        f"concat(CAST({customer_col} AS STRING), '_', {product_col}, '_', CAST({date_col} AS STRING))"
    )


def node_key(label: str, node_id: Column | str) -> Column:
    """Build the key `<id>:<label>`, unique across labels. The id comes first so that keys sort quickly."""
    column = col(node_id) if isinstance(node_id, str) else node_id
    return concat(column.cast("string"), lit(f":{label}"))


def extract_node_label(key_col: str) -> Column:
    """Extract the label from a `node_key`."""
    return substring_index(key_col, ":", -1)


def extract_node_id(key_col: str) -> Column:
    """Extract the id from a `node_key` as a string."""
    return expr(
        f"left({key_col}, length({key_col}) - length(substring_index({key_col}, ':', -1)) - 1)"
    )
