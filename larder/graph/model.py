"""Graph schema: node labels and edge types."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from larder.operators.upsert import VERSION_COLUMN
from larder.sources.store import Table, partition_by_day, partition_by_hash


@dataclass(frozen=True, eq=False)
class Element(Table):
    """A node label or edge type. Properties are listed in tie-breaking order."""

    @property
    def properties(self) -> list[str]:
        return [name for name in self.values if name != VERSION_COLUMN]

    @property
    def visible(self) -> list[str]:
        """The key and property columns, excluding the metadata column `arrived_at`."""
        return [*self.key, *self.properties]


@dataclass(frozen=True, eq=False)
class NodeLabel(Element):
    @property
    def id(self) -> str:
        return self.key[0]


class Endpoint(NamedTuple):
    """An edge endpoint: the node label it references and the column that holds the node ID."""

    label: NodeLabel
    column: str


@dataclass(frozen=True, eq=False, kw_only=True)
class EdgeType(Element):
    src: Endpoint
    dst: Endpoint


class Graph(Protocol):
    """A lookup from element to DataFrame, such as a `Store`, a `DerivedGraph` over exports, or a dict."""

    def __getitem__(self, element: Element) -> DataFrame: ...


def _build_schema(
    key_schema: dict[str, str], properties: dict[str, str]
) -> dict[str, str]:
    return (
        key_schema
        | properties
        | ({VERSION_COLUMN: "timestamp_ntz"} if properties else {})
    )


def _get_partition_expr(key_schema: dict[str, str]) -> str:
    """Partition by day if the key has a date, as batches span few days; otherwise by hash. Transaction IDs end in a date."""
    if "transaction_id" in key_schema:
        return partition_by_day("date(substring_index(transaction_id, '_', -1))")
    date_columns = [
        name for name, data_type in key_schema.items() if data_type == "date"
    ]
    return (
        partition_by_day(date_columns[0])
        if date_columns
        else partition_by_hash(next(iter(key_schema)))
    )


def _make_node_label(
    name: str, key_schema: dict[str, str], **properties: str
) -> NodeLabel:
    return NodeLabel(
        name,
        _build_schema(key_schema, properties),
        tuple(key_schema),
        _get_partition_expr(key_schema),
    )


def _make_edge_type(
    name: str,
    src: Endpoint,
    dst: Endpoint,
    extra_keys: dict[str, str] | None = None,
    **properties: str,
) -> EdgeType:
    """Create an edge type. `extra_keys` holds the key columns that distinguish parallel edges."""
    key_schema = {
        endpoint.column: endpoint.label.columns[endpoint.label.id]
        for endpoint in (src, dst)
    } | (extra_keys or {})
    return EdgeType(
        name,
        _build_schema(key_schema, properties),
        tuple(key_schema),
        _get_partition_expr(key_schema),
        src=src,
        dst=dst,
    )


CUSTOMER = _make_node_label(
    "Customer", {"customer_id": "bigint"}, customer_name="string", email_id="string"
)
PRODUCT = _make_node_label(
    "Product",
    {"product_id": "string"},
    category="string",
    unit_price="double",
    avg_expiry_days="int",
)
TRANSACTION = _make_node_label(
    "Transaction",
    {"transaction_id": "string"},
    purchase_date="date",
    expected_expiry_date="date",
    expiry_date="date",
    expected_price="double",
)
LOCATION = _make_node_label(
    "Location",
    {"location_id": "bigint"},
    latitude="double",
    longitude="double",
    accuracy="int",
    country_code="string",
    postal_code="string",
    place_name="string",
)

PURCHASED = _make_edge_type(
    "PURCHASED",
    Endpoint(CUSTOMER, "customer_id"),
    Endpoint(PRODUCT, "product_id"),
    {"purchase_date": "date"},
    quantity="double",
    unit_price="double",
)
CONSUMED = _make_edge_type(
    "CONSUMED",
    Endpoint(PRODUCT, "product_id"),
    Endpoint(TRANSACTION, "transaction_id"),
    percentage_consumed="double",
)
SOLD_TO = _make_edge_type(
    "SOLD_TO",
    Endpoint(CUSTOMER, "selling_customer_id"),
    Endpoint(CUSTOMER, "buying_customer_id"),
    {"selling_date": "date"},
)
LOCATED_AT = _make_edge_type(
    "LOCATED_AT", Endpoint(CUSTOMER, "customer_id"), Endpoint(LOCATION, "location_id")
)
BOUGHT_TOGETHER = _make_edge_type(
    "BOUGHT_TOGETHER",
    Endpoint(PRODUCT, "product_id_1"),
    Endpoint(PRODUCT, "product_id_2"),
    {"customer_id": "bigint", "purchase_date": "date"},
)

NODE_LABELS = (CUSTOMER, PRODUCT, TRANSACTION, LOCATION)
# Edge types created at load time. BOUGHT_TOGETHER is added later by the basket analysis.
EDGE_TYPES = (PURCHASED, CONSUMED, SOLD_TO, LOCATED_AT)
ELEMENTS = (*NODE_LABELS, *EDGE_TYPES)


def get_edge_type(name: str) -> EdgeType:
    for edge_type in (*EDGE_TYPES, BOUGHT_TOGETHER):
        if edge_type.name == name:
            return edge_type
    raise ValueError(f"{name} is no edge type")
