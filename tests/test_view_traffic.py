"""Test that node degrees and subgraph projections aggregate each edge at most once."""

from __future__ import annotations

from larder.graph.describe import node_degrees
from larder.graph.model import CONSUMED, CUSTOMER, ELEMENTS, PRODUCT, PURCHASED
from larder.graph.views import project_subgraph
from tests.compare import assert_same_rows
from tests.samples import table
from tests.scale import measured_traffic


def create_dense_purchase_tables(spark) -> dict:
    """Create graph tables in which each of 50 customers purchases and consumes all 100 products."""
    purchases_df = spark.range(0, 5_000, numPartitions=2).selectExpr(
        "id % 50 AS customer_id",
        "string(id div 50) AS product_id",
        "string(id) AS transaction_id",
    )
    empty_tables = {element: table(spark, element.schema, []) for element in ELEMENTS}
    return empty_tables | {PURCHASED: purchases_df, CONSUMED: purchases_df}


def test_node_degrees_avoid_shuffling_a_row_per_edge_endpoint(spark):
    with measured_traffic(spark) as metrics:
        actual = node_degrees(create_dense_purchase_tables(spark)).collect()
    customer_degrees = [("Customer", str(node), 100, 0, 100) for node in range(50)]
    assert_same_rows(
        actual,
        customer_degrees + [("Product", str(node), 50, 50, 100) for node in range(100)],
    )
    assert sum(metrics.shuffled) < 6_000


def test_projection_adds_reverse_edges_after_aggregation(spark):
    with measured_traffic(spark) as metrics:
        actual = project_subgraph(
            create_dense_purchase_tables(spark), [CUSTOMER, PRODUCT], [PURCHASED]
        ).edges.collect()
    edges = [
        (("Customer", str(src)), ("Product", str(dst)))
        for src in range(50)
        for dst in range(100)
    ]
    assert_same_rows(
        actual,
        [
            (*src_node, *dst_node, 1)
            for edge in edges
            for src_node, dst_node in (edge, edge[::-1])
        ],
    )
    assert sum(metrics.shuffled) == 5_000
