"""Export the graph as delimited node and edge files for bulk import into a graph database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.graph.model import (
    EDGE_TYPES,
    ELEMENTS,
    NODE_LABELS,
    Element,
    Graph,
    NodeLabel,
)
from larder.graph.views import edge_list, node_list
from larder.plans.concurrent import map_jobs
from larder.sources.delimited import read_csv, write_csv


class ExportError(RuntimeError):
    """Raised when the exported files fail validation."""


class BulkFiles:
    """A graph stored as CSV files in `nodes/<label>/` and `edges/<type>/` directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getitem__(self, element: Element) -> DataFrame:
        schema = ", ".join(
            f"{name} {element.columns[name]}" for name in element.visible
        )
        return read_csv(self.spark, schema, self.folder(element))

    def folder(self, element: Element) -> str:
        return f"{self.path}/{'nodes' if isinstance(element, NodeLabel) else 'edges'}/{element.name}"


def export_graph(spark: SparkSession, graph: Graph, path: str) -> BulkFiles:
    """Write every node label and edge type under `path`, then read the files back and validate them."""
    files = BulkFiles(spark, path)
    row_counts = map_jobs(
        spark,
        lambda element: write_csv(
            graph[element].select(*element.visible), files.folder(element)
        ),
        ELEMENTS,
    )
    validate_export(files, dict(zip(ELEMENTS, row_counts)))
    return files


def validate_export(files: BulkFiles, expected_counts: dict[Element, int]) -> None:
    """Raise `ExportError` if row counts differ from `expected_counts` or an edge references a missing node."""
    nodes = node_list(files, NODE_LABELS).selectExpr("*", "label AS by")
    endpoints = edge_list(files).selectExpr(
        "stack(2, src_label, src, dst_label, dst) AS (label, node_id)", "rel_type AS by"
    )
    counts_by_node = (
        nodes.unionByName(endpoints)
        .groupBy("label", "node_id")
        .agg(
            *(
                expr(f"count_if(by = '{element.name}') AS {element.name}")
                for element in ELEMENTS
            )
        )
    )
    actual_counts = counts_by_node.selectExpr(
        f"count_if({' + '.join(label.name for label in NODE_LABELS)} = 0) AS missing_nodes",
        *(f"coalesce(sum({label.name}), 0) AS {label.name}" for label in NODE_LABELS),
        *(
            f"coalesce(sum({edge_type.name}), 0) DIV 2 AS {edge_type.name}"
            for edge_type in EDGE_TYPES
        ),
    ).first()
    errors = [
        f"{element.name} has {actual_counts[element.name]} rows instead of {expected_count}"
        for element, expected_count in expected_counts.items()
        if actual_counts[element.name] != expected_count
    ]
    if actual_counts.missing_nodes:
        errors.append(f"edges point at {actual_counts.missing_nodes} missing nodes")
    if errors:
        raise ExportError(f"{files.path}: {'; '.join(errors)}")
