"""Queries that load, upsert, validate and export the graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from larder.analytics.baskets import add_bought_together_edges
from larder.analytics.catalog import run_analysis
from larder.graph import audit, describe, quarantine, views
from larder.graph.bulk_files import export_graph
from larder.graph.load import ALL_TABLES, GraphLoad, load_graph
from larder.graph.model import (
    BOUGHT_TOGETHER,
    CONSUMED,
    CUSTOMER,
    EDGE_TYPES,
    LOCATED_AT,
    LOCATION,
    NODE_LABELS,
    PRODUCT,
    PURCHASED,
    SOLD_TO,
    TRANSACTION,
    Element,
)
from larder.pipeline import run_pipeline
from larder.plans.concurrent import map_jobs
from larder.queries.common import (
    NEXT_DELIVERY_SUFFIX,
    read_facts,
    read_graph,
    load_store,
    open_store,
    resolve_output_folder,
    run_folder,
)
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, Exports
from larder.sources.store import Store

# Node labels and edge types of the projections used by the graph algorithms.
PROJECTIONS = {
    "products": ([PRODUCT], [PURCHASED]),
    "customers": ([CUSTOMER], [SOLD_TO]),
    "customer_products": ([CUSTOMER, PRODUCT], [PURCHASED]),
}
# Analyses that rank nodes or pairs, mapped to SQL expressions for the label, the two IDs and the score.
RANKINGS = {
    "product_pagerank": ("'Product'", "product_id", "string(NULL)", "score"),
    "node_similarity": ("label", "id_1", "id_2", "similarity"),
    "link_prediction": ("label", "node_1", "node_2", "score"),
    "bought_together_by_category": (
        "'Product'",
        "product_id_1",
        "product_id_2",
        "double(bought_together_count)",
    ),
}


def graph_full_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load and validate the graph, run and store every core analysis, and return one row per stage."""
    paths = Exports.in_folder(spark, folder).paths
    return run_pipeline(
        spark,
        paths[FACTS],
        paths[ADDRESSES],
        paths[GAZETTEER],
        resolve_output_folder(spark, output),
    )


def graph_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the exports into node and edge tables and reconcile the input row counts."""
    exports = Exports.in_folder(spark, folder)
    return audit.load_report(exports, load_graph(exports, open_store(spark, output)))


def graph_incremental_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load one delivery, upsert the next and count the inserted and updated rows."""
    store = load_store(spark, folder, output, *ALL_TABLES)
    return audit.change_report(
        load_graph(Exports.in_folder(spark, folder, NEXT_DELIVERY_SUFFIX), store)
    )


def stored_graph_analysis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert two deliveries into a store, then return the rankings of four analyses that read only the store."""
    store = open_store(spark, output)
    for suffix in ("", NEXT_DELIVERY_SUFFIX):
        exports = Exports.in_folder(spark, folder, suffix)
        add_bought_together_edges(exports[FACTS], load_graph(exports, store))

    def compute_ranking(name: str) -> DataFrame:
        ranked_df = run_analysis(store, name).selectExpr(
            f"'{name}'", "rank", *RANKINGS[name]
        )
        return ranked_df.toDF("analysis", "rank", "label", "node_1", "node_2", "score")

    return reduce(DataFrame.unionByName, map_jobs(spark, compute_ranking, RANKINGS))


def graph_load_restart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Interrupt a load after staging nodes and purchases, resume it in a new load and list the stored edges."""
    path = resolve_output_folder(spark, output)
    GraphLoad(Exports.in_folder(spark, folder), Store(spark, path)).stage(
        [*NODE_LABELS, PURCHASED]
    )
    store = load_store(spark, folder, path, *ALL_TABLES)
    return (
        views.edge_list(store)
        .groupBy("rel_type", "src", "dst")
        .agg(count("*").alias("edge_count"))
    )


def graph_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the graph as validated CSV files to `<output>/<time>` and list the exported nodes."""
    graph = read_graph(spark, folder)
    graph.share_purchases()
    exported_tables = export_graph(spark, graph, run_folder(spark, output))
    node_dfs = (
        exported_tables[label].selectExpr(
            f"'{label.name}' AS label",
            f"CAST({label.id} AS STRING) AS node_id",
            (
                "customer_name AS name"
                if label is CUSTOMER
                else f"CAST({label.id} AS STRING) AS name"
            ),
        )
        for label in NODE_LABELS
    )
    return reduce(DataFrame.unionByName, node_dfs)


def verify_relationships(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the stored SOLD_TO and LOCATED_AT edges and the input rows that failed to produce an edge."""
    exports = Exports.in_folder(spark, folder)
    store = load_graph(
        exports, open_store(spark, output), [CUSTOMER, SOLD_TO, LOCATED_AT]
    )
    return audit.verify_relationships(exports, store)


def schema_metagraph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the node labels that each edge type connects in the full graph."""
    graph = read_graph(spark, folder)
    store = open_store(spark, output)
    add_bought_together_edges(read_facts(spark, folder), store)
    edges_by_type = {edge_type: graph[edge_type] for edge_type in EDGE_TYPES}
    return describe.schema_metagraph(
        edges_by_type | {BOUGHT_TOGETHER: store[BOUGHT_TOGETHER]}
    )


def node_type_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each label's properties: their data type and whether every node has them."""
    return describe.node_type_properties(read_graph(spark, folder))


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count the edges and neighbours of every customer, product and location."""
    return describe.node_degrees(read_graph(spark, folder))


def customer_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each customer's latest record, with stubs for customers who appear only as resale buyers."""
    customers_df = load_store(spark, folder, output, CUSTOMER)[CUSTOMER]
    return customers_df.selectExpr(*CUSTOMER.visible, "arrived_at IS NULL AS is_stub")


def product_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each product's latest price, category and shelf life."""
    return _stored(spark, folder, output, PRODUCT).select(
        "product_id", "unit_price", "category", "avg_expiry_days"
    )


def transaction_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store one transaction per customer, product and day."""
    return _stored(spark, folder, output, TRANSACTION)


def location_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the latest version of each gazetteer entry."""
    return _stored(spark, folder, output, LOCATION).select(
        "location_id",
        "country_code",
        "postal_code",
        "place_name",
        "latitude",
        "longitude",
        "accuracy",
    )


def purchased_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store one customer-to-product edge per purchase date."""
    return _stored(spark, folder, output, PURCHASED)


def consumed_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store an edge from each product to each of its transactions, with the percentage consumed."""
    return _stored(spark, folder, output, CONSUMED)


def sold_to_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store one seller-to-buyer edge per sale date."""
    return _stored(spark, folder, output, SOLD_TO)


def located_at_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store an edge for each address whose customer and location both exist."""
    return load_store(spark, folder, output, CUSTOMER, LOCATED_AT)[LOCATED_AT]


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the input rows that have a null key."""
    return quarantine.rejected_rows(
        load_store(spark, folder, output, *quarantine.QUARANTINE_TABLES)
    )


def customer_nodes_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the next delivery into the stored customers and tag each row with its change type."""
    return _upsert_and_audit(spark, folder, output, CUSTOMER)


def purchased_edges_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected purchases and tag each stored edge with its change type."""
    return _upsert_and_audit(spark, folder, output, PURCHASED)


def conflicting_properties(spark: SparkSession, folder: str) -> DataFrame:
    """List the node properties that have conflicting values in the input."""
    return audit.conflicting_properties(Exports.in_folder(spark, folder))


def graph_projections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the edges of the undirected projections, and write their nodes to `<output>/<time>/<projection>`."""
    graph = read_graph(spark, folder)
    path = run_folder(spark, output)
    subgraphs = {
        name: views.project_subgraph(graph, labels, edge_types)
        for name, (labels, edge_types) in PROJECTIONS.items()
    }
    map_jobs(
        spark,
        lambda name: subgraphs[name].nodes.write.parquet(f"{path}/{name}"),
        subgraphs,
    )
    edge_dfs = (
        subgraph.edges.select(lit(name).alias("projection"), "*")
        for name, subgraph in subgraphs.items()
    )
    return reduce(DataFrame.unionByName, edge_dfs)


def _stored(
    spark: SparkSession, folder: str, output: str | None, element: Element
) -> DataFrame:
    return load_store(spark, folder, output, element)[element].select(*element.visible)


def _upsert_and_audit(
    spark: SparkSession, folder: str, output: str | None, element: Element
) -> DataFrame:
    store = load_store(spark, folder, output, element)
    load_graph(Exports.in_folder(spark, folder, NEXT_DELIVERY_SUFFIX), store, [element])
    return audit.with_change_type(store, element)
