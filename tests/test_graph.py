"""Tests for loading, merging, projecting and exporting the graph."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.analytics.audience import (
    update_customer_sketches,
    estimate_distinct_customers,
)
from larder.analytics.baskets import add_bought_together_edges
from larder.analytics.paths import shortest_path, shortest_path_edges
from larder.graph.bulk_files import BulkFiles, ExportError, export_graph
from larder.graph.load import ALL_TABLES, GraphLoad, load_graph
from larder.graph.model import (
    BOUGHT_TOGETHER,
    CUSTOMER,
    ELEMENTS,
    LOCATED_AT,
    LOCATION,
    NODE_LABELS,
    PRODUCT,
    PURCHASED,
    SOLD_TO,
)
from larder.graph.views import Orientation, project_subgraph
from larder.queries.common import read_graph
from larder.sources.exports import FACTS, Exports
from larder.sources.store import Store
from tests.compare import assert_same_rows
from tests.samples import (
    make_address,
    make_fact,
    place,
    make_resale,
    table,
    write_exports,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory) -> Store:
    return load_graph(
        Exports.in_folder(spark, awkward),
        Store(spark, str(tmp_path_factory.mktemp("store"))),
    )


def assert_same_tables(actual: Store, expected: Store) -> None:
    for graph_table in ALL_TABLES:
        assert_same_rows(actual[graph_table].collect(), expected[graph_table].collect())


def test_load_is_idempotent(spark, awkward, loaded):
    reloaded = load_graph(Exports.in_folder(spark, awkward), Store(spark, loaded.path))
    assert all(reloaded.changes(graph_table).isEmpty() for graph_table in ALL_TABLES)
    assert_same_tables(reloaded, loaded)


def test_load_is_idempotent_regardless_of_row_order(spark, awkward, loaded, tmp_path):
    for path in Path(awkward).glob("*.parquet"):
        pq.write_table(pq.read_table(path)[::-1], tmp_path / path.name)
    reloaded = load_graph(
        Exports.in_folder(spark, str(tmp_path)), Store(spark, loaded.path)
    )
    assert all(reloaded.changes(graph_table).isEmpty() for graph_table in ALL_TABLES)


def test_interrupted_load_is_atomic_and_resumable(spark, awkward, loaded, tmp_path):
    exports = Exports.in_folder(spark, awkward)
    GraphLoad(exports, Store(spark, str(tmp_path))).stage([*NODE_LABELS, PURCHASED])
    assert Store(spark, str(tmp_path))[PURCHASED].isEmpty()
    assert_same_tables(load_graph(exports, Store(spark, str(tmp_path))), loaded)
    assert len(list((tmp_path / "tables" / PURCHASED.name).iterdir())) == 1


def test_uncommitted_merge_leaves_graph_unchanged(spark, awkward, loaded):
    GraphLoad(
        Exports.in_folder(spark, awkward, "_next"), Store(spark, loaded.path)
    ).stage([CUSTOMER, PURCHASED])
    assert_same_tables(Store(spark, loaded.path), loaded)


def test_incremental_load_overwrites_customers_unless_buyer_only(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        pricing_facts=[
            make_fact(1, hour=9, customer_name="Ada"),
            make_fact(2, hour=9, customer_name="Bo"),
            make_resale(1, 3),
        ],
        pricing_facts_next=[
            make_fact(1, hour=1),
            make_fact(3, hour=1, customer_name="Cy"),
            make_resale(3, 2),
            make_resale(3, 4),
        ],
    )
    store = load_graph(
        Exports.in_folder(spark, folder), Store(spark, f"{folder}/store"), [CUSTOMER]
    )
    load_graph(Exports.in_folder(spark, folder, "_next"), store, [CUSTOMER])
    names = store[CUSTOMER].select("customer_id", "customer_name").collect()
    assert_same_rows(names, [(1, None), (2, "Bo"), (3, "Cy"), (4, None)])


def test_incremental_address_requires_stored_customer_and_location_in_same_batch(
    spark, tmp_path
):
    folder = write_exports(
        tmp_path,
        pricing_facts=[make_fact(1)],
        locations=[place(10)],
        customer_locations=[make_address(2, 10)],
        pricing_facts_next=[make_fact(2)],
        locations_next=[place(11)],
        customer_locations_next=[
            make_address(1, 10),
            make_address(1, 11),
            make_address(9, 11),
        ],
    )
    store = Store(spark, f"{folder}/store")
    for batch_suffix in ("", "_next"):
        load_graph(
            Exports.in_folder(spark, folder, batch_suffix),
            store,
            [CUSTOMER, LOCATION, LOCATED_AT],
        )
    assert_same_rows(store[LOCATED_AT].collect(), [(1, 11)])


def test_adding_bought_together_edges_is_idempotent(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        pricing_facts=[
            make_fact(1, "eggs"),
            make_fact(1, "milk"),
            make_fact(1, "milk"),
            make_fact(2, "milk"),
        ],
    )
    store = Store(spark, f"{folder}/store")
    for _ in range(2):
        edges_df = add_bought_together_edges(
            Exports.in_folder(spark, folder)[FACTS], store
        )
        assert_same_rows(
            edges_df.drop("purchase_date").collect(), [("eggs", "milk", 1, 2)]
        )
    assert store[BOUGHT_TOGETHER].count() == 1


def test_shortest_path_traverses_only_specified_edge_types(spark, tmp_path):
    purchases = [
        make_fact(1, "eggs"),
        make_fact(2, "milk"),
        make_fact(3, "eggs"),
        make_fact(3, "milk"),
        make_resale(1, 2),
    ]
    exports = Exports.in_folder(spark, write_exports(tmp_path, pricing_facts=purchases))
    store = load_graph(exports, Store(spark, f"{tmp_path}/store"), [PURCHASED, SOLD_TO])
    add_bought_together_edges(exports[FACTS], store)
    steps = sorted(shortest_path(store, 1, 2, [PURCHASED, BOUGHT_TOGETHER]).collect())
    assert [step.rel_type for step in steps] == [
        None,
        "PURCHASED",
        "BOUGHT_TOGETHER",
        "PURCHASED",
    ]


def test_shortest_path_edges_include_direction_and_properties(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        pricing_facts=[
            make_resale(2, 1, day=3),
            make_fact(2, quantity=2.0),
            make_fact(3, day=5, unit_price=0.5),
            make_fact(4, "eggs"),
        ],
        locations=[place(3)],
        customer_locations=[make_address(3, 3), make_address(4, 3)],
    )
    assert [
        row[2:]
        for row in sorted(
            shortest_path_edges(read_graph(spark, folder), 1, 4).collect()
        )
    ] == [
        (
            "SOLD_TO",
            "Customer",
            "2",
            "Customer",
            "1",
            False,
            date(2024, 1, 3),
            None,
            None,
        ),
        (
            "PURCHASED",
            "Customer",
            "2",
            "Product",
            "milk",
            True,
            date(2024, 1, 1),
            2.0,
            None,
        ),
        (
            "PURCHASED",
            "Customer",
            "3",
            "Product",
            "milk",
            False,
            date(2024, 1, 5),
            None,
            0.5,
        ),
        ("LOCATED_AT", "Customer", "3", "Location", "3", True, None, None, None),
        ("LOCATED_AT", "Customer", "4", "Location", "3", False, None, None, None),
    ]


def test_sketches_update_incrementally_and_merge_across_months(spark, tmp_path):
    def make_purchases(customers: range, month: int):
        rows = [(customer, "milk", date(2024, month, 1)) for customer in customers]
        return table(
            spark, "customer_id bigint, product_id string, purchase_date date", rows
        )

    store = Store(spark, str(tmp_path))
    update_customer_sketches(
        make_purchases(range(0, 20_000), 1).union(
            make_purchases(range(90_000, 95_000), 2)
        ),
        store,
    )
    update_customer_sketches(
        make_purchases(range(10_000, 30_000), 1).union(
            make_purchases(range(25_000, 40_000), 3)
        ),
        store,
    )
    assert estimate_distinct_customers(
        store, ["2024-01", "2024-03"]
    ).first().customer_estimate == pytest.approx(40_000, rel=0.03)


@pytest.mark.parametrize(
    ("orientation", "expected"),
    [
        (Orientation.NATURAL, [("1", "2", 2), ("3", "3", 1)]),
        (Orientation.REVERSE, [("2", "1", 2), ("3", "3", 1)]),
        (Orientation.UNDIRECTED, [("1", "2", 2), ("2", "1", 2), ("3", "3", 2)]),
    ],
)
def test_projection_orients_edges_and_keeps_isolated_nodes(
    spark, tmp_path, orientation, expected
):
    folder = write_exports(
        tmp_path,
        pricing_facts=[
            make_resale(1, 2),
            make_resale(1, 2, day=2),
            make_resale(3, 3),
            make_fact(4),
        ],
    )
    nodes_df, edges_df = project_subgraph(
        read_graph(spark, folder), [CUSTOMER], [SOLD_TO, PURCHASED], orientation
    )
    assert_same_rows(edges_df.select("src", "dst", "weight").collect(), expected)
    assert_same_rows(nodes_df.collect(), [("Customer", node) for node in "1234"])


def test_export_round_trip_preserves_keys_and_properties(spark, loaded, tmp_path):
    export_graph(spark, loaded, str(tmp_path))
    for element in ELEMENTS:
        exported_df = BulkFiles(spark, str(tmp_path))[element]
        assert_same_rows(
            exported_df.collect(), loaded[element].select(*element.visible).collect()
        )


def test_export_rejects_dangling_edges(spark, loaded, tmp_path):
    invalid_graph = {element: loaded[element] for element in ELEMENTS}
    invalid_graph[PRODUCT] = invalid_graph[PRODUCT].filter("product_id != 'milk'")
    with pytest.raises(ExportError, match="1 missing nodes"):
        export_graph(spark, invalid_graph, str(tmp_path))
