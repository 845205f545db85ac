"""Find the nearest existing customers for each new address."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.analytics.geography import (
    to_neighbour_addresses,
    to_spatial_points,
    get_geocoded_addresses,
    with_coordinates,
)
from larder.functions.sphere import has_valid_coordinates
from larder.graph.model import LOCATION, Graph
from larder.operators.nearest import NearestNeighbourIndex
from larder.plans.scratch import materialize
from larder.sources.store import Table, StoreTransaction
from larder.streaming.runner import StreamJob
from larder.streaming.state import deduplicate_stream

NEIGHBOURS = Table(
    "address_neighbours",
    {
        "customer_id": "bigint",
        "location_id": "bigint",
        "rank": "int",
        "neighbour_id": "bigint",
        "neighbour_location_id": "bigint",
        "distance_m": "double",
    },
)


class NeighbourFinder:
    """A nearest-neighbour index of the customer addresses in `graph`, built once and reused across batches."""

    def __init__(self, graph: Graph, k: int = 5):
        self._graph = {LOCATION: materialize(graph[LOCATION])}
        self._homes = NearestNeighbourIndex(
            to_spatial_points(get_geocoded_addresses(graph)), k
        )

    def job(self, addresses: DataFrame) -> StreamJob:
        """Write the neighbours of each address once. Streamed addresses are not added to the index."""
        return StreamJob(
            "neighbours",
            deduplicate_stream(addresses.dropna()),
            self._stage,
            output_mode="update",
        )

    def _stage(self, txn: StoreTransaction, batch: DataFrame) -> None:
        query_points = to_spatial_points(
            with_coordinates(batch, self._graph).filter(has_valid_coordinates())
        )
        txn.write(NEIGHBOURS, to_neighbour_addresses(self._homes.nearest(query_points)))
