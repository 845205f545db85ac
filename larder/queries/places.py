"""Queries on addresses, distances and regions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import geography, regions
from larder.graph.derive import DerivedGraph
from larder.plans.scratch import materialize
from larder.queries.common import read_graph, run_folder
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, Exports

# Leftovers are eligible for resale if they do not expire before this date.
EXPIRY_CUTOFF = date(2025, 1, 1)


def nearest_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the five nearest addresses of other customers, and write per-address lists to `<output>/<time>/lists`."""
    neighbours_df = materialize(geography.nearest_customers(read_graph(spark, folder)))
    geography.neighbour_lists(neighbours_df).write.parquet(
        f"{run_folder(spark, output)}/lists"
    )
    return neighbours_df


def nearest_customer_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per address, with the five nearest addresses of other customers as an ordered list."""
    return geography.neighbour_lists(
        materialize(geography.nearest_customers(read_graph(spark, folder)))
    )


def approx_nearest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each address's five approximate nearest neighbours among other customers."""
    return geography.roughly_nearest_customers(read_graph(spark, folder))


def customers_within_radius(
    spark: SparkSession, folder: str, radius_m: float = 2_000
) -> DataFrame:
    """Count the other customers within `radius_m` metres of each address."""
    return geography.customers_within_radius(read_graph(spark, folder), radius_m)


def proximity_groups(
    spark: SparkSession, folder: str, radius_m: float = 1_000
) -> DataFrame:
    """Cluster addresses by transitively linking those within `radius_m` metres of each other."""
    return geography.proximity_groups(read_graph(spark, folder), radius_m)


def resale_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between seller and buyer addresses for every resale."""
    return geography.resale_distances(read_graph(spark, folder))


def nearest_buyers(
    spark: SparkSession, folder: str, good_until: date = EXPIRY_CUTOFF
) -> DataFrame:
    """Find the five nearest buyers of the same product for each unsold, unexpired leftover."""
    exports = Exports.in_folder(spark, folder)
    return geography.nearest_buyers(exports[FACTS], DerivedGraph(exports), good_until)


def customer_location_details(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every address with its full gazetteer entry."""
    exports = Exports.in_folder(spark, folder)
    return regions.address_details(exports[ADDRESSES], exports[GAZETTEER])


def region_resale_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the resale graph by region to compare trade within and between regions."""
    exports = Exports.in_folder(spark, folder)
    customer_regions_df = regions.customer_regions(
        exports[ADDRESSES], exports[GAZETTEER]
    )
    return regions.region_resale_flows(DerivedGraph(exports), customer_regions_df)
