"""Analytics by administrative region. Regions are read from the gazetteer because Location nodes do not store them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from larder.graph.model import Graph
from larder.graph.views import resale_edges
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join


def address_details(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Join each distinct address to every distinct version of its location's gazetteer entry."""
    entries = gazetteer.drop("arrived_at").distinct()
    return skew_join(addresses.distinct(), entries, "location_id").select(
        "customer_id", *entries.columns
    )


def customer_regions(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return distinct (customer_id, country_code, admin_code1) rows across all versions of each customer's locations."""
    regions = (
        gazetteer.select("location_id", "country_code", "admin_code1")
        .dropna()
        .distinct()
    )
    address_regions = skew_join(addresses.dropna().distinct(), regions, "location_id")
    return materialize(address_regions.drop("location_id").distinct())


def region_resale_flows(graph: Graph, regions: DataFrame) -> DataFrame:
    """Count resales, distinct sellers and distinct buyers for each origin-destination region pair."""
    flows = skew_join(
        resale_edges(graph), regions.toDF("src", "from_country", "from_region"), "src"
    )
    flows = skew_join(flows, regions.toDF("dst", "to_country", "to_region"), "dst")
    return flows.groupBy("from_country", "from_region", "to_country", "to_region").agg(
        F.sum("weight").alias("resale_count"),
        count_distinct("src").alias("seller_count"),
        count_distinct("dst").alias("buyer_count"),
    )
