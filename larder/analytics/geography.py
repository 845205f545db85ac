"""Geospatial proximity analysis of customer addresses. An address is a LOCATED_AT edge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from larder.functions.sphere import has_valid_coordinates, to_millimetres
from larder.graph.derive import filter_purchases
from larder.graph.model import CUSTOMER, LOCATED_AT, LOCATION, SOLD_TO, Graph
from larder.operators.nearest import (
    SMALL_POINT_SET_SIZE,
    NearestNeighbourIndex,
    compute_min_owner_distances,
)
from larder.operators.radius import (
    COORDINATE_COLUMNS,
    cluster_by_radius,
    count_owners_within_radius,
)
from larder.operators.ranking import top_per_group
from larder.plans.concurrent import run_concurrently
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.skew import skew_join, tiled_join

ADDRESS_KEY = ["customer_id", "location_id"]


def with_coordinates(addresses: DataFrame, graph: Graph) -> DataFrame:
    """Add latitude and longitude to each (customer_id, location_id), dropping unknown locations."""
    return skew_join(
        addresses,
        graph[LOCATION].select("location_id", *COORDINATE_COLUMNS),
        "location_id",
    ).select(*ADDRESS_KEY, *COORDINATE_COLUMNS)


def get_geocoded_addresses(graph: Graph) -> DataFrame:
    """Return the addresses that have valid coordinates."""
    return materialize(
        with_coordinates(graph[LOCATED_AT], graph).filter(has_valid_coordinates())
    )


def to_spatial_points(addresses: DataFrame, scope_expr: str = "0") -> DataFrame:
    """Map addresses to the point schema used by the spatial operators."""
    return addresses.selectExpr(
        f"{scope_expr} AS scope",
        "customer_id AS owner",
        "location_id AS point",
        *COORDINATE_COLUMNS,
    )


def to_neighbour_addresses(ranked: DataFrame, *extra_columns: str) -> DataFrame:
    """Map ranked nearest-neighbour results back to the address schema, including any `extra_columns`."""
    return ranked.selectExpr(
        "owner AS customer_id",
        "point AS location_id",
        "rank",
        *extra_columns,
        "other_owner AS neighbour_id",
        "other_point AS neighbour_location_id",
        "distance_m",
    )


def nearest_customers(graph: Graph, k: int = 5) -> DataFrame:
    """For each address, find the `k` nearest addresses of other customers.

    If either address lacks valid coordinates, the distance is null and the neighbour ranks last.
    """
    points = materialize(
        to_spatial_points(with_coordinates(graph[LOCATED_AT], graph)).withColumn(
            "usable", has_valid_coordinates()
        )
    )
    valid_points = points.filter("usable").drop("usable")
    neighbours, fallback_neighbours = run_concurrently(
        points.sparkSession,
        lambda: NearestNeighbourIndex(valid_points, k).nearest(valid_points),
        lambda: _get_fallback_neighbours(points, k),
    )
    ranked = neighbours.unionByName(fallback_neighbours, allowMissingColumns=True)
    with_names = skew_join(
        ranked,
        graph[CUSTOMER].selectExpr("customer_id AS owner", "customer_name"),
        "owner",
    )
    return to_neighbour_addresses(
        with_names, "customer_name", *COORDINATE_COLUMNS
    ).withColumn("reason", lit("proximity"))


def neighbour_lists(nearest: DataFrame) -> DataFrame:
    """Aggregate stored `nearest_customers` rows into a ranked array of neighbours and their coordinates per address."""
    neighbour_key = ["neighbour_id", "neighbour_location_id"]
    neighbour_coordinate_columns = ["neighbour_latitude", "neighbour_longitude"]
    # Every neighbour has at least one neighbour itself, so its coordinates can be read from its own rank 1 row.
    coordinates = (
        nearest.filter("rank = 1")
        .select(*ADDRESS_KEY, *COORDINATE_COLUMNS)
        .toDF(*neighbour_key, *neighbour_coordinate_columns)
    )
    neighbour = struct(
        "rank", *neighbour_key, *neighbour_coordinate_columns, "distance_m", "reason"
    )
    return (
        skew_join(nearest, coordinates, neighbour_key)
        .groupBy(*ADDRESS_KEY)
        .agg(
            *(
                any_value(name).alias(name)
                for name in ("customer_name", *COORDINATE_COLUMNS)
            ),
            sort_array(collect_list(neighbour)).alias("nearest_customers"),
        )
    )


def roughly_nearest_customers(
    graph: Graph, k: int = 5, slack: float = 0.09
) -> DataFrame:
    """For each geocoded address, find the approximate `k` nearest addresses of other customers.

    Each result is at most about `slack` farther away than the corresponding exact neighbour.
    """
    points = to_spatial_points(get_geocoded_addresses(graph))
    return to_neighbour_addresses(
        NearestNeighbourIndex(points, k).nearest(points, slack)
    )


def customers_within_radius(graph: Graph, radius_m: float = 2_000) -> DataFrame:
    """For each geocoded address, count the other customers with an address within `radius_m`."""
    addresses = get_geocoded_addresses(graph)
    counts = count_owners_within_radius(to_spatial_points(addresses), radius_m)
    return skew_join(addresses, counts, COORDINATE_COLUMNS).selectExpr(
        *ADDRESS_KEY, "owners - 1 AS nearby_customers"
    )


def proximity_groups(graph: Graph, radius_m: float = 1_000) -> DataFrame:
    """Cluster geocoded addresses by single linkage within `radius_m`, labelling each cluster by its smallest location ID."""
    addresses = get_geocoded_addresses(graph)
    clustered = materialize(
        skew_join(
            addresses,
            cluster_by_radius(to_spatial_points(addresses), radius_m),
            COORDINATE_COLUMNS,
        )
    )
    cluster_stats = clustered.groupBy("chain").agg(
        F.min("location_id").alias("group_id"),
        count_distinct("customer_id").alias("group_customers"),
    )
    return skew_join(clustered, cluster_stats, "chain").select(
        *ADDRESS_KEY, "group_id", "group_customers"
    )


def resale_distances(graph: Graph) -> DataFrame:
    """Return each resale with the minimum seller-buyer address distance, or null if either has no geocoded address."""
    resales = materialize(graph[SOLD_TO])
    join_keys = ["selling_customer_id", "buying_customer_id"]
    pairs = resales.select(*join_keys).toDF("owner", "other_owner").distinct()
    distances = compute_min_owner_distances(
        to_spatial_points(get_geocoded_addresses(graph)), pairs
    )
    return skew_join(
        resales, distances.toDF(*join_keys, "distance_m"), join_keys, "left"
    )


def nearest_buyers(
    facts: DataFrame, graph: Graph, min_expiry_date: date, k: int = 5
) -> DataFrame:
    """For each unsold leftover expiring on or after `min_expiry_date`, find the product's `k` nearest other buyers."""
    is_offer = expr("percentage_consumed < 100 AND buying_customer_id IS NULL") & (
        col("expiry_date") >= min_expiry_date
    )
    buyers = materialize(
        filter_purchases(facts)
        .groupBy("customer_id", "product_id")
        .agg(bool_or(is_offer).alias("offers"))
    )
    addresses = get_geocoded_addresses(graph)
    product_stats = buyers.groupBy("product_id").agg(
        count("*").alias("buyers"), bool_or("offers").alias("on_offer")
    )
    buyers = skew_join(buyers, product_stats.filter("on_offer"), "product_id")
    # The index needs one row per address and product. When a customer has more addresses than the product
    # has buyers, it is cheaper to compute the distance to each buyer directly.
    buyers, metrics = materialize_with_metrics(
        skew_join(
            buyers, addresses.groupBy("customer_id").count(), "customer_id"
        ).selectExpr(
            "customer_id",
            "product_id",
            "offers",
            f"count > greatest(buyers, {SMALL_POINT_SET_SIZE}) AS widespread",
        ),
        widespread=count_if("widespread"),
    )
    buyer_addresses = materialize(
        skew_join(buyers.filter("NOT widespread"), addresses, "customer_id")
    )
    index = NearestNeighbourIndex(
        to_spatial_points(buyer_addresses, "product_id"), k, one_per_owner=True
    )
    distances = index.nearest(
        to_spatial_points(buyer_addresses.filter("offers"), "product_id")
    )
    if metrics["widespread"]:
        distances = distances.unionByName(
            _compute_multi_address_distances(buyers, addresses),
            allowMissingColumns=True,
        )
    min_distances = distances.groupBy("owner", "scope", "other_owner").agg(
        F.min("distance_m").alias("distance_m")
    )
    return top_per_group(
        min_distances, ["owner", "scope"], [to_millimetres(), "other_owner"], k
    ).selectExpr(
        "owner AS customer_id",
        "scope AS product_id",
        "rank",
        "other_owner AS candidate_id",
        "distance_m",
    )


def _get_fallback_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return ranked neighbours of unknown distance for addresses with fewer than `k` neighbours of known distance."""
    # These neighbours all tie, so rank by ID. The first 2 * k addresses per `usable` value suffice for any customer.
    capped_points = top_per_group(points, ["usable", "owner"], ["point"], k)
    candidates = (
        top_per_group(capped_points, ["usable"], ["owner", "point"], 2 * k)
        .select("owner", "point", "usable")
        .collect()
    )
    struct_literals = ", ".join(
        f"struct({owner}L, {point}L, {usable})"
        for owner, point, usable in sorted(candidates)
    )
    candidates_expr = f"CAST(array({struct_literals}) AS ARRAY<STRUCT<owner: BIGINT, point: BIGINT, usable: BOOLEAN>>)"
    valid_count_expr = "size(filter(others, one -> usable AND one.usable))"
    fallback_expr = "filter(others, one -> NOT (usable AND one.usable))"
    return (
        points.selectExpr(
            "*", f"filter({candidates_expr}, one -> one.owner != owner) AS others"
        )
        .selectExpr("*", f"{valid_count_expr} AS measured")
        .selectExpr(
            "*", f"posexplode(slice({fallback_expr}, 1, greatest(0, {k} - measured)))"
        )
        .selectExpr(
            "*",
            "measured + pos + 1 AS rank",
            "col.owner AS other_owner",
            "col.point AS other_point",
        )
        .drop("usable", "others", "measured", "pos", "col")
    )


def _compute_multi_address_distances(
    buyers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return (scope, owner, other_owner, distance_m) for offer-buyer pairs where either side is flagged `widespread`."""
    offers = buyers.filter("offers").selectExpr(
        "product_id AS scope", "customer_id AS owner", "widespread"
    )
    candidates = buyers.selectExpr(
        "product_id AS scope",
        "customer_id AS other_owner",
        "explode(if(widespread, array(true, false), array(true))) AS widespread",
    )
    pairs = materialize(
        tiled_join(offers, candidates, ["scope", "widespread"]).filter(
            "owner != other_owner"
        )
    )
    join_keys = ["owner", "other_owner"]
    return skew_join(
        pairs,
        compute_min_owner_distances(
            to_spatial_points(addresses), pairs.select(*join_keys).distinct()
        ),
        join_keys,
    )
