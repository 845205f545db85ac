"""Exact k-nearest-neighbour search on the sphere, without a distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from larder.functions.sphere import EARTH_RADIUS_M, distance_m, to_millimetres
from larder.operators.boxes import (
    ROOT_PARENT_EXPR,
    SITE_COLUMNS,
    BoundingBoxTree,
    with_position,
)
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join

QUERY_POINT_KEY = ["scope", "owner", "point"]
# Owners with at most this many points are compared by brute force.
SMALL_POINT_SET_SIZE = 32

_UNBOUNDED_RADIUS_SQL = f"{2 * EARTH_RADIUS_M}D"
# Retains points that could tie with the k-th neighbour after rounding to millimetres.
_TIE_MARGIN_M = 0.002


class NearestNeighbourIndex:
    """Spatial index that finds the `k` nearest `points` to a query point, excluding those with the same owner.

    `points` must be unique by (scope, owner, point) and have valid latitude and longitude. Neighbours are
    ranked by distance in millimetres, then owner, then point. With `one_per_owner`, only each owner's
    nearest point is considered.

    A search traverses the bounding box tree twice. The first pass visits only the box at the query's
    position on the space-filling curve, whose points give an upper bound on the search radius. The second
    pass visits every box within that radius, which is rarely more than three.
    """

    def __init__(self, points: DataFrame, k: int, one_per_owner: bool = False):
        self._k = k
        self._one_per_owner = one_per_owner
        # Ties between points with identical coordinates are broken by ID, so only the first few can be
        # neighbours. Keep enough that `k` remain after excluding any query's owner.
        max_per_owner = 1 if one_per_owner else k
        capped_points = top_per_group(
            points, [*SITE_COLUMNS, "owner"], ["point"], max_per_owner
        )
        eligible_points = top_per_group(
            capped_points, SITE_COLUMNS, ["owner", "point"], k + max_per_owner
        ).drop("rank")
        self._boxes = BoundingBoxTree(
            eligible_points,
            suffices=expr(f"size(collect_set(owner)) > {k}"),
            residents=expr("collect_list(struct(x, y, z, owner))"),
        )

    def nearest(self, queries: DataFrame, slack: float = 0.0) -> DataFrame:
        """Return one row per query and neighbour, adding rank, other_owner, other_point and distance_m.

        `queries` has the same schema as the indexed points. A nonzero `slack` makes the search approximate: boxes
        that could improve the chord distance by less than that fraction are pruned, and neighbours are ranked by
        unrounded distance.
        """
        frontier = self._with_reach(
            with_position(repartition_for_fan_out(queries, *QUERY_POINT_KEY))
        )
        columns = frontier.columns
        within_radius_sql = f"near <= reach + {_TIE_MARGIN_M}D"
        if slack:
            within_radius_sql += (
                f" AND (near * {1 + slack}D <= reach OR far <= reach OR on_curve)"
            )
        # Tighten the radius at every level so that a distant query does not scan an entire dense cluster.
        tightened_radius = least(
            "reach",
            F.min(expr("if(suffices, far, NULL)")).over(
                Window.partitionBy(*QUERY_POINT_KEY)
            ),
        )
        for level in self._boxes.downwards:
            boxes = self._boxes.boxes_in(frontier, level, "suffices").filter(
                within_radius_sql
            )
            frontier = (
                boxes.withColumn("reach", tightened_radius)
                .filter(within_radius_sql)
                .select(*columns)
            )
        candidates = (
            self._boxes.points_in(frontier, "owner", "point")
            .filter(f"chord <= reach + {_TIE_MARGIN_M}D AND NOT owner <=> other_owner")
            .select(
                *queries.columns,
                "other_owner",
                "other_point",
                distance_m().alias("distance_m"),
            )
        )
        if self._one_per_owner:
            candidates = top_per_group(
                candidates,
                [*QUERY_POINT_KEY, "other_owner"],
                ["distance_m", "other_point"],
                1,
            )
        distance_key = "distance_m" if slack else to_millimetres()
        return top_per_group(
            candidates,
            QUERY_POINT_KEY,
            [distance_key, "other_owner", "other_point"],
            self._k,
        )

    def _with_reach(self, queries: DataFrame) -> DataFrame:
        """Initialize `queries` at the tree root with a search radius (`reach`) covering `k` other owners, if they exist."""
        frontier = queries.selectExpr(
            "*", ROOT_PARENT_EXPR, f"{_UNBOUNDED_RADIUS_SQL} AS reach"
        )
        for level in self._boxes.downwards:
            box = self._boxes.boxes_in(frontier, level, "suffices", "residents").filter(
                "on_curve"
            )
            frontier = box.selectExpr(
                *queries.columns, "parent", "if(suffices, far, reach) AS reach"
            )
        chord_sql = "sqrt(pow(one.x - x, 2) + pow(one.y - y, 2) + pow(one.z - z, 2))"
        sorted_points_sql = f"sort_array(transform(residents, one -> struct({chord_sql} AS chord, one.owner))) AS outwards"
        kth_owner_sql = (
            f"get(array_except(outwards.owner, array(owner)), {self._k - 1})"
        )
        kth_distance_sql = f"get(outwards.chord, int(array_position(outwards.owner, {kth_owner_sql})) - 1)"
        # The constant makes `reach` non-nullable. Otherwise Spark duplicates the whole expression in a null check.
        return box.selectExpr(*queries.columns, "reach", sorted_points_sql).selectExpr(
            *queries.columns,
            ROOT_PARENT_EXPR,
            f"least({_UNBOUNDED_RADIUS_SQL}, reach, {kth_distance_sql}) AS reach",
        )


def compute_min_owner_distances(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (owner, other_owner, distance_m) with the minimum distance between the points of each owner pair.

    Pairs are dropped if either owner has no points. An owner with many points is indexed as its own scope
    and queried by nearest-neighbour search instead of brute force.
    """
    point_counts, metrics = materialize_with_metrics(
        points.groupBy("owner").count(), most=F.max("count")
    )
    pairs_with_counts = skew_join(
        skew_join(pairs, point_counts, "owner"),
        point_counts.toDF("other_owner", "other_count"),
        "other_owner",
    )
    oriented_pairs = pairs_with_counts.selectExpr(
        "struct(owner, other_owner) AS pair",
        "if(count <= other_count, owner, other_owner) AS owner",
        "if(count <= other_count, other_owner, owner) AS scope",
        f"greatest(count, other_count) > {SMALL_POINT_SET_SIZE} AS searched",
    )
    queries = skew_join(oriented_pairs, points.drop("scope"), "owner")
    targets = points.selectExpr(
        "owner AS scope", "latitude AS other_latitude", "longitude AS other_longitude"
    )
    distances = skew_join(queries.filter("NOT searched"), targets, "scope").select(
        "pair", distance_m().alias("metres")
    )
    if (metrics["most"] or 0) > SMALL_POINT_SET_SIZE:
        points_to_index = skew_join(
            points,
            point_counts.filter(col("count") > SMALL_POINT_SET_SIZE),
            "owner",
            "left_semi",
        )
        index = NearestNeighbourIndex(
            points_to_index.selectExpr(
                "owner AS scope", "point AS owner", "point", *SITE_COLUMNS[1:]
            ),
            1,
        )
        index_queries = queries.filter("searched").selectExpr(
            *SITE_COLUMNS, "bigint(NULL) AS owner", "struct(pair, point) AS point"
        )
        distances = distances.union(
            index.nearest(materialize(index_queries)).select("point.pair", "distance_m")
        )
    return distances.groupBy("pair.owner", "pair.other_owner").agg(
        F.min("metres").alias("distance_m")
    )
