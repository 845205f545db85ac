"""Fixed-radius geospatial neighbour search that avoids enumerating all pairs in dense areas.

`points` holds (owner, latitude, longitude) with valid coordinates and should be materialized. Points are
deduplicated into sites, i.e. distinct coordinate pairs. A bounding box fully inside a search circle represents
all of its sites, so only boxes on the boundary are expanded. Distances are compared in whole millimetres.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, expr

from larder.functions.sphere import arc_to_chord_m, distance_m, to_millimetres
from larder.operators.boxes import (
    ROOT_PARENT_EXPR,
    BOX_BITS,
    POSITION_COLUMNS,
    BoundingBoxTree,
    with_position,
)
from larder.operators.components import connected_components, build_star_edges
from larder.plans.scratch import materialize
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join

COORDINATE_COLUMNS = ["latitude", "longitude"]

# Within this margin of a circle's boundary, sites are tested by great-circle distance.
_BOUNDARY_MARGIN_M = 0.002
# A site or box ID (the `name` column) is its entry number, followed by its level in this many bits.
_LEVEL_BITS = 4


def count_owners_within_radius(points: DataFrame, radius_m: float) -> DataFrame:
    """Count the distinct owners within the radius of each site, as (latitude, longitude, owners).

    Each owner contributes one to every box or site that their circles cover, and each site sums
    its own count and those of its ancestor boxes. Single-site owners are aggregated into one circle
    per site, weighted by owner count.
    """
    tree = _build_site_tree(points)
    sites = points.select("owner", *COORDINATE_COLUMNS).distinct()
    multi_site_owners = (
        sites.groupBy("owner")
        .count()
        .filter("count > 1")
        .selectExpr("owner", "owner AS shared_by")
    )
    circles = materialize(
        skew_join(sites, multi_site_owners, "owner", "left")
        .groupBy("shared_by", *COORDINATE_COLUMNS)
        .count()
    )
    covered = _find_covered_boxes(
        tree,
        with_position(
            repartition_for_fan_out(circles, "shared_by", *COORDINATE_COLUMNS)
        ),
        radius_m,
    )

    # An owner's circles may overlap, so deduplicate their IDs and drop any nested in another covered box.
    owner_coverage = materialize(
        covered.filter("shared_by IS NOT NULL").select("shared_by", "name").distinct()
    )
    nested = owner_coverage.select(
        "*", explode(_ancestor_box_ids(tree)).alias("box")
    ).join(
        owner_coverage.filter(_is_box()).toDF("shared_by", "box"),
        ["shared_by", "box"],
        "left_semi",
    )
    outermost = owner_coverage.join(
        nested, ["shared_by", "name"], "left_anti"
    ).selectExpr("name", "1L AS count")
    contributions = (
        covered.filter("shared_by IS NULL")
        .select("name", "count")
        .unionByName(outermost)
    )
    owner_counts = materialize(
        contributions.groupBy("name").agg(F.sum("count").alias("owners"))
    )

    self_and_ancestor_ids = explode(array_append(_ancestor_box_ids(tree), col("name")))
    site_ancestry = _get_sites_with_ids(tree).select(
        *COORDINATE_COLUMNS, self_and_ancestor_ids.alias("name")
    )
    return (
        skew_join(site_ancestry, owner_counts, "name")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("owners").alias("owners"))
    )


def cluster_by_radius(points: DataFrame, radius_m: float) -> DataFrame:
    """Cluster sites connected by hops of at most the radius, as (latitude, longitude, chain).

    A box fully covered by a circle acts as a single node, linked to that circle and to its own sites.
    """
    tree = _build_site_tree(points)
    sites = _get_sites_with_ids(tree)
    # Partition by parent box so that one task merges the many links of its sites before the shuffle.
    circles = repartition_for_fan_out(sites, "parent").selectExpr(
        *COORDINATE_COLUMNS, *POSITION_COLUMNS, "name AS src"
    )
    links = _find_covered_boxes(tree, circles, radius_m).filter(
        _is_box() | expr("src <= name")
    )
    links = materialize(build_star_edges(links.selectExpr("src", "name AS dst")))
    memberships = sites.select(
        col("name").alias("src"), explode(_ancestor_box_ids(tree)).alias("name")
    )
    covered = materialize(links.selectExpr("src AS name").filter(_is_box()).distinct())
    edges = links.unionByName(
        skew_join(memberships, covered, "name", "left_semi").selectExpr(
            "src", "name AS dst"
        )
    )
    clusters = connected_components(edges).selectExpr(
        "node AS name", "component AS chain"
    )
    return sites.join(clusters, "name").select(*COORDINATE_COLUMNS, "chain")


def _build_site_tree(points: DataFrame) -> BoundingBoxTree:
    return BoundingBoxTree(
        points.select(*COORDINATE_COLUMNS)
        .distinct()
        .selectExpr("0 AS scope", *COORDINATE_COLUMNS)
    )


def _encode_box_id(entry_col: str, level: int) -> Column:
    return expr(f"shiftleft({entry_col}, {_LEVEL_BITS}) + {level} AS name")


def _get_sites_with_ids(tree: BoundingBoxTree) -> DataFrame:
    return tree.levels[0].select("*", _encode_box_id("entry", 0))


def _is_box() -> Column:
    return expr(f"name % {2**_LEVEL_BITS} > 0")


def _ancestor_box_ids(tree: BoundingBoxTree) -> Column:
    """Return the IDs of the boxes that strictly contain the site or box in the `name` column."""
    level_expr = f"name % {2**_LEVEL_BITS}"
    offsets = range(1, len(tree.levels))
    entry_exprs = {
        offset: f"shiftright(name, {_LEVEL_BITS + BOX_BITS * offset})"
        for offset in offsets
    }
    id_exprs = ", ".join(
        f"shiftleft({entry}, {_LEVEL_BITS}) + {level_expr} + {offset}"
        for offset, entry in entry_exprs.items()
    )
    return expr(f"slice(array({id_exprs}), 1, {len(offsets)} - int({level_expr}))")


def _find_covered_boxes(
    tree: BoundingBoxTree, circles: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each positioned circle with the IDs (`name`) of the fewest boxes and sites that cover exactly its sites."""
    inner_chord_m = arc_to_chord_m(radius_m) - _BOUNDARY_MARGIN_M
    outer_chord_m = arc_to_chord_m(radius_m) + _BOUNDARY_MARGIN_M
    frontier = circles.selectExpr("*", "0 AS scope", ROOT_PARENT_EXPR)
    covered = []
    for level in tree.downwards:
        intersecting = tree.boxes_in(frontier, level).filter(
            col("near") <= outer_chord_m
        )
        covered.append(
            intersecting.filter(col("far") <= inner_chord_m).select(
                *circles.columns, _encode_box_id("parent", level)
            )
        )
        frontier = intersecting.filter(col("far") > inner_chord_m).select(
            *frontier.columns
        )
    within_exact_radius = (col("chord") <= outer_chord_m) & (
        to_millimetres(distance_m()) <= round(radius_m * 1000)
    )
    sites = tree.points_in(frontier).filter(
        (col("chord") <= inner_chord_m) | within_exact_radius
    )
    return reduce(
        DataFrame.unionByName,
        covered,
        sites.select(*circles.columns, _encode_box_id("parent", 0)),
    )
