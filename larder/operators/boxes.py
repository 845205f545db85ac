"""A bounding box hierarchy over geographic points that reduces a spatial search to a few equi-joins.

Points are sorted along a Z-order curve and packed into a tree with a fan-out of 32. Each join
therefore matches at most 32 rows per key regardless of point density, and a billion points take
six joins. Boxes are three-dimensional, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, when

from larder.functions.sphere import to_cartesian, z_order
from larder.operators.numbering import with_sorted_position
from larder.plans.scratch import materialize_with_metrics
from larder.plans.skew import skew_join

SITE_COLUMNS = ["scope", "latitude", "longitude"]
POSITION_COLUMNS = ["x", "y", "z", "curve"]
# Shifting an entry ID right by this many bits gives the ID of its parent box.
BOX_BITS = 5
# Searches start at the root, box 0, which covers the whole curve. A literal would not be treated as a join key.
ROOT_PARENT_EXPR = "shiftright(curve, 62) AS parent"

_AXES = "xyz"


def with_position(locations: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMNS` to `locations`, which must have valid coordinates."""
    return locations.withColumns({**to_cartesian(), "curve": z_order()})


class BoundingBoxTree:
    """Spatial index over `points` (scope, latitude, longitude, ...), with a separate tree per scope.

    `levels[0]` holds the points, and each higher level holds the bounding boxes of the level below. Every
    row has an `entry` ID and the ID of its `parent` box, which is 0 at the top level. `aggregates` are
    computed over the points in each leaf box; higher levels take the maximum over their children.
    """

    def __init__(self, points: DataFrame, **aggregates: Column):
        self.levels = [_number_by_curve_order(with_position(points))]
        bounds = {
            f"{side}_{axis}": col(axis) for side in ("low", "high") for axis in _AXES
        }
        entries = self.levels[0].withColumns({**bounds, "first_curve": col("curve")})
        while True:
            entries, metrics = materialize_with_metrics(
                _build_parent_boxes(entries, aggregates), last_parent=F.max("parent")
            )
            self.levels.append(entries)
            if not metrics["last_parent"]:
                break
            aggregates = {name: F.max(name) for name in aggregates}

    @property
    def downwards(self) -> range:
        """The indices of the box levels in top-down order."""
        return range(len(self.levels) - 1, 0, -1)

    def boxes_in(
        self, queries: DataFrame, level: int, *aggregate_columns: str
    ) -> DataFrame:
        """Join each query to the boxes at `level` within its `parent`, replacing `parent` with the box ID.

        `queries` must have `POSITION_COLUMNS`. `near` and `far` bound the Euclidean distance to a box's
        points. `on_curve` flags the one box per parent whose Z-order range contains the query position.
        """
        min_dist_sq = " + ".join(
            f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D), 2)"
            for axis in _AXES
        )
        max_dist_sq = " + ".join(
            f"pow(greatest({axis} - low_{axis}, high_{axis} - {axis}), 2)"
            for axis in _AXES
        )
        return _descend_level(
            queries,
            self.levels[level],
            f"sqrt({min_dist_sq}) AS near",
            f"sqrt({max_dist_sq}) AS far",
            "curve >= curve_from AND curve < curve_until AS on_curve",
            *aggregate_columns,
        )

    def points_in(self, queries: DataFrame, *columns: str) -> DataFrame:
        """Join each query to the points in its `parent` leaf box, replacing `parent` with the point ID.

        `queries` must have `POSITION_COLUMNS`. Adds the Euclidean distance as `chord`, along with
        the point's coordinates and `columns`, prefixed with `other_`.
        """
        point_columns = ["latitude", "longitude", *columns]
        points = self.levels[0].selectExpr(
            "scope",
            "parent",
            "entry",
            *(f"{name} AS other_{name}" for name in (*_AXES, *point_columns)),
        )
        chord_sq = " + ".join(f"pow({axis} - other_{axis}, 2)" for axis in _AXES)
        return _descend_level(
            queries,
            points,
            f"sqrt({chord_sq}) AS chord",
            *(f"other_{name}" for name in point_columns),
        )


def _descend_level(
    queries: DataFrame, entries: DataFrame, *extra_exprs: str
) -> DataFrame:
    query_columns = [name for name in queries.columns if name != "parent"]
    return skew_join(queries, entries, ["scope", "parent"]).selectExpr(
        *query_columns, "entry AS parent", *extra_exprs
    )


def _number_by_curve_order(points: DataFrame) -> DataFrame:
    """Assign point IDs in Z-order, leaving gaps between partitions so each can be numbered independently."""
    sorted_points, metrics = materialize_with_metrics(
        with_sorted_position(points, ["scope", "curve", *SITE_COLUMNS[1:]]),
        last_row=F.max("row"),
    )
    entry_expr = f"shiftleft(part, {(metrics['last_row'] or 0).bit_length()}) + row"
    return sorted_points.selectExpr(
        *points.columns,
        f"{entry_expr} AS entry",
        f"shiftright({entry_expr}, {BOX_BITS}) AS parent",
    )


def _build_parent_boxes(entries: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate `entries` into their parent boxes. The Z-order ranges of sibling boxes partition the whole curve."""
    boxes = entries.groupBy("scope", col("parent").alias("entry")).agg(
        expr("min(first_curve) AS first_curve"),
        *(expr(f"min(low_{axis}) AS low_{axis}") for axis in _AXES),
        *(expr(f"max(high_{axis}) AS high_{axis}") for axis in _AXES),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    sibling_window = Window.partitionBy("scope", "parent").orderBy("entry")
    return boxes.selectExpr(
        "*", f"shiftright(entry, {BOX_BITS}) AS parent"
    ).withColumns(
        {
            "curve_from": when(
                row_number().over(sibling_window) > 1, col("first_curve")
            ).otherwise(0),
            "curve_until": lead("first_curve", default=2**62).over(sibling_window),
        }
    )
