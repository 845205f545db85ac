"""Triangle counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from larder.operators.edges import with_endpoint_attributes
from larder.plans.scratch import materialize
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (node, degree, triangles) for a simple graph with (src, dst) edges in both directions.

    Each edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii, 2011). A hub then
    has almost no outgoing edges, which avoids enumerating all pairs of its neighbours.
    """
    degrees = materialize(
        edges.groupBy(col("src").alias("node")).agg(count("*").alias("degree"))
    )
    oriented_edges = materialize(
        with_endpoint_attributes(edges, degrees).filter(
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
        )
    )
    first_hops = repartition_for_fan_out(
        oriented_edges.selectExpr("src AS low", "dst AS middle"), "low", "middle"
    )
    wedges = skew_join(
        first_hops, oriented_edges.selectExpr("src AS middle", "dst AS high"), "middle"
    )
    triangles = wedges.join(
        oriented_edges.selectExpr("src AS low", "dst AS high"),
        ["low", "high"],
        "left_semi",
    )
    counts = (
        triangles.selectExpr("explode(array(low, middle, high)) AS node")
        .groupBy("node")
        .count()
    )
    return degrees.join(counts, "node", "left").selectExpr(
        "node", "degree", "coalesce(count, 0) AS triangles"
    )
