"""Node embeddings by iterative neighbourhood averaging (Rychalska et al., 2021)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.plans.scratch import materialize
from larder.plans.skew import SkewedRows, skew_join


def compute_node_embeddings(
    edges_df: DataFrame,
    dimensions: int = 32,
    num_iterations: int = 3,
    self_weight: float = 0.7,
) -> DataFrame:
    """Return L2-normalized (node, embedding) for materialized, distinct, symmetric (src, dst) edges.

    Each vector is initialized pseudorandomly from a hash of the node ID. Each iteration adds the mean
    of the neighbours' vectors to `self_weight` times the node's own and normalizes the result, so
    connected nodes become similar while unrelated nodes stay nearly orthogonal.
    """
    degrees_df = materialize(edges_df.groupBy("dst").count())
    weights_df = skew_join(edges_df, degrees_df, "dst").selectExpr(
        "src AS node", "dst", "1 / count AS pull"
    )
    weights_df = weights_df.unionByName(
        degrees_df.selectExpr("dst AS node", "dst", f"{self_weight}D AS pull")
    )
    vector_columns = [f"v{i}" for i in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{column} * {column}' for column in vector_columns)}) AS length"
    weighted_sums = [
        expr(f"sum(pull / length * {column}) AS {column}") for column in vector_columns
    ]

    vectors_df = degrees_df.selectExpr(
        "dst AS node",
        *(
            f"double(xxhash64(dst, '{column}')) AS {column}"
            for column in vector_columns
        ),
    )
    with SkewedRows(weights_df, ["node"]).pinned() as pinned_weights:
        for _ in range(num_iterations):
            vectors_df = (
                pinned_weights.join(vectors_df.selectExpr("*", norm_expr))
                .groupBy(col("dst").alias("node"))
                .agg(*weighted_sums)
            )
        normalized_expr = ", ".join(f"{column} / length" for column in vector_columns)
        return materialize(
            vectors_df.selectExpr("*", norm_expr).selectExpr(
                "node", f"array({normalized_expr}) AS embedding"
            )
        )
