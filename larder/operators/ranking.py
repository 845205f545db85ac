"""Top-k selection that never sorts a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group by ascending `order_cols`, ranked from 1.

    Spark applies a `row_number() <= k` filter in every map task before the shuffle (for k up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot group shuffles only k rows per task.
    """
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked.filter(col(rank_col) <= k)


def top_overall(df: DataFrame, order_cols: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by ascending `order_cols`, with a leading 1-based `rank` column."""
    keyed_row = struct(
        struct(*order_cols).alias("key"), struct(*df.columns).alias("row")
    )
    top_k = (
        df.orderBy(*order_cols)
        .limit(k)
        .agg(sort_array(collect_list(keyed_row)).alias("first"))
    )
    return top_k.select(posexplode("first")).selectExpr("pos + 1 AS rank", "col.row.*")
