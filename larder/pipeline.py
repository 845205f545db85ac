"""End-to-end pipeline: load the graph, verify it, run every core analysis and write each result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from larder.analytics import (
    baskets,
    centrality,
    communities,
    geography,
    paths,
    similarity,
)
from larder.graph import audit, describe
from larder.graph.load import load_graph
from larder.plans.scratch import scratch_scope
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, Exports
from larder.sources.files import new_run_path
from larder.sources.store import Store

log = logging.getLogger(__name__)

# Default pair of customers for the shortest-path stage.
EXAMPLE_CUSTOMERS = (232, 233)


class Stage(NamedTuple):
    """A pipeline stage. A failure stops the run unless the stage is `optional`."""

    name: str
    compute: Callable[[], DataFrame]
    optional: bool = False
    # Additional transforms of the stored result, each written alongside it under the function's name.
    also: Sequence[Callable[[DataFrame], DataFrame]] = ()


def run_pipeline(
    spark: SparkSession,
    facts_path: str,
    customer_locations_path: str,
    locations_path: str,
    output: str,
    path_between: tuple[int, int] = EXAMPLE_CUSTOMERS,
) -> DataFrame:
    """Merge the exports into `<output>/graph` and write the results to a new `<output>/runs/<time>`.

    Returns (stage_no, stage, status, row_count) for the stages that ran.
    """
    exports = Exports(
        spark,
        {
            FACTS: facts_path,
            ADDRESSES: customer_locations_path,
            GAZETTEER: locations_path,
        },
    )
    store = Store(spark, f"{output}/graph")
    stages = [
        Stage(
            "graph_load", lambda: audit.load_report(exports, load_graph(exports, store))
        ),
        Stage(
            "verify_relationships",
            lambda: audit.verify_relationships(exports, store),
            optional=True,
        ),
        Stage(
            "shortest_path",
            lambda: paths.shortest_path(store, *path_between),
            optional=True,
        ),
        Stage(
            "product_pagerank",
            lambda: centrality.product_pagerank(store),
            optional=True,
        ),
        Stage(
            "customer_communities",
            lambda: communities.customer_communities(store),
            optional=True,
        ),
        Stage(
            "node_similarity", lambda: similarity.node_similarity(store), optional=True
        ),
        Stage(
            "link_prediction", lambda: similarity.link_prediction(store), optional=True
        ),
        Stage(
            "nearest_customers",
            lambda: geography.nearest_customers(store),
            also=[geography.neighbour_lists],
        ),
        Stage(
            "bought_together_edges",
            lambda: baskets.add_bought_together_edges(exports[FACTS], store),
        ),
        Stage(
            "bought_together_by_category",
            lambda: baskets.bought_together_by_category(store),
        ),
        Stage("schema_metagraph", lambda: describe.schema_metagraph(store)),
        Stage("node_type_properties", lambda: describe.node_type_properties(store)),
    ]
    return run_stages(spark, stages, new_run_path(f"{output}/runs"))


def run_stages(spark: SparkSession, stages: Sequence[Stage], folder: str) -> DataFrame:
    """Run `stages` sequentially, writing `<folder>/<stage>` for each and `<folder>/summary` at the end."""
    row_counts: list[int | None] = []
    for stage in stages:
        row_counts.append(_try_run_stage(spark, stage, folder))
        if row_counts[-1] is None and not stage.optional:
            break
    return _write_summary(spark, stages, row_counts, folder)


def _try_run_stage(spark: SparkSession, stage: Stage, folder: str) -> int | None:
    """Run a stage and return the number of rows written, or None if it failed."""
    try:
        row_count = _write_result(spark, stage, folder)
    except Exception:
        log.exception("%s failed", stage.name)
        return None
    log.info("%s: %d rows", stage.name, row_count)
    return row_count


def _write_result(spark: SparkSession, stage: Stage, folder: str) -> int:
    with scratch_scope():
        result = stage.compute()
        result.write.parquet(f"{folder}/{stage.name}")
    stored = spark.read.schema(result.schema).parquet(f"{folder}/{stage.name}")
    for transform in stage.also:
        transform(stored).write.parquet(f"{folder}/{transform.__name__}")
    return stored.count()


def _write_summary(
    spark: SparkSession,
    stages: Sequence[Stage],
    row_counts: list[int | None],
    folder: str,
) -> DataFrame:
    summary_rows = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage.name).alias("stage"),
            lit("failed" if row_count is None else "ok").alias("status"),
            lit(row_count).cast("bigint").alias("row_count"),
        )
        for stage_no, (stage, row_count) in enumerate(zip(stages, row_counts), start=1)
    )
    spark.range(0, 1, numPartitions=1).select(
        inline(array(*summary_rows))
    ).write.parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")
