"""Tests for materialized intermediate tables, skew joins and physical plans."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from larder.graph.model import SOLD_TO
from larder.plans.concurrent import map_jobs
from larder.plans.scratch import discard, materialize, scratch_scope, get_checkpoint_dir
from larder.plans.skew import SkewedRows, skew_join, tiled_join
from larder.queries import baskets, places, similarity
from larder.queries.common import read_graph
from tests.compare import assert_same_rows
from tests.samples import table


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def half_on_one_key(spark) -> DataFrame:
    return spark.range(2_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 20 THEN id % 400 END AS key"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_input_files(materialize(spark.range(3)))
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_files = get_input_files(materialize(outer_df))
    discard(spark.read.parquet(*outer_df.inputFiles()))
    assert inner_files and not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [[0, 0, 1, 3, None, 999], [1, 3]])
def test_salted_join_matches_regular_join(
    spark, as_if_large, half_on_one_key, how, keys
):
    lookup_df = table(
        spark,
        "key int, name string",
        [(key, f"name {n}") for n, key in enumerate(keys)],
    )
    joined_df = skew_join(half_on_one_key, lookup_df, "key", how)
    assert_same_rows(
        joined_df.collect(), half_on_one_key.join(lookup_df, "key", how).collect()
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large, half_on_one_key):
    with SkewedRows(half_on_one_key, ["key"]).pinned() as skewed_rows:
        assert (
            get_max_partition_share(skewed_rows.join(spark.range(400).toDF("key")))
            < 0.3
        )


def test_tiled_join_matches_regular_join_and_balances_partitions(spark):
    left_df = spark.range(150).selectExpr("id AS one", "if(id < 120, 0, id) AS key")
    right_df = spark.range(150).selectExpr("id AS other", "if(id < 90, 0, id) AS key")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert get_max_partition_share(joined_df) < 0.3


def test_single_table_read_prunes_columns_and_pushes_down_filters(spark, small, capsys):
    read_graph(spark, small)[SOLD_TO].explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<customer_id:bigint,buying_customer_id:bigint,selling_date:date>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(customer_id), IsNotNull(buying_customer_id), IsNotNull(selling_date)]"
        in plan
    )


def test_pair_queries_use_only_equi_joins_and_no_python_udfs(
    spark, small, capsys, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    queries = [
        places.nearest_customers,
        places.customers_within_radius,
        baskets.bought_together_edges,
    ]
    map_jobs(
        spark,
        lambda query: materialize(query(spark, small)),
        [*queries, similarity.link_prediction],
    )
    plans = capsys.readouterr().out
    assert "WindowGroupLimit" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plans)
