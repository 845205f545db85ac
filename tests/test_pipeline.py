"""End-to-end tests for the pipeline and CLI."""

from __future__ import annotations

import inspect

import pytest

from larder.cli import main
from larder.graph.load import ALL_TABLES
from larder.graph.model import BOUGHT_TOGETHER, CUSTOMER
from larder.pipeline import Stage, run_stages
from larder.plans.concurrent import map_jobs
from larder.queries.catalog import catalog
from larder.queries.plain_sql import load_statements
from larder.sources.exports import FACTS
from larder.sources.store import Store
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_fact, write_exports, write_file


def build_input_options(folder: str, facts: str = "pricing_facts") -> list[str]:
    tables = {
        "facts": facts,
        "customer-locations": "customer_locations",
        "locations": "locations",
    }
    return [f"--{option}={folder}/{name}.parquet" for option, name in tables.items()]


def test_run_writes_each_query_result(spark, awkward, tmp_path):
    assert main(["run", *build_input_options(awkward), f"--output={tmp_path}"]) == 0
    (run_dir,) = (tmp_path / "runs").iterdir()
    summary = spark.read.parquet(f"{run_dir}/summary").collect()
    assert [(row.stage_no, row.status) for row in summary] == [
        (stage_no, "ok") for stage_no in range(1, 13)
    ]
    for row in summary:
        output_df = spark.read.parquet(f"{run_dir}/{row.stage}")
        assert output_df.count() == row.row_count
        if row.stage in load_statements():
            assert_matches_sql(output_df, awkward, load_statements()[row.stage])
    ranks_df = (
        spark.read.parquet(f"{run_dir}/neighbour_lists")
        .selectExpr("nearest_customers.rank")
        .distinct()
    )
    assert_same_rows(ranks_df.collect(), [([1, 2, 3, 4, 5],)])


def test_rerun_leaves_graph_unchanged(spark, tmp_path):
    folder = write_exports(
        tmp_path, pricing_facts=[make_fact(1), make_fact(1, "eggs"), make_fact(None)]
    )
    stores = []
    for _ in range(2):
        assert main(["run", *build_input_options(folder), f"--output={tmp_path}"]) == 0
        stores.append(Store(spark, f"{tmp_path}/graph"))
    for table in (*ALL_TABLES, BOUGHT_TOGETHER):
        assert_same_rows(*(store[table].collect() for store in stores))


def test_each_stage_starts_after_previous_output_is_written(spark, tmp_path):
    completed_at_start = []

    def compute():
        completed_at_start.append(
            sorted(path.parent.name for path in tmp_path.glob("*/_SUCCESS"))
        )
        return spark.range(1)

    run_stages(
        spark, [Stage(name, compute, optional=True) for name in "abc"], str(tmp_path)
    )
    assert completed_at_start == [[], ["a"], ["a", "b"]]


def test_file_writing_queries_can_rerun_with_same_output_path(spark, small, tmp_path):
    def get_row_counts(query) -> set[int]:
        return {
            query(spark, small, output=f"{tmp_path}/{query.__name__}").count()
            for _ in range(2)
        }

    writers = [
        query
        for query in catalog().values()
        if "run_folder" in inspect.getsource(query)
    ]
    assert len(writers) == 6 and all(
        len(counts) == 1 for counts in map_jobs(spark, get_row_counts, writers)
    )


def test_analyse_reads_store_after_incremental_load(spark, tmp_path):
    folder = write_exports(
        tmp_path, pricing_facts=[make_fact(1)], pricing_facts_next=[make_fact(2)]
    )
    store_option = f"--store={folder}/store"
    for facts in ("pricing_facts", "pricing_facts_next"):
        assert main(["load", *build_input_options(folder, facts), store_option]) == 0
    analyse_args = [
        "analyse",
        "shortest_path",
        store_option,
        "--source=2",
        "--target=1",
        "--types=PURCHASED,SOLD_TO",
    ]
    assert main([*analyse_args, f"--save={folder}/path"]) == 0
    assert [
        row.node_id for row in sorted(spark.read.parquet(f"{folder}/path").collect())
    ] == ["2", "milk", "1"]
    assert (
        main(
            [
                "analyse",
                "edge_counts",
                store_option,
                "--version=1",
                f"--save={folder}/counts",
            ]
        )
        == 0
    )
    assert dict(spark.read.parquet(f"{folder}/counts").collect())["PURCHASED"] == 1
    assert (
        main(["expire", store_option, "--keep=1"]) == 0
        and Store(spark, f"{folder}/store").version == 2
    )


def test_run_aborts_only_when_required_stage_fails(spark, tmp_path):
    stages = [
        Stage("analysis", lambda: spark.table("missing"), optional=True),
        Stage("check", lambda: spark.range(2), optional=True),
        Stage("report", lambda: spark.range(3)),
        Stage("load", lambda: spark.table("missing")),
        Stage("never_reached", lambda: spark.range(1)),
    ]
    expected = [
        (1, "analysis", "failed", None),
        (2, "check", "ok", 2),
        (3, "report", "ok", 3),
        (4, "load", "failed", None),
    ]
    assert_same_rows(run_stages(spark, stages, str(tmp_path)).collect(), expected)


def test_run_with_wrong_input_table_fails_before_writing_graph(
    spark, awkward, tmp_path
):
    assert (
        main(
            [
                "run",
                *build_input_options(awkward, facts="locations"),
                f"--output={tmp_path}",
            ]
        )
        == 1
    )
    assert not (tmp_path / "graph").exists()


def test_load_then_export(spark, tmp_path):
    folder = write_exports(tmp_path, pricing_facts=[make_fact(1)])
    with pytest.raises(SystemExit, match="holds no graph"):
        main(["export", f"--store={folder}/store", f"--output={folder}/csv"])
    assert main(["load", *build_input_options(folder), f"--store={folder}/store"]) == 0
    assert main(["export", f"--store={folder}/store", f"--output={folder}/csv"]) == 0
    (edges_file,) = (tmp_path / "csv" / "edges" / "PURCHASED").glob("*.csv")
    assert (
        edges_file.read_text()
        == "customer_id,product_id,purchase_date,quantity,unit_price\n1,milk,2024-01-01,,\n"
    )


def test_follow_ingests_existing_files(spark, tmp_path):
    write_file(tmp_path / "facts" / "0.parquet", FACTS, [make_fact(1), make_fact(2)])
    assert (
        main(
            [
                "follow",
                "customers",
                f"--facts={tmp_path}/facts",
                f"--store={tmp_path}/store",
            ]
        )
        == 0
    )
    assert Store(spark, f"{tmp_path}/store")[CUSTOMER].count() == 2


def test_query_accepts_parameters_as_cli_options(spark, tmp_path):
    folder = write_exports(tmp_path, pricing_facts=[make_fact(1), make_fact(2)])
    assert (
        main(
            [
                "query",
                "shortest_path",
                folder,
                "--source=2",
                "--target=1",
                f"--save={folder}/path",
            ]
        )
        == 0
    )
    assert [
        row.node_id for row in sorted(spark.read.parquet(f"{folder}/path").collect())
    ] == ["2", "milk", "1"]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog())
