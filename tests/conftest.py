"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from larder.plans import scratch
from larder.session import build_session
from tests import samples
from tests.scale import plans_for_large_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs gain nothing from the optimising JIT compiler, and each spawns several processes.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                + " -Djdk.lang.Process.launchMechanism=vfork"
                * (sys.platform == "linux")
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_exports(tmp_path_factory.mktemp("empty"))


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    """Expand `@pytest.mark.runs(*queries, on=[dataset])` into one test per query and dataset."""
    if marker := metafunc.definition.get_closest_marker("runs"):
        cases = [
            (query, dataset) for dataset in marker.kwargs["on"] for query in marker.args
        ]
        metafunc.parametrize(
            "case",
            cases,
            ids=[f"{query.__name__}-{dataset}" for query, dataset in cases],
        )


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the queries of a module's selected tests concurrently, since a single query leaves most cores idle."""

    def run_query(query: Callable[..., DataFrame], folder: str) -> DataFrame:
        return scratch.materialize(query(spark, folder))

    items = [
        item
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    cases = dict.fromkeys(item.callspec.params["case"] for item in items)
    pool = ThreadPoolExecutor(6)
    yield {
        (query, dataset): pool.submit(
            run_query, query, request.getfixturevalue(dataset)
        )
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries: dict[tuple, Future], case: tuple) -> DataFrame:
    return started_queries[case].result()


@pytest.fixture
def folder(request: pytest.FixtureRequest, case: tuple) -> str:
    return request.getfixturevalue(case[1])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with plans_for_large_tables(spark):
        yield
