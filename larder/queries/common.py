"""Shared helpers for reading query inputs and resolving output paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.graph.derive import DerivedGraph
from larder.graph.load import load_graph
from larder.plans.scratch import create_temp_folder
from larder.sources.exports import FACTS, Exports
from larder.sources.files import new_run_path
from larder.sources.store import Store, Table

NEXT_DELIVERY_SUFFIX = "_next"
# Models are trained on data before this date and evaluated on data from this date onwards.
EVALUATION_CUTOFF = date(2024, 10, 1)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return Exports.in_folder(spark, folder)[FACTS]


def read_graph(spark: SparkSession, folder: str) -> DerivedGraph:
    return DerivedGraph(Exports.in_folder(spark, folder))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or create_temp_folder(spark, "output")


def run_folder(spark: SparkSession, output: str | None) -> str:
    return new_run_path(resolve_output_folder(spark, output))


def open_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, resolve_output_folder(spark, output))


def load_store(
    spark: SparkSession, folder: str, output: str | None, *tables: Table
) -> Store:
    """Load `tables` into the store at `output` and return the store."""
    return load_graph(
        Exports.in_folder(spark, folder), open_store(spark, output), tables
    )
