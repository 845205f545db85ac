"""Load purchase, address and location exports into a stored graph, and analyse it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from larder.analytics.catalog import ANALYSES, run_analysis
from larder.graph import audit
from larder.graph.bulk_files import export_graph
from larder.graph.load import load_graph
from larder.graph.model import EdgeType, get_edge_type
from larder.pipeline import EXAMPLE_CUSTOMERS, run_pipeline
from larder.queries.catalog import catalog
from larder.session import build_session
from larder.sources.exports import ADDRESSES, FACTS, GAZETTEER, Exports
from larder.sources.store import Store
from larder.streaming.counts import bought_together_job, daily_edges_job
from larder.streaming.graph import customers_job, graph_job
from larder.streaming.networks import networks_job
from larder.streaming.runner import read_stream

_FACT_JOBS = {
    "graph": graph_job,
    "customers": customers_job,
    "bought-together": bought_together_job,
    "daily-edges": daily_edges_job,
    "networks": networks_job,
}
_OPTION_TYPES = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    Sequence[EdgeType]: lambda names: [
        get_edge_type(name) for name in names.split(",")
    ],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _run_pipeline(arguments: argparse.Namespace) -> int:
    """Load the graph, verify it, run every core analysis and store each result."""
    paths = arguments.facts, arguments.customer_locations, arguments.locations
    summary = run_pipeline(
        build_session(), *paths, arguments.output, tuple(arguments.path_between)
    )
    summary.orderBy("stage_no").show(truncate=False)
    return 0 if summary.filter("status = 'failed'").isEmpty() else 1


def _load(arguments: argparse.Namespace) -> None:
    """Upsert one batch of exports into a stored graph and show the change report."""
    spark = build_session()
    paths = {
        FACTS: arguments.facts,
        ADDRESSES: arguments.customer_locations,
        GAZETTEER: arguments.locations,
    }
    audit.change_report(
        load_graph(Exports(spark, paths), Store(spark, arguments.store))
    ).orderBy("element").show()


def _run_export(arguments: argparse.Namespace) -> None:
    """Export a stored graph as validated CSV files for import into a graph database."""
    store = _open_existing_store(arguments.store)
    export_graph(store.spark, store, arguments.output)


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates a store as fact files arrive in a directory."""
    spark = build_session()
    job = _FACT_JOBS[arguments.job](
        read_stream(spark, FACTS, arguments.facts, arguments.files_per_batch)
    )
    job.start(Store(spark, arguments.store), arguments.every).awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query on a directory of exports."""
    _write_or_show(
        arguments.function(
            build_session(), arguments.folder, **_get_options(arguments)
        ),
        arguments.save,
    )


def _run_analysis(arguments: argparse.Namespace) -> None:
    """Run one analysis on a stored graph, without reading any export."""
    store = _open_existing_store(arguments.store, arguments.version)
    _write_or_show(
        run_analysis(store, arguments.name, **_get_options(arguments)), arguments.save
    )


def _expire_versions(arguments: argparse.Namespace) -> None:
    """Expire all but the latest versions of a store and list the unreferenced directories."""
    for directory in _open_existing_store(arguments.store).expire(arguments.keep):
        print(directory)


def _open_existing_store(path: str, version: int | None = None) -> Store:
    store = Store(build_session(), path, version)
    if not store.version:
        raise SystemExit(f"{path} holds no graph")
    return store


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=60)


def _get_options(arguments: argparse.Namespace) -> dict[str, Any]:
    return {name: getattr(arguments, name) for name in arguments.options}


def _add_subcommands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable[..., DataFrame]],
    inputs: int,
) -> Iterator[argparse.ArgumentParser]:
    """Add and yield a subparser per function, with an option for each parameter after the first `inputs`."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME", dest="name")
    for name, function in functions.items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=function.__doc__
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of showing some",
        )
        options = list(inspect.signature(function).parameters.values())[inputs:]
        subparser.set_defaults(
            function=function, options=[option.name for option in options]
        )
        for option in options:
            converter = _OPTION_TYPES.get(get_type_hints(function)[option.name], str)
            option_kwargs = (
                {"required": True}
                if option.default is option.empty
                else {"default": option.default}
            )
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", type=converter, **option_kwargs
            )
        yield subparser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    input_flags = "--facts", "--customer-locations", "--locations"
    run_parser = add_command("run", _run_pipeline, *input_flags, "--output")
    run_parser.add_argument(
        "--path-between",
        nargs=2,
        type=int,
        default=EXAMPLE_CUSTOMERS,
        metavar="CUSTOMER_ID",
    )
    add_command("load", _load, *input_flags, "--store")
    add_command("export", _run_export, "--store", "--output")

    follow_parser = add_command("follow", _run_stream, "--facts", "--store")
    follow_parser.add_argument("job", choices=_FACT_JOBS)
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    follow_parser.add_argument("--files-per-batch", type=int)

    expire_parser = add_command("expire", _expire_versions, "--store")
    expire_parser.add_argument("--keep", type=int, required=True, metavar="VERSIONS")

    for query_parser in _add_subcommands(
        add_command("query", _run_query), catalog(), inputs=2
    ):
        query_parser.add_argument(
            "folder", help="holds <table>.parquet for each table that the query reads"
        )
    for analysis_parser in _add_subcommands(
        add_command("analyse", _run_analysis), ANALYSES, inputs=1
    ):
        analysis_parser.add_argument("--store", required=True, metavar="PATH")
        analysis_parser.add_argument(
            "--version", type=int, help="an earlier version of the store"
        )
    return parser
