"""Registry of the built-in queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from larder.queries import (
    baskets,
    loading,
    models,
    network,
    places,
    similarity,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, baskets, similarity, network, places, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
