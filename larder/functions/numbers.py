"""Sort keys for floating-point scores, and deterministic pseudorandom numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, shiftrightunsigned, xxhash64


def rounded_sort_key(value: Column | str, decimals: int) -> Column:
    """Scale a non-negative `value` by `10**decimals` and round half up to an integer.

    Ranking on this key prevents floating-point summation error from breaking ties. `round` would do
    the same, but allocates a decimal object per row and is several times slower.
    """
    column = col(value) if isinstance(value, str) else value
    return floor(column * 10.0**decimals + 0.5)


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52
