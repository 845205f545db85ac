"""Bloom filtering that keeps rows with no possible match out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words. Once it is reached, more keys only raise the false positive rate.
MAX_WORDS = 2**20
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `key` into possible matches and definite non-matches in `build_df` (about `count` rows).

    Uses a broadcast Bloom filter, so `rows` are not shuffled. Both inputs should be cheap to read again.
    """
    hash_expr = f"xxhash64({', '.join(f'try_cast({name} AS {dict(build_df.dtypes)[name]})' for name in key)})"
    num_words = min(MAX_WORDS, 2 ** (count // _KEYS_PER_WORD).bit_length())
    word_index = expr(f"pmod({hash_expr}, {num_words})")
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bits_expr}) AS _mask")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"(({bits_expr}) & ~coalesce(_mask, 0L)) = 0")
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)
