"""A keyed permutation of tuples of bounded integers, implemented with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.columns import let

_ROUNDS = 10


def field(value: Column, *intervals: tuple[int, int]) -> Column:
    """Encode `value` for permutation within the first closed interval containing it. If none does, it stays fixed."""

    def encode_field(low: Column, size: int) -> Column:
        return struct(value - low, low, lit(size)).cast(
            "struct<digit: int, low: int, size: int>"
        )

    cases = [
        when(value.between(low, high), encode_field(lit(low), high - low + 1))
        for low, high in intervals
    ]
    return coalesce(*cases, encode_field(value, 1))


def permute(fields: Column, key: Column) -> Column:
    """Map an array of `field`s to new values within their intervals. The mapping is a bijection for a given `key`.

    Uses an alternating Feistel network whose halves are the fields at even and odd indices. Each round adds
    offsets to one half, modulo the field sizes. The offsets derive from the SHA-256 of the key and the other half.
    """

    def apply_network(inputs: Column) -> Column:
        def apply_round(digits: Column, round_num: Column) -> Column:
            other_half = F.filter(digits, lambda _, i: (i + round_num) % 2 == 1)
            digest = sha2(
                concat_ws(
                    ":",
                    inputs.key,
                    round_num.cast("string"),
                    other_half.cast("array<string>"),
                ),
                256,
            )

            def shift_digit(round_digest: Column, digit: Column, i: Column) -> Column:
                shifted = (
                    digit + shiftrightunsigned(xxhash64(round_digest, i), 2)
                ) % inputs.fields[i]["size"]
                return when((i + round_num) % 2 == 0, shifted.cast("int")).otherwise(
                    digit
                )

            return let(
                digest,
                lambda round_digest: transform(
                    digits, lambda digit, i: shift_digit(round_digest, digit, i)
                ),
            )

        digits = aggregate(
            sequence(lit(1), lit(_ROUNDS)),
            inputs.fields.digit.cast("array<int>"),
            apply_round,
        )
        return zip_with(digits, inputs.fields.low, lambda digit, low: digit + low)

    return let(struct(fields.alias("fields"), key.alias("key")), apply_network)
