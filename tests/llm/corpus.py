"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba be do du fa fi ga go ka ke la li ma mo na ne pa pu ra ri sa so ta te va vi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two  Words",
    "ÄÖ äö İi ß   a b   x y \x1c\x85 😀 日本語 の 文",
    "nul \x00 inside\x00",
    "x" * 5_000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).repartition(partitions)


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return rows covering `EDGE_CASE_TEXTS`, a very long text, a null ID, a duplicate row and an ID with two texts."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 120_000)], first_id))
    duplicate = (first_id + 50, generate_text(-2, 30))
    return [
        *rows,
        (None, generate_text(-3, 30)),
        duplicate,
        duplicate,
        (-7, generate_text(-4, 30)),
        (-7, generate_text(-5, 30)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = """row record _record hash _HASH shard shard_id digest others found node first text_hash part position
        word count score strength bin toxic grade n_words spans n_tokens pii ids copies cell digest_1 _salt rank a.b"""
    return df.select("*", *(lit(name).alias(name) for name in names.split()))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def min_component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
