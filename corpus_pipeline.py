"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory (see
`larder.llm.queries`). Every stage except the last preserves its input columns. Null and empty texts pass the
filters and are treated as duplicates of each other. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from larder.llm.decontamination import remove_contaminated
from larder.llm.pseudonyms import pseudonymize_text
from larder.llm.queries import (
    pack_with_checksums,
    get_pseudonym_key,
    read_table,
    read_training_labels,
)
from larder.llm.simhash import remove_near_duplicates
from larder.llm.toxicity import remove_toxic, train_toxicity_model
from larder.plans.scratch import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `labels` table and drop documents it flags as toxic after word restoration."""
    return remove_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the document with the smallest ID in each near-duplicate cluster."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the `benchmark` table."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in each document's text without dropping any rows.

    Pseudonymizing a date can change the text length, so `n_chars`, if present, is adjusted by the difference.
    """
    pseudonymized = docs.select(
        struct("*").alias("old"),
        pseudonymize_text("text", get_pseudonym_key(spark))["text"].alias("text"),
    )
    updated_doc = col("old").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars",
            expr("old.n_chars + coalesce(length(text) - length(old.text), 0)"),
        )
    return pseudonymized.select(updated_doc.alias("new")).select("new.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs as chunks with their positions in the packed training sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous)
    return docs
