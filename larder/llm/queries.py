"""Predefined corpus jobs. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding), each at `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, lit, size

from larder.llm import (
    decontamination,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from larder.llm.pseudonyms import pseudonymize
from larder.llm.tokens import Tokenizer, count_tokens
from larder.llm.vector_dedup import near_duplicate_vectors
from larder.plans.scratch import create_temp_folder
from larder.sources.files import new_run_path

SEQUENCE_LENGTH = 1_024
END_OF_DOCUMENT_ID = 0
CONTEXT_LIMIT = 4_096
QUALITY_THRESHOLD = 0.3
SHARD_BYTES = 16 * 2**20
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.larder.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize PII in each document and return the text with the count and list of replacements."""
    docs = pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", size("pii").cast("bigint").alias("n_replaced"), "pii"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=7)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.counts.tokens).cast("bigint").alias("train_tokens")
    scores = language_model.score_likelihood(docs, model).withColumn(
        "held_out", is_held_out
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and hash of matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_with_checksums(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and predict whether it passes, training on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder)
    grades = labels.selectExpr("doc_id", "quality AS grade", "quality = 1 AS good")
    ranker = quality.train_ranker(docs, quality.preferences_from_grades(grades))
    scored = quality.rate_quality(
        docs, ranker, verdicts=grades, passing_score=QUALITY_THRESHOLD
    )
    return scored.select(
        *_build_prediction_columns(QUALITY_THRESHOLD), "strength", "quantile"
    )


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards to `<output>/<time>` and return each document's size and shard metadata."""
    output = new_run_path(output or create_temp_folder(spark, "shards"))
    manifest, sharded_docs = sharding.write_shards(
        read_table(spark, folder, "documents"), output, SHARD_BYTES
    )
    doc_sizes = sharded_docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "shard_id"
    )
    return doc_sizes.join(manifest, "shard_id").select(
        "doc_id", "n_bytes", *manifest.columns
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and predict whether it is toxic, training on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, read_training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        *_build_prediction_columns(toxicity.THRESHOLD)
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and component id, marking the first vector of each group as `kept`."""
    groups = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        _tokenizer(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training split of the labels. The rest are held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_label_held_out())


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `packing.pack_documents` with this module's settings and add a CRC-32 of each piece's token ids."""
    pieces = packing.pack_documents(
        docs,
        _tokenizer(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in `PSEUDONYM_SECRET_CONF`, or log a warning and fall back to an insecure default."""
    if key := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
    )
    return INSECURE_DEFAULT_KEY


def _tokenizer(name: str, tokenizer_dir: str | None) -> Tokenizer:
    return Tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_label_held_out() -> Column:
    return _in_fold(0, of=5)


def _build_prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
