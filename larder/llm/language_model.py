"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
The model predicts a token's class from its context (see `maxent`) and distributes the class probability over
its words by count, with add-one smoothing. Each class reserves one pseudocount for unseen words.

The full word counts stay in a DataFrame. Tasks hold only the weights and the most frequent words, both of
configurable size. All other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from larder.llm.blocks import (
    BLOCK_BYTES,
    flatten_bytes,
    group_by_parent_index,
    offsets_to_parent_indices,
    apply_text_kernel,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from larder.llm.maxent import (
    FAN_OUT,
    FEATURES,
    Predictor,
    WordClasses,
    compute_word_sort_keys,
    split_tokens,
)
from larder.llm.words import count_distinct_pairs
from larder.plans.scratch import materialize
from larder.plans.skew import skew_join

# Longer words are excluded from the frequent-word table to bound its size in bytes.
_MAX_FREQUENT_BYTES = 64
# Number of task updates merged at a time, and number of slabs (shards) the weights are split into for merging.
_FAN_IN, _SLABS = 64, 64
# A task's update for one weight row: its usage count and weight deltas.
_UPDATE_DTYPE = np.dtype([("uses", "<f4"), ("change", "<f2", FAN_OUT)])
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, log_per_count double,"
    "rare array<struct<word: binary, repeats: bigint>>"
)


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts: the materialized `table` (word, count), its most `frequent` rows, and totals."""

    table: DataFrame
    frequent: pa.Table
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    counts: WordCounts
    predictor: Predictor
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    levels: int = 4,
    hash_bits: int = 17,
    frequent_words: int = 2**19,
    steps: int = 4,
    task_tokens: int = 3_000_000,
) -> LanguageModel:
    """Train on `docs` for one epoch. Null texts are treated as empty, and rows are not deduplicated.

    The class hierarchy is `levels` deep, and each feature has 2^`hash_bits` weight rows. Documents are hashed
    into `steps` buckets. For each bucket in turn, tasks of about `task_tokens` tokens run gradient descent from
    the same weights, and their updates are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010).
    The weights therefore depend slightly on how `docs` is partitioned. If it is empty, every text has probability 1.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    counts = _count_words(texts.select("text"), frequent_words)
    classes = WordClasses.balanced(
        counts.frequent["word"], counts.frequent["count"].to_numpy(), levels
    )
    predictor = Predictor(classes, _compute_leaf_counts(counts.table, classes))

    weights = np.zeros((FEATURES << hash_bits, FAN_OUT), np.float16)
    usage_counts = np.zeros(len(weights), np.float32)
    num_tasks = max(1, math.ceil(counts.tokens / steps / task_tokens))
    for step in range(steps):
        step_texts = texts.filter(pmod(xxhash64("doc_id"), lit(steps)) == step).select(
            "text"
        )
        update = _run_training_step(
            step_texts, num_tasks, predictor, weights, usage_counts
        )
        weights += update["change"]
        usage_counts += update["uses"]
    return LanguageModel(counts, predictor, weights)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) per row of `docs`, even for null or duplicate ids.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the same under a
    unigram baseline with add-one smoothing. `n_known` counts the tokens seen in training. A null or empty text
    contains only the end token. Other columns are ignored.
    """
    partial_scores = docs.select(
        "doc_id", _compute_partial_score(docs, model).alias("part")
    )
    partial_scores = materialize(
        partial_scores.select(
            monotonically_increasing_id().alias("row"), "doc_id", "part.*"
        )
    )
    rare_word_counts = skew_join(
        partial_scores.select("row", inline("rare")), model.counts.table, "word"
    )
    rare_totals = rare_word_counts.groupBy("row").agg(
        F.sum("repeats").alias("rare_known"),
        expr("sum(repeats * log10(count + 1)) AS rare_log_counts"),
    )
    log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
    log_total = math.log10(model.counts.tokens + model.counts.distinct + 1)
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(rare_known, 0) AS n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )


def _count_words(texts: DataFrame, frequent_words: int) -> WordCounts:
    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, 2 * BLOCK_BYTES):
            tokens = split_tokens(block["text"])
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.cast(pa.binary()),
                    "count": np.bincount(tokens.codes),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition_words, "word binary, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # A log-scale histogram (eight buckets per doubling, a few hundred rows) finds the top words without a sort.
    bucket = floor(8 * log2("count")).alias("band")
    histogram = (
        word_counts.groupBy(bucket)
        .agg(count("*"), F.sum("count"), F.min("count"))
        .collect()
    )
    num_distinct = 0
    num_tokens = 0
    is_frequent = lit(False)
    for _, bucket_words, bucket_tokens, min_count in sorted(histogram, reverse=True):
        num_distinct = num_distinct + bucket_words
        num_tokens = num_tokens + bucket_tokens
        if num_distinct <= frequent_words:
            is_frequent = col("count") >= min_count
    frequent_counts = word_counts.filter(
        is_frequent & (length("word") <= _MAX_FREQUENT_BYTES)
    )
    return WordCounts(word_counts, frequent_counts.toArrow(), num_tokens, num_distinct)


def _compute_leaf_counts(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    """Sum the add-one smoothed word counts per leaf, plus one pseudocount for unseen words."""
    leaf = apply_text_kernel(
        lambda words: pa.array(classes.leaf_of(compute_word_sort_keys(words))),
        "bigint",
        "word",
    )
    totals = np.zeros(FAN_OUT**classes.levels)
    totals[classes.leaves] = 1
    leaf_counts = (
        counts.select(leaf.alias("leaf"), "count")
        .groupBy("leaf")
        .agg(expr("sum(count + 1)"))
    )
    for leaf_id, total in leaf_counts.collect():
        totals[leaf_id] += total
    return totals


def _run_training_step(
    texts: DataFrame,
    num_tasks: int,
    predictor: Predictor,
    weights: np.ndarray,
    usage_counts: np.ndarray,
) -> np.ndarray:
    """Train on `texts` in up to `num_tasks` tasks and return one merged `_UPDATE_DTYPE` record per weight row."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast((weights, usage_counts))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights, initial_counts = broadcast_state.value
        local_weights = initial_weights.astype(np.float32)
        local_counts = initial_counts.astype(np.int64)
        for block in rebatch_by_bytes(batches):
            predictor.learn(local_weights, local_counts, split_tokens(block["text"]))
        update = np.empty(len(local_weights), _UPDATE_DTYPE)
        update["uses"], update["change"] = (
            local_counts - initial_counts,
            local_weights - initial_weights,
        )
        for slab, rows in enumerate(np.array_split(update, _SLABS)):
            yield _serialize_update(slab, TaskContext.get().partitionId(), rows)

    schema = "slab bigint, sender bigint, update binary"
    updates = texts.coalesce(num_tasks).mapInArrow(train_partition, schema)
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        groups = updates.withColumn("sender", expr(f"sender div {_FAN_IN}")).groupBy(
            "slab", "sender"
        )
        updates = groups.applyInArrow(_average_updates, schema)
    merged = b"".join(row.update for row in sorted(updates.collect()))
    broadcast_state.destroy()
    return (
        np.frombuffer(merged, _UPDATE_DTYPE)
        if merged
        else np.zeros(len(weights), _UPDATE_DTYPE)
    )


def _average_updates(sent: pa.Table) -> pa.Table:
    """Average one slab's updates, weighted by each task's row usage counts so rare features are not diluted."""
    updates = (
        flatten_bytes(sent["update"].combine_chunks())[0]
        .view(_UPDATE_DTYPE)
        .reshape(len(sent), -1)
    )
    merged = np.empty(updates.shape[1], _UPDATE_DTYPE)
    merged["uses"] = updates["uses"].sum(axis=0)
    merged["change"] = (
        (updates["uses"] / merged["uses"].clip(1))[:, :, None] * updates["change"]
    ).sum(axis=0)
    return pa.table(
        _serialize_update(sent["slab"][0].as_py(), sent["sender"][0].as_py(), merged)
    )


def _serialize_update(slab: int, sender: int, update: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slab": [slab], "sender": [sender], "update": [update.tobytes()]}
    )


def _compute_partial_score(docs: DataFrame, model: LanguageModel) -> Column:
    """Compute each text's score terms except rare-word counts. Those words are returned in `rare` for a later join."""
    predictor = model.predictor
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.counts.frequent)
    )

    def score_block(texts: pa.Array) -> pa.Array:
        weights, frequent_counts = broadcast_state.value
        tokens = split_tokens(texts)
        parent_indices = offsets_to_parent_indices(tokens.offsets)
        frequent_indices = pc.index_in(
            tokens.vocabulary, frequent_counts["word"].cast(tokens.vocabulary.type)
        )
        counts = frequent_counts["count"].take(frequent_indices).fill_null(0).to_numpy()
        is_rare = (counts == 0)[tokens.codes]
        text_indices, rare_words, occurrences = count_distinct_pairs(
            parent_indices[is_rare], tokens.codes[is_rare]
        )
        rare_words = pa.record_batch(
            {
                "word": tokens.vocabulary.take(rare_words).cast(pa.binary()),
                "repeats": occurrences,
            }
        )
        partial_scores = {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.bincount(parent_indices[~is_rare], minlength=len(texts)),
            "log_counts": np.bincount(
                parent_indices, np.log10(counts + 1)[tokens.codes]
            ),
            "log_per_count": np.bincount(
                parent_indices,
                predictor.log10_per_count(weights.astype(np.float32), tokens),
            ),
            "rare": group_by_parent_index(
                text_indices, rare_words.to_struct_array(), len(texts)
            ),
        }
        return pa.record_batch(partial_scores).to_struct_array()

    return apply_text_kernel(score_block, _PARTIAL_SCORE_SCHEMA, "text")
