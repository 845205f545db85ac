"""Tests for the pipeline from raw documents to training sequences, and for every corpus job on empty tables."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from larder.llm import queries
from larder.plans.scratch import materialize
from tests.llm.corpus import make_edge_case_rows, generate_text, table, tokenizer_file
from tests.llm.test_toxicity import generate_toxic_text

JOBS = [
    queries.pseudonymized_documents,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.quality_scores,
    queries.document_shards,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.token_counts,
    corpus_pipeline.run,
]
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "row": "string",
        "score": "string",
        "first": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# The insults and the card number are synthetic.
INJECTED_DOCUMENTS = {
    500: f"{generate_text(500, 80)} 1d10t bado s t u p i d",
    501: generate_text(501, 2_000),
    502: generate_text(501, 2_000).upper() + " again",
    503: f"{generate_text(503, 50)} {generate_text(777, 15)}",
    504: f"{generate_text(504, 50)} 4111111111111111",
}
ROWS = (
    [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 40))
        for i in range(400)
    ]
    + list(INJECTED_DOCUMENTS.items())
    + make_edge_case_rows()
)


def write_tables(folder, **rows: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no_corpus"))


@pytest.mark.runs(*JOBS, on=["no_corpus"])
def test_empty_input_returns_no_rows(result):
    assert result.count() == 0


def test_pseudonymization_updates_character_counts(spark):
    texts = [f"born on 1 May {year}" for year in range(1980, 1990)]
    rows_without_pii = [(-2, None, 0), (-1, "no date", None)]
    rows = [*rows_without_pii, *((i, text, len(text)) for i, text in enumerate(texts))]
    docs = table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    pseudonymized = sorted(
        corpus_pipeline.replace_personal_data(spark, docs, "").collect()
    )
    assert pseudonymized[:2] == rows_without_pii and all(
        row.n_chars == len(row.text) for row in pseudonymized[2:]
    )
    assert {row.n_chars for row in pseudonymized[2:]} != {len(texts[0])}


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    folder = write_tables(
        tmp_path, documents=ROWS, labels=labels, benchmark=[(1, generate_text(777, 15))]
    )
    inputs = []

    def capture_input(stage):
        def wrapper(session, docs, tables):
            inputs.append(materialize(docs))
            return stage(session, docs, tables)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, folder)

    assert all(docs.columns == list(SCHEMAS["documents"]) for docs in inputs)
    removed_ids = [
        sorted(row.doc_id for row in old.exceptAll(new).collect())
        for old, new in zip(inputs, inputs[1:])
    ]
    assert removed_ids == [
        [*range(0, 400, 4), 500],
        [502, 1_001, 1_002, 1_050],
        [503],
        [504],
    ]
    assert (
        chunks.filter("start = 0").count() == inputs[-1].count() == inputs[-2].count()
    )
    token_bytes = b"".join(
        chunk.ids for chunk in chunks.filter("doc_id = 504").orderBy("start").collect()
    )
    tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_file(queries.PACKING_TOKENIZER))
    )
    text = tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
    assert text != INJECTED_DOCUMENTS[504] and re.fullmatch(
        rf"{generate_text(504, 50)} 4\d{{15}}", text
    )
