"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import deobfuscation, queries
from larder.llm.deobfuscation import deobfuscate_text
from larder.llm.toxicity import remove_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

INSULTS = ["idiot", "stupid", "moron", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!D!OT!!": "idiot",
    "$tup1d,": "stupid",
    "s t u p i d": "stupid",
    "m.o.r.o.n": "moron",
    "m 0 r 0 n": "moron",
    "l - o - s - e - r": "loser",
    "looooserrr": "loser",
    "iiddiioott": "idiot",
    "w0rthl3ssss": "worthless",
    "wor-thless": "worthless",
    "id iot": "idiot",
    "stu\npid": "stupid",
    "wor thl ess": "worthless",
    "idiot moron": "idiot moron",
    "m*ron": "moron",
    "mоrоn": "moron",
    "Room 101, (too) good.": "room 101 too good",
}


def generate_toxic_text(seed: int) -> str:
    first_insult, second_insult = random.Random(seed).sample(INSULTS, 2)
    return f"{generate_text(seed, 20)} {first_insult} {generate_text(seed + 1_000, 20)} {second_insult}"


def generate_non_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} room {seed} too good"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_non_toxic_text(i))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    labels += [(0, 0), (1, 0), (None, 1), (301, None), (9_999, 1), (1_000, 0)]
    docs = with_clashing_columns(
        make_documents(
            spark,
            rows + [row for row in make_edge_case_rows() if len(row[1] or "") < 9_999],
        )
    )
    return train_toxicity_model(docs, table(spark, "doc_id bigint, toxic int", labels))


def path_cost(model, lattice, arcs: tuple[int, ...]) -> int:
    total = sum(lattice.costs[arc] for arc in arcs)
    context = 0
    for symbol in (lattice.symbols[arc] for arc in arcs if lattice.readings[arc]):
        if symbol or context:
            total += model.costs[model.rows(context), symbol]
            context = (context * 32 + symbol) % 32**5 if symbol else 0
    return total


@settings(deadline=None, database=None)
@given(st.lists(st.text("sto10 .$é", min_size=1, max_size=6), min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(model, spans):
    for span, decoded in zip(spans, model.characters.decode(spans), strict=True):
        lattice = deobfuscation._Lattice([span])
        paths = list(
            product(
                *map(range, lattice.first_arc, lattice.first_arc + lattice.arc_count)
            )
        )
        costs = [path_cost(model.characters, lattice, path) for path in paths]
        best_decodings = (
            lattice.readings[list(path[:-1])]
            for path, cost in zip(paths, costs)
            if cost == min(costs)
        )
        assert decoded in {
            "".join(chr(cp) for cp in code_points if cp)
            for code_points in best_decodings
        }


def test_deobfuscation_restores_obfuscated_words_and_preserves_plain_words(
    spark, model
):
    rows = [(i, f"bado {text} kela") for i, text in enumerate(OBFUSCATIONS)] + [
        (99, None),
        (100, generate_text(0, 3_000)),
    ]
    restored = (
        make_documents(spark, rows)
        .select("doc_id", deobfuscate_text("text", model.characters))
        .collect()
    )
    expected = [f"bado {words} kela" for words in OBFUSCATIONS.values()] + [
        "",
        generate_text(0, 3_000),
    ]
    assert [text for _, text in sorted(restored)] == expected


def test_fragments_are_not_merged_across_texts(model):
    words = model.characters.restore(
        pa.array([b"bado id", b"", b"iot kela", b"id iot"])
    )
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "bado",
        "id",
        "iot",
        "kela",
        "idiot",
    ]
    assert words.offsets.tolist() == [0, 2, 2, 4, 5]
    assert model.characters.restore(pa.array([b"", b" "])).offsets.tolist() == [0, 0, 0]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_text(1, 50_000)} 1d10t ba l o s e r",
        "$tup1d mooooron",
        f"{'z ' * 2_000} bado w0rthl3ss m.o.r.o.n",
    ]
    assert all(
        row.score > 0.5
        for row in score_toxicity(
            make_documents(spark, list(enumerate(texts))), model
        ).collect()
    )


def test_removes_only_toxic_rows_and_preserves_edge_case_rows(spark, model):
    clean_rows = make_edge_case_rows() + [
        (i, generate_non_toxic_text(i)) for i in range(500, 560)
    ]
    docs = with_clashing_columns(
        make_documents(
            spark, clean_rows + [(i, generate_toxic_text(i)) for i in range(600, 620)]
        )
    )
    assert_same_rows(
        remove_toxic(docs, model).collect(),
        with_clashing_columns(make_documents(spark, clean_rows)).collect(),
    )


def test_model_trained_without_labels_removes_no_rows(spark):
    docs = make_documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    model = train_toxicity_model(docs, table(spark, "doc_id bigint, toxic int", []))
    assert remove_toxic(docs, model).count() == 2


def test_predicts_held_out_labels_on_sample_data(spark, medium):
    scores = queries.toxicity_scores(spark, medium).join(
        queries.read_table(spark, medium, "labels"), "doc_id"
    )
    assert (
        scores.filter("held_out").selectExpr("avg(int(predicted = toxic))").first()[0]
        >= 0.97
    )
