"""Test forward-backward against brute force, and language identification on held-out texts."""

from itertools import product

import numpy as np
import pytest

from lakewright.execution import create_local_dataframe
from lakewright.llm.crf import forward_backward
from lakewright.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    SYLLABLES,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, label string"


def make_examples(doc_ids, n_words):
    languages = list(SYLLABLES)
    return [
        (i, generate_text(n_words, i, languages[i % 3]), languages[i % 3])
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_local_dataframe(
        spark,
        [*make_examples(range(60), 100), (98, None, "en"), (99, "a", None)],
        SCHEMA,
    )
    return fit_language_model(docs, docs, steps=40)


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for rows in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(rows))), int)
        scores = emissions[rows, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_identifies_language_of_held_out_texts(frame, model):
    rows = identify_languages(
        frame(SCHEMA, *make_examples(range(100, 190), 6)), model
    ).collect()
    assert all(row.lang_pred == row.label and row.score > 0.8 for row in rows)


def test_detects_code_switching_and_learns_self_transitions(corpus, model):
    parts = [
        generate_text(30, 200, "el").upper(),
        generate_text(10, 201, "de"),
        generate_text(60, 202),
    ]
    text = ", ".join(parts)
    row = identify_languages(corpus((1, text)), model).first()
    assert [(text[start:end], lang) for start, end, lang in row.segments] == [
        *zip(parts, ["el", "de", "en"])
    ]
    assert (row.lang_pred, row.score) == ("en", pytest.approx(0.6, abs=0.02))
    assert model.weights["transitions"].argmax(1).tolist() == [0, 1, 2]


def test_predictions_are_consistent_across_chunks(corpus, model):
    docs = corpus(*[(1, generate_text(2_000, 0, "el")), (2, "42")] * 400).coalesce(1)
    results = (
        identify_languages(docs, model)
        .select("doc_id", "lang_pred", "segments")
        .distinct()
    )
    assert sorted(row[:2] for row in results.collect()) == [(1, "el"), (2, "und")]


def test_handles_edge_case_rows_and_conflicting_columns(corpus, model):
    late_switch_row = (
        9,
        f"{generate_text(2_000, 0, 'de')} {generate_text(9_000, 0, 'el')}",
    )
    result = identify_languages(
        with_conflicting_columns(
            corpus(*make_edge_case_rows(), (8, "12 € 😀"), late_switch_row)
        ),
        model,
    )
    rows = result.select("lang_pred", "score", "segments").collect()
    assert [*rows[:3], *rows[9:11]] == [("und", 0, [])] * 5
    assert rows[4] == rows[5] and [rows[3].lang_pred, rows[-1].lang_pred] == [
        "en",
        "el",
    ]
    assert preserves_other_columns(result, "score", "segments")


def test_handles_empty_input(frame, corpus, model):
    assert identify_languages(corpus(), model).collect() == []
    untrained = fit_language_model(frame(SCHEMA), frame(SCHEMA))
    assert identify_languages(corpus((1, "word")), untrained).first()[2:] == (
        "und",
        0,
        [],
    )
