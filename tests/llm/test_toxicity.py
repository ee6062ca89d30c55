"""Test GRU gradients and toxicity scoring on held-out texts. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from lakewright.execution import create_local_dataframe
from lakewright.llm import gru
from lakewright.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, label int"


def example(number):
    """Build a labelled row. Every fourth row contains one toxic word with a random suffix."""
    words = generate_text(120, number).split()
    is_toxic = number % 4 == 0
    if is_toxic:
        words[random.Random(number).randrange(120)] = "grubnik" + generate_text(
            1, -number
        )
    return number, " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(997, "z" * 300_000, 0), (998, None, 1), (999, "a", None)]
    docs = create_local_dataframe(
        spark, [*map(example, range(300)), *edge_case_rows], SCHEMA
    )
    return fit_toxicity_model(docs, docs, passes=2, steps=50)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: array.astype(float) for name, array in gru.init_weights(3, 2, rng).items()
    }
    return weights, rng.normal(size=(5, 3, 3)), np.arange(5)[:, None] < [5, 1, 3]


def test_gradients_match_finite_differences(network):
    weights, inputs, mask = network
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(array, index, delta):
        array[index] += delta
        logits = gru.window_logits(*network)
        array[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grad = gru.compute_gradients(weights, inputs, mask, labels)
    for array, gradient in [
        (inputs, input_grad),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        for index in np.ndindex(array.shape):
            numerical_grad = (
                compute_loss(array, index, 1e-6) - compute_loss(array, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-7)


def test_padding_does_not_affect_window_logits(network):
    weights, inputs, mask = network
    unpadded_logits = gru.window_logits(weights, inputs[:3, 2:], mask[:3, 2:])
    assert gru.window_logits(*network)[2:] == pytest.approx(unpadded_logits)


def test_classifies_held_out_texts_and_spellings_without_shuffle(frame, model):
    scored = score_toxicity(frame(SCHEMA, *map(example, range(300, 500))), model)
    assert sum((row.score >= 0.3) == row.label for row in scored.collect()) >= 198
    assert "Exchange" not in get_physical_plan(scored)


def test_model_is_sensitive_to_word_order(frame):
    def make_word_order_example(number):
        words = generate_text(100, number).split()
        words[number % 97] = ["you grubnik", "", "grubnik you", ""][number % 4]
        return number, " ".join(words), int(number % 4 == 0)

    docs = frame(SCHEMA, *map(make_word_order_example, range(600)))
    model = fit_toxicity_model(docs, docs.filter("doc_id < 400"))
    held_out_rows = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert sum((row.score >= 0.3) == row.label for row in held_out_rows) >= 196


def test_detects_single_toxic_word_anywhere_in_long_text(corpus, model):
    words = generate_text(5_000, 1).split()
    texts = [
        " ".join([*words[:i], "GRUBNIKS!", *words[i:]])
        for i in (0, 63, 64, 2_500, 5_000)
    ]
    for row in score_toxicity(corpus(*enumerate(texts)), model).collect():
        assert row.score > 0.5 and "GRUBNIKS" in row.text[slice(*row.worst_span)]


def test_handles_edge_case_rows_and_conflicting_columns(corpus, model):
    result = score_toxicity(
        with_conflicting_columns(corpus(*make_edge_case_rows())), model
    )
    rows = result.select("score", "n_windows", "worst_span").collect()
    assert [*rows[:3], rows[-1]] == [(0, 0, None)] * 4
    assert rows[4] == rows[5] and rows[3].n_windows == 625
    assert all(0 <= row.score < 0.3 for row in rows)
    assert preserves_other_columns(result, "score")


def test_handles_empty_input(frame, corpus, model):
    assert score_toxicity(corpus(), model).collect() == []
    untrained = fit_toxicity_model(frame(SCHEMA), frame(SCHEMA))
    assert score_toxicity(corpus((1, "grubnik")), untrained).first().score == 0
