"""Test the additive model and quality scoring on held-out rows."""

import numpy as np
import pyarrow as pa
import pytest

from lakewright.execution import create_local_dataframe
from lakewright.llm.additive import fit_additive
from lakewright.llm.quality import FEATURES, fit_quality_model, measure, score_quality
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, label int"


def example(number):
    """Build a labelled row. Even-numbered rows contain deliberately low-quality text."""
    text = generate_text(30 + number % 50, number)
    corrupted = [
        text.upper(),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        "buy now " * 30,
    ]
    return (number, text, 1) if number % 2 else (number, corrupted[number // 2 % 4], 0)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_local_dataframe(spark, map(example, range(200)), SCHEMA)
    return fit_quality_model(docs, docs)


def test_pairwise_term_learns_interaction_missed_by_main_effects():
    features = np.random.default_rng(0).random((4_000, 4))
    labels = (features[:, 1] > 0.5) != (features[:, 3] > 0.5)
    main_effects, pairwise = (
        fit_additive(features[:3_000], labels[:3_000], 30, n_pairs)
        for n_pairs in (0, 1)
    )

    def accuracy(model):
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    assert accuracy(main_effects) < 0.6 and accuracy(pairwise) > 0.94
    assert pairwise.terms[-1].features == (1, 3)


def test_features_are_computed_independently_per_text():
    texts = pa.array(["go", "Go go go.\ngo go 12", None])
    features = dict(zip(FEATURES, measure(texts)[1], strict=True))
    expected = {
        "words": 6,
        "digits": 2 / 18,
        "distinct_words": 4 / 6,
        "finished_lines": 0.5,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert measure(texts[1:2]).tolist() == measure(texts)[1:2].tolist()
    assert not measure(texts)[2].any()


def test_classifies_held_out_documents_without_shuffle(frame, model):
    scored = score_quality(frame(SCHEMA, *map(example, range(200, 300))), model)
    assert all((row.score >= 0.5) == row.label for row in scored.collect())
    assert "Exchange" not in get_physical_plan(scored)


def test_handles_edge_case_rows_and_conflicting_columns(corpus, model):
    trailing_spam_row = (9, generate_text(300, 0) + " buy now" * 9_000)
    result = score_quality(
        with_conflicting_columns(corpus(*make_edge_case_rows(), trailing_spam_row)),
        model,
    )
    scores = [row.score for row in result.collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.5
    assert scores[0] == scores[1] and scores[4] == scores[5]
    assert preserves_other_columns(result, "score")


def test_handles_empty_input_and_single_class_labels(frame, model):
    assert score_quality(frame(SCHEMA), model).collect() == []
    docs = frame(SCHEMA, (1, "a", 1), (2, None, 1), (3, "b", None))
    assert (
        score_quality(docs, fit_quality_model(docs, frame(SCHEMA))).first().score == 0.5
    )
    assert score_quality(
        docs, fit_quality_model(docs, docs)
    ).first().score == pytest.approx(0.75)
