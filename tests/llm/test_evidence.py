"""Tests that the evidence model attributes labels to words. Texts and insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm.evidence import fit_evidence_model
from lakewright.llm.words import VocabularyFeatures, TokenizedTexts
from tests.llm.support import generate_text


def counted(texts, labels):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    return words, *fit_evidence_model(
        words, VocabularyFeatures(words, 4), np.array(labels, bool)
    )


def evidence_scores(model, text):
    return model.of_words(VocabularyFeatures(TokenizedTexts(pa.array([text])), 4)).max(
        1
    )


def test_cooccurring_neutral_word_scores_lower_than_insults():
    suffixes = ["grubnik"] * 16 + ["grubnik 1234"] * 4 + ["5678"] * 4 + [""] * 176
    texts = [
        f"{generate_text(60, seed)} {suffix}" for seed, suffix in enumerate(suffixes)
    ]
    _, model, _ = counted(texts, [bool(suffix) for suffix in suffixes])
    insult_score, rare_insult_score, neutral_score, unknown_score = evidence_scores(
        model, "grubnik 1234 5678 0909"
    )
    assert insult_score > rare_insult_score > 2 * neutral_score and unknown_score == 0


def test_held_out_scores_exclude_evidence_from_same_text():
    texts = ["1234", "1234", *(generate_text(20, seed) for seed in range(40))]
    _, model, held_out_scores = counted(texts, [True] * 2 + [False] * 40)
    assert evidence_scores(model, "1234") > 1 and not held_out_scores[:2].any()


@pytest.mark.parametrize("label", [False, True])
def test_handles_single_class_and_empty_texts(label):
    words, model, held_out_scores = counted(
        ["a b", "", None, "a c", "a b"], [label] * 5
    )
    assert (
        held_out_scores.shape == (len(words), 2) and np.isfinite(held_out_scores).all()
    )
    assert (evidence_scores(model, "a") > 0) == label
