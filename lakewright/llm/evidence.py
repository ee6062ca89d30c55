"""Count-based log-odds for the words and character n-grams that indicate a positive document.

Labels apply to whole documents. If a positive document gave full credit to all of its features, its
many rare words would look as predictive as the few that matter. Instead, it gives full credit only
to the feature that scores highest on the other documents, and proportional credit to the rest.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from lakewright.llm.words import (
    VocabularyFeatures,
    TokenizedTexts,
    distinct,
    ragged_indices,
)

# A feature's minimum document frequency, and the pseudo-count that smooths it to the base rate.
MIN_DOCUMENTS, PRIOR_DOCUMENTS = 2, 4
REFINEMENTS = 2
FOLDS = 10

# A document's sparse feature vector, as (feature indices, weights).
FeatureOccurrences = tuple[np.ndarray, np.ndarray]


@dataclass
class EvidenceModel:
    """The hashed features that predict the positive label, with their log-odds."""

    features: pd.Index
    log_odds: np.ndarray

    def of_words(self, vocab: VocabularyFeatures) -> np.ndarray:
        """Return each word's whole-word log-odds and highest n-gram log-odds; 0 if unknown."""
        feature_indices = map(self.features.get_indexer, [vocab.whole, *vocab.pieces])
        return _look_up_log_odds(self.log_odds, feature_indices, vocab).take(
            vocab.of_word, 0
        )


def fit_evidence_model(
    words: TokenizedTexts, vocab: VocabularyFeatures, is_positive: np.ndarray
) -> tuple[EvidenceModel, np.ndarray]:
    """Fit the model and return it with out-of-fold ``of_words`` scores for the training texts.

    Each text is scored from counts that exclude its own fold, to mimic scoring unseen text.
    """
    feature_groups = [vocab.whole, *vocab.pieces]
    features = distinct(np.concatenate([distinct(group) for group in feature_groups]))
    feature_indices = [
        np.searchsorted(features, group).astype(np.int32) for group in feature_groups
    ]

    def extract_features(row: int) -> FeatureOccurrences:
        vocab_ids = distinct(vocab.of_word[words.offsets[row] : words.offsets[row + 1]])
        columns, _ = vocab.columns_of(vocab_ids)
        occurrences = np.concatenate(
            [
                feature_indices[0][vocab_ids],
                *(group[columns] for group in feature_indices[1:]),
            ]
        )
        indices, counts = np.unique(occurrences, return_counts=True)
        # A stem gets more weight if several distinct words in the document share it.
        return indices, np.sqrt(counts).astype(np.float32)

    def count_features(rows: Iterable[int]) -> np.ndarray:
        doc_freq, negative_weights = counts = np.zeros((2, len(features)), np.float32)
        for row in rows:
            indices, weights = extract_features(row)
            doc_freq[indices] += 1
            if not is_positive[row]:
                negative_weights[indices] += weights
        return counts

    positive_docs = {row: extract_features(row) for row in np.flatnonzero(is_positive)}
    totals = count_features(range(len(is_positive)))
    oof_scores = np.empty((len(words), 2), np.float32)
    for fold in range(FOLDS):
        train_positives = [
            doc for row, doc in positive_docs.items() if row % FOLDS != fold
        ]
        log_odds = _log_odds(
            train_positives,
            *(totals - count_features(range(fold, len(is_positive), FOLDS)))
        )
        in_fold = words.row % FOLDS == fold
        oof_scores[in_fold] = _look_up_log_odds(log_odds, feature_indices, vocab)[
            vocab.of_word[in_fold]
        ]
    log_odds = _log_odds(list(positive_docs.values()), *totals)
    return (
        EvidenceModel(pd.Index(features[log_odds > 0]), log_odds[log_odds > 0]),
        oof_scores,
    )


def _log_odds(
    positive_docs: list[FeatureOccurrences],
    doc_freq: np.ndarray,
    negative_weights: np.ndarray,
) -> np.ndarray:
    """Estimate how much each feature raises the log-odds of the positive label."""
    if not positive_docs:
        return np.zeros(len(doc_freq), np.float32)
    feature_idx, weights = map(np.concatenate, zip(*positive_docs))
    doc_idx, _ = ragged_indices(
        np.array([len(indices) for indices, _ in positive_docs])
    )
    class_ratio = (weights.sum() + 1) / (negative_weights.sum() + 1)
    negative_prior = PRIOR_DOCUMENTS / (1 + class_ratio)
    positive_prior = negative_prior * class_ratio
    negative_scores = np.log1p(np.maximum(negative_weights, 0) / negative_prior)
    credit = weights
    for _ in range(REFINEMENTS):
        leave_one_out = np.maximum(
            np.bincount(feature_idx, credit)[feature_idx] - credit, 0
        )
        scores = np.log1p(leave_one_out / positive_prior) - negative_scores[feature_idx]
        max_scores = np.zeros(len(positive_docs))
        np.maximum.at(max_scores, doc_idx, scores)
        credit = weights * np.exp(scores - max_scores[doc_idx])
    log_odds = (
        np.log1p(np.bincount(feature_idx, credit, len(doc_freq)) / positive_prior)
        - negative_scores
    )
    return np.where(doc_freq >= MIN_DOCUMENTS, np.maximum(log_odds, 0), 0).astype(
        np.float32
    )


def _look_up_log_odds(
    log_odds: np.ndarray,
    feature_indices: Iterable[np.ndarray],
    vocab: VocabularyFeatures,
) -> np.ndarray:
    """Return each vocabulary entry's whole-word and highest n-gram log-odds; index -1 maps to 0."""
    table = np.append(log_odds, 0).astype(np.float32)
    word_scores, *ngram_scores = (table[group] for group in feature_indices)
    return np.column_stack(
        [word_scores, np.maximum.reduceat(np.max(ngram_scores, 0), vocab.offsets[:-1])]
    )
