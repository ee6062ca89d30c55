"""Score document quality with an additive model over full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewright.llm.additive import AdditiveModel, fit_additive
from lakewright.llm.corpus import with_result_fields
from lakewright.llm.training import sample_labelled_documents
from lakewright.llm.words import (
    TokenizedTexts,
    byte_class,
    changes,
    ngram_hashes,
    map_texts,
    find_runs,
)

BYTE_CLASSES = {
    "upper_case": byte_class(rb"[A-Z]"),
    "lower_case": byte_class(rb"[a-z\x80-\xff]"),
    "digits": byte_class(rb"[0-9]"),
    "stops": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "markup": byte_class(rb"[|<>\[\]{}\\/_=]"),
    "symbols": byte_class(rb"[#$%&*+@^~]"),
}
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "capitalised_words",
    "words_ending_in_a_letter",
    "immediate_repeats",
    "distinct_words",
    "commonest_word",
    "distinct_trigrams",
    "commonest_trigram",
    "words_per_line",
    "finished_lines",
    "distinct_lines",
    "commonest_line",
)
LINE_BYTES = byte_class(rb"[^\r\n]")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    cycles: int = 60,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit a model on ``docs`` and ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    Spark extracts features for at most ``max_examples`` labelled documents; only their ``FEATURES``
    are collected. With a single class, every text scores the smoothed class prior; with none, 0.5.
    """
    features = map_texts(
        lambda texts: measure(texts).T, " double, ".join(FEATURES) + " double"
    )
    sample = with_result_fields(
        sample_labelled_documents(docs, labels, max_examples), features
    )
    table = sample.select("doc_id", "label", *FEATURES).toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive(
        feature_matrix, (table["label"].to_numpy() == 1).astype(float), cycles, pairs
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, without a shuffle.

    The score depends only on the full text, so equal texts get equal scores. A null text is treated
    as empty, with all features zero. Empty input returns an empty result.
    """
    prediction = map_texts(
        lambda texts: [model.probabilities(measure(texts))], "score double"
    )
    return with_result_fields(docs, prediction)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text; most are fractions of its bytes, words or lines."""
    words = TokenizedTexts(texts)
    lines = TokenizedTexts(texts, LINE_BYTES)
    n_texts = len(texts)
    byte_masks = {
        name: np.frombuffer(lookup, bool) for name, lookup in BYTE_CLASSES.items()
    }
    n_bytes = np.diff(words.text_offsets)
    bin_indices = np.repeat(np.arange(n_texts) * 256, n_bytes) + words.data[:-8]
    histogram = np.bincount(bin_indices, minlength=n_texts * 256).reshape(n_texts, 256)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    starts_trigram = words.remaining() >= 3

    def mean_per_text(tokens: TokenizedTexts, values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.row, values, n_texts) / np.maximum(tokens.counts, 1)

    columns = [
        *(
            histogram[:, mask].sum(1) / np.maximum(n_bytes, 1)
            for mask in byte_masks.values()
        ),
        words.counts,
        mean_per_text(words, word_lengths),
        mean_per_text(words, word_lengths <= 3),
        mean_per_text(words, byte_masks["upper_case"][words.data[words.starts]]),
        mean_per_text(words, byte_masks["lower_case"][words.data[words.ends - 1]]),
        mean_per_text(words, ~changes(hashes, words.row)),
        *_repetition_ratios(hashes, words.row, n_texts),
        *_repetition_ratios(
            ngram_hashes(hashes, 3)[starts_trigram], words.row[starts_trigram], n_texts
        ),
        words.counts / np.maximum(lines.counts, 1),
        mean_per_text(lines, byte_masks["stops"][lines.data[lines.ends - 1]]),
        *_repetition_ratios(lines.hashes(), lines.row, n_texts),
    ]
    return np.column_stack(columns)


def _repetition_ratios(
    hashes: np.ndarray, row: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fractions of distinct hashes and of repeats of its most frequent hash."""
    run_starts, run_ends = find_runs(
        np.sort((row << 40) | (hashes >> np.uint64(24)).astype(np.int64))
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, row[run_starts], run_ends - run_starts - 1)
    n_hashes = np.maximum(np.bincount(row, minlength=n_texts), 1)
    return (
        np.bincount(row[run_starts], minlength=n_texts) / n_hashes,
        max_repeats / n_hashes,
    )
