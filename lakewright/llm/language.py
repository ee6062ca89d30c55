"""Word- and document-level language identification with a linear-chain CRF."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakewright.llm.corpus import with_result_fields
from lakewright.llm.crf import forward_backward
from lakewright.llm.training import (
    Adam,
    collect_texts,
    sample_labelled_documents,
    scatter_add_rows,
)
from lakewright.llm.words import (
    LETTERS,
    VocabularyFeatures,
    TokenizedTexts,
    map_texts,
    counts_to_offsets,
    find_runs,
)

UNDETERMINED = "und"
FEATURE_BUCKETS = 2**17
NGRAM_BYTES = 3
LEXICON_WORDS = 500
# Batch size and sequence length in words; about half the sequences simulate a language switch.
BATCH_SEQUENCES, SEQUENCE_WORDS = 256, 16
RESULT_SCHEMA = """lang_pred string, score double,
    segments array<struct<start: int, end: int, lang: string>>"""


@dataclass
class LanguageModel:
    """Language labels, hashes of each language's most frequent words, and CRF weights."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: dict[str, np.ndarray]

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """Return a (word, language) indicator matrix of lexicon membership."""
        return np.stack(
            [np.isin(hashes, lexicon) for lexicon in self.lexicons], 1, dtype=np.float32
        )

    def emissions(
        self, subword_hashes: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
    ) -> np.ndarray:
        """Compute (word, language) emission scores from affix, n-gram and lexicon features."""
        byte_scores = sum(
            self.weights["pieces"].take(hashes % FEATURE_BUCKETS, 0)
            for hashes in subword_hashes
        )
        return (
            np.add.reduceat(byte_scores, offsets[:-1])
            + in_lexicon @ self.weights["lexicons"]
        )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3_000,
    max_bytes: int = 6 * 2**20,
    steps: int = 150,
) -> LanguageModel:
    """Fit a CRF on ``docs`` and their language ``labels`` (``doc_id``, ``label``).

    Training uses at most ``max_examples`` whole documents and ``max_bytes`` of text, balanced across
    languages. Each document has a single label, so transitions are learned from sequences that
    splice together words from two documents. Training maximizes their conditional likelihood.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, balanced=True)
    texts, doc_labels = collect_texts(sample, max_bytes)
    words = _words(texts)
    if not len(words):
        return LanguageModel([], [], {})
    languages, label_ids = np.unique(np.array(doc_labels, str), return_inverse=True)
    vocab = VocabularyFeatures(words, NGRAM_BYTES)
    word_labels = label_ids[words.row]
    n_languages = len(languages)
    lexicons = [
        _most_frequent_words(vocab, word_labels == language)
        for language in range(n_languages)
    ]
    input_dims = {
        "pieces": FEATURE_BUCKETS,
        "lexicons": n_languages,
        "transitions": n_languages,
    }
    weights = {
        name: np.zeros((dim, n_languages), np.float32)
        for name, dim in input_dims.items()
    }
    model = LanguageModel(languages.tolist(), lexicons, weights)
    optimizer = Adam(weights, {"pieces": 0.02, "lexicons": 0.02, "transitions": 0.05})
    rng = np.random.default_rng(0)
    for _ in range(steps):
        batch = _sample_spliced_sequences(len(words), rng)
        optimizer.step(
            _compute_gradients(model, vocab, vocab.of_word[batch], word_labels[batch])
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns without a shuffle.

    Forward-backward runs over each text without truncation. ``segments`` holds monolingual spans as
    code point offsets. ``lang_pred`` is the language with the highest expected fraction of words,
    with ties broken alphabetically, and ``score`` is that fraction. The result is ``und``, 0 and no
    segments if the text is null or has no letters, or if the model had no training data. Results
    depend only on the text, so duplicate rows get identical results. Empty input gives empty output.
    """
    chunk_bytes = 2**24 // max(len(model.languages), 4)
    predictions = map_texts(
        lambda texts: _predict_languages(model, texts),
        RESULT_SCHEMA,
        chunk_bytes=chunk_bytes,
    )
    return with_result_fields(docs, predictions)


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words; texts without letters produce no tokens."""
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    masked_texts = texts.take(pa.array(np.arange(len(texts)), mask=~has_letter))
    return TokenizedTexts(masked_texts, LETTERS, split_long=True)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> tuple:
    words = _words(texts)
    if not len(words) or not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    vocab = VocabularyFeatures(words, NGRAM_BYTES)
    vocab_emissions = model.emissions(
        vocab.pieces, vocab.offsets, model.listed(vocab.whole)
    )
    emissions = vocab_emissions.take(vocab.of_word, 0)
    marginals, _ = forward_backward(
        emissions, words.counts, model.weights["transitions"]
    )
    expected_counts = scatter_add_rows(words.row, marginals, len(texts))
    languages = pa.array([*model.languages, UNDETERMINED])
    doc_preds = np.where(
        words.counts > 0, expected_counts.argmax(1), len(model.languages)
    )
    scores = np.minimum(expected_counts.max(1) / np.maximum(words.counts, 1), 1).round(
        5
    )
    word_preds = marginals.argmax(1)
    starts, ends = find_runs(word_preds, words.row)
    return (
        languages.take(doc_preds),
        scores,
        words.spans(starts, ends, lang=languages.take(word_preds[starts])),
    )


def _most_frequent_words(
    vocab: VocabularyFeatures, word_mask: np.ndarray
) -> np.ndarray:
    counts = np.bincount(vocab.of_word[word_mask], minlength=len(vocab.whole))
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return vocab.whole[top_ids[counts[top_ids] > 1]]


def _sample_spliced_sequences(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample sequences of word indices, each one random span or two spliced together."""
    first_start, second_start = rng.integers(n_words, size=(2, BATCH_SEQUENCES, 1))
    splice_point = rng.integers(1, 2 * SEQUENCE_WORDS, size=(BATCH_SEQUENCES, 1))
    offsets = np.arange(SEQUENCE_WORDS)
    return (
        np.where(offsets < splice_point, first_start, second_start) + offsets
    ) % n_words


def _compute_gradients(
    model: LanguageModel,
    vocab: VocabularyFeatures,
    batch: np.ndarray,
    labels: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute gradients as expected minus observed feature counts, averaged over the sequences."""
    word_ids = batch.ravel()
    columns, word_idx = vocab.columns_of(word_ids)
    subword_hashes = vocab.pieces[:, columns]
    in_lexicon = model.listed(vocab.whole[word_ids])
    emissions = model.emissions(
        subword_hashes, counts_to_offsets(vocab.sizes[word_ids]), in_lexicon
    )
    lengths = np.full(len(batch), batch.shape[1])
    d_emissions, d_transitions = forward_backward(
        emissions, lengths, model.weights["transitions"]
    )
    d_emissions[np.arange(len(word_ids)), labels.ravel()] -= 1
    np.subtract.at(d_transitions, (labels[:, :-1], labels[:, 1:]), 1)
    d_subwords = d_emissions[np.tile(word_idx, len(subword_hashes))]
    grads = {
        "pieces": scatter_add_rows(
            subword_hashes.ravel() % FEATURE_BUCKETS, d_subwords, FEATURE_BUCKETS
        ),
        "lexicons": in_lexicon.T @ d_emissions,
        "transitions": d_transitions,
    }
    return {name: grad / len(batch) for name, grad in grads.items()}
