"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows.

Each word has two representations: the whole word and its subword pieces (affixes and character
n-grams). Each is a learned embedding plus one count-based feature, the toxicity ``evidence`` of the
word or of its most predictive piece. The count features make a few hundred labelled documents
sufficient; the embeddings and the recurrent layer capture context.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewright.llm import gru
from lakewright.llm.corpus import with_result_fields
from lakewright.llm.evidence import EvidenceModel, fit_evidence_model
from lakewright.llm.training import (
    Adam,
    collect_texts,
    sample_labelled_documents,
    scatter_add_rows,
    sigmoid,
)
from lakewright.llm.words import (
    ALPHANUMERIC,
    VocabularyFeatures,
    TokenizedTexts,
    distinct,
    ngram_hashes,
    map_texts,
    counts_to_offsets,
    ragged_indices,
    find_runs,
)

WINDOW_WORDS, WINDOW_STRIDE = 64, 48
HIDDEN, EMBEDDING_WIDTH = 12, 6
EMBEDDING_BUCKETS = 2**14
NGRAM_BYTES = 4
NETWORK_RATE, INPUT_NOISE = 0.007, 0.15
# Embeddings use plain SGD with weight decay, so only features useful across many windows persist.
EMBEDDING_RATES = {"words": 1.0, "pieces": 0.1}
EMBEDDING_DECAY = 0.01
TRAINING_WINDOWS, SCORING_WINDOWS = 96, 384
RESULT_SCHEMA = "score double, n_windows int, worst_span struct<start: int, end: int>"


@dataclass
class ToxicityModel:
    """Network weights, embeddings, and count-based evidence for words and subword pieces."""

    weights: gru.Weights
    evidence: EvidenceModel

    def embed(
        self, word_hashes: np.ndarray, piece_hashes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its subword pieces."""
        table = self.weights["pieces"]
        starts = counts_to_offsets(sizes)[:-1]
        piece_sums = (
            np.add.reduceat(table.take(hashes % len(table), 0), starts)
            for hashes in piece_hashes
        )
        word_embeddings = self.weights["words"][word_hashes % EMBEDDING_BUCKETS]
        return np.hstack(
            [word_embeddings, sum(piece_sums) / sizes[:, None]], dtype=np.float32
        )


class SlidingWindows:
    """Overlapping ranges of words that together cover every text."""

    def __init__(self, words: TokenizedTexts):
        overflow = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.counts = np.where(words.counts > 0, 1 - (-overflow // WINDOW_STRIDE), 0)
        self.row, window_idx = ragged_indices(self.counts)
        self.firsts = words.offsets[self.row] + window_idx * WINDOW_STRIDE
        self.ends = np.minimum(self.firsts + WINDOW_WORDS, words.offsets[self.row + 1])

    def grid(self, batch: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices of shape (step, window) and a mask that is False for padding."""
        positions = self.firsts[batch] + np.arange(WINDOW_WORDS)[:, None]
        return np.minimum(positions, self.ends[batch] - 1), positions < self.ends[batch]

    def logits(
        self, model: ToxicityModel, vocab: VocabularyFeatures, word_evidence: np.ndarray
    ) -> np.ndarray:
        """Compute each window's logit, given the evidence features of each word."""
        embeddings = model.embed(vocab.whole, vocab.pieces, vocab.sizes)
        logits = np.empty(len(self.row))
        for start in range(0, len(logits), SCORING_WINDOWS):
            batch = slice(start, start + SCORING_WINDOWS)
            positions, mask = self.grid(batch)
            inputs = embeddings.take(vocab.of_word[positions], 0), word_evidence.take(
                positions, 0
            )
            logits[batch] = gru.window_logits(
                model.weights, np.concatenate(inputs, 2), mask
            )
        return logits

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the top-scoring window's index for each text with words; ties go to the first."""
        return np.lexsort((-scores, self.row))[find_runs(self.row)[0]]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 12 * 2**20,
    passes: int = 4,
    steps: int = 75,
) -> ToxicityModel:
    """Train on ``docs`` using ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 for clean).

    Uses at most ``max_examples`` whole documents and ``max_bytes`` of text. Labels are
    document-level, so each of the ``passes`` selects every document's top-scoring window and trains
    on those for ``steps`` batches. If the training data has no words, all scores are near 0.
    """
    texts, label_values = collect_texts(
        sample_labelled_documents(docs, labels, max_examples), max_bytes
    )
    keep_mask = _near_dedup_mask(texts)
    words = _words(texts.filter(keep_mask))
    is_toxic = np.array(label_values)[keep_mask] == 1
    rng = np.random.default_rng(0)
    weights = gru.init_weights(2 * EMBEDDING_WIDTH + 2, HIDDEN, rng)
    gru.init_detector_units(weights, slice(2 * EMBEDDING_WIDTH, None))
    optimizer = Adam(weights, dict.fromkeys(weights, NETWORK_RATE))
    for table in EMBEDDING_RATES:
        weights[table] = np.zeros((EMBEDDING_BUCKETS, EMBEDDING_WIDTH), np.float32)
    if not len(words):
        weights["output_bias"] -= 20
        return ToxicityModel(
            weights, EvidenceModel(pd.Index([], np.int64), np.zeros(0))
        )

    vocab = VocabularyFeatures(words, NGRAM_BYTES)
    windows = SlidingWindows(words)
    pa.default_memory_pool().release_unused()
    evidence_model, word_evidence = fit_evidence_model(words, vocab, is_toxic)
    model = ToxicityModel(weights, evidence_model)
    window_scores = np.maximum.reduceat(word_evidence.max(1), windows.firsts)
    for pass_idx in range(passes):
        if pass_idx:
            window_scores = windows.logits(model, vocab, word_evidence)
        for batch in rng.choice(
            windows.highest(window_scores), (steps, TRAINING_WINDOWS)
        ):
            positions, mask = windows.grid(batch)
            inputs = vocab.of_word[positions], word_evidence[positions], mask
            gradients = _compute_gradients(
                model, vocab, *inputs, is_toxic[windows.row[batch]], rng
            )
            for table, rate in EMBEDDING_RATES.items():
                weights[table] -= (
                    rate * gradients.pop(table) + EMBEDDING_DECAY * weights[table]
                )
            optimizer.step(gradients)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``n_windows`` and ``worst_span`` columns without a shuffle.

    Every window is scored, regardless of text length. ``score`` is the highest window probability
    and ``worst_span`` is that window's code point range; ties go to the first. A null text or one
    without words has score 0, no windows and a null span. Results depend only on the text, so
    duplicate rows get identical results. Empty input produces empty output.
    """
    result = map_texts(
        lambda texts: _score_texts(model, texts), RESULT_SCHEMA, chunk_bytes=2**21
    )
    return with_result_fields(docs, result)


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC, split_long=True)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> tuple:
    words = _words(texts)
    vocab = VocabularyFeatures(words, NGRAM_BYTES)
    windows = SlidingWindows(words)
    logits = windows.logits(model, vocab, model.evidence.of_words(vocab))
    top_windows = windows.highest(logits)
    has_words = words.counts > 0
    scores = np.zeros(len(texts))
    scores[has_words] = sigmoid(logits[top_windows]).round(5)
    spans = words.spans(
        windows.firsts[top_windows], windows.ends[top_windows]
    ).flatten()
    return (
        scores,
        windows.counts,
        spans.take(pa.array(has_words.cumsum() - 1, mask=~has_words)),
    )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Mask out near-duplicates of earlier examples, whose rare words would inflate the evidence."""
    words = TokenizedTexts(texts)
    shingles = ngram_hashes(words.hashes(), 5)
    seen, keep_mask = set(), np.ones(len(texts), bool)
    for row, (start, count) in enumerate(zip(words.offsets, words.counts)):
        sketch = set(
            distinct(shingles[start : start + max(count - 4, 0)])[:16].tolist()
        )
        keep_mask[row] = len(sketch & seen) < 10
        seen |= sketch
    return keep_mask


def _compute_gradients(
    model: ToxicityModel,
    vocab: VocabularyFeatures,
    vocab_ids: np.ndarray,
    word_evidence: np.ndarray,
    mask: np.ndarray,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> gru.Weights:
    """Compute network and embedding gradients for a (step, window) batch of vocabulary ids."""
    flat_ids = vocab_ids.ravel()
    columns, word_idx = vocab.columns_of(flat_ids)
    piece_hashes = vocab.pieces[:, columns]
    word_hashes = vocab.whole[flat_ids]
    sizes = vocab.sizes[flat_ids]
    embeddings = model.embed(word_hashes, piece_hashes, sizes).reshape(
        *vocab_ids.shape, -1
    )
    inputs = np.concatenate([embeddings, word_evidence], 2)
    # Regularize with input noise so the model cannot memorize individual documents.
    inputs += INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
    gradients, d_inputs = gru.compute_gradients(
        model.weights, inputs, mask, is_toxic.astype(np.float32)
    )
    d_words, d_piece_means = np.split(d_inputs.reshape(len(flat_ids), -1)[:, :-2], 2, 1)
    d_pieces = (d_piece_means / sizes[:, None])[np.tile(word_idx, len(piece_hashes))]
    gradients["words"] = scatter_add_rows(
        word_hashes % EMBEDDING_BUCKETS, d_words, EMBEDDING_BUCKETS
    )
    gradients["pieces"] = scatter_add_rows(
        piece_hashes.ravel() % EMBEDDING_BUCKETS, d_pieces, EMBEDDING_BUCKETS
    )
    return gradients
