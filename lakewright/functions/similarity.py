"""Similarity scoring of a query block against a corpus block within a Spark task.

A measure builds a scorer once per corpus block. The scorer takes a query block and k, and yields
candidates: scored pairs that include each query's top k matches.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.functions.vectors import to_normalized_matrix

# Query row indices, corpus row indices and scores, sorted by query row and then by corpus row.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
Scorer = Callable[[pa.Table, int], Iterator[Candidates]]

# Scores are ranked at a precision of six decimal places.
RANK_SCALE = 1_000_000

# Approximate number of pairs or postings scored per batch.
_PAIRS_PER_BATCH = 250_000
# Minimum fill ratio for accumulating postings in a dense matrix instead of by sorting.
_DENSITY_THRESHOLD = 1 / 8
# Approximate cost of one weight lookup, relative to accumulating one posting.
_LOOKUP_COST = 16


class SimilarityMeasure(NamedTuple):
    """A scorer factory, its input array column, and the score threshold a match must exceed."""

    prepare: Callable[[pa.Table], Scorer]
    feature: str
    floor: float


def _top_k_candidates(
    matrix: np.ndarray, k: int, threshold: float = -np.inf
) -> Candidates:
    """Return each row's top k entries above ``threshold``, plus possible ties at six decimals."""
    n_cols = matrix.shape[1]
    kth_best = np.partition(matrix, -min(k, n_cols), axis=1)[:, [-min(k, n_cols)]]
    flat_indices = np.flatnonzero(
        matrix > np.maximum(kth_best - 2 / RANK_SCALE, threshold)
    )
    return *np.divmod(flat_indices, n_cols), matrix.ravel()[flat_indices]


def _build_cosine_scorer(corpus: pa.Table) -> Scorer:
    corpus_matrix = to_normalized_matrix(corpus["vector"]).T
    batch_size = max(1, _PAIRS_PER_BATCH // len(corpus))

    def score_queries(queries: pa.Table, k: int) -> Iterator[Candidates]:
        query_matrix = to_normalized_matrix(queries["vector"])
        for start in range(0, len(query_matrix), batch_size):
            batch_rows, corpus_rows, scores = _top_k_candidates(
                query_matrix[start : start + batch_size] @ corpus_matrix, k
            )
            yield start + batch_rows, corpus_rows, scores

    return score_queries


class _InvertedIndex:
    """Inverted index that scores a pair by summing the weights of its shared terms.

    Query cost depends on the length of its terms' posting lists rather than the corpus size.
    """

    def __init__(self, corpus: pa.Table, as_cosine: bool = False):
        corpus_terms = corpus["terms"].combine_chunks()
        encoded = pc.dictionary_encode(corpus_terms.flatten())
        term_order = pc.sort_indices(encoded.indices).to_numpy()
        self._terms = encoded.dictionary
        self._width = len(corpus)
        self._counts = np.bincount(encoded.indices.to_numpy())
        self._ends = np.cumsum(self._counts)
        self._holders = pc.list_parent_indices(corpus_terms).to_numpy()[term_order]
        self._weights = np.ones(len(term_order))
        if "weights" in corpus.column_names:
            self._weights = (
                corpus["weights"].combine_chunks().flatten().to_numpy()[term_order]
            )
        self._sizes = (
            pc.list_value_length(corpus_terms).to_numpy().clip(1.0)
            if as_cosine
            else None
        )

    def __call__(self, queries: pa.Table, k: int) -> Iterator[Candidates]:
        query_terms = queries["terms"].combine_chunks()
        query_sizes = pc.list_value_length(query_terms).to_numpy().clip(1.0)
        vocab_indices = pc.index_in(query_terms.flatten(), self._terms)
        query_rows = (
            pc.list_parent_indices(query_terms)
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        term_ids = vocab_indices.drop_null().to_numpy().astype(np.int64)
        yield from self._contenders(query_rows, term_ids, query_sizes, k)

    def _contenders(
        self,
        query_rows: np.ndarray,
        term_ids: np.ndarray,
        query_sizes: np.ndarray,
        k: int,
    ) -> Iterator[Candidates]:
        cum_postings = np.cumsum(np.bincount(query_rows, self._counts[term_ids]))
        batch_starts = np.flatnonzero(
            np.diff(cum_postings[query_rows] // _PAIRS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(term_ids)]):
            yield self._add_up(
                query_rows[start:end], term_ids[start:end], query_sizes, k
            )

    def _add_up(
        self,
        query_rows: np.ndarray,
        term_ids: np.ndarray,
        query_sizes: np.ndarray,
        k: int,
    ) -> tuple:
        counts = self._counts[term_ids]
        query_range = np.arange(query_rows[0], query_rows[-1] + 1)
        postings = np.repeat(
            self._ends[term_ids] - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        pair_keys = (
            np.repeat((query_rows - query_range[0]) * self._width, counts)
            + self._holders[postings]
        )
        weights = self._weights[postings]
        n_cells = len(query_range) * self._width
        if len(pair_keys) >= _DENSITY_THRESHOLD * n_cells:
            matrix = np.bincount(pair_keys, weights, n_cells).reshape(
                len(query_range), self._width
            )
            if self._sizes is not None:
                matrix /= np.sqrt(query_sizes[query_range, None] * self._sizes)
            batch_rows, corpus_rows, scores = _top_k_candidates(matrix, k, 0.0)
            return query_range[batch_rows], corpus_rows, scores
        pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
        (batch_rows, corpus_rows), scores = np.divmod(
            pair_keys, self._width
        ), np.bincount(inverse, weights)
        if self._sizes is not None:
            scores /= np.sqrt(
                query_sizes[query_range[batch_rows]] * self._sizes[corpus_rows]
            )
        return query_range[batch_rows], corpus_rows, scores


class _MaxScoreIndex(_InvertedIndex):
    """Inverted index that uses MaxScore pruning to skip the posting lists of common terms.

    A term's k-th largest weight is a lower bound on the k-th best score. Terms whose maximum
    weights sum to less cannot put a row in the top k on their own, so they are looked up only for
    rows matched by the query's other terms. The result is exact.
    """

    def __init__(self, corpus: pa.Table):
        super().__init__(corpus)
        posting_term_ids = np.repeat(np.arange(len(self._counts)), self._counts)
        self._keys = posting_term_ids * self._width + self._holders
        self._ascending = self._weights[np.lexsort((self._weights, posting_term_ids))]

    def _contenders(
        self,
        query_rows: np.ndarray,
        term_ids: np.ndarray,
        query_sizes: np.ndarray,
        k: int,
    ) -> Iterator[Candidates]:
        is_skipped = self._skippable(query_rows, term_ids, len(query_sizes), k)
        n_skipped = np.bincount(query_rows[is_skipped], minlength=len(query_sizes))
        in_unpruned_query = n_skipped[query_rows] == 0
        skipped_terms = term_ids[is_skipped]
        skipped_ends = n_skipped.cumsum()
        yield from super()._contenders(
            query_rows[in_unpruned_query], term_ids[in_unpruned_query], query_sizes, k
        )
        is_essential = ~in_unpruned_query & ~is_skipped
        partial_scores = super()._contenders(
            query_rows[is_essential], term_ids[is_essential], query_sizes, self._width
        )
        for pair_query_rows, corpus_rows, scores in partial_scores:
            for offset in range(n_skipped[pair_query_rows].max(initial=0)):
                pending = np.flatnonzero(n_skipped[pair_query_rows] > offset)
                lookup_keys = (
                    skipped_terms[skipped_ends[pair_query_rows[pending]] - 1 - offset]
                    * self._width
                    + corpus_rows[pending]
                )
                positions = np.searchsorted(self._keys[:-1], lookup_keys)
                scores[pending] += np.where(
                    self._keys[positions] == lookup_keys, self._weights[positions], 0
                )
            yield pair_query_rows, corpus_rows, scores

    def _skippable(
        self, query_rows: np.ndarray, term_ids: np.ndarray, n_queries: int, k: int
    ) -> np.ndarray:
        counts = self._counts[term_ids]
        ends = self._ends[term_ids]
        lower_bounds = np.zeros(n_queries)
        max_weights = self._ascending[ends - 1]
        np.maximum.at(
            lower_bounds,
            query_rows[counts >= k],
            self._ascending[ends[counts >= k] - k],
        )
        order = np.lexsort((max_weights, query_rows))
        prefix_sums = np.append(0, max_weights[order].cumsum())
        is_nonessential = np.empty(len(term_ids), bool)
        upper_bounds = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(query_rows, query_rows)]
        )
        is_nonessential[order] = (
            upper_bounds < lower_bounds[query_rows] - 2 / RANK_SCALE
        )
        return is_nonessential & (
            counts
            > _LOOKUP_COST
            * np.bincount(query_rows, counts * ~is_nonessential)[query_rows]
        )


def _build_set_cosine_scorer(corpus: pa.Table) -> Scorer:
    return _InvertedIndex(corpus, as_cosine=True)


def _extract_word_sets(texts: pa.Table) -> pa.Table:
    """Extract each text's distinct words. Arrow tokenizes several times faster than Spark."""
    word_lists = pc.ascii_split_whitespace(texts["words"].combine_chunks())
    is_word = pc.not_equal(word_lists.flatten(), "")
    encoded = pc.dictionary_encode(word_lists.flatten().filter(is_word))
    stride = len(encoded.dictionary) + 1
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    pair_keys = np.sort(row_indices * stride + encoded.indices.to_numpy())
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) * stride).astype(
        np.int32
    )
    terms = pa.ListArray.from_arrays(
        offsets, encoded.dictionary.take(pair_keys % stride)
    )
    return pa.table({"terms": terms})


def _build_word_set_cosine_scorer(corpus: pa.Table) -> Scorer:
    scorer = _build_set_cosine_scorer(_extract_word_sets(corpus))
    return lambda queries, k: scorer(_extract_word_sets(queries), k)


# Cosine similarity of two ``vector`` columns, allowing any score or only positive scores.
COSINE = SimilarityMeasure(_build_cosine_scorer, "vector", -np.inf)
POSITIVE_COSINE = SimilarityMeasure(_build_cosine_scorer, "vector", 0.0)
# Cosine similarity of two sets of distinct ``terms``.
SET_COSINE = SimilarityMeasure(_build_set_cosine_scorer, "terms", 0.0)
# Cosine similarity of the word sets of two texts, each read from a ``words`` column.
WORD_SET_COSINE = SimilarityMeasure(_build_word_set_cosine_scorer, "words", 0.0)
# Sum of a corpus row's ``weights`` over the distinct ``terms`` it shares with the query.
WEIGHTED_OVERLAP = SimilarityMeasure(_MaxScoreIndex, "terms", 0.0)
