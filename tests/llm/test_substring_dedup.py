"""Test the FM-index and substring deduplication against brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakewright.llm import corpus as corpus_module
from lakewright.llm.corpus import select_keyed_texts
from lakewright.llm.fm_index import FMIndex, WaveletTree
from lakewright.llm.substring_dedup import (
    _route_windows,
    _assign_shards,
    remove_repeated_passages,
)
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, window):
    seen, deduped = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = text.split(), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        deduped[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ], len(removed)
    return deduped


def collect_remaining_words(df):
    return {row.doc_id: (row.text.split(), row.n_removed) for row in df.collect()}


@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
@settings(deadline=None, database=None)
def test_wavelet_tree_ranks_every_symbol(values):
    symbols = np.array(values)
    positions = np.arange(len(values) + 1)
    tree = WaveletTree(symbols)
    for symbol in range(max(values) + 1):
        expected = (symbols < symbol).sum() + np.append(0, np.cumsum(symbols == symbol))
        assert (
            tree.descend(np.full(len(positions), symbol), positions).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize("seed", range(40))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    depth = rng.randint(1, 12)
    weights = [1, 30, rng.choice([1, 30]), 3]
    text = rng.choices(range(-1, 3), weights, k=rng.choice([0, 1, 7, 63, 64, 255, 700]))
    query = rng.choices(range(-1, 4), [*weights, 1], k=rng.choice([0, 5, 400]))
    ngrams = {
        (*text[i : i + size],)
        for i in range(len(text) + 1)
        for size in range(depth + 1)
    }
    ngrams = {ngram for ngram in ngrams if -1 not in ngram}
    longest_matches = [
        max({(*query[i : i + size],) for size in range(depth + 1)} & ngrams, key=len)
        for i in range(len(query))
    ]
    lengths, rows = FMIndex(np.array(text, int), depth).matching_statistics(
        np.array(query, int)
    )
    assert lengths.tolist() == list(map(len, longest_matches))
    full_matches = {
        (match, row) for match, row in zip(longest_matches, rows) if len(match) == depth
    }
    assert (
        len(full_matches)
        == len(dict(full_matches))
        == len({row for _, row in full_matches})
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (6, 4), (20, 2)])
def test_dedup_matches_brute_force_across_shards(
    corpus, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(window)
    pool = [f"w{rng.randrange(vocabulary)}" for _ in range(900)]

    def make_text():
        starts = rng.sample(range(900), 3)
        return "\n".join(
            " ".join(pool[start : start + rng.randrange(45)]) for start in starts
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-50, 50), 40)]
    result = remove_repeated_passages(corpus(*rows), window, shard_words=200)
    assert collect_remaining_words(result) == brute_force(rows, window)


def test_handles_overlapping_repeats_within_a_document(corpus):
    rows = [
        (1, "la " * 300),
        (2, "do re mi " * 50),
        (3, generate_text(19, 1) + " x " + generate_text(19, 1)),
    ]
    assert collect_remaining_words(
        remove_repeated_passages(corpus(*rows))
    ) == brute_force(rows, 20)


def test_duplicate_texts_do_not_skew_shards(corpus):
    passages = select_keyed_texts(
        corpus(*((doc_id, generate_text(50, 0)) for doc_id in range(400)))
    )
    passages = passages.withColumn("offset", lit(0))
    shards = _assign_shards(
        passages, _route_windows(passages, 20, 8, 0), 20, shard_words=1_000
    )
    sizes = Counter(row.shard for row in shards.filter("judged").collect())
    assert sizes.total() == 400 and max(sizes.values()) < 50


def test_handles_edge_case_rows_and_conflicting_columns(corpus):
    suffix = " ".join(generate_text(30_000, 4).split()[-25:])
    rows = [*make_edge_case_rows(), (7, f"Né {suffix}\nend"), (None, suffix)]
    result = remove_repeated_passages(with_conflicting_columns(corpus(*rows)))
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [*make_edge_case_rows(), (7, "Né end"), (None, suffix)]
    )
    assert [row.removed_spans for row in actual if row.n_removed] == [
        [(3, 3 + len(suffix))]
    ]
    assert preserves_other_columns(result, "n_words", "n_removed")


def test_handles_empty_input(corpus):
    assert remove_repeated_passages(corpus()).collect() == []
