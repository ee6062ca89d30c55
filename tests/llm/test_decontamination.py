"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm.automaton import build_automaton
from lakewright.llm.decontamination import decontaminate
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def sliding_windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, min_words, min_coverage):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(min_words, math.ceil(min_coverage * len(tokenize(item_text))))
        for i, window in enumerate(sliding_windows(words, size) if size else []):
            if window in sliding_windows(tokenize(item_text), size):
                matched_positions.update(range(i, i + size))
                matched_ids.add(str(item_id))
    remaining_words = [
        word for i, word in enumerate(words) if i not in matched_positions
    ]
    return len(words), len(matched_positions), sorted(matched_ids), remaining_words


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.integers(-1, 2), max_size=150),
)
@settings(deadline=None, database=None)
def test_automaton_tracks_longest_match(items, tokens):
    items = [*items, [0, 1, 2]]
    substrings = {
        ngram
        for item in items
        for size in range(13)
        for ngram in sliding_windows(item, size)
    }
    expected = [
        max(
            size
            for size in range(min(end, 12) + 1)
            if (*tokens[end - size : end],) in substrings
        )
        for end in range(1, len(tokens) + 1)
    ]
    automaton = build_automaton(items, [1] * len(items))
    assert automaton.match(np.array(tokens, int), 12)[1].tolist() == expected


@pytest.mark.parametrize(
    ("min_coverage", "block_bytes"), [(1.0, 10**6), (0.5, 10**6), (1.0, 100)]
)
def test_decontamination_matches_brute_force(corpus, frame, min_coverage, block_bytes):
    rng = random.Random(1)

    def make_text(n_words):
        words = rng.choices(["a", "A", "b,", "É", "é"], k=n_words)
        return "".join(word + rng.choice(" \n-") for word in words)

    items = [
        (item_id, make_text(size))
        for item_id, size in enumerate([0, 4, 5, 6, 7, 9, 30, 30], 7)
    ]
    rows = [(doc_id, make_text(rng.randrange(150))) for doc_id in range(40)]
    result = decontaminate(
        corpus(*rows), frame(ITEM_SCHEMA, *items), 6, min_coverage, block_bytes
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, tokenize(row.text))
        for row in result.collect()
    }
    assert actual == {
        doc_id: brute_force(text, items, 6, min_coverage) for doc_id, text in rows
    }
    assert sum(n_hit > 0 for _, n_hit, _, _ in actual.values()) > 10


def test_removes_only_matched_passage_without_shuffle(corpus, frame):
    docs = corpus((1, "Über uns. WHAT is two + two? Next\nline."), (2, "What is two?"))
    result = decontaminate(docs, frame(ITEM_SCHEMA, (9, "what is two two")))
    assert [(row.text, row.removed_spans) for row in result.collect()] == [
        ("Über uns. Next\nline.", [(10, 27)]),
        ("What is two?", []),
    ]
    plan = get_physical_plan(result.filter("n_hit > 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_handles_edge_cases_and_conflicting_columns(corpus, frame, block_bytes):
    suffix = " ".join(generate_text(30_000, 4).split()[-12:])
    items_df = frame(
        ITEM_SCHEMA,
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, "?"),
        (None, generate_text(60, 7)),
    )
    result = decontaminate(
        with_conflicting_columns(corpus(*make_edge_case_rows())),
        items_df,
        block_bytes=block_bytes,
    )
    rows = result.collect()
    matches = {row.doc_id: (row.n_hit, row.item_ids) for row in rows if row.n_hit}
    assert matches == {4: (12, ["1"]), None: (60, [])} and len(rows) == len(
        make_edge_case_rows()
    )
    assert {(row.doc_id, row.text) for row in rows if not row.n_hit} <= set(
        make_edge_case_rows()
    )
    assert preserves_other_columns(result, "n_words", "item_ids")


def test_handles_empty_corpus_or_benchmark(corpus, frame):
    assert decontaminate(corpus(), frame(ITEM_SCHEMA, (1, "a"))).collect() == []
    (row,) = decontaminate(corpus((1, "a b")), frame(ITEM_SCHEMA)).collect()
    assert (row.text, row.n_words, row.n_hit, row.item_ids) == ("a b", 2, 0, [])
