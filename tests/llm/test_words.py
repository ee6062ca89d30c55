"""Test vectorized text processing against plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakewright.llm.expressions import prefix_sums
from lakewright.llm.training import collect_texts, sample_labelled_documents
from lakewright.llm.words import VocabularyFeatures, TokenizedTexts, chunks

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab é😀\n\x00", max_size=40), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokens_hashes_and_spans_match_regex_tokenization(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    matches_by_text = [list(re.finditer(r"[^ \n]+", text or "")) for text in texts]
    expected = [match[0] for matches in matches_by_text for match in matches]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    indices = np.arange(len(words))
    assert words.spans(indices, indices + 1).to_pylist() == [
        [{"start": match.start(), "end": match.end()} for match in matches]
        for matches in matches_by_text
    ]


def test_splits_long_words_losslessly_at_character_boundaries():
    words = TokenizedTexts(pa.array([f"a {'漢' * 25} b", "c" * 64]), split_long=True)
    assert list(map(len, words.strings().to_pylist())) == [1, 10, 11, 4, 1, 32, 32]
    assert words.counts.tolist() == [5, 2]


def test_span_removal_preserves_remaining_text():
    words = TokenizedTexts(pa.array(["a  b\nc d", "é f", "g"]))
    removed, _, remaining = words.cut(
        *words.merge(np.array([1, 2, 5]), np.array([3, 3, 6]))
    )
    assert (removed.tolist(), remaining.to_pylist()) == (
        [2, 1, 0],
        ["a  d", "é ", None],
    )


def test_chunks_cover_all_rows_and_never_split_a_text():
    texts = pa.array(["aaaa", None, "b" * 100, "", "cc"])
    assert [texts[rows].to_pylist() for rows in chunks(texts, 8)] == [
        ["aaaa", None, "b" * 100],
        ["", "cc"],
    ]


def test_vocabulary_features_ignore_case_and_share_affixes():
    vocabulary = VocabularyFeatures(
        TokenizedTexts(pa.array(["Übung übung übel lung"])), 3
    )
    assert vocabulary.of_word.tolist() == [0, 0, 1, 2]
    first, second, third = np.split(vocabulary.pieces, vocabulary.offsets[1:-1], 1)
    assert len(set(first[0]) & set(second[0])) == len("üb".encode())
    assert len(set(first[1]) & set(third[1])) == len("ung")


def test_prefix_sums_handle_varying_array_lengths(frame):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 7, 8, 9)]
    df = frame("values array<int>", *zip(arrays)).select(prefix_sums(col("values")))
    assert [sums for (sums,) in df.collect()] == [
        np.cumsum(array).tolist() for array in arrays
    ]


def test_samples_are_bounded_balanced_and_exclude_conflicting_labels(corpus, frame):
    docs = corpus(*((doc_id, "0123456789") for doc_id in range(300)))
    label_rows = [
        (doc_id, "rare" if doc_id < 10 else "common") for doc_id in range(320)
    ]
    labels = frame(
        "doc_id long, label string",
        *label_rows,
        (0, "common"),
        (1, None),
        (None, "rare"),
    )
    sample = sample_labelled_documents(docs, labels, 40, balanced=True)
    sampled_ids = {row.doc_id for row in sample.collect()}
    assert len(sampled_ids) == 40 and sampled_ids & set(range(10)) == set(range(1, 10))
    texts, text_labels = collect_texts(sample, max_bytes=95)
    assert texts.to_pylist() == ["0123456789"] * 9 and len(text_labels) == 9
