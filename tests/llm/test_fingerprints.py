"""Tests that closed syncmer fingerprints match their definition and expected properties."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from lakewright.llm.fingerprints import (
    CHARACTER_PATTERN,
    align_pairs,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("jvm_only")


@pytest.mark.parametrize("text", [generate_text(80, 0), "a" * 30, "x", "né\n😀"])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(corpus, frame, text):
    k, s = 7, 2
    padded = [""] * (k - 1) + list(text) + [""] * (k - 1)
    smer_hashes = (
        frame("a string, b string", *pairwise(padded))
        .select(xxhash64("a", "b"))
        .collect()
    )
    hashes_per_kmer = [
        smer_hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)
    ]
    expected = [
        i - k + 1
        for i, hashes in enumerate(hashes_per_kmer)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    anchors = (
        fingerprint_documents(corpus((1, text)), k, s, CHARACTER_PATTERN)
        .first()
        .anchors
    )
    assert [anchor.position for anchor in anchors] == expected
    assert all(next_pos - pos <= k - s for pos, next_pos in pairwise(expected))


def test_shared_passage_has_context_independent_anchors_and_aligns(corpus, frame):
    passage = generate_text(100, 1)
    texts = [
        f"{generate_text(10, 2)} {passage}",
        f"{generate_text(47, 3)} {passage} {generate_text(9, 4)}",
        generate_text(99, 5),
    ]
    docs = fingerprint_documents(corpus(*enumerate(texts)))
    passage_anchors = [
        [
            (pos - start, anchor_hash)
            for pos, anchor_hash in row.anchors
            if start <= pos <= start + 92
        ]
        for row, start in zip(docs.collect(), (10, 47))
    ]
    assert passage_anchors[0] == passage_anchors[1]
    pairs_df = frame("left_id long, right_id long", (0, 1), (0, 1), (0, 2), (0, None))
    (match,) = align_pairs(pairs_df, docs).collect()
    assert (match.right_id, match.shift, match.n_anchors) == (
        1,
        37,
        len(passage_anchors[0]),
    )


def test_similarity_decreases_with_edited_fraction(corpus):
    words = generate_text(400, 0).split()
    texts = [
        " ".join([*words[:prefix_len], generate_text(400 - prefix_len, 1)])
        for prefix_len in (400, 399, 300, 0)
    ]
    docs = fingerprint_documents(corpus(*enumerate(texts)))
    similarity = jaccard_similarity(lit(docs.first().fingerprint), col("fingerprint"))
    identical, last_word_edited, quarter_edited, unrelated = (
        value for (value,) in docs.select(similarity).collect()
    )
    assert identical == 1 > last_word_edited > quarter_edited > unrelated == 0
    assert quarter_edited == pytest.approx(0.6, abs=0.08)


def test_handles_edge_cases_and_conflicting_columns(corpus):
    result = fingerprint_documents(
        with_conflicting_columns(corpus(*make_edge_case_rows()))
    )
    rows = result.withColumn(
        "own", jaccard_similarity(col("fingerprint"), col("fingerprint"))
    ).collect()
    assert [(row.fingerprint, row.anchors) for row in rows[:3]] == [("", [])] * 3
    assert rows[3].anchors[-1].position > 29_990 and rows[4] == rows[5]
    assert {row.own for row in rows} == {1}
    assert preserves_other_columns(result, "fingerprint", "anchors")
    assert "Exchange" not in get_physical_plan(result)
    assert fingerprint_documents(corpus()).collect() == []
