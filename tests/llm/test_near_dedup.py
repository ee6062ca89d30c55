"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import near_dedup
from lakewright.llm.components import connected_components
from lakewright.llm.near_dedup import (
    DOCUMENT_LOAD,
    drop_near_duplicates,
    find_near_duplicates,
    min_max_signatures,
    shingle_sets,
)
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, threshold_pct):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles.items(), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    roots = smallest_reachable(doc_shingles, edges)
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = generate_text(1_004, 0).split()
    texts = pa.array([" ".join(words[:804]), " ".join(words[200:])])
    left, right = min_max_signatures(*shingle_sets(texts, 5), permutations=3_000)
    assert np.reshape(left == right, (2, -1)).mean(1) == pytest.approx(
        [0.6, 0.6], abs=0.03
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    expected = smallest_reachable(range(300), edges)
    actual = connected_components(frame("a long, b long", *edges)).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize("block_documents", [512, 4])
def test_clusters_match_brute_force_regardless_of_tile_size(corpus, block_documents):
    rng = random.Random(2)
    texts = [generate_text(150, seed).split() for seed in range(6)]
    for edit in range(120):
        words = list(rng.choice(texts))
        for i in rng.sample(range(150), rng.randint(0, 3)):
            words[i] = f"edit{edit}"
        texts.append(words)
    rows = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    block_shingles = block_documents * DOCUMENT_LOAD
    result = find_near_duplicates(corpus(*rows), 0.85, block_shingles=block_shingles)
    assert sorted(result.collect()) == brute_force(rows, 85)


@pytest.mark.parametrize(("own_words", "groups"), [(3, 1), (12, 599)])
def test_large_candidate_group_skips_cross_block_tiles(
    corpus, monkeypatch, own_words, groups
):
    make_tiles = near_dedup._tiles_across_groups
    tiled_counts = []

    def spy(members, block_shingles):
        tiled_counts.append(members.count())
        return make_tiles(members, block_shingles)

    monkeypatch.setattr(near_dedup, "_tiles_across_groups", spy)
    suffixes = [" ".join(f"w{i}x{j}" for j in range(own_words)) for i in range(599)]
    docs = corpus(
        *enumerate(
            f"{generate_text(100, 0)} {suffix}" for suffix in [*suffixes, suffixes[0]]
        )
    )
    result = find_near_duplicates(docs, 0.85, block_shingles=20 * DOCUMENT_LOAD)
    assert result.filter("kept").count() == groups and sum(tiled_counts) == 0


def test_recompares_only_texts_in_groups_split_across_blocks(corpus, monkeypatch):
    able_to_link = near_dedup._able_to_link
    compared_ids = []

    def spy(members, texts, *args):
        compared_ids.extend(row.doc.id for row in texts.collect())
        return able_to_link(members, texts, *args)

    monkeypatch.setattr(near_dedup, "_able_to_link", spy)
    large_group = [
        (i, f"{generate_text(100, 0)} {generate_text(12, 1 + i // 2)} w{i}")
        for i in range(30)
    ]
    pairs = [(i, f"{generate_text(100, i // 2)} w{i}") for i in range(100, 120)]
    empty_rows = [(200, None), (201, ""), (None, None)]
    docs = corpus(
        *large_group,
        *pairs,
        large_group[1],
        pairs[0],
        *empty_rows,
        (None, large_group[0][1]),
    )
    result = find_near_duplicates(docs, 0.85, block_shingles=4 * DOCUMENT_LOAD)

    expected = brute_force([*large_group, *pairs], 85)
    expected += [
        expected[1],
        expected[len(large_group)],
        (None, expected[0][1], None, True),
    ]
    expected += [(doc_id, 0, doc_id, True) for doc_id, _ in empty_rows]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert compared_ids and Counter(compared_ids) <= Counter(
        doc_id for doc_id, _ in large_group
    )


def test_band_rows_use_one_bigint_key_to_distinguish_texts_sharing_an_id(
    corpus, monkeypatch
):
    join_per_key = near_dedup.join_per_key
    shuffled_dtypes = []

    def spy(df, per_key, keys, *args):
        if keys == ["bucket"]:
            shuffled_dtypes.append([dtype for _, dtype in df.drop("bucket").dtypes])
        return join_per_key(df, per_key, keys, *args)

    monkeypatch.setattr(near_dedup, "join_per_key", spy)
    text_a = generate_text(54, 1)
    text_b = generate_text(64, 2)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, f"{text_a} end"),
        (3, f"{text_b} end"),
        (3, None),
        (None, text_a),
    ]
    actual = find_near_duplicates(corpus(*rows)).drop("kept").collect()
    expected = [
        (1, 50, 1),
        (2, 60, 2),
        (3, 51, 1),
        (3, 61, 2),
        (3, 0, 3),
        (None, 50, None),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert shuffled_dtypes[0] == ["bigint"]


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(corpus):
    at_threshold = generate_text(24, 1).split()
    below_threshold = generate_text(24, 2).split()
    texts = [
        *map(
            " ".join,
            (at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]),
        ),
        "A b",
        "a\nB",
        "É",
        "é",
    ]
    result = find_near_duplicates(corpus(*enumerate(texts)), 0.85)
    assert [row.component_id for row in sorted(result.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(corpus):
    null_id_row = (None, generate_text(60, 7))
    docs = with_conflicting_columns(
        corpus(
            *make_edge_case_rows(),
            (7, generate_text(30_000, 4) + " more"),
            (8, ""),
            null_id_row,
        )
    )
    actual = find_near_duplicates(docs).collect()
    assert len(actual) == docs.count()
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (7, 4)
    ]
    deduped_df = drop_near_duplicates(docs)
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter([*set(make_edge_case_rows()), (8, ""), null_id_row])
    assert preserves_other_columns(deduped_df)


def test_handles_empty_input(corpus):
    assert find_near_duplicates(corpus()).collect() == []
