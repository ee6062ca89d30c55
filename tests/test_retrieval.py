"""Tests for chunking, the vector store, and exact and approximate search against brute force."""

import re
import tracemalloc
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pytest

from lakewright.functions.models import hashed_words
from lakewright.functions.similarity import COSINE, SET_COSINE, WEIGHTED_OVERLAP
from lakewright.functions.vectors import normalize_rows
from lakewright.operators import vector_index
from lakewright.operators.passages import chunk_texts
from lakewright.operators.search import BLOCK_BYTES, TopKSearch
from lakewright.plans.retrieval import answering, indexing, vector_search
from lakewright.plans.retrieval import sql as expected
from tests.support import (
    assert_rows,
    assert_same_rows,
    read_dataset_rows,
    get_executed_plan,
    random_texts,
    run_sql,
    to_tuples,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [1.0] * 63,
    [float("nan")] * 64,
    [None, *[1.0] * 63],
]


def test_chunks_cover_all_words_without_redundant_trailing_chunk(frame):
    texts = ["a b c", "a\tb\n c  d", "a b c d e", "a b c d e Ü", " \n", None]
    chunks = chunk_texts(
        frame("id int, text string", *enumerate(texts)), size=3, overlap=1
    )
    first = [(doc_id, 0, 0, 3, "a b c") for doc_id in range(4)]
    later = [
        (1, 1, 2, 2, "c d"),
        (2, 1, 2, 3, "c d e"),
        (3, 1, 2, 3, "c d e"),
        (3, 2, 4, 2, "e Ü"),
    ]
    assert_rows(chunks, first + later)


def test_extracted_page_text_matches_html_parser(spark, data_dir):
    def extract_text(html):
        parser, fragments = HTMLParser(), []
        parser.handle_data = lambda data: fragments.append(
            "" if parser.cdata_elem else data
        )
        parser.feed(html)
        parser.close()
        words = re.findall(r"\S+", " ".join(fragments), re.ASCII)
        return " ".join(words), len(words)

    pages = read_dataset_rows(data_dir, "pages")
    parsed = [
        (page["page_id"], page["url"], *extract_text(page["html"])) for page in pages
    ]
    assert_rows(indexing.web_page_ingest(spark, data_dir), parsed)


def test_vector_store_contains_all_chunks_with_meaningful_embeddings(spark, data_dir):
    rows = sorted(to_tuples(indexing.retrieval_index_build(spark, data_dir)))
    chunks = run_sql(expected.CHUNKS_SQL, data_dir).select(
        ["doc_id", "chunk_no", "chunk_text"]
    )
    assert [row[1:4] for row in rows if row[0] == "document"] == sorted(
        to_tuples(chunks)
    )
    page_ids = {page["page_id"] for page in read_dataset_rows(data_dir, "pages")}
    assert {row[1] for row in rows if row[0] == "page"} == page_ids

    vectors = np.array([row[4] for row in rows])
    assert vectors.shape[1] == 64 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert len({row[3:] for row in rows}) == len({row[3] for row in rows})
    adjacent_cosines = (vectors[1:] * vectors[:-1]).sum(axis=1)
    same_source = np.array([row[2] > 0 for row in rows[1:]])
    assert (
        adjacent_cosines[same_source].mean()
        > adjacent_cosines[~same_source].mean() + 0.1
    )


def test_reindexing_source_replaces_all_its_chunks(lake, frame):
    def embed_by_length(texts):
        return [[len(text), 0] for text in texts]

    schema = "source_kind string, source_id int, text string"
    sources = [
        ("page", 1, "long " * 400),
        ("page", 2, "emptied"),
        ("document", 1, "kept"),
    ]
    indexing.index_sources(frame(schema, *sources), lake, embed_by_length)
    updates = frame(schema, ("page", 1, "short"), ("page", 2, None))
    assert_rows(
        indexing.index_sources(updates, lake, embed_by_length),
        [("page", 1, 0, "short", [1, 0]), ("document", 1, 0, "kept", [1, 0])],
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500], ids=["broadcast", "blocks"])
@pytest.mark.parametrize("small_side", ["queries", "corpus"])
def test_search_is_exact_with_broadcast_or_cogroup(frame, small_side, block_bytes):
    docs = [
        sorted(set(text)) for text in random_texts("abcdefgh", count=120, longest=5)
    ]
    queries = frame(
        "query int, terms array<string>", *enumerate([["unseen"], *docs[:40]], -1)
    )
    corpus = frame("id int, terms array<string>", *enumerate(docs))
    search = TopKSearch(SET_COSINE, 3, ["query"], ["id"], block_bytes)
    if small_side == "queries":
        hits = search.with_few_queries(queries, corpus)
    else:
        hits = search.index(corpus)(queries)

    def top_k(terms):
        overlaps = [(len({*terms} & {*doc}), len(doc), i) for i, doc in enumerate(docs)]
        scored = [
            (-round(n / (len(terms) * size) ** 0.5, 6), i)
            for n, size, i in overlaps
            if n
        ]
        return [i for _, i in sorted(scored)[:3]]

    ranked = [
        (query, *hit) for query in range(40) for hit in enumerate(top_k(docs[query]), 1)
    ]
    assert_rows(hits.select("query", "rank", "id"), ranked)
    assert ("CoGroup" in get_executed_plan(hits)) == (block_bytes < BLOCK_BYTES)


def test_cosine_search_keeps_negative_scores(frame):
    queries = frame("query int, vector array<double>", (0, [2, 0]))
    corpus = frame(
        "id int, vector array<float>", (1, [-1, 0]), (2, [0, 3]), (3, [5, 0])
    )
    hits = TopKSearch(COSINE, 5, ["query"], ["id"]).with_few_queries(queries, corpus)
    assert_rows(hits, [(0, 3, 1, 1), (0, 2, 0, 2), (0, 1, -1, 3)])


def make_embedding_rows(vectors, label_fn=lambda vec_id: None):
    return [
        dict(vec_id=vec_id, embedding=vector, label=label_fn(vec_id))
        for vec_id, vector in enumerate([*vectors.tolist(), *INVALID_VECTORS])
    ]


@pytest.fixture
def crowded_vectors():
    """Return random vectors, a third of which are copies of one vector at varying magnitudes."""
    vectors = np.random.default_rng(0).normal(size=(900, 64)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[::6] *= 4
    return vectors


def test_topic_search_ignores_invalid_vectors_and_zero_centroids(
    spark, own_data, crowded_vectors
):
    vectors = np.vstack([crowded_vectors[:40], crowded_vectors[1], -crowded_vectors[1]])
    labels = [0, 1, None, 2] * 10 + [3, 3] + [0] * len(INVALID_VECTORS)
    input_dir = own_data(embeddings=make_embedding_rows(vectors, labels.__getitem__))
    hits = vector_search.semantic_search(spark, input_dir).toArrow()
    assert_same_rows(hits, run_sql(expected.NEAREST_TO_TOPICS_SQL, input_dir))
    assert set(hits["query_label"].to_pylist()) == {0, 1, 2}


def test_approximate_search_meets_recall_target(spark, own_data, crowded_vectors):
    input_dir = own_data(embeddings=make_embedding_rows(crowded_vectors))
    points = normalize_rows(crowded_vectors.astype(np.float64))
    cosines = points @ points.T
    np.fill_diagonal(cosines, -np.inf)
    tenth_best = np.sort(cosines, axis=1)[:, -10]

    hits = defaultdict(list)
    for query, rank, hit_id, similarity in sorted(
        to_tuples(vector_search.semantic_search_approx(spark, input_dir))
    ):
        assert similarity == pytest.approx(cosines[query, hit_id], abs=1e-5)
        hits[query].append((-similarity, hit_id))
        assert rank == len(hits[query])
    assert all(
        ranked == sorted(set(ranked)) and len(ranked) <= 10 for ranked in hits.values()
    )
    true_positives = np.array(
        [
            sum(
                cosines[query, hit_id] >= tenth_best[query] - 1e-5
                for _, hit_id in hits[query]
            )
            for query in range(len(points))
        ]
    )
    assert (true_positives[::3] == 10).all() and true_positives.mean() >= 9


@pytest.mark.parametrize("count", [0, 1, 2])
def test_index_handles_empty_and_tiny_inputs(spark, own_data, crowded_vectors, count):
    input_dir = own_data(embeddings=make_embedding_rows(crowded_vectors[:count]))
    assert vector_search.semantic_search_approx(spark, input_dir).count() == count * (
        count - 1
    )
    assert vector_search.vector_index_cells(spark, input_dir).count() == count


def test_cells_converge_and_are_stored_with_centroids(lake, frame, crowded_vectors):
    vectors = frame(
        "vec_id bigint, vector array<float>", *enumerate(crowded_vectors.tolist())
    )
    stored = vector_search.write_vectors_by_cell(vectors, lake).select(
        "vec_id", "cell_no", "distance"
    )
    _, cells, distances = map(np.array, zip(*sorted(to_tuples(stored))))
    points = normalize_rows(crowded_vectors.astype(np.float64))
    cell_ids = sorted(set(cells))
    centroids = np.array([points[cells == cell].mean(axis=0) for cell in cell_ids])
    pairwise = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert 12 <= len(cell_ids) and cell_ids[-1] < 16 and len(set(cells[::3])) == 1
    assert np.allclose(
        distances, pairwise[np.arange(len(cells)), np.searchsorted(cell_ids, cells)]
    )
    assert (distances <= pairwise.min(axis=1) + 1e-9).mean() >= 0.95
    assert np.allclose(
        [row[1] for row in sorted(to_tuples(lake.read("cell_centres")))], centroids
    )


def filter_label_hits(hits):
    return hits.filter("query_id is null").drop("query_id")


@pytest.mark.parametrize(("reach", "recall"), [(1, 1), (None, 0.9)])
def test_cell_search_finds_neighbours_of_every_fiftieth_vector(
    spark, own_data, reach, recall
):
    vectors = np.random.default_rng(0).normal(size=(900, 64))
    input_dir = own_data(embeddings=make_embedding_rows(vectors))
    hits = vector_search.vector_cell_search(spark, input_dir, reach).collect()
    points = normalize_rows(vectors)
    nearest = {
        query: np.argsort(-points @ points[query])[1:11] for query in range(0, 900, 50)
    }
    exact = {
        (query, hit) for query, neighbours in nearest.items() for hit in neighbours
    }
    ranks = [(query, rank) for query in nearest for rank in range(1, 11)]
    assert sorted((row.query_id, row.hit_rank) for row in hits) == ranks
    assert len(exact & {(row.query_id, row.vec_id) for row in hits}) >= recall * len(
        exact
    )


def test_cell_search_is_exact_at_full_reach(spark, own_data):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 3)) @ rng.normal(size=(3, 64))
    input_dir = own_data(
        embeddings=make_embedding_rows(vectors, lambda vec_id: vec_id % 90)
    )
    exact = run_sql(expected.NEAREST_TO_TOPICS_SQL, input_dir)
    full_reach = filter_label_hits(
        vector_search.vector_cell_search(spark, input_dir, reach=1)
    )
    assert_same_rows(full_reach.toArrow(), exact)
    single_probe = filter_label_hits(
        vector_search.vector_cell_search(spark, input_dir, reach=0)
    ).toArrow()
    assert sorted(single_probe["vec_id"].to_pylist()) != sorted(
        exact["vec_id"].to_pylist()
    )


@pytest.mark.parametrize("dimensions", [64, 12])
def test_cell_and_approximate_search_meet_recall_target_at_scale(
    spark, own_data, dimensions
):
    vectors = np.random.default_rng(0).normal(size=(6_000, 64)) * (
        np.arange(64) < dimensions
    )
    input_dir = own_data(
        embeddings=make_embedding_rows(vectors, lambda vec_id: vec_id % 100)
    )

    def to_pairs(hits):
        return {(row[0], row[2]) for row in to_tuples(hits)}

    exact = to_pairs(vector_search.semantic_search(spark, input_dir))
    retrieved = to_pairs(
        filter_label_hits(vector_search.vector_cell_search(spark, input_dir))
    )
    assert len(exact & retrieved) >= 0.9 * len(exact)
    points = normalize_rows(vectors)
    nearest = (np.argpartition(points @ point, -11)[-11:] for point in points)
    exact = {
        (query, hit) for query, ids in enumerate(nearest) for hit in ids if hit != query
    }
    retrieved = to_pairs(vector_search.semantic_search_approx(spark, input_dir))
    assert len(exact & retrieved) >= 0.9 * len(exact)


def shuffled_bytes(step):
    """Return the total uncompressed bytes shuffled by an executed physical plan."""
    name = step.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_bytes(step.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_bytes(step.plan())
    node_bytes = step.metrics().apply("dataSize").value() if name == "Exchange" else 0
    children = step.children()
    return node_bytes + sum(
        shuffled_bytes(children.apply(i)) for i in range(children.size())
    )


def test_neighbour_search_shuffle_size_scales_linearly(frame, monkeypatch):
    df_class, captured = type(frame("id int")), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured.append(df) or checkpoint(df)
    )

    def bytes_per_vector(count):
        captured.clear()
        points = np.random.default_rng(0).normal(size=(count, 64)).tolist()
        vectors = frame("vec_id bigint, vector array<float>", *enumerate(points))
        hits = vector_index.find_nearest_neighbours(vectors)
        assert len(hits.collect()) == 10 * count
        plans = [df._jdf.queryExecution().executedPlan() for df in (*captured, hits)]
        return sum(map(shuffled_bytes, plans)) / count

    assert 0 < bytes_per_vector(3_600) < 1.1 * bytes_per_vector(400)


def test_multi_block_cell_search_is_exact_with_ties(frame):
    vectors = np.random.default_rng(0).choice([-1.0, 1.0], size=(400, 16))
    vectors[::3] = vectors[0]
    points = normalize_rows(vectors)
    centroids = points[1:120:3]
    assignments = (points @ centroids.T).argmax(axis=1).tolist()
    rows = zip(range(400), vectors.tolist(), assignments)
    stored = frame("vec_id bigint, vector array<float>, cell_no int", *rows)
    queries = stored.selectExpr("vec_id AS query", "vector")
    search = TopKSearch(COSINE, 4, ["query"], ["vec_id"], block_bytes=40_000)
    hits = vector_index.search_cells(search, queries, stored, centroids, reach=1)
    nearest = np.argsort(-points @ points.T, kind="stable")[:, :4]
    ranked = [
        (query, *hit) for query, ids in enumerate(nearest) for hit in enumerate(ids, 1)
    ]
    assert_rows(hits.select("query", "rank", "vec_id"), ranked)


def test_fit_cells_raises_on_too_many_cells_or_non_convergence(frame, crowded_vectors):
    vectors = frame(
        "vec_id bigint, vector array<float>", *enumerate(crowded_vectors.tolist())
    )
    with pytest.raises(ValueError, match="At most"):
        vector_index.fit_cells(vectors, vector_index.MAX_CELLS + 1)
    with pytest.raises(RuntimeError, match="not settled"):
        vector_index.fit_cells(vectors, 16, max_unsettled=0, max_passes=1)


def test_products_without_shared_terms_add_no_scoring_overhead():
    queries = pa.table({"terms": [[str(i), "unknown"] for i in range(2_000)]})

    def peak_memory_and_hits(num_products):
        scorer = SET_COSINE.prepare(
            pa.table({"terms": [[str(i)] for i in range(num_products)]})
        )
        tracemalloc.start()
        batches = list(scorer(queries, 10))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak, np.array(batches).tolist()

    (small_peak, small_hits), (large_peak, large_hits) = map(
        peak_memory_and_hits, (3_000, 300_000)
    )
    assert (
        large_hits == small_hits
        and len(small_hits) == 1
        and large_peak < 1.1 * small_peak
    )


def test_upper_bound_pruning_of_common_terms_preserves_scores():
    rng = np.random.default_rng(0)
    doc_freqs = np.array([1, 0.9, 0.5, *[0.004] * 60, *[0.0005] * 20])
    doc_mask = rng.random((6_000, len(doc_freqs))) < doc_freqs
    weights = doc_mask * rng.uniform(0.5, 1, doc_mask.shape) * np.log(1.1 / doc_freqs)
    query_mask = rng.random((300, len(doc_freqs))) < np.maximum(doc_freqs / 2, 0.02)

    def to_terms(matrix):
        return [np.flatnonzero(row).astype(str).tolist() for row in matrix]

    corpus = pa.table(
        {"terms": to_terms(doc_mask), "weights": [row[row > 0] for row in weights]}
    )
    scorer = WEIGHTED_OVERLAP.prepare(corpus)
    batches = list(scorer(pa.table({"terms": to_terms(query_mask)}), 10))
    query_indices, doc_indices, scores = map(np.concatenate, zip(*batches))
    exact = query_mask @ weights.T
    actual = np.zeros_like(exact)
    actual[query_indices, doc_indices] = scores
    assert np.allclose(scores, exact[query_indices, doc_indices])
    assert np.allclose(np.sort(actual)[:, -10:], np.sort(exact)[:, -10:])
    ((_, scored_docs, _),) = scorer(pa.table({"terms": [["0", "1", "3"]]}), 10)
    assert scored_docs.tolist() == np.flatnonzero(doc_mask[:, 3]).tolist()
    assert list(scorer(pa.table({"terms": [["unknown"]]}), 10)) == []


@pytest.fixture
def small_library(own_data):
    # The email address is synthetic test data.
    texts = ["red " * 200] * 4 + [
        "red fox",
        "Blue whale. Mail ann@shop.example now.",
        None,
        "",
    ]
    questions = ["RED", "mail now.", "nothing shared", None]
    return own_data(
        documents=[dict(doc_id=doc_id, text=text) for doc_id, text in enumerate(texts)],
        pages=[dict(page_id=0, html="<p>Red</p>"), dict(page_id=1)],
        benchmark=[
            dict(item_id=item_id, text=text) for item_id, text in enumerate(questions)
        ],
    )


def test_vector_store_search_ranks_by_cosine_similarity(spark, small_library):
    store = sorted(to_tuples(indexing.retrieval_index_build(spark, small_library)))
    query_vectors = normalize_rows(hashed_words(["RED", "mail now.", "nothing shared"]))
    cosines = (query_vectors @ np.array([row[4] for row in store]).T).round(6)
    nearest = [
        (item_id, *store[index][:3], rank)
        for item_id, scores in enumerate(cosines)
        for rank, index in enumerate(np.argsort(-scores, kind="stable")[:5], start=1)
    ]
    assert_rows(
        indexing.retrieval_store_search(spark, small_library).drop("similarity"),
        nearest,
    )


def test_context_stops_at_first_chunk_over_budget(spark, small_library):
    contexts = answering.assemble_context(spark, small_library)
    assert_same_rows(contexts.toArrow(), run_sql(expected.CONTEXTS_SQL, small_library))


def test_context_assembly_supports_custom_embeddings(spark, small_library):
    def embed_by_topic(texts):
        return [
            [1, 0] if "whale" in text or "nothing" in text else [0, 1] for text in texts
        ]

    contexts = answering.assemble_context(spark, small_library, embed_by_topic)
    assert_rows(contexts.filter("item_id >= 2").select("doc_ids"), [([5],), ([],)])


def test_answers_are_masked_and_scored(spark, small_library):
    answers = answering.retrieval_answer_generation(spark, small_library).filter(
        "item_id > 0"
    )
    assert_rows(
        answers,
        [
            (1, [5], "Mail [EMAIL] now.", 1, 1),
            (2, [], "", None, 0),
            (3, [], "", None, None),
        ],
    )
    hallucinated = answering.retrieval_answer_generation(
        spark, small_library, model=lambda prompts: ["red herring"] * len(prompts)
    )
    assert_rows(
        hallucinated.filter("item_id < 2").select("groundedness"), [(0.5,), (0,)]
    )
