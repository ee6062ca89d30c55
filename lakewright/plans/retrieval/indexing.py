"""Build and query a retrieval index of documents and web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, split, when

from lakewright.execution import ensure_parallelism
from lakewright.functions.markup import visible_text
from lakewright.functions.models import Embedder, embed, hashed_words
from lakewright.functions.similarity import COSINE
from lakewright.lake import Lake
from lakewright.operators.incremental import (
    KEY_BUCKET,
    open_bucketed_table,
    merge,
    bucket_count_estimator,
    with_key_bucket,
)
from lakewright.operators.passages import chunk_texts
from lakewright.operators.search import TopKSearch
from lakewright.sources.datasets import read_dataset

SOURCE_KEY = ("source_kind", "source_id")
SOURCES_PER_BUCKET = 20_000


def index_sources(
    sources: DataFrame,
    lake: Lake,
    embedder: Embedder = hashed_words,
    buckets: int | None = None,
) -> DataFrame:
    """Chunk and embed each source's ``text`` and merge the results into ``chunk_store``.

    Reindexing a source replaces all of its existing chunks. Only affected buckets are rewritten.
    The number of ``buckets`` is fixed on the first run.
    """
    store = open_bucketed_table(
        lake,
        "chunk_store",
        buckets or bucket_count_estimator(sources, SOURCES_PER_BUCKET),
    )
    chunks = chunk_texts(sources).select(
        *SOURCE_KEY,
        "chunk_no",
        "chunk_text",
        embed("chunk_text", embedder).alias("embedding"),
    )
    merge(
        store, with_key_bucket(chunks, SOURCE_KEY, store), SOURCE_KEY, replaced=sources
    )
    return store.read().drop(KEY_BUCKET)


def search_store(
    questions: DataFrame,
    store: DataFrame,
    embedder: Embedder = hashed_words,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` chunks for each question by cosine similarity.

    ``embedder`` must match the one used to build the store.
    """
    valid_questions = questions.dropna(subset=["text"])
    search = TopKSearch(COSINE, k, ["item_id"], [*SOURCE_KEY, "chunk_no"])
    return search.with_few_queries(
        valid_questions.select("item_id", embed("text", embedder).alias("vector")),
        store.select(*search.tiebreak, col("embedding").alias("vector")),
    )


def web_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text and word count from each web page."""
    pages = ensure_parallelism(read_dataset(spark, data_dir, "pages"))
    page_texts = pages.select(
        "page_id", "url", visible_text(col("html")).alias("page_text")
    )
    word_count = when(col("page_text") != "", size(split("page_text", " "))).otherwise(
        0
    )
    return page_texts.withColumn("word_count", word_count)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into 200-word chunks with a 40-word overlap."""
    return chunk_texts(ensure_parallelism(read_dataset(spark, data_dir, "documents")))


def retrieval_index_build(
    spark: SparkSession, data_dir: str, embedder: Embedder = hashed_words
) -> DataFrame:
    """Chunk and embed all documents and web pages, and return the chunk store."""
    documents = ensure_parallelism(read_dataset(spark, data_dir, "documents"))
    pages = web_page_ingest(spark, data_dir)
    sources = (
        documents.select(lit("document"), "doc_id", "text")
        .union(pages.select(lit("page"), "page_id", "page_text"))
        .toDF(*SOURCE_KEY, "text")
    )
    return index_sources(sources, Lake.scratch(spark, "retrieval_index"), embedder)


def retrieval_store_search(
    spark: SparkSession, data_dir: str, embedder: Embedder = hashed_words
) -> DataFrame:
    """Index the documents and web pages, then retrieve the top five chunks per question."""
    store = retrieval_index_build(spark, data_dir, embedder)
    hits = search_store(read_dataset(spark, data_dir, "benchmark"), store, embedder)
    return hits.withColumnsRenamed({"score": "similarity", "rank": "hit_rank"})
