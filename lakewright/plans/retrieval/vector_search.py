"""Exact and approximate vector search, cell-based (IVF) indexing and retrieval evaluation."""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from lakewright.execution import (
    cached,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from lakewright.functions.similarity import COSINE
from lakewright.functions.vectors import aggregate_elementwise, is_usable
from lakewright.lake import Lake
from lakewright.operators import vector_index
from lakewright.operators.evaluation import ranking_metrics
from lakewright.operators.keyed import union_all
from lakewright.operators.search import CELL, TopKSearch
from lakewright.sources.datasets import read_dataset

DIMENSIONS = 64
TOP_K = 10
CELL_COUNT = 16
QUERY_SAMPLE_INTERVAL = 50

TOPIC_SEARCH = TopKSearch(COSINE, TOP_K, query_key=["query_label"], tiebreak=["vec_id"])
CELL_SEARCH = TopKSearch(
    COSINE, TOP_K, query_key=["query_label", "query_id"], tiebreak=["vec_id"]
)


def build_topic_queries(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Build one query per label, containing its centroid and vector count."""
    return (
        vectors.dropna(subset=["label"])
        .groupBy(col("label").alias("query_label"))
        .agg(
            count("*").alias("relevant_total"),
            aggregate_elementwise("avg", "vector", dimensions).alias("vector"),
        )
        .filter(is_usable("vector", dimensions))
    )


def write_vectors_by_cell(
    vectors: DataFrame, lake: Lake, cell_count: int = CELL_COUNT
) -> DataFrame:
    """Write vectors to ``cell_vectors``, partitioned by cell, and centroids to ``cell_centres``."""
    with cached(vectors.select("vec_id", "vector")) as vectors:
        cells = vector_index.fit_cells(vectors, cell_count)
        assignments = vectors.withColumn(
            "place", vector_index.assign_cell_with_distance(cells)
        )
        cell_vectors = assignments.select("vec_id", "vector", "place.*")
        cell_metadata = (
            values.tolist() for values in (cells.centres, cells.sizes, cells.anchors)
        )
        schema = f"{CELL} int, centre array<double>, vector_count bigint, anchor array<double>"
        centroids = create_local_dataframe(
            lake.spark, zip(range(cell_count), *cell_metadata), schema
        )
        indexed_vectors, _ = run_concurrently(
            lake.spark,
            partial(lake.save, "cell_vectors", cell_vectors, partition_by=[CELL]),
            partial(lake.save, "cell_centres", centroids),
        )
    return indexed_vectors


def _read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_dataset(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "vector"
    )
    return vectors.filter(is_usable("vector", DIMENSIONS))


def _search_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = _read_valid_vectors(spark, data_dir)
    return TOPIC_SEARCH.with_few_queries(build_topic_queries(vectors), vectors)


def _format_ranked_hits(hits: DataFrame, *extra_columns: str) -> DataFrame:
    renamed_hits = hits.withColumnsRenamed({"rank": "hit_rank", "score": "similarity"})
    return renamed_hits.select(
        "query_label", "hit_rank", "vec_id", "similarity", *extra_columns
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten exact nearest neighbours of each label centroid."""
    return _format_ranked_hits(_search_topics(spark, data_dir))


def vector_cell_search(
    spark: SparkSession, data_dir: str, reach: float | None = None
) -> DataFrame:
    """Index vectors by cell and probe nearby cells for each query's nearest neighbours.

    Queries are the label centroids (keyed by ``query_label``) and the vectors whose ID is divisible
    by 50 (keyed by ``query_id``, excluding self-matches). The unused key column is null.

    The cell count scales with the dataset. The default ``reach`` achieves 90% recall even on
    uniformly random vectors; ``reach=1`` gives exact results.
    """
    lake = Lake.scratch(spark, "cell_search")
    vectors = _read_valid_vectors(spark, data_dir)
    indexed_vectors = write_vectors_by_cell(
        vectors, lake, vector_index.choose_cell_count(vectors)
    ).drop("distance")
    anchors = np.array(
        [cell.anchor for cell in sorted(lake.read("cell_centres").collect())]
    )
    query_vectors = vectors.select(col("vec_id").alias("query_id"), "vector")
    queries = union_all(
        [
            build_topic_queries(vectors),
            query_vectors.filter(f"query_id % {QUERY_SAMPLE_INTERVAL} = 0"),
        ]
    )
    # Fetch one extra hit because a query vector can match itself.
    overfetch_search = replace(CELL_SEARCH, k=TOP_K + 1)
    hits = vector_index.search_cells(
        overfetch_search, queries, indexed_vectors, anchors, reach
    )
    neighbours = hits.filter(
        col("query_id").isNull() | (col("query_id") != col("vec_id"))
    )
    return _format_ranked_hits(CELL_SEARCH.merge(neighbours), "query_id")


def semantic_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per vector without an all-pairs comparison."""
    neighbours = vector_index.find_nearest_neighbours(
        _read_valid_vectors(spark, data_dir), TOP_K
    )
    return neighbours.select("query_id", "hit_rank", "vec_id", "similarity")


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index vectors into 16 stable cells and return each vector's cell and centroid distance."""
    indexed_vectors = write_vectors_by_cell(
        _read_valid_vectors(spark, data_dir), Lake.scratch(spark, "vector_cells")
    )
    return indexed_vectors.select("vec_id", CELL, "distance")


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10, recall@10 and reciprocal rank per label, plus overall MRR.

    A hit is relevant if its label matches the query label.
    """
    hits = _search_topics(spark, data_dir)
    hits_with_relevance = hits.withColumn(
        "is_relevant", col("label") == col("query_label")
    )
    metrics = materialize(ranking_metrics(hits_with_relevance, ["query_label"], TOP_K))
    return metrics.withColumn("mrr", metrics.agg(avg("reciprocal_rank")).scalar())
