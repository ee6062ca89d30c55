"""Inverted file (IVF) index: cluster vectors into cells with k-means and probe the nearest cells.

Input DataFrames need a unique ``vec_id`` and a valid ``vector``. Vectors are L2-normalized before
they are compared.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lakewright.execution import cached, materialize
from lakewright.functions.similarity import COSINE
from lakewright.functions.vectors import (
    aggregate_elementwise,
    to_list_array,
    to_normalized_matrix,
)
from lakewright.operators.keyed import join_per_key, top_n_per_key
from lakewright.operators.search import CELL, Router, TopKSearch, filter_to_query_cells

# Centroids are sent to every task, so their number is capped.
MAX_CELLS = 2**18

_DOT_PRODUCTS_PER_BATCH = 2**21

# Probe radius, in standard deviations of a neighbour's offset towards a cell boundary.
_REACH_STD_DEVS = 1.4


class CellIndex(NamedTuple):
    """Fitted k-means cells.

    Each vector is assigned to the cell of its nearest anchor. ``centres`` holds each cell's
    centroid, the mean of its assigned vectors.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def choose_cell_count(vectors: DataFrame) -> int:
    """Return about sqrt(n), which balances the cost of selecting a cell and searching it."""
    return max(math.isqrt(vectors.count()), 1)


def _iter_anchor_distances(
    points: np.ndarray, anchors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice and half its squared distances to the anchors, up to a constant."""
    half_sq_norms = (anchors**2).sum(axis=1) / 2
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(anchors))
    for start in range(0, len(points), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, half_sq_norms - points[rows] @ anchors.T


def _find_nearest_anchors(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest anchor, as a column vector."""
    batch_indices = [
        distances.argmin(axis=1, keepdims=True)
        for _, distances in _iter_anchor_distances(points, anchors)
    ]
    return np.concatenate(batch_indices).astype(np.int32)


def _sample_initial_anchors(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Sample up to ``num_cells`` distinct unit vectors by hash, independently of partitioning.

    Deduplicating before sampling requires a shuffle, so it is done only if the first sample has too
    few distinct vectors.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    direction = transform("vector", lambda value: F.round(value / max_abs, 5)).alias(
        "vector"
    )
    sample_sources = (
        vectors.orderBy(xxhash64("vec_id")),
        vectors.select(direction).distinct().orderBy(xxhash64("vector")),
    )
    for source in sample_sources:
        sample = source.limit(4 * num_cells).toArrow()["vector"]
        if not len(sample):
            return np.zeros((0, 0))
        points = to_normalized_matrix(sample)
        _, unique_indices = np.unique(points.round(4), axis=0, return_index=True)
        if len(unique_indices) >= num_cells:
            break
    return points[np.sort(unique_indices)[:num_cells]]


def _reassign_vectors(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray
) -> tuple[CellIndex, int]:
    """Run one k-means iteration and return the cells and the number of reassigned vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # One row per cell: the vector sum, the vector count and the count of reassigned vectors.
        sums = np.zeros((len(anchors), anchors.shape[1] + 2))
        for batch in batches:
            points = to_normalized_matrix(batch["vector"])
            cell_ids = _find_nearest_anchors(points, anchors)
            reassigned = cell_ids != _find_nearest_anchors(points, previous_anchors)
            for total, values in zip(
                sums.T, np.hstack([points, np.ones_like(reassigned), reassigned]).T
            ):
                total += np.bincount(cell_ids[:, 0], values, minlength=len(anchors))
        yield pa.record_batch(
            [np.arange(len(sums)), to_list_array(sums)], ["cell", "sums"]
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("cell").agg(
        aggregate_elementwise("sum", "sums", anchors.shape[1] + 2)
    )
    sums = np.array([values for _, values in sorted(totals.collect())])
    sizes = sums[:, [-2]]
    centroids = np.where(sizes > 0, sums[:, :-2] / np.maximum(sizes, 1), anchors)
    return CellIndex(anchors, centroids, sizes[:, 0].astype(np.int64)), int(
        sums[:, -1].sum()
    )


def fit_cells(
    vectors: DataFrame,
    num_cells: int,
    max_unsettled: float = 0.04,
    max_passes: int = 100,
) -> CellIndex:
    """Run k-means until the fraction of vectors that would change cell is at most ``max_unsettled``.

    Each iteration scans all vectors, and its tasks emit only partial sums. Empty input produces an
    index with no cells.
    """
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"At most {MAX_CELLS} centres can be sent to every task, not {num_cells}."
        )
    seeds = _sample_initial_anchors(vectors, num_cells)
    if not len(seeds):
        return CellIndex(seeds, seeds, np.zeros(0, np.int64))
    current_index, _ = _reassign_vectors(vectors, seeds, seeds)
    for _ in range(max_passes):
        next_index, num_reassigned = _reassign_vectors(
            vectors, current_index.centres, current_index.anchors
        )
        if num_reassigned <= max_unsettled * current_index.sizes.sum():
            return current_index
        current_index = next_index
    raise RuntimeError(f"The cells have not settled after {max_passes} passes.")


def assign_cell_with_distance(index: CellIndex) -> Column:
    """Return a struct of each vector's cell and its ``distance`` to that cell's centroid."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = to_normalized_matrix(vectors)
        cell_ids = _find_nearest_anchors(points, index.anchors)[:, 0]
        distances = np.linalg.norm(points - index.centres[cell_ids], axis=1)
        return pa.StructArray.from_arrays([cell_ids, distances], [CELL, "distance"])

    return arrow_udf(assign_batch, f"struct<{CELL}: int, distance: double>")("vector")


def _assign_cell(anchors: np.ndarray) -> Column:
    """Assign each vector to the cell of its nearest anchor."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_anchors(to_normalized_matrix(vectors), anchors)[:, 0]
        )

    return arrow_udf(assign_batch, "int")("vector")


def _build_radius_router(anchors: np.ndarray, radius_column: str) -> Router:
    """Build a router that sends a query to other cells within its radius.

    The distance to a cell is measured to the boundary between that cell and the query's own.
    """
    half_sq_norms = (anchors**2).sum(axis=1) / 2

    def router(queries: pa.Table) -> Callable[[int], np.ndarray]:
        points = to_normalized_matrix(queries["vector"])
        query_cells = queries[CELL].to_numpy()
        radii = queries[radius_column].to_numpy()
        min_distances = half_sq_norms[query_cells] - (
            points * anchors[query_cells]
        ).sum(axis=1)
        unique_cells, inverse_indices = np.unique(query_cells, return_inverse=True)

        def get_query_indices(cell: int) -> np.ndarray:
            anchor_distances = np.linalg.norm(
                anchors[unique_cells] - anchors[cell], axis=1
            )[inverse_indices]
            margins = half_sq_norms[cell] - points @ anchors[cell] - min_distances
            return np.flatnonzero(
                (margins <= radii * anchor_distances) & (query_cells != cell)
            )

        return get_query_indices

    return router


def _estimate_query_reach(distance: Column, dimensions: int) -> Column:
    """Build an aggregate that estimates a query's ``reach`` from the distances to its hits.

    With local intrinsic dimension d, a neighbour's offset in one direction is about 1 / sqrt(d) of
    its distance. The mean log ratio of the farthest hit's distance to the others estimates 1 / d
    (Levina and Bickel, 2004). Duplicates of the query are uninformative and are excluded.
    """
    inverse_dim = log(F.max(distance)) - avg(when(distance > 1e-3, log(distance)))
    return least(
        _REACH_STD_DEVS * sqrt(greatest(inverse_dim, lit(1 / dimensions))), lit(1.0)
    )


def search_cells(
    search: TopKSearch,
    queries: DataFrame,
    corpus: DataFrame,
    anchors: np.ndarray,
    reach: float | None = None,
) -> DataFrame:
    """Search by cosine similarity among vectors stored in the cell of their nearest anchor.

    A query first searches its own cell, where the distance to its k-th hit bounds the distance to
    any better hit. It then probes each cell whose boundary is within ``reach`` times that distance.
    A reach of 1 makes the search exact. Few neighbours lie directly across a boundary, so a much
    smaller value finds most of them. By default, each query estimates its reach from its initial
    hits, targeting 90% recall.
    """
    if not len(anchors):
        return search.with_few_queries(queries, corpus.drop(CELL))
    queries = materialize(queries.withColumn(CELL, _assign_cell(anchors)))
    initial_hits = materialize(
        search.within_cells(queries, filter_to_query_cells(corpus, queries))
    )
    distance = sqrt(F.abs(2 - 2 * col("score")))
    radius_factor = (
        _estimate_query_reach(distance, anchors.shape[1])
        if reach is None
        else lit(reach)
    )
    radius = radius_factor * F.max(when(col("rank") == search.k, distance))
    radii = initial_hits.groupBy(*search.query_key).agg(radius.alias("_radius"))
    queries_with_radius = join_per_key(queries, radii, search.query_key, "left")
    # No cell boundary is further than 2 from a unit vector.
    queries_with_radius = queries_with_radius.withColumn(
        "_radius", coalesce("_radius", lit(2.0))
    )
    router = _build_radius_router(anchors, "_radius")
    cross_cell_hits = search.across_cells(
        queries_with_radius, corpus, router, range(len(anchors))
    )
    return search.merge(initial_hits.unionByName(cross_cell_hits.drop("_radius")))


def find_nearest_neighbours(
    vectors: DataFrame, k: int = 10, reach: float | None = None
) -> DataFrame:
    """Find each vector's ``k`` approximate nearest neighbours, with exact cosine similarities.

    Self-matches are excluded. See :func:`search_cells` for ``reach``. The default gives over 90%
    recall, which requires probing most cells for uniformly random 64-dimensional vectors but only a
    few for clustered ones.
    """
    # Fetch one extra hit to allow for the self-match.
    search = TopKSearch(COSINE, k + 1, ["query_id"], ["vec_id"])
    with cached(vectors.select("vec_id", "vector")) as vectors:
        index = fit_cells(vectors, choose_cell_count(vectors), max_unsettled=0.1)
        # Ties go to the smaller ID, so duplicates beyond the first k + 1 can never be hits.
        candidates = top_n_per_key(vectors, ["vector"], ["vec_id"], search.k, "_copy")
        cell_id = assign_cell_with_distance(index)[CELL].alias(CELL)
        corpus = materialize(candidates.select("vec_id", "vector", cell_id))
        queries = vectors.withColumnRenamed("vec_id", "query_id")
        hits = search_cells(search, queries, corpus, index.anchors, reach)
    neighbours = hits.filter(col("query_id") != col("vec_id"))
    scored = neighbours.select(
        "query_id", "vec_id", F.round("score", 6).alias("similarity")
    )
    return top_n_per_key(
        scored, ["query_id"], [desc("similarity"), "vec_id"], k, "hit_rank"
    )
