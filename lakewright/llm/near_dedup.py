"""Cluster near-duplicate documents with min-max hashing, verifying matches on full shingle sets.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps the minimum and maximum value under each
permutation. Each matches between two sets with probability equal to their Jaccard similarity, so a
signature needs half the permutations.

Candidate pairs are never materialized. Identical sets are deduplicated first. Each LSH bucket is
merged into the candidate group of its most central member (the leader), and each group is verified
in tiles of bounded size that return a spanning forest. Tiles within an already connected component
are skipped, as are texts with too many unique shingles to match any other.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakewright.llm.components import connected_components
from lakewright.llm.corpus import (
    document_key,
    select_keyed_texts,
    prefilter_texts,
    materialize_with_shuffle_cleanup,
)
from lakewright.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    changes,
    map_texts,
    mix64,
    counts_to_offsets,
    ragged_indices,
)
from lakewright.operators.keyed import join_per_key

ROWS_PER_BAND = 6
# Target shingles per block; each document counts as at least DOCUMENT_LOAD shingles.
BLOCK_SHINGLES, DOCUMENT_LOAD = 2**19, 2**10
MATRIX_COLUMNS = 4096
DOC_KEY_TYPE = "struct<id: bigint, variant: int>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and represented as sets of 64-bit
    shingle hashes; a text shorter than ``shingle_words`` is one shingle. Texts match if their
    Jaccard similarity is at least ``threshold``. The number of bands keeps the false negative rate
    at the threshold within ``miss_rate``. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and that document is ``kept``.

    Null and blank texts, and rows with a null id, never match and are kept. Long texts are not
    truncated. Duplicate rows get equal results; if matching texts share the smallest id, a hash
    breaks the tie. Other columns are ignored, and empty input returns an empty result.
    """
    components = _find_duplicate_components(
        docs, threshold, shingle_words, miss_rate, block_shingles
    )
    return components.select(
        col("doc.id").alias("doc_id"),
        "n_shingles",
        col("root.id").alias("component_id"),
        (col("doc") == col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with their original columns.

    Rows with the same non-null id and the same non-blank text are deduplicated to one.
    """
    components = _find_duplicate_components(
        docs, threshold, shingle_words, miss_rate, block_shingles
    )
    doc_counts = (
        components.filter("doc.id is not null and n_shingles > 0")
        .groupBy("doc", "root")
        .count()
    )
    duplicates = materialize_with_shuffle_cleanup(
        doc_counts.filter("doc != root or count > 1")
    )
    duplicate_roots = duplicates.filter("doc = root")
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicates, "doc", "left_anti")
    if not duplicate_roots.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(duplicate_roots, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = TokenizedTexts(texts, fold_ascii=True)
    # Zero-pad each text so that short texts still form a complete shingle.
    padded = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_words * words.row] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row, position = ragged_indices(counts)
    starts = words.offsets[row] + shingle_words * row + position
    shingles = np.zeros(len(row), np.uint64)
    for word_offset in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + padded[word_offset:][starts]
    shingles = mix64(shingles)
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = changes(shingles, row)
    return shingles[is_first], np.bincount(row[is_first], minlength=len(texts))


def min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's minima under the permutations, then its maxima. Sets must be non-empty."""
    values = shingles.astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1]
    factors, shifts = (
        mix64(np.arange(2 * permutations)).astype(np.uint32).reshape(2, -1)
    )
    signatures = np.empty((2, permutations, len(sizes)), np.uint32)
    for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
        permuted = values * factor
        permuted += shift
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * permutations, len(sizes)).T


def _find_duplicate_components(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
    block_shingles: int,
) -> DataFrame:
    """Return ``(doc, n_shingles, root)`` for every input row."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold must be in (0, 1], miss_rate in (0, 1), shingle_words above 0."
        )
    band_miss_rate = max(1 - threshold**ROWS_PER_BAND, miss_rate)
    n_bands = 2 * math.ceil(math.log(miss_rate, band_miss_rate) / 2)
    sketch = map_texts(
        lambda texts: _compute_sketches(texts, shingle_words, n_bands),
        "n_shingles long, digest binary, buckets array<long>",
    )
    sketches = docs.select(document_key().alias("doc"), sketch.alias("sketch"))
    sketches = materialize_with_shuffle_cleanup(sketches.select("doc", "sketch.*"))
    is_eligible = col("doc.id").isNotNull() & (col("n_shingles") > 0)
    sets = sketches.filter(is_eligible).groupBy("digest", "n_shingles")
    sets = sets.agg(F.min("doc").alias("doc"), first("buckets").alias("buckets"))
    # Materializing also keeps the nondeterministic set ids stable.
    sets = materialize_with_shuffle_cleanup(
        sets.withColumn("set_no", monotonically_increasing_id())
    )

    members = materialize_with_shuffle_cleanup(_build_candidate_groups(sets))
    n_blocks = ceil(_estimate_workload() / block_shingles).alias("blocks")
    block_counts = materialize_with_shuffle_cleanup(
        members.groupBy("leader").agg(n_blocks)
    )
    texts = materialize_with_shuffle_cleanup(
        _join_texts_to_tiles(docs, _tiles_with_leader(members, block_counts))
    )
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def verify_candidates(tiled: DataFrame) -> DataFrame:
        return tiled.groupBy("leader", "tile").applyInArrow(
            lambda tile: _find_spanning_edges(tile, shingle_words, min_similarity),
            f"node {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}",
        )

    roots = connected_components(
        verify_candidates(texts.select("doc", "text", inline("tiles")))
    )
    unresolved = materialize_with_shuffle_cleanup(
        _find_unresolved_members(members, block_counts.filter("blocks > 1"), roots)
    )
    if not unresolved.isEmpty():
        multi_block_texts = texts.filter("blocks > 1").select("doc", "text")
        candidates = materialize_with_shuffle_cleanup(
            _able_to_link(unresolved, multi_block_texts, shingle_words, min_similarity)
        )
        if not candidates.isEmpty():
            edges = verify_candidates(
                _tiles_across_groups(candidates, block_shingles).join(
                    multi_block_texts, "doc"
                )
            )
            roots = connected_components(roots.union(edges))

    digest_roots = sets.select("digest", col("doc").alias("node")).join(
        roots, "node", "left"
    )
    digest_roots = digest_roots.select("digest", coalesce("root", "node").alias("root"))
    root = when(is_eligible, col("root")).otherwise(col("doc")).alias("root")
    return join_per_key(sketches, digest_roots, ["digest"], "left").select(
        "doc", "n_shingles", root
    )


def _compute_sketches(texts: pa.Array, shingle_words: int, n_bands: int) -> tuple:
    """Return each shingle set's size, 128-bit digest and LSH bucket in every band."""
    shingles, sizes = shingle_sets(texts, shingle_words)
    non_empty = sizes > 0
    starts = counts_to_offsets(sizes[non_empty])[:-1]
    digests = np.zeros((len(texts), 2), np.uint64)
    digests[non_empty, 0] = np.add.reduceat(shingles, starts)
    digests[non_empty, 1] = np.add.reduceat(mix64(shingles), starts)
    # A band holds only minima or only maxima, so its values come from different permutations.
    signatures = min_max_signatures(
        shingles, sizes[non_empty], n_bands * ROWS_PER_BAND // 2
    )
    buckets = np.tile(mix64(np.arange(n_bands)), (len(texts), 1))
    for band_row in range(ROWS_PER_BAND):
        buckets[non_empty] = mix64(
            buckets[non_empty] + signatures[:, band_row::ROWS_PER_BAND]
        )
    bucket_lists = pa.FixedSizeListArray.from_arrays(
        buckets.view(np.int64).ravel(), n_bands
    )
    return sizes, [digest.tobytes() for digest in digests], bucket_lists


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return ``(leader, doc, n_shingles)`` such that sets sharing a bucket share a leader.

    A bucket's leader is the member with the most collisions across all its buckets. Among edited
    copies, that is the one closest to the original, which matches most of the others directly.
    """
    # Each set has one entry per band, so shuffle only the set id to keep the entries small.
    entries = sets.select("set_no", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    entries = materialize_with_shuffle_cleanup(
        join_per_key(entries, shared_buckets, ["bucket"])
    )
    collision_counts = entries.groupBy("set_no").agg(F.sum("count").alias("reach"))
    candidates = materialize_with_shuffle_cleanup(
        sets.select("set_no", "doc", "n_shingles").join(collision_counts, "set_no")
    )
    leader = min_by("doc", struct(-col("reach"), "doc")).alias("leader")
    leaders = entries.join(candidates, "set_no").groupBy("bucket").agg(leader)
    memberships = (
        join_per_key(entries, leaders, ["bucket"]).select("leader", "set_no").distinct()
    )
    return memberships.join(candidates, "set_no").select("leader", "doc", "n_shingles")


def _estimate_workload() -> Column:
    return F.sum(greatest("n_shingles", lit(DOCUMENT_LOAD)))


def _tiles_with_leader(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into tiles, replicating the leader to every tile."""
    member_tiles = array(pmod(xxhash64("doc"), "blocks"))
    all_tiles = sequence(lit(0), col("blocks") - 1)
    tiles = when(col("doc") == col("leader"), all_tiles).otherwise(member_tiles)
    with_block_counts = join_per_key(members, block_counts, ["leader"])
    return with_block_counts.select(
        "leader", "doc", "blocks", explode(tiles).alias("tile")
    )


def _join_texts_to_tiles(docs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each member's text once, with its ``tiles`` and its largest group's ``blocks``.

    These columns let later steps route or filter the materialized texts without another join.
    """
    tile_list = collect_list(struct("leader", "tile")).alias("tiles")
    assignments = materialize_with_shuffle_cleanup(
        tiles.groupBy("doc").agg(tile_list, F.max("blocks").alias("blocks"))
    )
    return (
        prefilter_texts(select_keyed_texts(docs), assignments)
        .join(assignments, "doc")
        .dropDuplicates(["doc"])
    )


def _find_unresolved_members(
    members: DataFrame, split_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members, with their ``root``, of multi-block groups spanning several components."""
    split_members = join_per_key(members, split_groups, ["leader"], "left_semi")
    with_roots = split_members.join(
        roots.withColumnRenamed("node", "doc"), "doc", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc"))
    group_status = with_roots.groupBy("leader").agg(
        (F.min("root") != F.max("root")).alias("divided")
    )
    return join_per_key(
        with_roots, group_status.filter("divided"), ["leader"], "left_semi"
    )


def _able_to_link(
    members: DataFrame, texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold ``least``.

    Shingles unique to one member count in every union and in no intersection. This exact bound
    prunes large groups of templated texts that are all similar, but pairwise below the threshold.
    """

    def compute_shingle_lists(batch: pa.Array) -> list[pa.Array]:
        shingles, sizes = shingle_sets(batch, shingle_words)
        return [
            pa.ListArray.from_arrays(counts_to_offsets(sizes), shingles.view(np.int64))
        ]

    sets = texts.join(members, "doc", "left_semi")
    sets = sets.select(
        "doc.*", map_texts(compute_shingle_lists, "shingles array<long>").alias("set")
    )
    occurrences = sets.select("id", "variant", explode("set.shingles").alias("shingle"))
    doc_key = struct(F.min("id").alias("id"), F.min("variant").alias("variant")).alias(
        "doc"
    )
    doc_frequencies = occurrences.groupBy("shingle").agg(
        doc_key, count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc")
        .agg(count("*").alias("own"))
    )
    member_stats = materialize_with_shuffle_cleanup(
        members.join(unique_counts, "doc", "left").fillna({"own": 0})
    )
    min_unique_counts = member_stats.groupBy("leader").agg(F.min("own").alias("fewest"))
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + col("fewest")
    candidates = join_per_key(member_stats, min_unique_counts, ["leader"])
    return candidates.filter(
        max_intersection * least.denominator >= min_union * least.numerator
    )


def _tiles_across_groups(placed: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that compare each member outside a group's largest component with all others.

    Those outer members fill the first blocks and the largest component fills the rest. A tile is a
    pair of blocks with at least one outer block, so a group with a single component has no tiles.
    """
    component_loads = placed.groupBy("leader", "root").agg(
        _estimate_workload().alias("load")
    )
    block_layouts = component_loads.groupBy("leader").agg(
        max_by("root", struct("load", "root")).alias("largest"),
        ceil(F.max("load") / block_shingles).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outer"),
    )
    in_largest = col("root") == col("largest")
    n_inner = col("inner")
    n_outer = col("outer")
    doc_hash = xxhash64("doc")
    block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_pairs = join_per_key(
        placed, block_layouts.filter(n_outer > 0), ["leader"]
    ).select(
        "leader", "doc", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    return block_pairs.select(
        "leader", "doc", sort_array(array("block", "partner")).alias("tile")
    )


def _find_spanning_edges(
    tile: pa.Table, shingle_words: int, least: Fraction
) -> pa.Table:
    """Verify a tile's matches and return edges from documents to their component's smallest key."""
    tile = tile.sort_by("doc")
    shingles, sizes = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    intersections = _count_intersections(shingles, sizes)
    adjacency = (
        intersections * least.denominator
        >= (sizes[:, None] + sizes - intersections) * least.numerator
    )
    roots = np.full(len(sizes), -1)
    for start_node in range(len(sizes)):
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    non_roots = np.flatnonzero(roots != np.arange(len(sizes)))
    keys = tile["doc"].cast(pa.struct({"id": pa.int64(), "variant": pa.int32()}))
    return pa.table({"node": keys.take(non_roots), "root": keys.take(roots[non_roots])})


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    order = np.argsort(shingles)
    is_run_start = changes(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = ragged_indices(sizes)[0][order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
