"""Document fingerprints from closed syncmers, using built-in DataFrame functions only.

A k-mer is a closed syncmer (Edgar, 2021) if its smallest s-mer is its first or its last. Selection
depends only on the k-mer, not on its context, so a passage has the same anchors wherever it
appears. Any ``k - s`` consecutive k-mers contain an anchor, so texts that share ``2k - s - 1``
consecutive tokens are guaranteed to share one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    concat,
    count,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewright.functions.logic import let
from lakewright.llm.corpus import with_result_fields

# Tokens are words, or single characters in the Chinese and Japanese ranges, which have no spaces.
WORD_PATTERN = r"[^\s\x{3040}-\x{9fff}]+|[\x{3040}-\x{9fff}]"
CHARACTER_PATTERN = r"(?s)."


def fingerprint_documents(
    docs: DataFrame, k: int = 8, s: int = 2, token_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns, without truncating texts or shuffling.

    See ``closed_syncmers`` and ``fingerprint``. Null, empty and blank texts have no anchors and an
    empty fingerprint. Results depend only on the text, so identical texts and duplicate rows get
    identical results. Empty input produces empty output.
    """
    anchors = closed_syncmers(F.col("text"), k, s, token_pattern)
    return with_result_fields(
        docs, anchors, lambda col: {"anchors": col, "fingerprint": fingerprint(col)}
    )


def closed_syncmers(
    text: Column, k: int = 8, s: int = 2, token_pattern: str = WORD_PATTERN
) -> Column:
    """Return a text's anchors in order, as the ``(position, hash)`` of each selected token k-mer.

    On a tie for the smallest s-mer, a k-mer is selected if its first or last s-mer is among the
    tied. The text is padded with ``k - 1`` empty tokens on both sides, so that short texts have
    anchors and every token is covered by one. ``position`` is a zero-based token index and is
    negative for k-mers that start in the leading padding.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k.")
    smers_per_kmer = k - s + 1

    def select_anchors(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            min_hash = array_min(F.slice(smers, start + 1, smers_per_kmer))
            return least(smers[start], smers[start + (smers_per_kmer - 1)]) == min_hash

        def build_anchor(start: Column) -> Column:
            kmer_hash = xxhash64(F.slice(smers, start + 1, smers_per_kmer))
            return struct((start - (k - 1)).alias("position"), kmer_hash.alias("hash"))

        return transform(
            F.filter(_window_starts(smers, smers_per_kmer), is_closed), build_anchor
        )

    def extract_anchors(tokens: Column) -> Column:
        smers = transform(
            _window_starts(tokens, s),
            lambda start: xxhash64(*(tokens[start + i] for i in range(s))),
        )
        return when(F.size(tokens) > 2 * (k - 1), let(smers, select_anchors)).otherwise(
            array()
        )

    padding = array_repeat(lit(""), k - 1)
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(token_pattern), 0)
    return let(concat(padding, tokens, padding), extract_anchors)


def fingerprint(anchors: Column) -> Column:
    """Return the distinct anchor hashes as a space-separated hex string, in order of appearance."""
    return array_join(
        transform(array_distinct(anchors["hash"]), lambda x: F.hex(x)), " "
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints; two empty fingerprints score 1."""

    def compute_jaccard(sets: Column) -> Column:
        union_size = F.size(array_union(sets[0], sets[1]))
        return let(
            union_size, lambda size: (F.size(sets[0]) + F.size(sets[1]) - size) / size
        )

    return let(array(split(left, " "), split(right, " ")), compute_jaccard)


def align_pairs(pairs: DataFrame, fingerprinted_docs: DataFrame) -> DataFrame:
    """Locate the shared passages in each ``(left_id, right_id)`` document pair.

    Aligns the positions of anchors that occur exactly once in each document. Returns one row per
    pair and ``shift`` (right position minus left position), with ``n_anchors`` and the left
    document's ``first_position`` and ``last_position``. Pairs with no such anchors in common, or
    with an unknown document id, are omitted.
    """
    pair_cols = ["left_id", "right_id"]
    distinct_pairs = pairs.select(pair_cols).distinct()

    def get_unique_anchors(side: str) -> DataFrame:
        anchors = fingerprinted_docs.select(
            F.col("doc_id").alias(f"{side}_id"), "anchors"
        )
        positions = distinct_pairs.join(anchors, f"{side}_id").select(
            *pair_cols, inline("anchors")
        )
        positions = positions.groupBy(*pair_cols, "hash").agg(
            F.min("position").alias(side), F.max("position").alias("last")
        )
        return positions.filter(F.col(side) == F.col("last")).drop("last")

    matched = get_unique_anchors("left").join(
        get_unique_anchors("right"), [*pair_cols, "hash"]
    )
    return matched.groupBy(
        *pair_cols, (F.col("right") - F.col("left")).alias("shift")
    ).agg(
        count("*").alias("n_anchors"),
        F.min("left").alias("first_position"),
        F.max("left").alias("last_position"),
    )


def _window_starts(values: Column, window_size: int) -> Column:
    return sequence(lit(0), F.size(values) - window_size)
