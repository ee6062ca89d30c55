"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so passages are routed by anchor. A
window's anchor is its minimizer (the word n-gram with the smallest hash), so identical windows have
identical anchors. The first document containing an anchor is its owner. Each shard indexes the
passages of a subset of owners and is queried with the passages that share their anchors. To handle
skew, a heavily duplicated owner is replicated to several shards and its copies are split among them.

A window that is missing from its owner's text may still duplicate another such window. These few
are routed again with the whole window as the anchor. Hashes are used only for routing: every
removal is backed by an exact word match in an index.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakewright.llm.corpus import (
    join_result_fields,
    select_keyed_texts,
    prefilter_texts,
    materialize_with_shuffle_cleanup,
)
from lakewright.llm.fm_index import FMIndex
from lakewright.llm.words import (
    SPANS_TYPE,
    TokenizedTexts,
    ngram_hashes,
    lists_by_row,
    map_texts,
    mix64,
    find_runs,
)
from lakewright.operators.keyed import join_per_key

# Ranges of window start positions. Text is null for confirmed duplicates and set if unresolved.
REPEAT_SPAN_SCHEMA = (
    "doc struct<id: bigint, variant: int>, start int, end int, text string"
)
RESULT_SCHEMA = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_words: int = 500_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document. Windows are matched against the original
    input. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (code point offsets in the input).
    A task holds about ``shard_words`` words, or the duplicated parts of one document if larger.

    Null, empty and short texts are unchanged, as are rows without an id, which cannot be ordered.
    Long texts are not truncated. Duplicate rows count as one document and get identical results;
    different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    passages = select_keyed_texts(docs).withColumn("offset", lit(0))
    duplicate_dfs = []
    for attempt in count():
        anchor_words = window if attempt else math.ceil(0.4 * window)
        routes = materialize_with_shuffle_cleanup(
            _route_windows(passages, window, anchor_words, attempt)
        )
        shards = _assign_shards(passages, routes, window, shard_words).groupBy("shard")
        search_results = materialize_with_shuffle_cleanup(
            shards.applyInArrow(
                lambda shard: _search_shard(shard, window), REPEAT_SPAN_SCHEMA
            )
        )
        duplicate_dfs.append(search_results.filter("text is null"))
        unresolved = search_results.filter("text is not null")
        passages = unresolved.select("doc", "text", col("start").alias("offset"))
        if passages.isEmpty():
            break
    covered = collect_list(struct("start", (col("end") + window - 1).alias("end")))
    spans_by_doc = (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy("doc")
        .agg(covered.alias("covered"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        stats = {
            name: result[name] for name in ("n_words", "n_removed", "removed_spans")
        }
        return {"text": coalesce(result["text"], col("text"))} | stats

    return join_result_fields(
        docs,
        spans_by_doc,
        lambda row: map_texts(_remove_spans, RESULT_SCHEMA, row.covered),
        build_output_columns,
    )


def _route_windows(
    passages: DataFrame, window: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return ``(doc, offset, start, end, owner)`` for ranges of windows with non-unique anchors."""
    anchor_ranges = map_texts(
        lambda texts: [_find_anchor_ranges(texts, window, anchor_words, seed)],
        "anchors array<struct<start: int, end: int, anchor: long, uses: int>>",
    )
    anchors = passages.select("doc", "offset", anchor_ranges.alias("found"))
    anchors = anchors.select("doc", "offset", inline("found.anchors"))
    owners = anchors.groupBy("anchor").agg(
        F.min("doc.id").alias("owner"), F.sum("uses").alias("n")
    )
    routed = join_per_key(anchors, owners.filter("n > 1"), ["anchor"])
    window_spec = Window.partitionBy("doc", "offset", "owner").orderBy("start")
    is_run_start = col("start") > lag("end", 1, -1).over(window_spec)
    runs = routed.withColumn("run", count_if(is_run_start).over(window_spec))
    grouped_runs = runs.groupBy("doc", "offset", "owner", "run")
    return grouped_runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("run")


def _find_anchor_ranges(
    texts: pa.Array, window: int, anchor_words: int, seed: int
) -> pa.Array:
    """Group each text's consecutive windows by anchor; ``uses`` is 2 if it recurs in the range."""
    words = TokenizedTexts(texts)
    ngrams = ngram_hashes(mix64(words.hashes() + np.uint64(seed)), anchor_words)
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost smallest hash.
    minimizers = ngrams << np.uint64(32) | np.arange(len(words), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = np.flatnonzero(words.remaining() >= window)
    positions = minimizers[starts].astype(np.uint32)
    anchors = ngrams[positions].view(np.int64)
    run_starts, run_ends = find_runs(anchors, words.row[starts])
    uses = 1 + (positions[run_starts] != positions[run_ends - 1])
    return words.to_lists(
        starts[run_starts],
        starts[run_ends - 1] + 1,
        anchor=anchors[run_starts],
        uses=uses,
    )


def _assign_shards(
    passages: DataFrame, routes: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Assign routed excerpts to shards, flagged for indexing (``indexed``) and querying (``judged``)."""
    n_words = col("end") - col("start") + window - 1
    is_owner = col("doc.id") == col("owner")
    n_shards = math.ceil((routes.agg(F.sum(n_words)).first()[0] or 1) / shard_words)
    n_shards = max(n_shards, passages.sparkSession.sparkContext.defaultParallelism)
    words_per_split = greatest(F.sum(when(is_owner, n_words)), lit(shard_words / 4))
    owner_splits = routes.groupBy("owner").agg(
        floor(F.sum(n_words) / words_per_split).alias("parts")
    )
    n_splits = coalesce("parts", lit(1))
    # Salt across consecutive shards: the owner's text is replicated to all, each copy goes to one.
    salt = when(is_owner, 0).otherwise(
        pmod(xxhash64("doc", "offset", "start"), n_splits)
    )
    request = struct(
        "start",
        (col("end") + window - 1).alias("end"),
        is_owner.alias("indexed"),
        (pmod(xxhash64("owner"), n_shards) + salt).alias("first_shard"),
        when(is_owner, least(n_splits, lit(n_shards))).otherwise(1).alias("shards"),
    )
    routes_with_splits = join_per_key(
        routes, owner_splits.filter("parts > 1"), ["owner"], "left"
    )
    requests = routes_with_splits.groupBy("doc", "offset").agg(
        collect_list(request).alias("request")
    )
    excerpt_texts = map_texts(_extract_excerpts, "texts array<string>", col("request"))
    routed_passages = prefilter_texts(passages, routes).join(
        requests, ["doc", "offset"]
    )
    extracted = routed_passages.dropDuplicates(["doc", "offset"]).withColumn(
        "text", excerpt_texts["texts"]
    )
    excerpts = extracted.select("doc", "offset", inline(arrays_zip("request", "text")))
    excerpts = excerpts.withColumn(
        "step", explode(sequence(lit(0), col("request.shards") - 1))
    )
    return excerpts.select(
        "doc",
        (col("offset") + col("request.start")).alias("offset"),
        "text",
        ((col("request.first_shard") + col("step")) % n_shards).alias("shard"),
        "request.indexed",
        (col("step") == 0).alias("judged"),
    )


def _extract_excerpts(texts: pa.Array, requests: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts(texts)
    starts, ends = words.from_lists(requests)
    return [lists_by_row(words.row[starts], len(texts), words.excerpts(starts, ends))]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build an FM-index of a shard's ``indexed`` passages and query it with the ``judged`` ones."""
    shard = shard.sort_by([("doc", "ascending"), ("offset", "ascending")])
    indexed_words = TokenizedTexts(
        shard["text"].filter(shard["indexed"]).combine_chunks()
    )
    vocabulary = indexed_words.strings().unique()
    index = FMIndex(indexed_words.stream(vocabulary)[0], window)

    shard = shard.filter(shard["judged"])
    words = TokenizedTexts(shard["text"].combine_chunks())
    symbols, positions = words.stream(vocabulary)
    match_lengths, index_rows = index.matching_statistics(symbols)
    is_duplicate = match_lengths[positions] >= window
    is_unresolved = ~is_duplicate & (words.remaining() >= window)
    # Every indexed window matches itself, so keep the first match per index row as the original.
    indexed_matches = np.flatnonzero(
        is_duplicate & shard["indexed"].to_numpy()[words.row]
    )
    is_duplicate[
        indexed_matches[
            np.unique(index_rows[positions[indexed_matches]], return_index=True)[1]
        ]
    ] = False

    duplicate_ranges = words.marked(is_duplicate)
    unresolved_ranges = words.marked(is_unresolved)
    starts, ends = np.hstack([duplicate_ranges, unresolved_ranges])
    rows = words.row[starts]
    shift = shard["offset"].to_numpy()[rows] - words.offsets[rows]
    texts = [
        pa.nulls(len(duplicate_ranges[0]), pa.string()),
        words.excerpts(unresolved_ranges[0], unresolved_ranges[1] + window - 1),
    ]
    return pa.table(
        {
            "doc": shard["doc"]
            .take(rows)
            .cast(pa.struct({"id": pa.int64(), "variant": pa.int32()})),
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "text": pa.concat_arrays(texts),
        }
    )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> tuple:
    words = TokenizedTexts(texts)
    return words.counts, *words.cut(*words.merge(*words.from_lists(covered)))
