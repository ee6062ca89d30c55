"""Benchmark decontamination of training documents using a suffix automaton."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lakewright.execution import materialize
from lakewright.llm.automaton import build_automaton
from lakewright.llm.corpus import document_key, join_result_fields, with_result_fields
from lakewright.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    distinct,
    lists_by_row,
    map_texts,
)

MATCH_SCHEMA = f"""n_words long, n_hit long, removed_spans {SPANS_TYPE}, text string,
    item_ids array<string>, hit_words {SPANS_TYPE}"""


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A matching
    passage is removed if it has at least ``min_words`` words or ``min_coverage`` of its item's
    words. Matching uses the original text, and unmatched text is preserved. Adds ``n_words``,
    ``n_hit`` (words removed), ``removed_spans`` (code point offsets into the input) and
    ``item_ids`` (distinct, sorted as strings).

    The benchmark (``item_id``, ``text``) is measured and split into blocks of about
    ``block_bytes``. Each block's automaton is broadcast for one scan of the corpus. With a single
    block, the corpus is not shuffled.

    Null and empty texts have no words and are unchanged; long texts are not truncated. Duplicate
    rows get identical results and ``doc_id`` may be null. Items without words match nothing, and
    matches of items with a null id are removed but not listed. Either table may be empty.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_words must be positive and min_coverage in (0, 1].")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def match_block(block: int, prior_spans: Column) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        matcher = _BlockMatcher(block_items.toArrow(), min_words, min_coverage)
        return map_texts(matcher.scan, MATCH_SCHEMA, prior_spans, chunk_bytes=2**21)

    def build_fields(result: Column) -> dict[str, Column]:
        matches = result["own"]
        item_ids = array_union(
            matches["item_ids"], coalesce(result["earlier"], array())
        )
        return {
            "text": coalesce(matches["text"], col("text")),
            **{name: matches[name] for name in ("n_words", "n_hit", "removed_spans")},
            "item_ids": sort_array(array_compact(item_ids)),
        }

    def scan_final_block(prior_spans: Column, item_ids: Column) -> Column:
        return struct(
            match_block(0, prior_spans).alias("own"), item_ids.alias("earlier")
        )

    null_spans = lit(None).cast(SPANS_TYPE)
    if n_blocks == 1:
        return with_result_fields(
            docs,
            scan_final_block(null_spans, lit(None).cast("array<string>")),
            build_fields,
        )
    block_matches = [
        _collect_block_matches(docs, match_block(block, null_spans))
        for block in range(1, n_blocks)
    ]
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    prior_matches = (
        reduce(DataFrame.union, block_matches).groupBy("doc").agg(*agg_exprs)
    )
    return join_result_fields(
        docs,
        prior_matches,
        lambda row: scan_final_block(row.hit_words, row.item_ids),
        build_fields,
    )


def _collect_block_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Materialize one block's matches, omitting the text and any unmatched documents."""
    matched_docs = docs.select(
        document_key().alias("doc"), matches.alias("own")
    ).filter("own.n_hit > 0")
    return materialize(
        matched_docs.select("doc", "own.hit_words", "own.item_ids").distinct()
    )


class _BlockMatcher:
    """A matcher for one benchmark block, ready to broadcast to the executors."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC, fold_ascii=True
        )
        encoded = words.strings().dictionary_encode()
        symbols = np.split(encoded.indices.to_numpy(), words.offsets[1:])[:-1]
        window_sizes = np.clip(
            np.ceil(min_coverage * words.counts - 1e-9), 1, min_words
        ).astype(int)
        self.automaton = build_automaton(
            [item.tolist() for item in symbols], window_sizes.tolist()
        )
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()

    def scan(self, texts: pa.Array, prior_spans: pa.Array) -> tuple:
        """Return the ``MATCH_SCHEMA`` fields, merging in word ranges matched by other blocks."""
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_ascii=True)
        symbols, positions = words.stream(self.vocabulary)
        last_positions, windows = self.automaton.occurrences(symbols)
        ends = np.searchsorted(positions, last_positions) + 1
        starts = ends - self.automaton.window_sizes[windows]
        row_windows = distinct(words.row[starts] << 32 | windows)
        parent_idx, items = self.automaton.items_of(row_windows & 0xFFFFFFFF)
        row_items = distinct(row_windows[parent_idx] >> 32 << 32 | items)
        item_ids = lists_by_row(
            row_items >> 32, len(texts), self.item_ids.take(row_items & 0xFFFFFFFF)
        )
        merged_spans = words.merge(
            *np.hstack([(starts, ends), words.from_lists(prior_spans)])
        )
        return (
            words.counts,
            *words.cut(*merged_spans),
            item_ids,
            words.to_lists(*merged_spans),
        )
