"""Match extracted items to catalog products: candidate retrieval, scoring and SKU selection.

Retrieval runs once per distinct search text. The results are joined back to the items as a short
``candidates`` array, so scoring and selection need no further shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakewright.execution import materialize, run_concurrently
from lakewright.functions.logic import any_of, holds, evaluate_once
from lakewright.functions.models import Embedder, embed
from lakewright.functions.similarity import (
    POSITIVE_COSINE,
    SET_COSINE,
    WEIGHTED_OVERLAP,
)
from lakewright.functions.text import null_if_empty, tokens, trigram_set
from lakewright.operators.keyed import join_per_key, top_n_per_key, union_all
from lakewright.operators.search import SearchFunction, TopKSearch

MAX_CANDIDATES = 10

# BM25 term saturation and length normalization, and the reciprocal rank fusion (RRF) constant.
BM25_K1, BM25_B = 1.2, 0.75
RRF_K = 60

# Scoring weights out of 100, and the product name substrings that suggest an industry standard.
NAME_POINTS = 60
STANDARD_POINTS = 20
UNIT_POINTS = 20
STANDARD_HINTS = ("en 10060", "iso", "din")


def search_text() -> Column:
    """Return an item's search text: its normalized name, or its raw mention if that is empty."""
    return coalesce(null_if_empty("normalized_name"), "raw_mention").alias(
        "search_text"
    )


def build_bm25_index(catalog: DataFrame, length_weight: float = BM25_B) -> DataFrame:
    """Return the products that have a SKU and a name, with their ``terms`` and BM25 ``weights``."""
    tokenized = catalog.filter(col("sku") != "").withColumn(
        "_tokens", tokens("product_name")
    )
    tokenized = tokenized.filter(array_size("_tokens") > 0)
    doc_count, avg_doc_length = tokenized.agg(count("*"), avg(size("_tokens"))).first()

    postings = tokenized.withColumn("term", explode(array_distinct("_tokens")))
    doc_freqs = postings.groupBy("term").agg(count("*").alias("_holders"))
    idf = log(1 + (doc_count - col("_holders") + 0.5) / (col("_holders") + 0.5))
    doc_length = size("_tokens")
    term_freq = doc_length - size(array_remove("_tokens", col("term")))
    length_norm = BM25_K1 * (
        1 - length_weight + length_weight * doc_length / (avg_doc_length or 1)
    )
    weight = idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    return (
        join_per_key(postings, doc_freqs, ["term"])
        .groupBy(*catalog.columns)
        .agg(collect_list(struct("term", weight.alias("weight"))).alias("_postings"))
        .withColumns(
            {"terms": col("_postings.term"), "weights": col("_postings.weight")}
        )
        .drop("_postings")
    )


def lexical_recall(catalog: DataFrame, k: int = MAX_CANDIDATES) -> SearchFunction:
    """Build a function that finds the top ``k`` products by ``bm25`` per distinct ``search_text``."""
    search = TopKSearch(WEIGHTED_OVERLAP, k, ["search_text"], ["sku"]).index(
        build_bm25_index(catalog)
    )

    def recall(queries: DataFrame) -> DataFrame:
        hits = search(
            queries.withColumn("terms", array_distinct(tokens("search_text")))
        )
        return hits.withColumnsRenamed({"score": "bm25", "rank": "candidate_rank"})

    return recall


def vector_recall(
    catalog: DataFrame, k: int = MAX_CANDIDATES, embedder: Embedder | None = None
) -> SearchFunction:
    """Like :func:`lexical_recall`, but assign a ``vector_rank`` by embedding cosine similarity.

    Without an embedder, texts are compared as sets of character trigrams, which tolerates typos.
    """
    measure = SET_COSINE if embedder is None else POSITIVE_COSINE

    def build_features(column: str) -> Column:
        embedding = trigram_set(column) if embedder is None else embed(column, embedder)
        return embedding.alias(measure.feature)

    products = catalog.dropna(subset=["product_name"]).select(
        "sku", build_features("product_name")
    )
    search = TopKSearch(measure, k, ["search_text"], ["sku"]).index(products)

    def recall(queries: DataFrame) -> DataFrame:
        hits = search(queries.select("search_text", build_features("search_text")))
        return hits.withColumnRenamed("rank", "vector_rank")

    return recall


def hybrid_recall(
    catalog: DataFrame, k: int = MAX_CANDIDATES, embedder: Embedder | None = None
) -> SearchFunction:
    """Like :func:`lexical_recall`, but merge lexical and vector hits by reciprocal rank fusion."""
    products = catalog.select("sku", "product_name")
    lexical_search, vector_search = run_concurrently(
        catalog.sparkSession,
        partial(lexical_recall, products, k),
        partial(vector_recall, products, k, embedder),
    )
    rank_columns = ("lexical_rank", "vector_rank")
    fused_score = sum(
        coalesce(1 / (RRF_K + col(rank)), lit(0.0)) for rank in rank_columns
    )

    def recall(queries: DataFrame) -> DataFrame:
        lexical_hits = lexical_search(queries).withColumnRenamed(
            "candidate_rank", "lexical_rank"
        )
        fused_hits = (
            union_all([lexical_hits, vector_search(queries)])
            .repartition("search_text")
            .groupBy("search_text", "sku")
            .agg(*(F.min(rank).alias(rank) for rank in rank_columns))
            .withColumn("fused_score", fused_score)
        )
        order_by = [F.round("fused_score", 9).desc(), "sku"]
        return top_n_per_key(fused_hits, ["search_text"], order_by, k, "candidate_rank")

    return recall


def add_candidates(
    items: DataFrame,
    catalog: DataFrame,
    recall: Callable[[DataFrame], SearchFunction] = lexical_recall,
) -> DataFrame:
    """Add the ``candidates`` retrieved for each item's search text, in rank order."""
    items, search = run_concurrently(
        items.sparkSession,
        partial(materialize, items.select("*", search_text())),
        partial(recall, catalog),
    )
    hits = search(items.select("search_text").dropna().distinct())
    detail_columns = [
        name for name in hits.columns if name not in ("search_text", "candidate_rank")
    ]
    candidates_by_text = hits.groupBy("search_text").agg(
        sort_array(collect_list(struct("candidate_rank", *detail_columns))).alias(
            "candidates"
        )
    )
    joined = join_per_key(items, candidates_by_text, ["search_text"], "left").drop(
        "search_text"
    )
    return joined.withColumn("candidates", coalesce("candidates", array()))


def add_product_eligibility(catalog: DataFrame) -> DataFrame:
    """Select each product's SKU, name and the columns :func:`filter_eligible_candidates` needs."""
    priced_entries = F.filter(
        "pricebook_entries", lambda entry: entry.list_price.isNotNull()
    )
    return catalog.select(
        "sku",
        "product_name",
        lower("unit").alias("product_unit"),
        when(col("active"), priced_entries.pricebook_id).alias("sold_in"),
    )


def filter_eligible_candidates(items: DataFrame) -> DataFrame:
    """Keep active candidates priced in the item's ``pricebook_id`` that match its unit, if given."""

    def is_eligible(candidate: Column) -> Column:
        unit_matches = (col("unit") == "") | (lower("unit") == candidate.product_unit)
        return array_contains(candidate.sold_in, col("pricebook_id")) & unit_matches

    return items.withColumn("candidates", F.filter("candidates", is_eligible))


def score_candidates() -> Column:
    """Return an item's candidates with a ``score`` and ``rationale``, highest score first."""

    def score_candidate(candidate: Column) -> Column:
        name = lower(candidate.product_name)
        rules = {
            "name matches": (
                name.contains(null_if_empty(lower("normalized_name"))),
                NAME_POINTS,
            ),
            "names a standard": (
                any_of(map(name.contains, STANDARD_HINTS)),
                STANDARD_POINTS,
            ),
            "unit is given": (col("unit") != "", UNIT_POINTS),
        }
        points = sum(
            holds(condition).cast("int") * weight
            for condition, weight in rules.values()
        )
        reasons = (when(condition, reason) for reason, (condition, _) in rules.items())
        return struct(
            (points / 100).alias("score"),
            (-candidate.candidate_rank).alias("precedence"),
            candidate.sku.alias("sku"),
            candidate.product_name.alias("product_name"),
            concat_ws("; ", lit("shares words"), *reasons).alias("rationale"),
        )

    return sort_array(transform("candidates", score_candidate), asc=False)


def select_best_match(items: DataFrame) -> DataFrame:
    """Add each item's best candidate and its ``confidence``, which is 0 if there is no candidate."""
    best = col("_best")
    match_columns = {
        "candidate_sku": best.sku,
        "candidate_name": best.product_name,
        "confidence": coalesce(best.score, lit(0.0)),
        "rationale": coalesce(best.rationale, lit("no candidate")),
    }
    return (
        items.withColumn("_best", get(score_candidates(), 0))
        .withColumns(match_columns)
        .drop("_best")
    )


def get_low_confidence_options(
    items: DataFrame, threshold: float = 0.7, options: int = 3
) -> DataFrame:
    """Return the top options, numbered from 1, for each item with confidence below the threshold.

    An item without candidates has a single row with ``option_no`` 0.
    """
    confidence = coalesce(get("_options", 0).score, lit(0.0))
    return (
        items.withColumn(
            "_options", evaluate_once(F.slice(score_candidates(), 1, options))
        )
        .withColumn("confidence", confidence)
        .filter(col("confidence") < threshold)
        .select("*", posexplode_outer("_options").alias("_place", "_option"))
        .select(
            *items.drop("candidates").columns,
            "confidence",
            coalesce(col("_place") + 1, lit(0)).alias("option_no"),
            "_option.sku",
            "_option.product_name",
            "_option.score",
        )
    )
