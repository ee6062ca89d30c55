"""Learn mappings from customer wording to catalog terms using labelled lines.

Words are mapped to the synonyms learned from the labels, and out-of-vocabulary words are corrected
to catalog terms one typo away. The resulting terms are searched in the catalog, with ties going to
the most frequently chosen product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    length,
    lit,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    xxhash64,
)

from lakewright.functions.similarity import WEIGHTED_OVERLAP
from lakewright.functions.text import tokens
from lakewright.operators.keyed import join_per_key, union_all, anti_join
from lakewright.operators.matching import build_bm25_index
from lakewright.operators.search import TopKSearch

# Minimum fraction and number of a word's products that must contain a term for it to be mapped.
MIN_AGREEMENT = 0.8
MIN_SUPPORT = 2

# A mention is unmatched unless the product covers more than this fraction of its words.
MIN_CONFIDENCE = 0.5

# Words eligible for typo correction. Numbers are excluded: a similar number is a different product.
_SPELLCHECK_WORD_PATTERN = r"^\p{L}{3,}$"


def _get_distinct_tokens(text_column: str) -> Column:
    return array_distinct(tokens(text_column))


def learn_term_mappings(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return pairs of a customer ``word`` and the catalog ``term`` it maps to.

    For each label, tokens shared by the line and the product name are removed. Co-occurrences of
    the remaining tokens are counted once per product, so that a best seller does not create
    spurious mappings between all of its words.
    """
    names = catalog.select("sku", _get_distinct_tokens("product_name").alias("name"))
    lines = labels.select("sku", _get_distinct_tokens("source_line").alias("line"))
    unmatched_tokens = join_per_key(
        lines, names.filter(array_size("name") > 0), ["sku"]
    ).select(
        "sku",
        explode(array_except("line", "name")).alias("word"),
        array_except("name", "line").alias("terms"),
    )
    # The null sentinel is appended for every product of a word, so its count is the word's total.
    cooccurrences = (
        unmatched_tokens.distinct()
        .select("word", explode(array_append("terms", None)).alias("term"))
        .groupBy("word", "term")
        .count()
    )
    agreement = col("count") / F.max("count").over(Window.partitionBy("word"))
    return (
        cooccurrences.filter(col("count") >= MIN_SUPPORT)
        .withColumn("agreement", agreement)
        .filter(col("term").isNotNull() & (col("agreement") >= MIN_AGREEMENT))
        .select("word", "term")
    )


def _hash_spelling_variants(words: DataFrame, column: str) -> DataFrame:
    """Hash each word and its single-letter deletions, so that words one typo apart share a hash."""
    word = col(column)
    variant_hashes = transform(
        sequence(lit(0), length(word)),
        lambda prefix_len: xxhash64(
            concat(left(word, prefix_len), substr(word, prefix_len + 2))
        ),
    )
    eligible_words = words.filter(word.rlike(_SPELLCHECK_WORD_PATTERN))
    return eligible_words.select(
        word, explode(array_distinct(variant_hashes)).alias("form")
    )


def _get_candidate_terms(
    words: DataFrame, labels: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return candidate catalog ``terms`` for words with a typo correction or learned mapping."""
    vocabulary = catalog.select(
        explode(_get_distinct_tokens("product_name")).alias("term")
    ).distinct()
    unknown_words = anti_join(words.distinct(), vocabulary.toDF("word"), ["word"])
    corrections = _hash_spelling_variants(unknown_words, "word").join(
        _hash_spelling_variants(vocabulary, "term"), "form"
    )
    candidates = union_all([corrections, learn_term_mappings(labels, catalog)])
    return candidates.groupBy("word").agg(collect_set("term").alias("terms"))


def predict_skus(
    mentions: DataFrame, labels: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``predicted_sku`` and ``confidence`` for each distinct ``raw_mention`` with a match.

    ``labels`` contains a ``source_line`` and its manually assigned ``sku``. The confidence is the
    fraction of the mention's words that the product name covers.
    """
    labels = labels.dropna(subset=["sku", "source_line"])
    distinct_mentions = mentions.select("raw_mention").distinct()
    words = distinct_mentions.withColumn(
        "word", explode(_get_distinct_tokens("raw_mention"))
    )
    queries = (
        join_per_key(
            words,
            _get_candidate_terms(words.select("word"), labels, catalog),
            ["word"],
            "left",
        )
        .groupBy("raw_mention")
        .agg(collect_list(coalesce("terms", array("word"))).alias("meanings"))
        .withColumn("terms", sort_array(array_distinct(flatten("meanings"))))
    )
    sku_rarity = labels.groupBy("sku").agg((-count("*")).alias("rarity"))
    products = catalog.select("sku", "product_name").join(sku_rarity, "sku", "left")
    products = products.fillna({"rarity": 0}).withColumn(
        "name_length", length("product_name")
    )

    search = TopKSearch(
        WEIGHTED_OVERLAP, 1, ["raw_mention"], ["rarity", "name_length", "sku"]
    )
    best_matches = search.index(build_bm25_index(products, length_weight=0))(queries)
    name_tokens = tokens("product_name")
    matched_words = F.filter(
        "meanings", lambda terms: arrays_overlap(terms, name_tokens)
    )
    confidence = size(matched_words) / size("meanings")
    return best_matches.filter(confidence > MIN_CONFIDENCE).select(
        "raw_mention", col("sku").alias("predicted_sku"), confidence.alias("confidence")
    )
