"""A naive Bayes domain classifier that counts and scores with built-in DataFrame functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    split,
    struct,
    transform,
)

from lakewright.functions.logic import let
from lakewright.llm.expressions import array_literal, total
from lakewright.llm.training import sample_labelled_documents

WORD_BUCKETS = 2**13
MAX_DOMAINS = 128
# Log-likelihoods are stored as fixed-point integers in units of 1 / SCALE nats.
SCALE = 100
# Words are not independent, so scores of longer texts are scaled to this effective word count.
EVIDENCE_WORDS = 8


@dataclass
class DomainClassifier:
    """Holds the log-likelihood of each word hash bucket for each domain."""

    domains: list[str]
    tables: list[list[int]]

    def classify(self, text: Column) -> Column:
        """Return ``n_tokens`` and the domain ``posteriors`` (to three decimals) for the full text.

        The prior is uniform, so a text without words gets uniform posteriors.
        """
        tables = array_literal(self.tables, "array<array<long>>")

        def score_buckets(buckets: Column) -> Column:
            def compute_logit(table: Column) -> Column:
                zero = lit(0).cast("long")
                log_likelihood = aggregate(
                    buckets, zero, lambda acc, bucket: acc + table[bucket]
                )
                return (
                    log_likelihood
                    / SCALE
                    / greatest(size(buckets) / EVIDENCE_WORDS, lit(1))
                )

            posteriors = let(transform(tables, compute_logit), _softmax)
            return struct(
                size(buckets).alias("n_tokens"), posteriors.alias("posteriors")
            )

        return let(transform(_words(text), _word_bucket), score_buckets)


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Fit a classifier on ``docs`` and ``labels`` (``doc_id``, and the domain as ``label``).

    Words are counted in at most ``max_examples`` full documents, balanced across domains. Raises
    ``ValueError`` for more than ``MAX_DOMAINS`` domains. With no examples, there are no domains.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, balanced=True)
    domain = col("label").cast("string").alias("domain")
    words = sample.select(domain, explode(_words(col("text"))).alias("word"))
    bucket_counts = words.groupBy(
        "domain", _word_bucket(col("word")).alias("slot")
    ).count()
    count_map = map_from_entries(collect_list(struct("slot", "count")))
    rows = (
        bucket_counts.groupBy("domain")
        .agg(count_map)
        .orderBy("domain")
        .limit(MAX_DOMAINS + 1)
        .collect()
    )
    if len(rows) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    return DomainClassifier(
        [name for name, _ in rows], [_table(counts) for _, counts in rows]
    )


def _table(counts: dict[int, int]) -> list[int]:
    """Compute each bucket's scaled log-likelihood ratio, with uniform smoothing to avoid zeros."""
    n_words = sum(counts.values())
    ratios = (
        0.95 * WORD_BUCKETS * counts.get(bucket, 0) / n_words + 0.05
        for bucket in range(WORD_BUCKETS)
    )
    return [round(SCALE * math.log(ratio)) for ratio in ratios]


def _words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def _word_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(WORD_BUCKETS - 1)


def _softmax(logits: Column) -> Column:
    exp_logits = transform(logits, lambda logit: exp(logit - array_max(logits)))
    return let(
        exp_logits, lambda arr: transform(arr, lambda x: F.round(x / total(arr), 3))
    )
