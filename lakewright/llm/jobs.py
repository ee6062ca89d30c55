"""Predefined jobs, each applying one operator to all documents in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lakewright.execution import ensure_parallelism
from lakewright.llm.additive import AdditiveModel
from lakewright.llm.corpus import read_documents, read_labels
from lakewright.llm.decontamination import decontaminate
from lakewright.llm.domains import fit_domain_classifier
from lakewright.llm.language import fit_language_model, identify_languages
from lakewright.llm.line_dedup import remove_repeated_lines
from lakewright.llm.mixing import Mixture, fit_mixture, temperature_weights
from lakewright.llm.near_dedup import find_near_duplicates
from lakewright.llm.quality import fit_quality_model, score_quality
from lakewright.llm.substring_dedup import remove_repeated_passages
from lakewright.llm.toxicity import fit_toxicity_model, score_toxicity
from lakewright.llm.training import in_fold
from lakewright.sources.datasets import read_dataset

GOOD_FROM, TOXIC_FROM = 0.5, 0.3


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that rebalance languages and sources."""
    return fit_balanced_mixture(
        ensure_parallelism(read_documents(spark, data_dir))
    ).rates.drop("doc")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report each document's removed runs."""
    docs = ensure_parallelism(read_documents(spark, data_dir).select("doc_id", "text"))
    return remove_repeated_lines(docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = ensure_parallelism(read_documents(spark, data_dir))
    return decontaminate(docs, read_dataset(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and cleaned text hash."""
    deduplicated = remove_repeated_passages(
        ensure_parallelism(read_documents(spark, data_dir))
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, _select_training_labels(read_labels(spark, data_dir), "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(ensure_parallelism(docs), model), held_out, TOXIC_FROM
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over five-word shingles."""
    return find_near_duplicates(
        ensure_parallelism(read_documents(spark, data_dir)), threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_language_model(docs, _select_training_labels(docs, "lang", held_out))
    predictions = identify_languages(ensure_parallelism(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    scored = score_quality(
        ensure_parallelism(read_documents(spark, data_dir)),
        train_quality_model(spark, data_dir),
    )
    return _select_predictions(scored, in_fold(1, 3), GOOD_FROM)


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train a quality model on a data directory, holding out a third of the labels."""
    labels = _select_training_labels(
        read_labels(spark, data_dir), "quality", in_fold(1, 3)
    )
    return fit_quality_model(read_documents(spark, data_dir), labels)


def fit_balanced_mixture(docs: DataFrame) -> Mixture:
    """Weight languages and sources by the square root of their size, preserving the token total.

    Domains are the languages predicted by a classifier trained on the ``lang`` column. Sampling
    rates are uncapped, so the smallest sources are upsampled as needed to reach their targets.
    """
    classifier = fit_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("label"))
    )
    return fit_mixture(
        docs,
        classifier,
        temperature_weights(),
        temperature_weights(),
        max_rate=math.inf,
    )


def _select_training_labels(
    df: DataFrame, label_col: str, held_out: Column
) -> DataFrame:
    return df.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
