"""Mapping extracted items to catalog products and monitoring match quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, size

from lakewright.functions.models import Embedder
from lakewright.functions.times import month_label
from lakewright.lake import Lake
from lakewright.operators import matching
from lakewright.plans.tenders.intake import extract_valid_items, read_tenders
from lakewright.sources.datasets import read_dataset

ITEM_KEY = ("tender_id", "item_idx")


def _read_accepted_items(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return extract_valid_items(
        read_tenders(spark, data_dir, "extraction_json", *extra_columns), *extra_columns
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_catalog")


def retrieve_item_candidates(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return accepted items with lexical ``candidates`` and ``extra_columns`` from their tender."""
    products = _read_catalog(spark, data_dir).select("sku", "product_name")
    return matching.add_candidates(
        _read_accepted_items(spark, data_dir, *extra_columns), products
    )


def catalog_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each item, ranked by BM25 score on the product name."""
    candidates = retrieve_item_candidates(spark, data_dir).select(
        *ITEM_KEY, inline("candidates")
    )
    return candidates.select(*ITEM_KEY, "candidate_rank", "sku", "bm25")


def catalog_hybrid_candidates(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Return the top ten products per item using typo-tolerant hybrid lexical and vector search."""
    retriever = partial(matching.hybrid_recall, embedder=embedder)
    items = matching.add_candidates(
        _read_accepted_items(spark, data_dir), _read_catalog(spark, data_dir), retriever
    )
    return items.select(*ITEM_KEY, inline("candidates"))


def map_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best product match for each item, with its confidence and rationale."""
    matches = matching.select_best_match(retrieve_item_candidates(spark, data_dir))
    return matches.select(
        *ITEM_KEY, "candidate_sku", "candidate_name", "confidence", "rationale"
    )


def map_eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's best match among the candidates eligible for sale on its tender."""
    products = matching.add_product_eligibility(_read_catalog(spark, data_dir))
    items = matching.add_candidates(
        _read_accepted_items(spark, data_dir, "pricebook_id"), products
    )
    return matching.select_best_match(
        matching.filter_eligible_candidates(items)
    ).select(
        *ITEM_KEY,
        size("candidates").alias("eligible_count"),
        "candidate_sku",
        "confidence",
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save low-confidence items, with their source line and top candidates, for manual review."""
    queue = matching.get_low_confidence_options(
        retrieve_item_candidates(spark, data_dir)
    ).select(
        *ITEM_KEY,
        "option_no",
        "raw_mention",
        "context_span",
        "confidence",
        "sku",
        "product_name",
        "score",
    )
    return Lake.scratch(spark, "review_queue").save("review_queue", queue)


def mapping_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of match confidence; a shift indicates drift."""
    matches = matching.select_best_match(
        retrieve_item_candidates(spark, data_dir, "received_at")
    )
    counts = matches.groupBy(
        month_label("received_at").alias("received_month"),
        F.round(col("confidence") * 100).cast("int").alias("confidence_pct"),
    ).agg(count("*").alias("item_count"))
    month_total = F.sum("item_count").over(Window.partitionBy("received_month"))
    return counts.withColumn("item_share", col("item_count") / month_total)
