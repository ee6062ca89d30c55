"""Apply item reviews to CRM payloads and evaluate the SKU mapping against them.

``reviews`` has one row per ``tender_id`` with its ``reviewed_items``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from lakewright.execution import materialize, run_concurrently
from lakewright.functions.text import null_if_empty
from lakewright.lake import Lake
from lakewright.operators import crm, incremental, matching
from lakewright.operators.keyed import join_per_key
from lakewright.plans.tenders.intake import read_tenders
from lakewright.plans.tenders.mapping import ITEM_KEY, retrieve_item_candidates
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import JSON_OPTIONS

TENDERS_PER_BUCKET = 50_000


def with_review(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review``: the tender's first reviewed line that contains the item's ``raw_mention``."""
    mention = null_if_empty("raw_mention")
    matching_lines = F.filter(
        "reviewed_items", lambda line: line.source_line.contains(mention)
    )
    joined = items.join(
        reviews.select("tender_id", "reviewed_items"), "tender_id", "left"
    )
    return joined.withColumn("review", get(matching_lines, 0)).drop("reviewed_items")


def resolve_decisions(
    decisions: DataFrame, reviews: DataFrame, catalog: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Add ``review_state``, ``final_sku`` and ``final_name`` to each decision.

    Reviews apply only below the confidence threshold. If the reviewed SKU is not in the catalog,
    the decision stays pending.
    """
    reviewed = with_review(decisions, reviews).withColumn(
        "sku", null_if_empty("review.sku")
    )
    products = catalog.select("sku", "product_name", lit(True).alias("is_listed"))
    review_state = (
        when(col("confidence") >= threshold, "auto")
        .when(col("review").isNull(), "pending")
        .when(col("sku").isNull(), "rejected")
        .when(col("is_listed").isNull(), "pending")
        .when(col("sku") == col("candidate_sku"), "approved")
        .otherwise("corrected")
    )
    is_overridden = review_state.isin("rejected", "corrected")
    return join_per_key(reviewed, products, ["sku"], "left").select(
        *decisions.columns,
        review_state.alias("review_state"),
        when(is_overridden, col("sku"))
        .otherwise(col("candidate_sku"))
        .alias("final_sku"),
        when(is_overridden, col("product_name"))
        .otherwise(col("candidate_name"))
        .alias("final_name"),
    )


def apply_reviews(
    decisions: DataFrame, reviews: DataFrame, catalog: DataFrame, lake: Lake
) -> DataFrame:
    """Upsert into ``final_decisions`` and ``reviewed_payloads``, and return all stored payloads.

    ``decisions`` must contain every mapped item of each tender it covers, with the CRM settings.
    Existing rows for those tenders are replaced, so a later review never duplicates a payload.
    """
    resolved = materialize(
        resolve_decisions(decisions.drop("candidates"), reviews, catalog)
    )
    final_items = resolved.withColumns(
        {"candidate_sku": col("final_sku"), "candidate_name": col("final_name")}
    )
    sorted_items = sort_array(collect_list(struct("item_idx", "review_state")))
    states = resolved.groupBy("tender_id").agg(
        sorted_items.review_state.alias("review_states")
    )
    tenders = crm.with_payload(
        crm.aggregate_tender_lines(final_items, *crm.SETTINGS)
    ).join(states, "tender_id")
    payloads = tenders.withColumn("skus", col("lines.sku")).select(
        "tender_id", "review_states", "skus", "payload_kind", "error", "payload"
    )
    mapped_sku = col("candidate_sku").alias("mapped_sku")
    outcomes = resolved.select(*ITEM_KEY, mapped_sku, "final_sku", "review_state")
    bucket_estimator = incremental.bucket_count_estimator(states, TENDERS_PER_BUCKET)

    def upsert(name: str, df: DataFrame, **table_kwargs) -> DataFrame:
        table = incremental.open_bucketed_table(
            lake, name, bucket_estimator, **table_kwargs
        )
        merge_keys = ["tender_id"]
        incremental.merge(
            table, incremental.with_key_bucket(df, merge_keys, table), merge_keys
        )
        return table.read().select(df.columns)

    stored_payloads, _ = run_concurrently(
        lake.spark,
        partial(
            upsert,
            "reviewed_payloads",
            payloads,
            file_format="json",
            options=JSON_OPTIONS,
        ),
        partial(upsert, "final_decisions", outcomes),
    )
    return stored_payloads


def accuracy_by_confidence(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count review outcomes per confidence level, with coverage and accuracy at that threshold."""
    labelled = with_review(decisions, reviews).filter(col("review").isNotNull())
    expected_sku = null_if_empty("review.sku")
    is_correct = expected_sku.eqNullSafe(col("candidate_sku"))
    is_retrieved = array_contains("candidates.sku", expected_sku)
    confidence_pct = (
        F.round(col("confidence") * 100).cast("int").alias("confidence_pct")
    )
    level_counts = labelled.groupBy(confidence_pct).agg(
        count("*").alias("labelled_items"),
        count_if(is_correct).alias("right_items"),
        count_if(~is_correct & expected_sku.isNull()).alias("false_matches"),
        count_if(~is_retrieved).alias("recall_misses"),
        count_if(~is_correct & is_retrieved).alias("ranking_misses"),
    )
    # An unpartitioned window is safe here: there are at most 101 confidence levels.
    cumulative_window = Window.orderBy(desc("confidence_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_count = F.sum("labelled_items").over(cumulative_window)
    return level_counts.withColumns(
        {
            "accepted_share": accepted_count
            / F.sum("labelled_items").over(full_window),
            "accepted_accuracy": F.sum("right_items").over(cumulative_window)
            / accepted_count,
        }
    )


def tender_apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tender's CRM payload after applying approvals, corrections and rejections."""
    return apply_reviews(
        matching.select_best_match(
            retrieve_item_candidates(spark, data_dir, *crm.SETTINGS)
        ),
        read_tenders(spark, data_dir, "reviewed_items"),
        read_dataset(spark, data_dir, "product_catalog"),
        Lake.scratch(spark, "tender_reviews"),
    )


def mapping_golden_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the SKU mapping against the reviews, reporting errors and accuracy by threshold."""
    reviews = read_tenders(spark, data_dir, "reviewed_items")
    return accuracy_by_confidence(
        matching.select_best_match(retrieve_item_candidates(spark, data_dir)), reviews
    )
