"""Evaluation metrics for predictions and rankings against ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, try_divide, when

from lakewright.functions.logic import all_of
from lakewright.operators.keyed import union_all


def overlap_counts(
    predicted: DataFrame, golden: DataFrame, on: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``predicted_items``, ``golden_items`` and ``matched_items`` for each group.

    Rows are compared as multisets, so each matches at most once. Rows with a null in any ``on``
    column never match.
    """
    tagged_dfs = [
        df.select(*by, *on, lit(is_golden).alias("_golden"))
        for df, is_golden in ((predicted, False), (golden, True))
    ]
    key_counts = (
        union_all(tagged_dfs)
        .groupBy(*by, *on)
        .agg(
            count_if(~col("_golden")).alias("predicted"),
            count_if("_golden").alias("golden"),
        )
    )
    keys_not_null = all_of(col(name).isNotNull() for name in on)
    counts = {
        "predicted_items": col("predicted"),
        "golden_items": col("golden"),
        "matched_items": when(keys_not_null, least("predicted", "golden")),
    }
    return key_counts.groupBy(*by).agg(
        *(coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items())
    )


def with_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to overlap counts. Division by zero yields null."""
    predicted = col("predicted_items")
    golden = col("golden_items")
    matched = col("matched_items")
    return counts.withColumns(
        {
            "item_precision": try_divide(matched, predicted),
            "item_recall": try_divide(matched, golden),
            "f1": try_divide(2 * matched, predicted + golden),
        }
    )


def ranking_metrics(hits: DataFrame, query_key: Sequence[str], k: int) -> DataFrame:
    """Compute precision, recall and reciprocal rank at ``k`` for each query.

    Each hit must have a ``rank``, an ``is_relevant`` flag and its query's ``relevant_total``.
    """
    is_relevant_at_k = col("is_relevant") & (col("rank") <= k)
    relevant_hits = count_if(is_relevant_at_k)
    first_relevant_rank = F.min(when(is_relevant_at_k, col("rank")))
    return hits.groupBy(*query_key, "relevant_total").agg(
        relevant_hits.alias("relevant_hits"),
        (relevant_hits / k).alias(f"precision_at_{k}"),
        try_divide(relevant_hits, col("relevant_total")).alias(f"recall_at_{k}"),
        coalesce(1 / first_relevant_rank, lit(0.0)).alias("reciprocal_rank"),
    )
