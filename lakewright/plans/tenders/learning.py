"""Model training on manually labelled tenders, evaluated with a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    col,
    count,
    count_if,
    inline,
    posexplode,
    split,
    try_divide,
)

from lakewright.execution import materialize
from lakewright.lake import Lake
from lakewright.operators import evaluation
from lakewright.operators.keyed import join_per_key
from lakewright.operators.line_spotting import fit_line_model, detect_line_items
from lakewright.operators.sku_learning import predict_skus
from lakewright.plans.tenders.intake import (
    extract_valid_items,
    extract_mail_text,
    read_tenders,
)
from lakewright.sources.datasets import read_dataset

TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def _explode_lines(texts: DataFrame, *extra_columns: str) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("line_no", "source_line")
    return texts.select("tender_id", *extra_columns, lines)


def train_and_extract_items(
    tenders: DataFrame, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Train a line item model on tenders before ``cutoff`` and extract items from the rest.

    Writes the items to ``learned_items`` and the test set precision, recall and F1 to
    ``learned_item_metrics``.
    """
    is_test = col("received_at") >= cutoff
    is_labelled = col("reviewed_items").isNotNull()
    texts = materialize(extract_mail_text(tenders.filter(is_test | is_labelled)))
    line_labels = F.filter(
        "reviewed_items", lambda label: label.source_line == col("source_line")
    )
    train_lines = _explode_lines(texts.filter(~is_test), "reviewed_items")
    model = fit_line_model(
        train_lines.select("source_line", line_labels.alias("labels"))
    )
    items = lake.save(
        "learned_items", detect_line_items(_explode_lines(texts.filter(is_test)), model)
    )

    # Labels also cover PDFs and missing emails. Skip those lines, since the model never sees them.
    test_texts = texts.filter(is_test & is_labelled)
    labels = test_texts.select("tender_id", "text", inline("reviewed_items"))
    labels_in_text = labels.filter(
        array_contains(split("text", "\n"), col("source_line"))
    )
    test_predictions = items.join(test_texts, "tender_id", "left_semi")
    join_keys = ["tender_id", "source_line", "qty", "unit"]
    counts = evaluation.overlap_counts(test_predictions, labels_in_text, join_keys)
    lake.save("learned_item_metrics", evaluation.with_f1(counts))
    return items


def train_and_match_skus(
    tenders: DataFrame, catalog: DataFrame, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Train on item text from tenders before ``cutoff`` and predict SKUs for the rest.

    Writes the predictions to ``learned_skus`` and the test set accuracy to ``learned_sku_metrics``.
    """
    is_test = col("received_at") >= cutoff
    train_labels = tenders.filter(~is_test).select(inline("reviewed_items"))
    mention = col("raw_mention")
    item_labels = F.filter(
        "reviewed_items",
        lambda label: (mention != "") & label.source_line.contains(mention),
    )
    items = materialize(
        extract_valid_items(tenders.filter(is_test), "reviewed_items").select(
            "tender_id",
            "item_idx",
            mention,
            array_compact(item_labels.sku).alias("right_skus"),
        )
    )
    predictions = predict_skus(items.select(mention), train_labels, catalog)
    matched = join_per_key(items, predictions, ["raw_mention"], "left").fillna(
        {"confidence": 0.0}
    )
    matched = lake.save("learned_skus", matched)

    correct_count = count_if(array_contains("right_skus", col("predicted_sku")))
    metrics = matched.filter(array_size("right_skus") > 0).agg(
        count("*").alias("checkable_items"),
        correct_count.alias("right_items"),
        try_divide(correct_count, count("*")).alias("accuracy"),
    )
    lake.save("learned_sku_metrics", metrics)
    return matched.select("tender_id", "item_idx", "predicted_sku", "confidence")


def tender_items_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line items from tables, lists and sentences in tenders from April 2025 onward."""
    tenders = read_tenders(spark, data_dir, "received_at", "raw_mail", "reviewed_items")
    return train_and_extract_items(
        tenders, Lake.scratch(spark, "learned_items"), TRAINING_CUTOFF
    )


def sku_match_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's SKU from its raw mention, for tenders from April 2025 onward."""
    tenders = read_tenders(
        spark, data_dir, "received_at", "extraction_json", "reviewed_items"
    )
    catalog = read_dataset(spark, data_dir, "product_catalog")
    return train_and_match_skus(
        tenders, catalog, Lake.scratch(spark, "learned_skus"), TRAINING_CUTOFF
    )
