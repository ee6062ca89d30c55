"""Tender intake: email parsing, model-based line item extraction and reply validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    posexplode,
    when,
)

from lakewright.execution import materialize, run_concurrently, ensure_parallelism
from lakewright.functions.models import LanguageModel, try_complete
from lakewright.functions.times import month_label
from lakewright.lake import Lake
from lakewright.operators import evaluation, extraction
from lakewright.operators.incremental import LOAD_NO, append_load, next_load_no
from lakewright.operators.keyed import anti_join
from lakewright.sources.datasets import read_dataset
from lakewright.sources.mail import AttachmentParsers, mail_parts, plain_text

PROMPT_TOKENS = 150


def read_tenders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``tender_id`` and the given columns, deduplicating redelivered tenders."""
    tenders = read_dataset(spark, data_dir, "tender_mails").select(
        "tender_id", *columns
    )
    return ensure_parallelism(tenders.distinct())


def extract_valid_items(tenders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return typed items from valid model replies, with ``extra_columns`` from their tender."""
    return extraction.explode_items(
        extraction.validate_replies(tenders), *extra_columns
    )


def extract_mail_text(tenders: DataFrame) -> DataFrame:
    """Replace the ``raw_mail`` column with a ``text`` column holding the email's plain text."""
    return tenders.withColumn("text", plain_text(mail_parts("raw_mail"))).drop(
        "raw_mail"
    )


def ingest_mails(
    tenders: DataFrame, lake: Lake, parsers: AttachmentParsers | None = None
) -> DataFrame:
    """Write one row per MIME leaf to ``mail_parts``. ``parsers`` handle PDF or Word attachments."""
    leaf_parts = posexplode(mail_parts("raw_mail", parsers)).alias("part_no", "part")
    parts = tenders.select("tender_id", leaf_parts).select(
        "tender_id", "part_no", "part.*"
    )
    return lake.save("mail_parts", parts)


def generate_missing_replies(
    tenders: DataFrame,
    lake: Lake,
    model: LanguageModel,
    template: str = extraction.DEFAULT_TEMPLATE,
) -> DataFrame:
    """Append a reply to ``model_replies`` for each tender with none in the input or that table.

    The model receives the full email text with PII masked. Returns all stored replies, plus this
    run's unanswered tenders with a null reply and any ``model_error``. Unanswered tenders are
    retried on the next run.
    """
    reply_table = lake.table("model_replies", partition_by=[LOAD_NO], rebalance=False)
    pending = tenders.filter(col("extraction_json").isNull()).select(
        "tender_id", "raw_mail"
    )
    has_reply = col("extraction_json").isNotNull()
    is_current_load = col(LOAD_NO) == next_load_no(reply_table)
    if reply_table.exists():
        pending = anti_join(
            pending, reply_table.read().filter(has_reply), ["tender_id"]
        )
    prompts = extraction.render_prompts(extract_mail_text(pending), template)
    new_replies = prompts.select(
        "tender_id", try_complete("prompt", model).alias("answer")
    )
    columns = ("tender_id", "extraction_json", "model_error")
    append_load(reply_table, new_replies.select("tender_id", "answer.*").toDF(*columns))
    return reply_table.read().filter(has_reply | is_current_load).drop(LOAD_NO)


def route_replies(tenders: DataFrame, lake: Lake) -> DataFrame:
    """Route valid replies to ``extracted_items`` and invalid ones to ``rejected_replies``."""
    validated = materialize(extraction.validate_replies(tenders))
    run_concurrently(
        lake.spark,
        partial(lake.save, "extracted_items", extraction.explode_items(validated)),
        partial(lake.save, "rejected_replies", rejected_replies(validated)),
    )
    return validated


def rejected_replies(validated: DataFrame) -> DataFrame:
    """Return the raw replies that failed validation, with the rejection reason."""
    rejected = validated.filter(col("reason").isNotNull())
    return rejected.select("tender_id", "extraction_json", "reason", "first_bad_item")


def tender_mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tender emails and return their decoded body parts and attachments."""
    tenders = read_tenders(spark, data_dir, "raw_mail")
    return ingest_mails(tenders, Lake.scratch(spark, "mail_ingest")).drop("error")


def tender_render_prompts(
    spark: SparkSession, data_dir: str, template: str = extraction.DEFAULT_TEMPLATE
) -> DataFrame:
    """Render a PII-masked extraction prompt for each tender, within a small model's token limit."""
    texts = extract_mail_text(read_tenders(spark, data_dir, "raw_mail"))
    return extraction.render_prompts(texts, template, PROMPT_TOKENS)


def tender_model_extraction(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = extraction.table_reading_model,
) -> DataFrame:
    """Generate missing replies and report each one's validation status, including failed calls."""
    tenders = read_tenders(spark, data_dir, "raw_mail", "extraction_json")
    replies = generate_missing_replies(
        tenders, Lake.scratch(spark, "model_extraction"), model
    )
    reason = (
        when(col("model_error").isNotNull(), "model_error")
        .when(col("extraction_json").isNull(), "no_reply")
        .otherwise(col("reason"))
    )
    return extraction.validate_replies(replies).select(
        "tender_id",
        "extraction_json",
        col("reason").isNull().alias("is_valid"),
        reason.alias("reason"),
        coalesce(array_size("items"), lit(0)).alias("item_count"),
        "model_error",
    )


def tender_table_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line items from tables in the emails using rules rather than a model."""
    texts = extract_mail_text(read_tenders(spark, data_dir, "raw_mail"))
    items = extraction.explode_items(
        texts.withColumn("items", extraction.extract_table_items(col("text")))
    )
    return items.select(
        "tender_id",
        "item_idx",
        col("normalized_name").alias("name"),
        "qty",
        "unit",
        "price",
        "packaging",
        "standards",
        "context_span",
    )


def validate_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model reply against the extraction schema and report any failure reason."""
    tenders = read_tenders(spark, data_dir, "extraction_json")
    validated = route_replies(tenders, Lake.scratch(spark, "validate_replies"))
    is_valid = col("reason").isNull().alias("is_valid")
    return validated.select("tender_id", is_valid, "reason", "first_bad_item")


def extraction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's monthly precision, recall and F1 against the ground-truth labels."""
    tenders = read_tenders(
        spark, data_dir, "received_at", "extraction_json", "reviewed_items"
    )
    month_col = "received_month"
    labelled = tenders.filter(col("reviewed_items").isNotNull())
    labelled = labelled.withColumn(month_col, month_label("received_at"))
    lowercased = {"normalized_name": lower("normalized_name"), "unit": lower("unit")}
    counts = evaluation.overlap_counts(
        extract_valid_items(labelled, month_col).withColumns(lowercased),
        labelled.select("tender_id", month_col, inline("reviewed_items")).withColumns(
            lowercased
        ),
        on=["tender_id", "normalized_name", "unit", "qty"],
        by=[month_col],
    )
    tender_counts = labelled.groupBy(month_col).agg(count("*").alias("tender_count"))
    return evaluation.with_f1(tender_counts.join(counts, month_col, "left").fillna(0))
