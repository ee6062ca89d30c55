"""CRM payload generation for tenders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    parse_json,
    posexplode,
    posexplode_outer,
    to_json,
    try_variant_get,
    when,
)

from lakewright.execution import materialize, run_concurrently
from lakewright.lake import Lake
from lakewright.operators import crm, extraction, matching
from lakewright.operators.incremental import LOAD_NO, next_load_no
from lakewright.operators.keyed import anti_join
from lakewright.plans.tenders.intake import (
    extract_mail_text,
    read_tenders,
    rejected_replies,
)
from lakewright.plans.tenders.mapping import retrieve_item_candidates
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import JSON_OPTIONS

# Input columns required to build a CRM payload, in addition to tender_id.
TENDER_COLUMNS = ("raw_mail", "extraction_json", *crm.SETTINGS)

_JSON_WRITE_ARGS = {"file_format": "json", "options": JSON_OPTIONS}


def process_tenders(tenders: DataFrame, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Build CRM payloads for tenders that do not have one yet, and return all stored payloads.

    ``tenders`` must have one row per tender. Items come from the model's reply if it is valid,
    otherwise from tables in the email. Each run adds one load to ``rejected_replies``,
    ``mapping_decisions`` and finally ``crm_payloads``, so an interrupted run is safe to retry.
    """
    payload_table = lake.table(
        "crm_payloads", partition_by=[LOAD_NO], rebalance=False, **_JSON_WRITE_ARGS
    )
    load_no = next_load_no(payload_table)
    if payload_table.exists():
        tenders = anti_join(tenders, payload_table.read(), ["tender_id"])

    def write_load(table_name: str, df: DataFrame) -> DataFrame:
        table = lake.table(table_name, partition_by=[LOAD_NO], rebalance=False)
        is_current_load = col(LOAD_NO) == load_no
        table.overwrite_partitions(
            df.withColumn(LOAD_NO, lit(load_no)), is_current_load
        )
        return table.read().filter(is_current_load)

    # The large raw columns are only needed downstream for rejected replies.
    is_rejected = col("reason").isNotNull()
    raw_columns = {
        name: when(is_rejected, col(name)) for name in ("raw_mail", "extraction_json")
    }
    validated = materialize(
        extraction.validate_replies(tenders).withColumns(raw_columns)
    )
    _, matches = run_concurrently(
        lake.spark,
        partial(write_load, "rejected_replies", rejected_replies(validated)),
        lambda: write_load("mapping_decisions", _match_products(validated, catalog)),
    )
    tenders_with_lines = (
        validated.select("tender_id", *crm.SETTINGS)
        .join(crm.aggregate_tender_lines(matches), "tender_id", "left")
        .withColumn("lines", coalesce("lines", array()))
        .fillna({"item_count": 0})
    )
    new_payloads = crm.with_payload(tenders_with_lines).select(
        "tender_id",
        "payload_kind",
        "item_count",
        col("lines.sku").alias("skus"),
        "error",
        "payload",
        lit(load_no).alias(LOAD_NO),
    )
    payload_table.overwrite_partitions(new_payloads)
    return payload_table.read().drop(LOAD_NO)


def _match_products(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    rejected = extract_mail_text(validated.filter(col("reason").isNotNull()))
    fallback = rejected.withColumn("items", extraction.extract_table_items(col("text")))
    items = extraction.explode_items(validated, "pricebook_id").unionByName(
        extraction.explode_items(fallback, "pricebook_id")
    )
    with_candidates = matching.add_candidates(
        items, matching.add_product_eligibility(catalog)
    )
    return matching.select_best_match(
        matching.filter_eligible_candidates(with_candidates)
    ).drop("candidates")


def _build_tender_lines(
    spark: SparkSession, data_dir: str, *setting_columns: str
) -> DataFrame:
    matches = matching.select_best_match(
        retrieve_item_candidates(spark, data_dir, *setting_columns)
    )
    return materialize(crm.aggregate_tender_lines(matches, *setting_columns))


def tender_to_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tender's CRM payload from its email and model reply."""
    tenders = read_tenders(spark, data_dir, *TENDER_COLUMNS)
    catalog = read_dataset(spark, data_dir, "product_catalog")
    return process_tenders(tenders, catalog, Lake.scratch(spark, "tender_to_crm"))


def quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a vendor-neutral quote for each tender with a valid reply and return the quote lines."""
    tenders = _build_tender_lines(spark, data_dir, "customer_id", "currency")
    payloads = tenders.select(
        "tender_id", parse_json(crm.build_quote_payload()).alias("quote")
    )
    Lake.scratch(spark, "quotes").save("quotes", payloads, **_JSON_WRITE_ARGS)
    return (
        tenders.select("*", posexplode_outer("lines").alias("place", "line"))
        .withColumn("line_no", coalesce(col("place") + 1, lit(0)))
        .select("tender_id", "line_no", "customer_id", crm.currency(), "line.*")
        .drop("item_idx")
    )


def composite_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an all-or-none request for each tender with a valid reply and return the subrequests.

    Tenders that lack a required setting are written to ``incomplete_tenders`` instead.
    """
    lake = Lake.scratch(spark, "composites")
    tenders = _build_tender_lines(
        spark, data_dir, "customer_id", *crm.COMPOSITE_PARAMETERS
    )
    complete = tenders.filter(crm.has_composite_parameters())
    incomplete = tenders.filter(~crm.has_composite_parameters()).drop("lines")
    payloads = complete.select(
        "tender_id", parse_json(crm.build_composite_payload()).alias("request")
    )
    run_concurrently(
        spark,
        partial(lake.save, "composite_requests", payloads, **_JSON_WRITE_ARGS),
        partial(lake.save, "incomplete_tenders", incomplete),
    )
    subrequests = posexplode(crm.composite_requests()).alias("request_no", "request")
    return complete.select("tender_id", subrequests).select(
        "tender_id",
        "request_no",
        "request.method",
        "request.url",
        col("request.referenceId").alias("reference_id"),
        try_variant_get("request.body", "$.Quantity", "double").alias("quantity"),
        to_json("request.body").alias("body"),
    )
