"""Build CRM payloads: a vendor-neutral quote or an all-or-none Salesforce composite request.

The expressions expect one row per tender, with its CRM settings and its mapped ``lines``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    format_string,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from lakewright.functions.logic import all_of, holds

# Tender settings required for a composite request, followed by the full set of CRM settings.
COMPOSITE_PARAMETERS = ("opportunity_name", "stage_name", "close_date", "pricebook_id")
SETTINGS = ("customer_id", "crm_provider", "currency", *COMPOSITE_PARAMETERS)

# Constants for the quote and composite payload formats.
COMPOSITE_PROVIDER = "salesforce"
DEFAULT_CURRENCY = "EUR"
QUOTE_NOTES = "Auto-generated from tender intake"
OPPORTUNITY_SOURCE = "Tender Intake"
API_ROOT = "/services/data/v59.0/"
OPPORTUNITY_PATH = "sobjects/Opportunity"
LINE_ITEM_PATH = "sobjects/OpportunityLineItem"
PRICE_LOOKUP_PATH = (
    "query?q=SELECT+Id+FROM+PricebookEntry"
    "+WHERE+Product2.ExternalId__c='%s'+AND+Pricebook2Id='%s'+LIMIT+1"
)
OPPORTUNITY_ID = "refOpp"
PRICE_LOOKUP_ID = "refPbe%d"
LINE_ITEM_ID = "refLine%d"


def aggregate_tender_lines(decisions: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate to one row per tender, with its ``item_count`` and mapped ``lines`` in item order.

    All of a tender's items come from one email or reply, which bounds the collected list's size.
    """
    line = struct(
        "item_idx",
        col("candidate_sku").alias("sku"),
        col("candidate_name").alias("name"),
        "qty",
        "unit",
        "price",
        "confidence",
    )
    mapped_line = when(col("candidate_sku") != "", line)
    return decisions.groupBy("tender_id", *extra_group_cols).agg(
        count("*").cast("int").alias("item_count"),
        sort_array(collect_list(mapped_line)).alias("lines"),
    )


def currency() -> Column:
    """Return the tender's currency, falling back to ``DEFAULT_CURRENCY`` if null."""
    return coalesce("currency", lit(DEFAULT_CURRENCY)).alias("currency")


def build_quote_payload() -> Column:
    """Serialize the quote to JSON, including null fields."""
    items = transform("lines", lambda line: line.dropFields("item_idx")).alias("items")
    quote = struct("customer_id", currency(), items, lit(QUOTE_NOTES).alias("notes"))
    return to_json(quote, {"ignoreNullFields": "false"})


def has_composite_parameters() -> Column:
    """Check whether the tender has every setting required for a composite request."""
    return holds(all_of(col(name) != "" for name in COMPOSITE_PARAMETERS))


def _build_subrequest(
    method: str, path: Column, reference_id: Column, **body: Column
) -> Column:
    fields = struct(*(value.alias(name) for name, value in body.items()))
    return struct(
        lit(method).alias("method"),
        concat(lit(API_ROOT), path).alias("url"),
        reference_id.alias("referenceId"),
        (to_variant_object(fields) if body else lit(None).cast("variant")).alias(
            "body"
        ),
    )


def _escape_soql(text: Column | str) -> Column:
    return regexp_replace(text, r"(['\\])", r"\\$1")


def composite_requests() -> Column:
    """Build subrequests: the opportunity, then a price lookup and its dependent line item per line."""
    opportunity = _build_subrequest(
        "POST",
        lit(OPPORTUNITY_PATH),
        lit(OPPORTUNITY_ID),
        Name=col("opportunity_name"),
        StageName=col("stage_name"),
        CloseDate=col("close_date"),
        Pricebook2Id=col("pricebook_id"),
        Account__c=col("customer_id"),
        Source__c=lit(OPPORTUNITY_SOURCE),
    )

    def build_line_requests(line: Column) -> Column:
        path = format_string(
            PRICE_LOOKUP_PATH, _escape_soql(line.sku), _escape_soql("pricebook_id")
        )
        price_lookup = _build_subrequest(
            "GET", path, format_string(PRICE_LOOKUP_ID, line.item_idx)
        )
        line_item = _build_subrequest(
            "POST",
            lit(LINE_ITEM_PATH),
            format_string(LINE_ITEM_ID, line.item_idx),
            OpportunityId=lit(f"@{{{OPPORTUNITY_ID}.id}}"),
            PricebookEntryId=format_string(f"@{{{PRICE_LOOKUP_ID}.id}}", line.item_idx),
            Quantity=line.qty,
        )
        return array(price_lookup, line_item)

    return concat(array(opportunity), flatten(transform("lines", build_line_requests)))


def build_composite_payload() -> Column:
    """Serialize the composite request to JSON."""
    payload = struct(
        lit(True).alias("allOrNone"), composite_requests().alias("compositeRequest")
    )
    return to_json(payload, {"ignoreNullFields": "true"})


def with_payload(tenders: DataFrame) -> DataFrame:
    """Add each tender's provider-specific ``payload``, or an ``error`` if settings are missing."""
    is_composite = coalesce(lower("crm_provider") == COMPOSITE_PROVIDER, lit(True))
    is_incomplete = is_composite & ~has_composite_parameters()
    payload = when(~is_composite, build_quote_payload()).when(
        ~is_incomplete, build_composite_payload()
    )
    return tenders.withColumns(
        {
            "payload_kind": when(is_composite, "composite").otherwise("quote"),
            "error": when(is_incomplete, "missing_parameters"),
            "payload": payload,
        }
    )
