"""Tests for item-to-product matching, CRM payloads and models trained on review labels."""

import json
from collections import Counter

import numpy as np
import pytest

from lakewright.operators import crm, matching, sku_learning
from lakewright.plans.tenders import learning, mapping, quoting, reviews
from lakewright.plans.tenders import sql as expected
from lakewright.plans.tenders.intake import extract_mail_text, read_tenders
from lakewright.sources.datasets import read_dataset
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    read_dataset_rows,
    run_sql,
    to_tuples,
)


def make_product(sku, name, unit="PCS", active=True, price=1.0):
    entries = [dict(pricebook_id="P'B", list_price=price)] * 2
    return dict(
        sku=sku, product_name=name, unit=unit, active=active, pricebook_entries=entries
    )


CATALOG = [
    make_product("A", "Steel Rod EN 10060, 10mm", active=None),
    make_product("B'\\", "Steel Rod EN 10060, 12mm"),
    make_product("C", "Binding Wire wire", unit="m"),
    make_product("D", "Binding Wire wire", price=None),
    make_product("E", None),
    make_product("F", "--"),
]

SETTINGS = dict(
    opportunity_name="Deal",
    close_date="2025-06-01",
    stage_name="New",
    pricebook_id="P'B",
)


def make_tender(tender_id, *items, **fields):
    entries = [
        dict(
            raw_mention="wire",
            normalized_name=name,
            unit=unit,
            context_span="line",
            qty=2,
        )
        for name, unit in items
    ]
    defaults = dict(
        received_at=at("2025-01-01"), extraction_json=json.dumps({"items": entries})
    )
    return dict(tender_id=tender_id) | defaults | SETTINGS | fields


ITEMS = [
    ("unheard of", "pcs"),
    ("Steel Rod EN 10060, 10mm", "pcs"),
    ("", ""),
    ("Stel", "kg"),
]


@pytest.mark.parametrize(
    "job, sql",
    [
        (mapping.catalog_hybrid_candidates, expected.FUSED_CANDIDATES_SQL),
        (mapping.map_eligible_items, expected.ELIGIBLE_CHOICES_SQL),
        (mapping.review_queue, expected.LOW_CONFIDENCE_OPTIONS_SQL),
    ],
    ids=["hybrid", "eligible", "queue"],
)
def test_mapping_handles_ties_blanks_and_unknown_items(spark, own_data, job, sql):
    input_dir = own_data(
        product_catalog=CATALOG, tender_mails=[make_tender(1, *ITEMS)] * 2
    )
    assert_same_rows(job(spark, input_dir).toArrow(), run_sql(sql, input_dir))


def test_maps_each_item_to_best_product_with_rationale(spark, data_dir):
    decisions = mapping.map_items(spark, data_dir).toArrow()
    expected_decisions = run_sql(expected.CHOSEN_PRODUCTS_SQL, data_dir)
    assert_same_rows(decisions.drop_columns("rationale"), expected_decisions)
    for confidence, rationale in to_tuples(
        decisions.select(["confidence", "rationale"])
    ):
        assert ("name matches" in rationale) == (confidence >= 0.6)


def test_hybrid_retrieval_uses_custom_embedding_model(spark, own_data):
    def embed_by_length(texts):
        return np.array(
            [[1.0, 0.0] if len(text) < 3 else [-1.0, 1.0] for text in texts]
        )

    input_dir = own_data(
        product_catalog=CATALOG, tender_mails=[make_tender(1, ("??", ""))]
    )
    candidates_df = mapping.catalog_hybrid_candidates(spark, input_dir, embed_by_length)
    assert_rows(candidates_df, [(1, 0, 1, "F", None, 1, 1 / 61)])


def test_composite_requests_match_reference_sql_and_have_expected_bodies(
    spark, data_dir
):
    requests = quoting.composite_payloads(spark, data_dir).toArrow()
    expected_requests = run_sql(expected.COMPOSITE_REQUESTS_SQL, data_dir)
    assert_same_rows(requests.drop_columns("body"), expected_requests)
    for request_id, quantity, body in to_tuples(
        requests.select(["reference_id", "quantity", "body"])
    ):
        if request_id.startswith("refLine"):
            lookup_id = request_id.replace("Line", "Pbe")
            references = {
                "OpportunityId": "@{refOpp.id}",
                "PricebookEntryId": f"@{{{lookup_id}.id}}",
            }
            assert json.loads(body) == references | {"Quantity": quantity}
        else:
            assert (body is None) == request_id.startswith("refPbe")


def test_builds_one_provider_specific_payload_per_tender(lake, dataset):
    # This email is synthetic test data.
    mail_fields = dict(raw_mail=b"\r\nBinding Wire | 3,5 | Meter", crm_provider="other")
    tenders = [
        make_tender(1, *ITEMS[:2], crm_provider="SALESFORCE"),
        make_tender(2, **mail_fields),
    ]
    new_tenders = [
        make_tender(3, ITEMS[1], stage_name=""),
        make_tender(4, extraction_json=None),
    ]
    catalog_df = dataset("product_catalog", *CATALOG)
    for snapshot in (tenders, tenders + new_tenders):
        payloads_df = quoting.process_tenders(
            dataset("tender_mails", *snapshot), catalog_df, lake
        )

    assert_rows(
        payloads_df.drop("payload"),
        [
            (1, "composite", 2, ["B'\\"], None),
            (2, "quote", 1, ["C"], None),
            (3, "composite", 1, ["B'\\"], "missing_parameters"),
            (4, "composite", 0, [], None),
        ],
    )
    rejected_df = lake.read("rejected_replies").select("tender_id", "reason")
    assert_rows(rejected_df, [(2, "no_items"), (4, "missing")])
    decisions_df = lake.read("mapping_decisions").select("tender_id", "confidence")
    assert_rows(decisions_df, [(1, 0), (1, 0.4), (2, 1), (3, 0.4)])

    payload_by_tender = dict(to_tuples(payloads_df.select("tender_id", "payload")))
    assert payload_by_tender[3] is None
    assert json.loads(payload_by_tender[2]) == {
        "customer_id": None,
        "currency": "EUR",
        "items": [
            dict(
                sku="C",
                name="Binding Wire wire",
                qty=3.5,
                unit="m",
                price=None,
                confidence=1,
            )
        ],
        "notes": "Auto-generated from tender intake",
    }
    opportunity, lookup, line = json.loads(payload_by_tender[1])["compositeRequest"]
    assert json.loads(payload_by_tender[4]) == {
        "allOrNone": True,
        "compositeRequest": [opportunity],
    }
    assert opportunity["body"] == {
        "Name": "Deal",
        "StageName": "New",
        "CloseDate": "2025-06-01",
        "Pricebook2Id": "P'B",
        "Account__c": None,
        "Source__c": "Tender Intake",
    }
    assert set(lookup) == {"method", "url", "referenceId"}
    assert lookup["url"].endswith(
        r"ExternalId__c='B\'\\'+AND+Pricebook2Id='P\'B'+LIMIT+1"
    )
    assert (line["referenceId"], line["body"]["PricebookEntryId"]) == (
        "refLine1",
        "@{refPbe1.id}",
    )


def read_holdout_tenders(data_dir):
    rows = read_dataset_rows(data_dir, "tender_mails")
    return {
        row["tender_id"]: row
        for row in rows
        if row["received_at"] >= learning.TRAINING_CUTOFF
    }


def test_item_extraction_meets_f1_threshold_on_holdout(spark, lake, large_data_dir):
    tenders_df = read_tenders(
        spark, large_data_dir, "received_at", "raw_mail", "reviewed_items"
    )
    items_df = learning.train_and_extract_items(
        tenders_df, lake, learning.TRAINING_CUTOFF
    )

    holdout = read_holdout_tenders(large_data_dir)
    text_by_tender = dict(
        to_tuples(extract_mail_text(tenders_df).select("tender_id", "text"))
    )
    ground_truth = Counter(
        (tender_id, label["source_line"], label["qty"], label["unit"])
        for tender_id, row in holdout.items()
        for label in row["reviewed_items"] or []
        if label["source_line"] in text_by_tender[tender_id].split("\n")
    )
    rows = to_tuples(items_df.drop("item_idx"))
    predicted = Counter(
        row for row in rows if holdout[row[0]]["reviewed_items"] is not None
    )
    f1 = (
        2
        * (ground_truth & predicted).total()
        / (ground_truth.total() + predicted.total())
    )
    assert ground_truth.total() > 200 and f1 >= 0.95
    assert lake.read("learned_item_metrics").first().f1 == pytest.approx(f1)


def test_sku_matching_meets_accuracy_threshold_on_holdout(spark, lake, large_data_dir):
    columns = ("received_at", "extraction_json", "reviewed_items")
    tenders_df = read_tenders(spark, large_data_dir, *columns)
    catalog_df = read_dataset(spark, large_data_dir, "product_catalog")
    matched_df = learning.train_and_match_skus(
        tenders_df, catalog_df, lake, learning.TRAINING_CUTOFF
    )

    holdout = read_holdout_tenders(large_data_dir)
    is_correct = []
    for tender_id, item_idx, sku, confidence in to_tuples(matched_df):
        assert 0 <= confidence <= 1
        mention = json.loads(holdout[tender_id]["extraction_json"])["items"][item_idx][
            "raw_mention"
        ]
        labels = holdout[tender_id]["reviewed_items"] or []
        expected_skus = {
            label["sku"]
            for label in labels
            if mention and mention in label["source_line"]
        }
        if expected_skus - {None}:
            is_correct.append(sku in expected_skus - {None})
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.92
    assert lake.read("learned_sku_metrics").first().accuracy == pytest.approx(
        np.mean(is_correct)
    )


def test_models_train_only_on_labels_before_cutoff(spark, own_data):
    def make_labelled_tender(tender_id, received_date, lines):
        labels = [
            dict(source_line=line, qty=2.0, unit="m", sku=sku) for line, sku in lines
        ]
        entries = [
            dict(
                raw_mention=line[8:],
                normalized_name="",
                unit="",
                context_span="",
                qty=1,
            )
            for line, _ in lines
        ]
        # This email is synthetic test data.
        text = "\n".join(["", "Tor nach 9 lfm links", *(line for line, _ in lines)])
        return dict(
            tender_id=tender_id,
            received_at=at(received_date),
            raw_mail=text.encode(),
            extraction_json=json.dumps({"items": entries}),
            reviewed_items=[*labels, None],
        )

    training_tender = make_labelled_tender(
        1, "2025-03-31", [("- 2 lfm Draht", sku) for sku in "CDD"]
    )
    lines = [
        ("- 7 lfm Draht", "A"),
        ("- 3 lfm Stel 12mm", None),
        *[("- 2 Sack Zement", "C")] * 2,
    ]
    rows = [training_tender, *[make_labelled_tender(2, "2025-04-01", lines)] * 2]
    empty_tender = dict(tender_id=3, received_at=at("2025-04-02"))
    input_dir = own_data(product_catalog=CATALOG, tender_mails=[*rows, empty_tender])
    assert_rows(
        learning.tender_items_learned(spark, input_dir),
        [(2, 0, lines[0][0], 7, "m"), (2, 1, lines[1][0], 3, "m")],
    )
    assert_rows(
        learning.sku_match_learned(spark, input_dir),
        [(2, 0, "D", 1), (2, 1, "B'\\", 1), (2, 2, None, 0), (2, 3, None, 0)],
    )


def test_review_outcomes_match_reference_sql(spark, data_dir):
    expected_outcomes = run_sql(expected.REVIEW_OUTCOMES_SQL, data_dir)
    result_df = reviews.tender_apply_reviews(spark, data_dir).select(
        *expected_outcomes.column_names
    )
    assert_same_rows(result_df.toArrow(), expected_outcomes)


def test_later_review_replaces_tender_payload(spark, lake, dataset, own_data):
    tenders = [
        make_tender(tender_id, ("wire rope", "m"), crm_provider="other")
        for tender_id in range(4)
    ]
    input_dir = own_data(tender_mails=tenders, product_catalog=CATALOG)
    decisions_df = matching.select_best_match(
        mapping.retrieve_item_candidates(spark, input_dir, *crm.SETTINGS)
    )

    def apply_sku_reviews(sku_by_tender):
        review_rows = [
            dict(
                tender_id=tender_id,
                reviewed_items=[None, dict(source_line="3 m wire", sku=sku)],
            )
            for tender_id, sku in sku_by_tender.items()
        ]
        reviewed_decisions_df = decisions_df.filter(
            decisions_df.tender_id.isin(list(sku_by_tender))
        )
        catalog_df = dataset("product_catalog", *CATALOG)
        return reviews.apply_reviews(
            reviewed_decisions_df,
            dataset("tender_mails", *review_rows),
            catalog_df,
            lake,
        )

    apply_sku_reviews({0: "C", 1: "", 2: "not listed", 3: "C"})
    payloads_df = apply_sku_reviews({3: "A"})
    assert_rows(
        payloads_df.select("review_states", "skus"),
        [
            (["approved"], ["C"]),
            (["rejected"], []),
            (["pending"], ["C"]),
            (["corrected"], ["A"]),
        ],
    )
    assert "Steel Rod" in payloads_df.filter("tender_id = 3").first().payload
    final_decisions_df = lake.read("final_decisions").filter("tender_id = 3")
    assert_rows(final_decisions_df.select("mapped_sku", "final_sku"), [("C", "A")])


def test_long_words_one_edit_apart_share_a_variant_hash(frame):
    words_df = frame(
        "word string", ("ab" * 60,), ("ab" * 30 + "b" + "ab" * 29,), ("c" * 120,)
    )
    variants_df = sku_learning._hash_spelling_variants(words_df, "word")
    assert variants_df.groupBy("form").count().filter("count > 1").count() == 1
