"""Tests for email parsing, prompt rendering, model replies and item table extraction.

All emails and contact data in this module are synthetic.
"""

import base64
import email
import email.policy
import json
import re

import pytest

from lakewright.operators import extraction
from lakewright.plans.tenders import accounts, intake
from tests.support import assert_rows, read_dataset_rows, to_tuples

NESTED_MAIL = (
    b"Subject: =?utf-8?B?w5xiZXI=?=\r\n sicht\r\n"
    b'Content-Type: multipart/mixed; boundary="outer"\r\n\r\n'
    b'--outer\r\nContent-Type: multipart/alternative; boundary="inner"\r\n\r\n'
    b"--inner\r\nContent-Type: TEXT/Plain; charset=iso-8859-1\r\n"
    b"Content-Transfer-Encoding: quoted-printable\r\n\r\n Gr=FC=\r\n=DFe\r\nBolt | 2 | Stk \r\n"
    b"--inner\r\nContent-Type: text/html; charset=unheard-of\r\n\r\n<b>\xc3\xbc\xff</b>\r\n"
    b"--inner--\r\n"
    b"--outer\r\nContent-Type: application/pdf\r\nContent-Transfer-Encoding: base64\r\n"
    b"Content-Disposition: attachment; filename*=utf-8''Ma%C3%9Fe.pdf\r\n\r\n"
    + base64.b64encode(b"%PDF scan")
    + b"\r\n--outer\r\n\r\nnever closed"
)


def make_plain_mail(text):
    return f"Subject: s\r\n\r\n{text}".encode()


def test_mime_leaf_parts_are_decoded_depth_first(spark, own_data):
    mails = [NESTED_MAIL, NESTED_MAIL, b"", None, b"no headers at all"]
    rows = [
        dict(tender_id=max(index, 1), raw_mail=mail) for index, mail in enumerate(mails)
    ]
    assert_rows(
        intake.tender_mail_ingest(spark, own_data(tender_mails=rows)),
        [
            (1, 0, "Über sicht", "text/plain", None, "Grüße\nBolt | 2 | Stk"),
            (1, 1, "Über sicht", "text/html", None, "<b>ü\ufffd</b>"),
            (1, 2, "Über sicht", "application/pdf", "Maße.pdf", None),
            (1, 3, "Über sicht", "text/plain", None, "never closed"),
            (4, 0, None, "text/plain", None, "no headers at all"),
        ],
    )


def test_ingestion_applies_attachment_parsers_and_captures_parse_errors(lake, frame):
    deeply_nested_mail = b"Content-Type: message/rfc822\r\n\r\n" * 5000
    raw_utf8_mail = "Subject: Zubehör\r\nContent-Type: text/csv\r\n\r\nx".encode()
    raw_mails = [NESTED_MAIL, deeply_nested_mail, raw_utf8_mail]
    mails_df = frame("tender_id int, raw_mail binary", *enumerate(raw_mails))
    parsers = {
        "application/pdf": lambda content: content.decode().upper(),
        "text/csv": int,
    }
    parts_df = intake.ingest_mails(mails_df, lake, parsers).filter(
        "tender_id > 0 or part_no = 2"
    )
    assert_rows(
        parts_df.selectExpr("subject", "part_text", "substring_index(error, '(', 1)"),
        [
            ("Über sicht", "%PDF SCAN", None),
            (None, None, "RecursionError"),
            ("Zubehör", None, "ValueError"),
        ],
    )


def parse_expected_leaf_parts(data_dir):
    mails = {
        row["tender_id"]: row["raw_mail"]
        for row in read_dataset_rows(data_dir, "tender_mails")
    }
    for tender_id, raw_mail in mails.items():
        mail = email.message_from_bytes(raw_mail or b"", policy=email.policy.default)
        leaf_parts = [
            part for part in mail.walk() if raw_mail and not part.is_multipart()
        ]
        for part_no, leaf in enumerate(leaf_parts):
            content = leaf.get_content()
            text = (
                content.replace("\r\n", "\n").strip()
                if isinstance(content, str)
                else None
            )
            metadata = (
                str(mail["subject"]),
                leaf.get_content_type(),
                leaf.get_filename(),
            )
            yield tender_id, part_no, *metadata, text


def test_ingested_sample_mails_match_stdlib_parser(spark, data_dir):
    assert_rows(
        intake.tender_mail_ingest(spark, data_dir),
        list(parse_expected_leaf_parts(data_dir)),
    )


def test_extracts_all_table_items_from_sample_mails(spark, data_dir):
    is_item = re.compile(r" *[^| ][^|]*\| *[0-9]+([.,][0-9]+)? *\| *[^| ]").match
    expected_lines = [
        (tender_id, line)
        for tender_id, _, _, content_type, _, text in sorted(
            parse_expected_leaf_parts(data_dir)
        )
        if content_type == "text/plain"
        for line in filter(is_item, text.split("\n"))
    ]
    items_df = intake.tender_table_items(spark, data_dir).orderBy(
        "tender_id", "item_idx"
    )
    assert to_tuples(items_df.select("tender_id", "context_span")) == expected_lines


def test_table_cells_are_normalized(spark, own_data):
    lines = [
        "Item | Qty | Unit",
        " Rod en 10060/ISO 7 Linen 5 | 4,5 | METER | 1.20 | crate | more",
        "Nut|2|Box|on request|",
        " | 1 | pcs",
        "Bolt | ca. 5 | pcs",
        "Bolt | 5 | ",
    ]
    rows = [
        dict(tender_id=1, raw_mail=make_plain_mail("\r\n".join(lines))),
        dict(tender_id=2),
    ]
    expected_rod = (
        "Rod en 10060/ISO 7 Linen 5",
        4.5,
        "m",
        1.2,
        "crate",
        ["EN 10060", "ISO 7"],
    )
    assert_rows(
        intake.tender_table_items(spark, own_data(tender_mails=rows)),
        [
            (1, 0, *expected_rod, lines[1]),
            (1, 1, "Nut", 2.0, "box", None, None, None, lines[2]),
        ],
    )


def test_prompt_text_is_masked_truncated_and_substituted_literally(spark, own_data):
    text_at_limit = "w \n" * 149 + "last"
    texts = [
        "$1 {{INPUT_TEXT}} ann@shop.example",
        text_at_limit,
        text_at_limit + "  over",
    ]
    rows = [
        dict(tender_id=index, raw_mail=make_plain_mail(text))
        for index, text in enumerate(texts)
    ]
    input_dir = own_data(tender_mails=[*rows, dict(tender_id=3)])
    masked_text = "$1 {{INPUT_TEXT}} [EMAIL]"
    assert_rows(
        intake.tender_render_prompts(spark, input_dir, "<{{INPUT_TEXT}}>"),
        [
            (0, 3, False, masked_text, f"<{masked_text}>"),
            (1, 150, False, text_at_limit, f"<{text_at_limit}>"),
            (2, 151, True, text_at_limit, f"<{text_at_limit}>"),
            (3, 0, False, "", "<>"),
        ],
    )
    with pytest.raises(ValueError, match="exactly once"):
        intake.tender_render_prompts(spark, input_dir, "no place for the text")


def reply(*item_overrides, **fields):
    default_item = dict(
        raw_mention="", normalized_name="", unit="", context_span="", qty=0
    )
    return json.dumps(
        {"items": [default_item | override for override in item_overrides], **fields}
    )


def test_replies_are_strictly_validated_and_routed(lake, frame):
    invalid_items = [
        {"qty": "1"},
        {"qty": -1},
        {"qty": True},
        {"unit": 5},
        {"unit": None},
        {"price": -0.5},
        {"price": "1"},
        {"notes": []},
        {"standards": "ISO"},
        {"standards": [None]},
    ]
    expected_by_reply = {
        reply({"standards": ["ISO 1"], "price": 2, "notes": None, "more": 1}): (
            None,
            None,
        ),
        None: ("missing", None),
        reply({}) + " Thanks!": ("malformed", None),
        reply(): ("no_items", None),
        '{"items": {"a": 1}}': ("no_items", None),
        '{"items": [null]}': ("bad_item", 0),
        reply({}, source_language=1): ("bad_language", None),
        **{
            reply({}, item, item, source_language=1): ("bad_item", 1)
            for item in invalid_items
        },
    }
    tenders_df = frame(
        "tender_id int, extraction_json string", *enumerate(expected_by_reply)
    )
    validated_df = intake.route_replies(tenders_df, lake).orderBy("tender_id")
    assert to_tuples(validated_df.select("reason", "first_bad_item")) == list(
        expected_by_reply.values()
    )
    assert_rows(
        lake.read("extracted_items").select("standards", "price"), [(["ISO 1"], 2.0)]
    )
    assert lake.read("rejected_replies").count() == len(expected_by_reply) - 1


def test_model_receives_full_masked_text_and_existing_replies_are_reused(lake, dataset):
    long_text = "word " * 5000 + "ann@shop.example"
    tenders_df = dataset(
        "tender_mails",
        dict(tender_id=1, raw_mail=make_plain_mail(long_text)),
        dict(tender_id=2),
        dict(tender_id=3, extraction_json="has one"),
    )
    intake.generate_missing_replies(
        tenders_df, lake, lambda prompts: [p or None for p in prompts], "{{INPUT_TEXT}}"
    )
    replies_df = intake.generate_missing_replies(
        tenders_df, lake, lambda prompts: ["second try"] * len(prompts)
    )
    assert_rows(
        replies_df, [(1, "word " * 5000 + "[EMAIL]", None), (2, "second try", None)]
    )


def test_stub_model_returns_valid_replies(spark, own_data):
    rows = [dict(tender_id=1, raw_mail=NESTED_MAIL), dict(tender_id=2)]
    result_df = intake.tender_model_extraction(spark, own_data(tender_mails=rows))
    assert_rows(
        result_df.drop("extraction_json"),
        [(1, True, None, 1, None), (2, False, "no_items", 0, None)],
    )
    (item,) = json.loads(*extraction.table_reading_model(["Rod | 4,5 | Meter"]))[
        "items"
    ]
    assert (item["normalized_name"], item["qty"], item["unit"]) == ("Rod", 4.5, "m")


def test_model_failures_are_recorded_and_only_failed_tenders_are_retried(
    spark, lake, dataset, own_data
):
    def failing_model(prompts):
        if any("poison" in prompt for prompt in prompts):
            raise TimeoutError
        return [None if "silence" in prompt else '{"items": []}' for prompt in prompts]

    texts = ["fine", "silence", "poison"]
    rows = [
        dict(tender_id=index, raw_mail=make_plain_mail(text))
        for index, text in enumerate(texts)
    ]
    result_df = intake.tender_model_extraction(
        spark, own_data(tender_mails=rows), failing_model
    )
    assert_rows(
        result_df.select("tender_id", "reason", "model_error"),
        [
            (0, "no_items", None),
            (1, "no_reply", None),
            (2, "model_error", "TimeoutError()"),
        ],
    )
    tenders_df = dataset("tender_mails", *rows).coalesce(1)
    intake.generate_missing_replies(tenders_df, lake, failing_model)
    replies_df = intake.generate_missing_replies(
        tenders_df, lake, lambda prompts: ["again"] * len(prompts)
    )
    assert_rows(
        replies_df.select("extraction_json"),
        [('{"items": []}',), ("again",), ("again",)],
    )


def test_missing_customer_id_falls_back_to_most_frequent_account_for_domain(dataset):
    senders = [
        ("b", b"From: ann@Shop.Example\r\n\r\n"),
        (
            "B",
            b'To: x@y\r\nFROM: "Doe, <j@fake>"\r\n <j@shop.example>, k@z\r\nFrom: l@z\r\n\r\n',
        ),
        ("", b"From: =?utf-8?Q?a,b?= \xff <odd@name@shop.example> (at@home)\n\nbody"),
        (None, b"From: new@other.example"),
        (None, b"Subject: forwarded\r\n\r\nFrom: ann@shop.example"),
        ("c", None),
    ]
    rows = [
        dict(tender_id=index, customer_id=customer_id, raw_mail=mail)
        for index, (customer_id, mail) in enumerate(senders)
    ]
    assert_rows(
        accounts.match_accounts(dataset("tender_mails", *rows, rows[0])),
        [
            (0, "shop.example", "external_id", "b", None, None),
            (1, "shop.example", "external_id", "B", None, None),
            (2, "shop.example", "domain", "B", 2, 0.5),
            (3, "other.example", "unmatched", None, 0, None),
            (4, None, "unmatched", None, 0, None),
            (5, None, "external_id", "c", None, None),
        ],
    )


def test_sender_domains_match_stdlib_parser(spark, data_dir):
    def parse_domain(raw_mail):
        sender = email.message_from_bytes(raw_mail or b"", policy=email.policy.default)[
            "from"
        ]
        return sender.addresses[0].domain.lower() if sender else None

    mails = read_dataset_rows(data_dir, "tender_mails")
    result_df = accounts.tender_account_match(spark, data_dir).select(
        "tender_id", "sender_domain"
    )
    assert_rows(
        result_df,
        list({(mail["tender_id"], parse_domain(mail["raw_mail"])) for mail in mails}),
    )
