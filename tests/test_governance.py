"""Tests for retention, privacy tags, GDPR erasure and PII redaction. All PII here is synthetic."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from lakewright.operators.privacy import redact
from lakewright.operators.retention import get_cutoff_date, expire_rows
from lakewright.plans.governance import privacy, retention
from lakewright.plans.governance.catalog import EVENTS, LOADS, ORDERS, USERS
from tests.support import assert_rows, at, list_data_files, random_texts, to_tuples


def entry(table_id, name, **metadata):
    return dict(table_id=table_id, **name._asdict(), **metadata)


def column(name, is_gdpr=None, kind=None):
    return dict(column_name=name, is_gdpr_column=is_gdpr, gdpr_column_type=kind)


@pytest.mark.parametrize(
    "tag, cutoff",
    [
        ("0d", date(2024, 2, 29)),
        ("060d", date(2023, 12, 31)),
        ("1y", date(2023, 2, 28)),
        ("4y", date(2020, 2, 29)),
        *[(tag, None) for tag in ("permanent", "1000d", "2Y", " 2y", "2y\n", "٢y", "")],
    ],
)
def test_get_cutoff_date_parses_retention_tag(tag, cutoff):
    assert get_cutoff_date(tag, date(2024, 2, 29)) == cutoff


@pytest.mark.parametrize("partition_by", [["day"], []], ids=["by day", "unpartitioned"])
def test_expire_rows_retains_cutoff_date_and_null_dates(lake, frame, partition_by):
    days = [date(2024, 1, 7), date(2024, 1, 8), None]
    table = lake.table("t", partition_by=partition_by)
    table.overwrite(frame("id int, day date", *enumerate(days)))
    today = date(2024, 1, 15)
    for run_date in (date(2024, 1, 16), today):
        expire_rows(table, run_date, days_to_keep=7, date_column="day", today=today)
    assert_rows(table.read().select("id"), [(1,), (2,)])


def test_enforce_retention_reports_invalid_tags_and_skips_future_runs(
    lake, frame, dataset, caplog
):
    tables = {name: lake.table(name.table_name) for name in (LOADS, ORDERS)}
    for name, table in tables.items():
        table.overwrite(frame(f"{name.date_column} date", (date(2000, 1, 1),), (None,)))
    catalog_df = dataset("catalog_tables", entry(1, LOADS, retention="soon"))
    run_date = date(2025, 1, 1)

    future_run_df = retention.enforce_retention(
        catalog_df, tables, run_date, today=date(2024, 12, 31)
    )
    assert_rows(future_run_df.select("expired_rows"), [(0,), (0,)])
    assert_rows(
        retention.enforce_retention(catalog_df, tables, run_date, today=run_date),
        [
            ("daily_loads", "soon", None, 2, 0, True),
            ("migrated_orders", "3y", date(2022, 1, 1), 1, 1, False),
        ],
    )
    assert_rows(tables[ORDERS].read(), [(None,)])
    assert "unreadable retention tag 'soon'" in caplog.text


def test_resync_updates_tags_and_removes_stale_tags(lake, dataset):
    gdpr_metadata = dict(
        is_gdpr_model=True, column_meta=[column("a", True), column("b", True)]
    )
    initial_entries = [entry(table_id, EVENTS, **gdpr_metadata) for table_id in (1, 2)]
    initial_entries.append(entry(3, ORDERS, is_gdpr_model=True))
    unflagged_columns = [column("a", kind="pii"), None, column("a", False, "")]
    updated_entries = [
        entry(
            1, EVENTS, is_gdpr_model=True, column_meta=unflagged_columns, retention="7d"
        )
    ]
    updated_entries.append(entry(2, EVENTS, column_meta=gdpr_metadata["column_meta"]))
    for entries in (initial_entries, updated_entries):
        privacy.sync_privacy_tags(dataset("catalog_tables", *entries), lake)
        retention.upsert_retention_tags(dataset("catalog_tables", *entries), lake)
    assert_rows(
        lake.read("privacy_policy").drop("tag_name"),
        [(1, None, "enabled"), (1, "a", None), (3, None, "enabled")],
    )
    policy_df = lake.read("retention_policy").select("table_id", "retention_tag")
    assert_rows(policy_df, [(1, "7d"), (2, "2y"), (3, "3y")])


def test_erasure_purges_data_files_and_persists_subjects(lake, frame, dataset):
    users = lake.table("users")
    events = lake.table("events", partition_by=["day"])
    erasure_request = dict(user_id="7", erasure_requested_at=at("2025-01-01"))
    users.overwrite(
        dataset("raw_users", erasure_request, dict(user_id="7"), dict(user_id="8"))
    )
    rows = [("7", "x", 0, 1), ("8", "7", 0, 2), ("8", None, 7, 2), (None, "7 ", 0, 3)]
    events.overwrite(frame("user_id string, peer string, score int, day int", *rows))
    gdpr_columns = [
        column(name, True) for name in ("user_id", "peer", "score", "absent")
    ]
    catalog_df = dataset(
        "catalog_tables",
        entry(1, USERS, is_gdpr_model=True, column_meta=gdpr_columns),
        entry(2, EVENTS, is_gdpr_model=True, column_meta=gdpr_columns),
        entry(3, ORDERS, column_meta=gdpr_columns),
    )
    identifiers = privacy.identifier_columns(catalog_df, [USERS, EVENTS, ORDERS, LOADS])
    assert set(identifiers) == {USERS, EVENTS}

    # The first run stops after deleting the request row, so the second needs the persisted subject.
    for tables in ({USERS: users}, {USERS: users, EVENTS: events}):
        subjects = privacy.register_subjects(users.read(), lake)
        erasure_counts = privacy.erase_from_tables(tables, identifiers, subjects)
    assert erasure_counts == {USERS: (1, 0), EVENTS: (2, 2)}
    assert_rows(events.read(), rows[2:])
    data_files = list_data_files(lake.folder("tables")) - list_data_files(
        lake.table_folder("erasure_subjects")
    )
    assert not any(
        "7" in pq.read_table(file)["user_id"].to_pylist() for file in data_files
    )


def test_redact_matches_sequential_regex_replacements(frame):
    def redact_with_regex(text):
        text, email_count = re.subn(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]", text
        )
        phone_pattern = (
            r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}"
        )
        text, phone_count = re.subn(phone_pattern, "[PHONE]", text)
        text, card_count = re.subn(r"(?<![0-9])[0-9]{13,19}(?![0-9])", "[CARD]", text)
        return text, email_count, phone_count, card_count

    fragments = [
        "a",
        "@b.cc",
        "@",
        ".",
        "+1 (555) ",
        "+",
        "0100",
        "5550100",
        "-",
        " ",
        "ü",
        "😀",
    ]
    texts = random_texts(fragments, count=3000)
    actual = to_tuples(redact(frame("text string", *zip([*texts, None])), "text"))
    assert actual == [*map(redact_with_regex, texts), (None, 0, 0, 0)]
    assert all(any(row[count_index] for row in actual) for count_index in (1, 2, 3))


def test_redact_handles_long_token_in_linear_time(frame):
    text = "a" * 1_000_000 + " @"
    assert to_tuples(redact(frame("text string", (text,)), "text")) == [(text, 0, 0, 0)]
