"""Tests for ingesting spreadsheets, CDC records and relational sources."""

import json
import math
import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lakewright.plans.ingestion import changes, sheet_tables, sheets
from lakewright.plans.ingestion import sql as expected
from lakewright.sources.files import read_sheet_responses
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    list_data_files,
    run_sql,
    to_tuples,
)


def make_fetch(fetch_id, cell_values, day=1, worksheet="budget"):
    return dict(
        fetch_id=fetch_id,
        spreadsheet_id="s",
        worksheet=worksheet,
        cell_range="A:Z",
        major_dimension="ROWS",
        cell_values=cell_values,
        fetched_at=at(f"2025-04-{day:02} 12:00"),
    )


def read_json_lines(directory):
    texts = [file.read_text("utf-8") for file in sorted(list_data_files(directory))]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


EDGE_CASE_FETCHES = [
    make_fetch(
        1,
        [
            [" Cost Center\t", "Amount", "AMOUNT", None, "Source"],
            ["ü"],
            None,
            list("123456"),
        ],
    ),
    make_fetch(
        2, [["Approved", "due date"], [" True", "2025-02-30"], ["a|b\\", None]], day=2
    ),
    make_fetch(3, [None, ["x"], []], day=3),
    make_fetch(4, [["a"], ["superseded"]], day=4),
    make_fetch(5, [["header only"]], day=4),
    make_fetch(6, None, worksheet="Lager/Übersicht"),
    make_fetch(7, [], worksheet=""),
    make_fetch(
        8, [["h"], ["a\\|b||c\\\\|d|e"], [None], [], None, [""]], worksheet="packed"
    ),
]


@pytest.mark.parametrize(
    "job, sql",
    [
        (sheets.sheet_raw_landing, expected.LATEST_RESPONSES_SQL),
        (sheets.sheet_jsonl_export, expected.EXPORTED_FIELDS_SQL),
        (sheets.sheet_packed_export, expected.PACKED_ROWS_SQL),
        (sheets.sheet_payload_unpack, expected.UNPACKED_ROWS_SQL),
        (sheets.sheet_typed_table, expected.TYPED_BUDGET_SQL),
    ],
    ids=["landing", "export", "packed", "unpacked", "typed"],
)
def test_sheet_jobs_handle_ragged_and_empty_grids(spark, own_data, job, sql):
    input_dir = own_data(sheet_values=EDGE_CASE_FETCHES)
    assert_same_rows(job(spark, input_dir).toArrow(), run_sql(sql, input_dir))


def test_export_preserves_nulls_and_rerun_overwrites_only_run_date(lake, dataset):
    day1_fetch = make_fetch(1, [["Name", "Age"], ["Zoë"]])
    day2_fetch = make_fetch(2, [["a"], ["b"]], day=2)
    for fetch in (day1_fetch, day2_fetch):
        sheets.export_sheets(dataset("sheet_values", fetch), lake)
    rerun_df = dataset(
        "sheet_values",
        make_fetch(3, [["a"]], day=2),
        make_fetch(4, [["x"], ["y"]], day=1),
    )
    sheets.export_sheets(rerun_df, lake, date(2025, 4, 2))

    (file,) = list_data_files(lake.table_folder("sheet_exports"))
    assert file.parts[-3] == "date_of_file_transfer=2025-04-01"
    assert file.parts[-2] == "sheet=budget-0af96a8ed622a394e8b2a239284ee46e"
    assert file.read_text("utf-8").startswith(
        '{"name":"Zoë","age":null,"worksheet":"budget"'
    )
    assert_rows(lake.read("sheet_exports_skipped").select("fetch_id"), [(3,)])


def test_packed_export_uses_custom_separator_and_payload_field(lake, dataset):
    fetches_df = dataset("sheet_values", make_fetch(1, [["a", "b", "c"], ["x;y", "|"]]))
    sheets.export_packed_sheets(fetches_df, lake, separator=";", payload_field="row")
    (record,) = read_json_lines(lake.table_folder("packed_sheet_exports"))
    assert list(record) == [
        "row",
        "worksheet",
        "range",
        "file_name",
        "date_of_file_transfer",
    ]
    assert record["row"] == r"x\;y;|;"


def test_only_newer_fetch_overwrites_landed_response(lake, dataset):
    for day in (1, 3, 2):
        sheets.land_responses(
            dataset("sheet_values", make_fetch(day, [[str(day), None]], day)), lake
        )
    (response,) = read_json_lines(lake.table_folder("raw_sheet_responses"))
    assert (response["range"], response["values"]) == ("budget!A:Z", [["3", None]])


def test_reads_saved_responses_as_fetches(spark, tmp_path):
    (tmp_path / "book").mkdir()
    response = {
        "range": "'Ann''s plan!'!A1:B2",
        "majorDimension": "ROWS",
        "values": [["a"], []],
    }
    (tmp_path / "book/1.json").write_text(json.dumps(response, indent=2))
    (tmp_path / "book/2.json").write_text(json.dumps({"range": "empty!A:Z"}))
    (tmp_path / "book/3.json").write_text('{"range": "cut off on purpose')
    assert_rows(
        read_sheet_responses(spark, str(tmp_path)).drop("fetch_id", "fetched_at"),
        [
            ("book", "Ann's plan!", "A1:B2", "ROWS", [["a"], []]),
            ("book", "empty", "A:Z", None, None),
        ],
    )


def make_cdc_record(
    offset, op, lsn, row, day=1, changed_ms=0, topic="shop.public.payments"
):
    payload = {"before" if op == "d" else "after": row, "op": op}
    payload["source"] = {"lsn": lsn, "ts_ms": changed_ms}
    return dict(
        topic=topic,
        partition_no=0,
        record_offset=offset,
        record_value=json.dumps({"payload": payload}),
        record_ts=at(f"2025-04-{day:02}"),
    )


def test_cdc_decode_nulls_mistyped_fields_and_quarantines_invalid_records(
    lake, dataset
):
    valid_record = make_cdc_record(
        1, "c", 1, {"id": 1, "user_id": 5, "status": "", "amount": "1.005"}
    )
    records_df = dataset(
        "cdc_records",
        valid_record,
        valid_record,
        make_cdc_record(2, "d", 2, {"id": 1, "amount": 1.5}),
        make_cdc_record(3, "t", 3, {"id": 1}),
        make_cdc_record(4, "u", "4", {"id": 1}),
        make_cdc_record(5, "u", 5, {"id": "1"}),
        valid_record
        | {"record_offset": 6, "record_value": valid_record["record_value"] + "}"},
        make_cdc_record(7, "t", 7, None, topic="shop.public.payments_tmp"),
    )
    decoded_df = changes.decode_tables(records_df, lake).select(
        "op", *changes.ROW_COLUMNS
    )
    assert_rows(
        decoded_df, [("c", 1, None, "", Decimal("1.01")), ("d", 1, None, None, None)]
    )
    assert_rows(
        lake.read("change_quarantine").select("record_offset", "reason"),
        [
            (3, "unknown_operation"),
            (4, "no_log_position"),
            (5, "no_key"),
            (6, "malformed"),
        ],
    )


def test_cdc_snapshots_follow_lsn_order_despite_clock_skew(spark, own_data):
    def to_epoch_ms(day):
        return int(at(f"2025-04-{day}").timestamp() * 1000)

    input_dir = own_data(
        cdc_records=[
            make_cdc_record(
                1, "c", 1, {"id": 1, "status": "a"}, changed_ms=to_epoch_ms(29)
            ),
            make_cdc_record(
                2, "u", 2, {"id": 1, "status": "b"}, changed_ms=to_epoch_ms(29) - 1
            ),
            make_cdc_record(3, "d", 3, {"id": 1}, changed_ms=to_epoch_ms(30)),
            make_cdc_record(4, "c", 4, {"id": 2}, changed_ms=None),
            make_cdc_record(5, "c", 5, {"id": 3}, changed_ms=2**63 - 1),
        ]
    )
    actual_df = changes.cdc_daily_snapshots(spark, input_dir).select(
        F.day("event_date"), "id", "status"
    )
    assert_rows(actual_df, [(28, 1, "b"), (29, 1, "b")])


def test_replication_lag_percentiles_are_within_rank_tolerance(
    spark, data_dir, own_data
):
    skewed_records = [
        make_cdc_record(offset, "c", 1, None, changed_ms=offset**3)
        for offset in range(5000)
    ]
    edge_cases = [
        skewed_records[0],
        make_cdc_record(-1, "c", 1, None, changed_ms="1"),
        make_cdc_record(-2, "c", 1, None, 2, 2**60),
    ]
    for input_dir in (data_dir, own_data(cdc_records=skewed_records + edge_cases)):
        sorted_lags = {
            row[:2]: row[2]
            for row in to_tuples(run_sql(expected.SORTED_LAGS_SQL, input_dir))
        }
        actual = {
            row[:2]: row[2:]
            for row in to_tuples(changes.cdc_replication_lag(spark, input_dir))
        }
        assert actual.keys() == sorted_lags.keys()
        for group, (count, max_lag, *percentiles) in actual.items():
            assert (count, max_lag) == (len(sorted_lags[group]), sorted_lags[group][-1])
            for quantile, value in zip((0.5, 0.95), percentiles):
                min_rank = max(math.ceil((quantile - 0.01) * count - 1), 1)
                assert (
                    value
                    in sorted_lags[group][
                        min_rank - 1 : int((quantile + 0.01) * count + 1)
                    ]
                )


@pytest.mark.parametrize(
    "export, table",
    [
        (sheets.export_sheets, "sheet_exports"),
        (sheets.export_packed_sheets, "packed_sheet_exports"),
    ],
)
def test_long_worksheet_names_map_to_short_unique_directories(
    lake, dataset, export, table
):
    names = ["表" * 100, "表" * 99 + "紙", "a" * 300]
    fetches = [
        make_fetch(fetch_id, [["a"], ["b"]], worksheet=name)
        for fetch_id, name in enumerate(names)
    ]
    export(dataset("sheet_values", *fetches), lake)
    files = list_data_files(lake.table_folder(table))
    assert len({path.parent for path in files}) == 3
    assert {json.loads(path.read_text())["worksheet"] for path in files} == set(names)


def test_load_worksheets_creates_tables_with_union_of_headers(lake, tmp_path):
    def land_and_load(*responses):
        fields = ("spreadsheet_id", "worksheet", "values")
        lines = [json.dumps(dict(zip(fields, response))) for response in responses]
        # The last line is intentionally truncated.
        (tmp_path / "responses.json").write_text(
            "\n".join([*lines, '{"worksheet": "cut'])
        )
        sheet_tables.load_worksheets(str(tmp_path), lake)
        return sheet_tables.read_worksheets(lake)

    first_response = (
        "s",
        "Ü/x",
        [[" A b", "row_no", None, "a_b"], ["1", "2", "3", "4", "5"], []],
    )
    second_response = ("t", "Ü/x", [["it's\\.`"], ["6"]])
    edge_cases = [("s", "ü/X", [None, ["no header"]]), ("u", "Ü/x", [["header only"]])]
    columns = ["", "a_b", "it's\\.`", "row_no"]
    assert_rows(
        land_and_load(first_response, second_response, *edge_cases),
        [
            ("Ü/x", "s", 1, columns, ["3", "4", None, "2"]),
            ("Ü/x", "s", 2, columns, [None] * 4),
            ("Ü/x", "t", 1, columns, [None, None, "6", None]),
            ("ü/X", "s", 1, [], []),
        ],
    )
    assert_rows(
        lake.read("skipped_responses").select("reason"), [("no_data",), ("unreadable",)]
    )
    table_by_worksheet = dict(to_tuples(lake.read("worksheets").drop("row_count")))
    assert_rows(land_and_load(second_response), [("Ü/x", "t", 1, columns[2:3], ["6"])])
    assert lake.read(table_by_worksheet["ü/X"]).isEmpty()


def test_detects_cdc_log_gaps(spark, own_data):
    records = [
        make_cdc_record(lsn, op, lsn, {"id": 1, "status": "a"})
        for lsn, op in enumerate("ucddruu")
    ]
    for record, before_image in zip(records[-2:], ({"status": "a"}, {})):
        payload = json.loads(record["record_value"])["payload"] | {
            "before": before_image
        }
        record["record_value"] = json.dumps({"payload": payload})
    gaps_df = changes.cdc_log_gaps(spark, own_data(cdc_records=records))
    assert_rows(
        gaps_df.select("lsn", "finding", "previous_op"),
        [
            (0, "change_without_row", None),
            (1, "create_over_row", "u"),
            (3, "change_without_row", "d"),
            (6, "before_mismatch", "u"),
        ],
    )


def test_cdc_replicas_handle_added_retyped_and_dropped_columns(spark, own_data):
    def make_record_with_schema(day, lsn, after_json, **field_types):
        fields = [
            {"field": name, "type": field_type}
            for name, field_type in field_types.items()
        ]
        schema = json.dumps({"fields": [{"field": "after", "fields": fields}]})
        payload = f'{{"op": "u", "source": {{"lsn": {lsn}}}, "after": {after_json}}}'
        value = f'{{"schema": {schema}, "payload": {payload}}}'
        return make_cdc_record(10 * day + lsn, "u", lsn, {}, day=day) | {
            "record_value": value
        }

    records = [
        make_record_with_schema(
            1, 1, '{"id": 1, "n": 7, "op": 1.50}', n="int32", op="double"
        ),
        make_record_with_schema(1, 2, '{"id": 2, "n": 5000000000}', n="int32"),
        make_record_with_schema(
            2,
            4,
            '{"id": 3, "n": 5000000000, "N": true, "op": 1}',
            n="int64",
            N="boolean",
        ),
        make_record_with_schema(3, 3, '{"id": 3, "n": "old"}', n="string"),
    ]
    cells_df = changes.cdc_evolving_replicas(spark, own_data(cdc_records=records))
    assert_rows(
        cells_df.dropna().select("id", "column_name", "column_value"),
        [(1, "n", "7"), (1, "op", "1.50"), (3, "n", "5000000000"), (3, "N", "true")],
    )
    assert_rows(cells_df.groupBy("column_type").count(), [("string", 9)])
