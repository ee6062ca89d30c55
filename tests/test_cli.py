"""Tests for the command-line interface."""

import json
import os

import pytest

from lakewright import cli
from lakewright.plans.analytics.sql import SALES_PER_REGION_SQL
from lakewright.plans.modeling.sql import REFRESHED_SNAPSHOT_SQL
from tests.support import assert_rows, assert_same_rows, run_sql


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda command: cli.main(command.split())


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["migration_reconcile"]
        == "Every order that the migration lost, added or changed."
    )
    assert "read_tenders" not in descriptions


def test_run_writes_job_output(main, spark, data_dir, tmp_path):
    main(f"run sales_count_by_region --data {data_dir} --output {tmp_path}/result")
    actual = spark.read.parquet(f"{tmp_path}/result").toArrow()
    assert_same_rows(actual, run_sql(SALES_PER_REGION_SQL, data_dir))


def test_snapshot_writes_to_specified_lake(main, lake, data_dir):
    lake_args = f"--database {lake.database} --root {lake.root}"
    main(f"snapshot --data {data_dir} {lake_args} --run-date 2025-04-20 --full-refresh")
    expected = run_sql(REFRESHED_SNAPSHOT_SQL, data_dir)
    assert_same_rows(
        lake.read("record_snapshots").select(*expected.column_names).toArrow(), expected
    )


def test_reconcile_compares_arbitrary_tables(main, spark, frame, tmp_path, capsys):
    frame("id int, v int", (1, 1), (2, 2)).write.parquet(f"{tmp_path}/old")
    frame("id int, v int", (1, 1), (2, 3)).write.parquet(f"{tmp_path}/new")
    main(
        f"reconcile {tmp_path}/old {tmp_path}/new --keys id --compare v --output {tmp_path}/diff"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/diff"),
        [(2, "MATCH_IN_BOTH", 2, 3, False, True)],
    )
    assert "rows_in_both_with_data_mismatches | 1" in capsys.readouterr().out


def test_backfill_rejects_invalid_month(capsys):
    with pytest.raises(SystemExit):
        cli.main("backfill 2025-13 2025-14 --data d --database b --root r".split())
    assert "first_month" in capsys.readouterr().err


def test_audits_and_reconciles_catalog_tables_by_name(main, lake, frame):
    lake_args = f"--database {lake.database} --root {lake.root}"
    lake.save("t", frame("id int, v int", (1, 1)))
    main(f"audit {lake_args} --schemas {lake.database}")
    assert_rows(
        lake.read("largest_tables").select("table_name", "num_files"), [("t", 1)]
    )
    main(
        f"reconcile-tables {lake.database}.t {lake.database}.t {lake_args} --keys id --compare v"
    )
    assert_rows(lake.read("pair_log").select("outcome"), [("match",)])


def test_exports_and_loads_landed_sheet_responses(main, lake, tmp_path):
    response = dict(
        spreadsheet_id="s", worksheet="plan", range="plan!A:A", values=[["a"], ["1"]]
    )
    response_path = tmp_path / "response.json"
    response_path.write_text(json.dumps(response))
    os.utime(response_path, (0, 86_400))
    common_args = f"{tmp_path} --database {lake.database} --root {lake.root}"
    main(f"export-landed-sheets {common_args} --run-date 1970-01-02")
    assert json.loads(lake.read("sheet_exports").first().value)["a"] == "1"
    main(f"load-sheets {common_args}")
    assert_rows(lake.read("worksheet_plan"), [("s", 1, "1")])
