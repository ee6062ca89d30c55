"""Command-line interface for built-in jobs and single runs of scheduled lake jobs."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright import plans
from lakewright.lake import Lake
from lakewright.plans.ingestion.sheet_tables import load_worksheets
from lakewright.plans.ingestion.sheets import export_sheets
from lakewright.plans.migration.cutover import backfill_orders, get_backfill_status
from lakewright.plans.migration.reconciliation import reconcile_by_key
from lakewright.plans.migration.table_pairs import CatalogPair, reconcile_pairs
from lakewright.plans.modeling.daily_model import MODEL_COLUMNS, run_events_model
from lakewright.plans.modeling.snapshots import run_daily_snapshot
from lakewright.plans.storage.live_catalog import audit_catalogs
from lakewright.plans.tenders.intake import read_tenders
from lakewright.plans.tenders.quoting import TENDER_COLUMNS, process_tenders
from lakewright.session import build_session
from lakewright.sources.datasets import read_dataset
from lakewright.sources.files import read_sheet_responses, write_files

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``plans`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def _list(_: Namespace) -> None:
    """List the built-in jobs with a one-line summary of each."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a built-in job and show its result or write it to files."""
    result_df = discover_jobs()[args.job](build_session(), args.data)
    if args.output:
        write_files(result_df, args.output, args.format)
    else:
        result_df.show()


def _open_lake(args: Namespace) -> Lake:
    # Use a persistent Hive catalog so that later runs can find this run's tables.
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    return Lake(spark, args.database, args.root)


def _events_model(args: Namespace) -> None:
    """Update the daily events model through a run date."""
    lake = _open_lake(args)
    events_df = read_dataset(lake.spark, args.data, "raw_user_events").select(
        *MODEL_COLUMNS
    )
    run_events_model(events_df, lake, args.run_date, args.full_refresh).show()


def _snapshot(args: Namespace) -> None:
    """Write the record snapshot for a run date."""
    lake = _open_lake(args)
    loads_df = read_dataset(lake.spark, args.data, "daily_loads")
    run_daily_snapshot(loads_df, lake, args.run_date, args.full_refresh).show()


def _sheets(args: Namespace) -> None:
    """Export the worksheets for a run date or date range as JSON Lines."""
    lake = _open_lake(args)
    sheet_values_df = read_dataset(lake.spark, args.data, "sheet_values")
    export_sheets(sheet_values_df, lake, args.run_date, args.until)


def _landed_sheets(args: Namespace) -> None:
    """Export a run date's worksheets from a landing directory with one API response per file."""
    lake = _open_lake(args)
    export_sheets(read_sheet_responses(lake.spark, args.folder), lake, args.run_date)


def _backfill(args: Namespace) -> None:
    """Backfill legacy orders for a range of months, skipping those verified as complete."""
    lake = _open_lake(args)
    legacy_df = read_dataset(lake.spark, args.data, "legacy_orders")
    backfill_orders(legacy_df, lake, args.first_month, args.last_month)
    get_backfill_status(lake).groupBy("complete").count().show()


def _tenders(args: Namespace) -> None:
    """Build CRM payloads for tenders that do not have one yet."""
    lake = _open_lake(args)
    catalog_df = read_dataset(lake.spark, args.data, "product_catalog")
    payloads_df = process_tenders(
        read_tenders(lake.spark, args.data, *TENDER_COLUMNS), catalog_df, lake
    )
    payloads_df.groupBy("payload_kind", "error").count().show()


def _reconcile(args: Namespace) -> None:
    """Reconcile two Parquet tables by key, write the discrepancies and show the counts."""
    spark = build_session()
    old_df = spark.read.parquet(args.old)
    new_df = spark.read.parquet(args.new)
    discrepancies_df, summary_df = reconcile_by_key(
        old_df, new_df, args.keys, args.compare
    )
    write_files(discrepancies_df, args.output)
    summary_df.show(vertical=True)


def _reconcile_tables(args: Namespace) -> None:
    """Reconcile two catalog tables by key, write the discrepancies and log the counts."""
    pair = CatalogPair(args.new, args.old, args.new, args.keys, args.compare)
    reconcile_pairs([pair], _open_lake(args)).show(vertical=True, truncate=False)


def _load_sheets(args: Namespace) -> None:
    """Load spreadsheet responses from a landing directory into one table per worksheet name."""
    load_worksheets(args.folder, _open_lake(args)).show(truncate=False)


def _audit(args: Namespace) -> None:
    """Audit catalog table sizes and save reports of the largest tables and unreadable objects."""
    lake = _open_lake(args)
    largest_df, unreadable_df = audit_catalogs(lake.spark, args.schemas, args.count)
    lake.save("unreadable_objects", unreadable_df)
    lake.save("largest_tables", largest_df).orderBy("size_rank").show(
        args.count, truncate=False
    )


def _month(text: str) -> str:
    return date.fromisoformat(f"{text}-01").isoformat()[:7]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    data, lake, daily, refresh, pair = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of the input datasets")
    lake.add_argument("--database", required=True, help="catalog database of the lake")
    lake.add_argument("--root", required=True, help="folder of the lake")
    daily.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    refresh.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all history"
    )
    pair.add_argument("old", help="the old table")
    pair.add_argument("new", help="the new table")
    pair.add_argument("--keys", nargs="+", required=True)
    pair.add_argument("--compare", nargs="+", required=True)

    add_command("list", _list)
    run = add_command("run", _run, data)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB", help="see 'list'")
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run.add_argument("--format", default="parquet", help="file format of the output")
    add_command("events-model", _events_model, data, lake, daily, refresh)
    add_command("snapshot", _snapshot, data, lake, daily, refresh)
    sheets = add_command("export-sheets", _sheets, data, lake, daily)
    sheets.add_argument("--until", type=date.fromisoformat, help="last day of a range")
    landed = add_command("export-landed-sheets", _landed_sheets, lake, daily)
    landed.add_argument(
        "folder", help="the responses, in a subfolder for each spreadsheet"
    )
    backfill = add_command("backfill", _backfill, data, lake)
    backfill.add_argument("first_month", type=_month, help="YYYY-MM")
    backfill.add_argument("last_month", type=_month, help="YYYY-MM")
    add_command("tenders", _tenders, data, lake)
    reconcile = add_command("reconcile", _reconcile, pair)
    reconcile.add_argument(
        "--output", required=True, help="new folder for the discrepancies"
    )
    add_command("reconcile-tables", _reconcile_tables, pair, lake)
    add_command("load-sheets", _load_sheets, lake).add_argument(
        "folder", help="the landed responses"
    )
    audit = add_command("audit", _audit, lake)
    audit.add_argument(
        "--schemas", nargs="+", help="without it, all schemas are audited"
    )
    audit.add_argument("--count", type=int, default=100, help="how many tables to list")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.action(args)
